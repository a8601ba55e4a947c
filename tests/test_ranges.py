"""Large files read in ranges give the same rows however they are cut."""

from __future__ import annotations

import json

import pytest

from yuholake.sources import saved_filings
from yuholake.tables import FILING_COLUMNS


def _filing(i: int, text: str) -> dict:
    return {c: None for c in FILING_COLUMNS} | {"docID": f"S{i}", "docDescription": text, "periodEnd": "2026-03-31"}


# Filings made up for the test, with what could be mistaken for structure.
FILINGS = [_filing(i, t) for i, t in enumerate(
    ['plain', 'a "quote" and \\', '{"x": [1, 2]}', "\\\\" * 9, '"', "同じ\n行", "", "]}", "[{" * 5, "x" * 700, '\\"'])]


def _saved(folder):
    files = {
        "array.json": json.dumps(FILINGS, ensure_ascii=False), "pretty.json": json.dumps(FILINGS, indent=3),
        "lines.jsonl": "".join(json.dumps(f) + "\n" for f in FILINGS),
        "gaps.jsonl": "\n\n" + "\r\n".join(json.dumps(f, ensure_ascii=False) for f in FILINGS),
        "cut.json": json.dumps(FILINGS)[:-1], "half.json": json.dumps(FILINGS)[:500], "open.json": "[",
        "after.json": json.dumps(FILINGS) + " {}", "mixed.json": json.dumps([*FILINGS, 5, FILINGS[0]]),
        "comma.json": json.dumps(FILINGS[:2])[:-1] + ",]", "none.json": " [ ] ", "nothing.json": "",
        "wrong.jsonl": "{\n" + json.dumps(FILINGS[0]) + "\n7\n\n" + json.dumps(FILINGS[1])[:-1]}
    for name, text in files.items():
        (folder / name).write_text(text, "utf-8")
    n = len(FILINGS)
    return {"array.json": ("loaded", n, []), "pretty.json": ("loaded", n, []), "lines.jsonl": ("loaded", n, []),
            "gaps.jsonl": ("loaded", n, []), "wrong.jsonl": ("partly", 1, [1, 3, 5])} | {
        name: ("failed", 0, []) for name in ("cut.json", "half.json", "open.json", "after.json", "mixed.json",
                                             "comma.json", "none.json", "nothing.json")}


@pytest.mark.parametrize("range_bytes", [1 << 24, 997, 64, 11])
def test_saved_filings_in_any_ranges(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(saved_filings, "BEYOND", 1 << 16 if range_bytes > 64 else 5000)
    expected = _saved(tmp_path)
    rows, status = saved_filings.read_saved_filings(spark, str(tmp_path), range_bytes)
    got = {r.path.rsplit("/", 1)[1]: (r.status, r.row_count, r.bad_lines) for r in status.collect()}
    assert got == expected
    texts = sorted((r.docID, r.docDescription) for r in rows.collect())
    assert texts == sorted([(f["docID"], f["docDescription"]) for f in FILINGS] * 4 + [("S0", "plain")])


def _row(fields, quoted):
    return "\t".join('"' + f.replace('"', '""') + '"' if quoted else f for f in fields)
