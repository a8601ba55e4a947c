"""Archives, register files and file sinks, on small files built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from yuholake.sinks.delimited import write_delimited_files
from yuholake.sinks.files import land, write_files
from yuholake.sources.archives import (FACT_HEADERS, archive_extract, decode_files,
                                       facts_checked_pass, load_summary, split_checked_pass)
from yuholake.tables import  read_table

ARCHIVE_SCHEMA = "path string, modificationTime timestamp_ntz, length long, content binary"
HEADER = "\t".join(FACT_HEADERS)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _utf16(text: str) -> bytes:
    return b"\xff\xfe" + text.encode("utf-16-le")


def _archives(spark, items: dict[str, bytes]):
    now = dt.datetime(2026, 6, 1)
    rows = [(f"landing/archives/run_date=2026-06-01/{doc}.zip", now, len(c), c)
            for doc, c in items.items()]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def _fact_text(header: str, rows: list[str]) -> str:
    return "\r\n".join([header, *rows]) + "\r\n"


def test_archive_extract_statuses(spark):
    good = _utf16(_fact_text(HEADER, ["a\tb\tc\td\te\tf\tg\th\t1"]))
    items = {
        "S1": _zip({"XBRL_TO_CSV/jpaud-aar.csv": b"x", "XBRL_TO_CSV/jpcrp-ASR-001.csv": good,
                    "XBRL_TO_CSV/jpcrp-asr-002.csv": b"second"}),
        "S2": _zip({"XBRL_TO_CSV/other.csv": b"x", "XBRL_TO_CSV/asr.txt": b"y"}),
        "S3": b"not a zip at all",
        "S4": b"",
    }
    got = {r.docID: r for r in archive_extract(_archives(spark, items)).collect()}
    assert got["S1"].status == "extracted" and got["S1"].member == "XBRL_TO_CSV/jpcrp-ASR-001.csv"
    assert bytes(got["S1"].content) == good
    assert got["S2"].status == "skipped" and got["S2"].content is None
    assert got["S3"].status == "failed" and got["S4"].status == "failed"


def test_decode_by_mark(spark):
    text = "要素ID\t値\r\n㈱髙①\t1\r\n"
    files = [("le", b"\xff\xfe" + text.encode("utf-16-le")), ("be", b"\xfe\xff" + text.encode("utf-16-be")),
             ("u8", b"\xef\xbb\xbf" + text.encode("utf-8")), ("sj", text.encode("cp932")),
             ("empty", b"")]
    df = spark.createDataFrame(files, "path string, content binary")
    got = {r.path: (r.encoding, r.text) for r in decode_files(df).collect()}
    assert got["le"] == ("utf-16le", text) and got["be"] == ("utf-16be", text)
    assert got["u8"] == ("utf-8", text) and got["sj"] == ("cp932", text)
    assert got["empty"] == ("cp932", "")


def test_checked_load_by_header_name(spark):
    reordered = list(FACT_HEADERS)[::-1]
    items = {
        "S1": _zip({"a/asr.csv": _utf16(_fact_text(HEADER, [
            'e1\t"item\twith tab"\tCurrentYearDuration\t当期\t連結\t期間\tJPY\t円\t"1,2\n3"',
            "e2\t\tPrior1YearDuration\t前期\t連結\t期間\tJPY\t円\t5"]))}),
        "S2": _zip({"asr.csv": ("\t".join(reordered) + "\r\n" + "\t".join(
            ["v", "u", "uid", "p", "c", "r", "ctx", "item", "el"]) + "\r\n").encode("cp932")}),
        "S3": _zip({"asr.csv": _utf16("要素ID\t値\r\nx\t1\r\n")}),
        "S4": b"",
        "S5": _zip({"other.csv": b"x"}),
    }
    passed = facts_checked_pass(_archives(spark, items))
    facts, status = split_checked_pass(passed)
    rows = sorted((r.docID, r.element_id, r.item_name, r.value_text) for r in facts.collect())
    assert rows == [("S1", "e1", "item\twith tab", "1,2\n3"), ("S1", "e2", None, "5"),
                    ("S2", "el", "item", "v")]
    by_doc = {r.docID: r.status for r in status.collect()}
    assert by_doc == {"S1": "loaded", "S2": "loaded", "S3": "failed", "S4": "failed", "S5": "failed"}
    summary = load_summary(status).first()
    assert (summary.total_files, summary.loaded_files, summary.failed_files) == (5, 2, 3)
    expected_failed = sorted(r.path for r in status.collect() if r.status != "loaded")[:10]
    assert summary.first_failed == expected_failed


def test_delimited_files_quote_only_where_needed(spark, tmp_path):
    rows = [("a", 'say "x"'), ("b\tc", None), ("d\r", "e\nf"), ("", " g ")]
    frame = spark.createDataFrame(rows, "x string, y string").coalesce(1).withColumn("_name", F.lit("f.csv"))
    land(write_delimited_files(frame, str(tmp_path / "two"), "_name", ["x", "y"], sep="\t", partitions=1))
    land(write_delimited_files(frame, str(tmp_path / "one"), "_name", ["y"], partitions=1))
    lines = ['a\t"say ""x"""\n', '"b\tc"\t\n', '"d\r"\t"e\nf"\n', "\t g \n"]
    assert (tmp_path / "two" / "f.csv").read_bytes().decode() == "x\ty\n" + "".join(lines)
    assert (tmp_path / "one" / "f.csv").read_bytes().decode() == 'y\n"say ""x"""\n""\n"e\nf"\n g \n'


def test_download_run_skips_landed_and_lists_failures(spark):
    from yuholake.jobs.ingest import download_run

    good = _utf16(_fact_text(HEADER, ["a\tb\tc\td\te\tf\tg\th\t1"]))
    archives = _archives(spark, {"S1": _zip({"x/asr.csv": good}), "S2": b"broken",
                                 "S3": _zip({"x/other.csv": b"x"})})
    root = tempfile.mkdtemp(prefix="download-")
    first = {r.docID: (r.status, r.member) for r in
             download_run(archives, f"{root}/payloads", f"{root}/failures").collect()}
    assert first == {"S1": ("landed", "x/asr.csv"), "S2": ("failed", None), "S3": ("skipped", None)}
    failed_files = [os.path.join(d, f) for d, _, fs in os.walk(f"{root}/failures") for f in fs
                    if f.startswith("part-")]
    lines = [line.strip() for f in failed_files for line in open(f, encoding="utf-8") if line.strip()]
    assert lines == ["S2"]
    landed = spark.read.parquet(f"{root}/payloads").collect()
    assert [(r.docID, bytes(r.payload)) for r in landed] == [("S1", good)]
    second = {r.docID: r.status for r in
              download_run(archives, f"{root}/payloads", f"{root}/failures2").collect()}
    assert "S1" not in second and second == {"S2": "failed", "S3": "skipped"}


def test_transcode_keeps_line_ends(spark):
    from yuholake.jobs.ingest import transcode

    text = "バナー\r\nＥＤＩＮＥＴコード,提出者名\r\nE1,見本\r\n"
    files = spark.createDataFrame([("landing/r/a.csv", text.encode("cp932")),
                                   ("landing/r/b.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
                                   ("landing/r/empty.csv", b"")], "path string, content binary")
    got = {r.path: r.text for r in transcode(files, tempfile.mkdtemp(prefix="utf8-")).collect()}
    assert got == {"landing/r/a.csv": text, "landing/r/b.csv": text, "landing/r/empty.csv": ""}
