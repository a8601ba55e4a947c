"""Loads that meet damaged or unusual input keep what is good and lose nothing of it."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from yuholake.operators.ranking import global_row_number
from yuholake.sinks.files import json_array_sink, json_sink
from yuholake.sources import archives, listings
from yuholake.sources.archives import FACT_HEADERS
from yuholake.sources.saved_filings import filings_json_load
from yuholake.sources.ranges import listed_files
from yuholake.tables import FILING_COLUMNS

MEMBER = "XBRL_TO_CSV/jpcrp-asr-001.csv"


def _fact_zip(value: str, rows: int = 1, blank: bool = False, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    # Fact lines are made up for the test.
    lines = ["\t".join(FACT_HEADERS)] + ["\t".join(["e", "i", "c", "r", "k", "p", "u", "n", value])] * rows
    text = "\r\n".join([*lines, "", ""] if blank else lines)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as zf:
        zf.writestr(MEMBER, b"\xff\xfe" + text.encode("utf-16-le"))
    return out.getvalue()


def _damaged(content: bytes) -> bytes:
    """Bytes in the middle of the compressed data overwritten."""
    at = len(content) // 2 - 40
    return content[:at] + b"\xff" * 12 + content[at + 12:]


def _wrong_checksum(content: bytes) -> bytes:
    """Another checksum in the member's local header and the directory."""
    crc = zipfile.ZipFile(io.BytesIO(content)).infolist()[0].CRC.to_bytes(4, "little")
    return content.replace(crc, bytes(b ^ 0xFF for b in crc))


def _encrypted(content: bytes) -> bytes:
    """The flag that marks an encrypted member set in both headers."""
    data = bytearray(content)
    data[6] |= 1
    data[content.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_one_bad_archive_fails_alone(spark):
    many = _fact_zip("1234567", rows=30000)
    files = {"good": _fact_zip("x" * 200_000, blank=True), "damaged": _damaged(many),
             "checksum": _wrong_checksum(many), "encrypted": _encrypted(many)}
    df = spark.createDataFrame([(f"/a/{k}.zip", bytearray(v)) for k, v in files.items()], "path string, content binary")
    facts, status = archives.split_checked_pass(archives.facts_checked_pass(df))
    assert {r.docID: r.status for r in status.collect()} == {
        "good": "loaded", "damaged": "failed", "checksum": "failed", "encrypted": "failed"}
    assert [(r.docID, len(r.value_text)) for r in facts.collect()] == [("good", 200_000)]
    assert {r.docID: r.status for r in archives.archive_extract(df).collect()}["good"] == "extracted"


@pytest.mark.parametrize("method", [zipfile.ZIP_LZMA, zipfile.ZIP_BZIP2, zipfile.ZIP_DEFLATED])
def test_damage_anywhere_never_stops_the_load(spark, method):
    good = _fact_zip("5", rows=3000, method=method)
    files = {f"at{i}": good[:i] + b"\xa5" * 9 + good[i + 9:] for i in range(0, len(good) - 9, max(1, len(good) // 40))}
    df = spark.createDataFrame([(f"/a/{k}.zip", bytearray(v)) for k, v in {"good": good, **files}.items()],
                               "path string, content binary")
    facts, status = archives.split_checked_pass(archives.facts_checked_pass(df))
    outcome = {r.docID: r.status for r in status.collect()}
    assert set(outcome) == {"good", *files} and outcome["good"] == "loaded" and "failed" in outcome.values()
    assert facts.where("docID = 'good'").count() == 3000
    assert archives.archive_extract(df, with_content=False).count() == len(files) + 1


class _Counted(io.FileIO):
    """A file that adds up the bytes read from it."""

    total = 0

    def read(self, size=-1):
        data = super().read(size)
        _Counted.total += len(data)
        return data


def test_a_member_of_an_archive_over_two_gigabytes(spark, tmp_path):
    archive = _fact_zip("12345", rows=50_000)
    large = tmp_path / "run_date=2026-01-01" / "S100LARG.zip"
    large.parent.mkdir()
    with open(large, "wb") as out:
        # The bytes before the archive are a hole that takes no disk space.
        out.seek(5 << 29)
        out.write(archive)
    (tmp_path / "S100NONE.zip").write_bytes(b"")
    files = listed_files(spark, str(tmp_path), "*.zip")
    assert files.agg(F.max("length")).first()[0] > 5 << 29
    facts, status = archives.split_checked_pass(archives.facts_checked_pass(files))
    assert {r.docID: (r.status, r.reason) for r in status.collect()} == {
        "S100LARG": ("loaded", None), "S100NONE": ("failed", "empty content")}
    assert facts.count() == 50_000
    got = {r.docID: r for r in archives.archive_extract(files).collect()}
    assert got["S100LARG"].member == MEMBER and len(got["S100LARG"].content) > 1_000_000
    with _Counted(large) as file:
        assert len(list(archives._archive_fact_rows("p", "d", file, "asr", ".csv"))) == 50_001
    assert _Counted.total < len(archive) + 100_000


def test_ranks_are_complete_with_a_column_outside_the_order(spark):
    rows = spark.range(120_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"))
    found = global_row_number(rows, [F.desc("key")]).toPandas().sort_values("rank")
    assert found["rank"].tolist() == list(range(1, 120_001))
    assert found["key"].is_monotonic_decreasing and found["other"].nunique() == 120_000


def test_the_text_null_survives_json(spark, tmp_path):
    row = {c: None for c in FILING_COLUMNS} | {"docID": "S1", "filerName": "NULL", "docDescription": ""}
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in FILING_COLUMNS))
    json_sink(df, str(tmp_path / "json"))
    got = filings_json_load(spark, str(tmp_path / "json")).first()
    assert (got.filerName, got.docDescription, got.formCode) == ("NULL", "", None)


def test_saved_arrays_are_whole_files(spark, tmp_path):
    # Names are made up for the test.
    df = spark.range(0, 30, 1, 3).select(*[(F.concat(F.lit('社 "[{'), F.col("id")) if c == "filerName" else
                                            F.lit(None).cast("string")).alias(c) for c in FILING_COLUMNS])
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        json_array_sink(df, str(tmp_path / "saved"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    arrays = [json.loads(f.read_text("utf-8")) for f in sorted((tmp_path / "saved").glob("*.json"))]
    assert [len(a) for a in arrays] == [10, 10, 10] and list(arrays[0][0]) == FILING_COLUMNS
    assert sorted(r.filerName for r in filings_json_load(spark, str(tmp_path / "saved")).collect()) == sorted(
        f'社 "[{{{i}' for i in range(30))
    with pytest.raises(FileExistsError):
        json_array_sink(df, str(tmp_path / "saved"))


@pytest.mark.parametrize("partitions", [0, 2])
def test_saved_arrays_without_filings_are_an_error(spark, tmp_path, partitions):
    fields = ", ".join(f"{c} string" for c in FILING_COLUMNS)
    rows = spark.sparkContext.emptyRDD() if not partitions else spark.sparkContext.parallelize([], partitions)
    json_array_sink(spark.createDataFrame(rows, fields), str(tmp_path / "saved"))
    with pytest.raises(ValueError, match="no filings"):
        filings_json_load(spark, str(tmp_path / "saved"))


def test_a_listing_with_text_after_its_json_gives_nothing(spark):
    # Listing bodies are made up for the test.
    good = json.dumps({"results": [{"docID": "S1"}]})
    df = spark.createDataFrame([("a", good), ("b", good + " trailing"), ("c", good + ", {}"), ("d", good[:-2]), ("e", None)],
                               "path string, body string").withColumn("fetch_date", F.current_date())
    assert [r.path for r in listings.listing_scan(df).collect()] == ["a"]


@pytest.mark.parametrize("start", ["2025-W01-1", "2025-1-1", "20250101", "2025-02-30", "2025-01- 1", "２０２５-01-01"])
def test_a_start_in_another_form_is_an_error(start):
    with pytest.raises(ValueError):
        listings.window_bounds(start, 3, "2026-01-01")
