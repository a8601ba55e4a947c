"""Downloaded filing archives: member extraction, decoding and header-checked fact loads.

Archives arrive as rows of a binary-file table (path, modificationTime,
length, content), or without ``content``: then tasks read them by range, first
the directory at the end of the file and then the one member they want, so an
archive may be larger than a cell or a task's memory. Unzipping and decoding
run in ``mapInPandas`` tasks, one archive at a time. Spark bounds the bytes of
the Arrow batches it sends (``spark.sql.execution.arrow.maxBytesPerBatch``) and
the tasks bound those they return, so a batch of large archives does not
exhaust a Python worker.

An archive fails alone, whatever a damaged, encrypted or unsupported one
raises.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, StringType, StructField, StructType)

from yuholake.sources.ranges import open_ranged
from yuholake.sources.text import decode_bytes, delimited_rows, fit_row, stream_codec
from yuholake.tables import FACT_COLUMNS

# Default test for the annual-report member: its lower-cased full name holds
# "asr" and ends with ".csv".
MEMBER_SUBSTRING = "asr"
MEMBER_SUFFIX = ".csv"

# Required headers of a fact file and the column each one fills, in file order:
# element ID, item name, context ID, relative year, consolidated or separate,
# period or instant, unit ID, unit, value.
FACT_HEADERS = {
    "要素ID": "element_id",
    "項目名": "item_name",
    "コンテキストID": "context_id",
    "相対年度": "relative_year",
    "連結・個別": "consolidated_type",
    "期間・時点": "period_type",
    "ユニットID": "unit_id",
    "単位": "unit_name",
    "値": "value_text",
}

EXTRACT_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("docID", StringType()),
    StructField("member", StringType()),
    StructField("status", StringType()),
    StructField("reason", StringType()),
    StructField("content", BinaryType()),
])

# Rows of one header-checked load pass: fact rows and one status row per file.
CHECKED_SCHEMA = StructType(
    [StructField("record", StringType()), StructField("path", StringType()),
     StructField("status", StringType()), StructField("reason", StringType())]
    + [StructField(c, StringType()) for c in FACT_COLUMNS])

# Uncompressed bytes after which a task hands on the members it holds, and the
# size up to which it checks and parses a member in memory.
CHUNK_BYTES = 64 << 20
# A cell holds less than 2 GB.
MAX_CELL_BYTES = (1 << 31) - (1 << 20)
# Compressed bytes fetched at a time.
READ_BYTES = 1 << 20


def doc_id_from_path(path_col: str = "path"):
    """The file name without folders and without its last extension."""
    return F.regexp_extract(F.col(path_col), r"([^/]+?)(\.[^./]*)?$", 1)


def run_date_from_path(path_col: str = "path"):
    """The date of the ``run_date=YYYY-MM-DD`` folder in a path, or null."""
    return F.try_to_date(F.regexp_extract(F.col(path_col), r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")


def _archive_rows(archives: DataFrame) -> DataFrame:
    """(path, docID) and the content, if the archives have it."""
    return archives.select("path", doc_id_from_path().alias("docID"), *[c for c in archives.columns if c == "content"])


def _opened(batch: pd.DataFrame) -> Iterator[tuple[str, str, BinaryIO | None, str | None]]:
    """(path, docID, file, reason) for each archive of a batch; an archive that can't be opened has no file."""
    if "content" in batch:
        for path, doc, content in zip(batch["path"], batch["docID"], batch["content"]):
            yield path, doc, io.BytesIO(content) if content else None, "empty content"
        return
    for path, doc in zip(batch["path"], batch["docID"]):
        try:
            file = open_ranged(path)
        except OSError as err:
            yield path, doc, None, f"not a readable file: {err}"
            continue
        with file:
            yield path, doc, file if file.size() else None, "empty content"


def _find_member(zf: zipfile.ZipFile, substring: str, suffix: str) -> zipfile.ZipInfo | None:
    for info in zf.infolist():
        name = info.filename.lower()
        if substring in name and name.endswith(suffix):
            return info
    return None


def _pick_member(file: BinaryIO, substring: str, suffix: str, with_content: bool):
    """(status, member, bytes, reason) for one archive."""
    try:
        with zipfile.ZipFile(file) as zf:
            info = _find_member(zf, substring, suffix)
            if info is None:
                return "skipped", None, None, "no matching member"
            if not with_content:
                _read_through(zf, info)
                return "extracted", info.filename, None, None
            if info.file_size > MAX_CELL_BYTES:
                return "failed", None, None, f"member of {info.file_size} bytes is too large for a cell"
            return "extracted", info.filename, zf.read(info), None
    except Exception as err:
        return "failed", None, None, f"not a readable zip: {err}"


def _read_through(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Read a member to its end, which checks it."""
    with zf.open(info) as member:
        while member.read(READ_BYTES):
            pass


def archive_extract(archives: DataFrame, substring: str = MEMBER_SUBSTRING,
                    suffix: str = MEMBER_SUFFIX, with_content: bool = True) -> DataFrame:
    """Pick the annual-report member of each archive: one row per archive.

    The member is the first, in archive order, whose lower-cased full name
    contains ``substring`` and ends with ``suffix``. Status 'extracted' carries
    the member name and its uncompressed bytes; 'skipped' is a valid archive
    without such a member; 'failed' is empty content, bytes that are not a ZIP
    or a member that cannot be read to its end. Without ``with_content`` only
    the outcome leaves the tasks, not the bytes.
    """
    sub, suf = substring.lower(), suffix.lower()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for path, doc, file, reason in _opened(batch):
                status, member, data = "failed", None, None
                if file:
                    status, member, data, reason = _pick_member(file, sub, suf, with_content)
                out.append((path, doc, member, status, reason, data))
                held += len(data or b"")
                if held >= CHUNK_BYTES:
                    yield pd.DataFrame(out, columns=EXTRACT_SCHEMA.fieldNames())
                    out, held = [], 0
            yield pd.DataFrame(out, columns=EXTRACT_SCHEMA.fieldNames())

    found = _archive_rows(archives).mapInPandas(extract, EXTRACT_SCHEMA)
    return found if with_content else found.drop("content")


def decode_files(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """Decode (path, content) rows by byte-order mark: path, encoding and text.

    FF FE is UTF-16LE, FE FF UTF-16BE, EF BB BF UTF-8, anything else CP932;
    ``encoding`` overrides. The mark is removed and undecodable bytes become
    U+FFFD.
    """
    schema = StructType([StructField("path", StringType()), StructField("encoding", StringType()),
                         StructField("text", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p, *decode_bytes(c, encoding)) for p, c in zip(batch["path"], batch["content"])]
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return files.select("path", "content").mapInPandas(decode, schema)


def extracted_members(archives: DataFrame, substring: str = MEMBER_SUBSTRING,
                      suffix: str = MEMBER_SUFFIX) -> DataFrame:
    """Extracted members as files named ``<archive path>!<member>``, with their docID."""
    return (archive_extract(archives, substring, suffix).where(F.col("status") == "extracted")
            .select(F.concat_ws("!", "path", "member").alias("path"), "docID", "content"))


# Rows handed to Arrow at a time: a very large member streams through in
# chunks instead of being held whole.
CHUNK_ROWS = 20000


def _status_row(path: str, doc: str, status: str, reason: str | None) -> tuple:
    return ("status", path, status, reason, doc) + (None,) * (len(CHECKED_SCHEMA) - 5)


def _checked_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> BinaryIO:
    """A member that has been read to its end intact, from its start again: a damaged one must load nothing."""
    if info.file_size <= CHUNK_BYTES:
        return io.BytesIO(zf.read(info))
    _read_through(zf, info)
    return io.BufferedReader(zf.open(info), READ_BYTES)


def _fact_file_rows(path: str, doc: str, member: BinaryIO) -> Iterator[tuple]:
    """Rows of one fact member, decoded and parsed as a stream: facts, then its status."""
    codec = stream_codec(member.read(3))
    member.seek(0)
    reader = delimited_rows(io.TextIOWrapper(member, encoding=codec, errors="replace", newline=""), "\t")
    first = next(reader, None)
    if first is None:
        yield _status_row(path, doc, "failed", "empty file")
        return
    header = [h.strip() for h in first]
    missing = [h for h in FACT_HEADERS if h not in header]
    if missing:
        yield _status_row(path, doc, "failed", "missing headers: " + ",".join(missing))
        return
    pos = [header.index(h) for h in FACT_HEADERS]
    for row in reader:
        fields = fit_row(row, len(header))
        yield ("fact", path, None, None, doc, *[fields[i] if fields[i] != "" else None for i in pos])
    yield _status_row(path, doc, "loaded", None)


def _archive_fact_rows(path: str, doc: str, file: BinaryIO, substring: str, suffix: str) -> Iterator[tuple]:
    stage = "not a readable zip"
    try:
        zf = zipfile.ZipFile(file)
        info = _find_member(zf, substring, suffix)
        if info is None:
            yield _status_row(path, doc, "failed", "no matching member")
            return
        stage = "unreadable member"
        member = _checked_member(zf, info)
    except Exception as err:
        yield _status_row(path, doc, "failed", f"{stage}: {err}")
        return
    yield from _fact_file_rows(path, doc, member)


def facts_checked_pass(archives: DataFrame, substring: str = MEMBER_SUBSTRING,
                       suffix: str = MEMBER_SUFFIX, with_facts: bool = True) -> DataFrame:
    """One pass over the archives giving fact rows and one status row per archive.

    ``record`` is 'fact' or 'status'. A file loads when all nine required
    headers are present, in any order; columns are taken by header name and
    empty fields are null. Archives that fail to open or have no member get a
    'failed' status with the reason. Each member is decompressed, decoded and
    parsed as a stream and handed on in chunks, so its size is not bounded by
    the Python worker's memory. Without ``with_facts`` only the status rows
    leave the tasks.
    """
    sub, suf = substring.lower(), suffix.lower()
    names = CHECKED_SCHEMA.fieldNames()

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for path, doc, file, reason in _opened(batch):
                rows = _archive_fact_rows(path, doc, file, sub, suf) if file else [_status_row(path, doc, "failed", reason)]
                for row in rows:
                    if row[0] == "fact" and not with_facts:
                        continue
                    out.append(row)
                    if len(out) >= CHUNK_ROWS:
                        yield pd.DataFrame(out, columns=names)
                        out = []
            if out:
                yield pd.DataFrame(out, columns=names)

    return _archive_rows(archives).mapInPandas(load, CHECKED_SCHEMA)


def split_checked_pass(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a (written) checked pass into the fact rows and the per-file status."""
    facts = checked.where(F.col("record") == "fact").select(*FACT_COLUMNS)
    status = checked.where(F.col("record") == "status").select("path", "docID", "status", "reason")
    return facts, status


def load_summary(status: DataFrame, n_failed: int = 10) -> DataFrame:
    """Total, loaded and failed files, and the ``n_failed`` smallest failed paths.

    The failed-path list is a sort-and-limit, so the array is bounded by
    ``n_failed`` whatever the number of failures.
    """
    failed = F.col("status") != "loaded"
    first = (status.where(failed).select("path").orderBy("path").limit(n_failed)
             .withColumn("_first", F.lit(True)))
    marked = status.join(F.broadcast(first), "path", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(~failed).alias("loaded_files"),
        F.count_if(failed).alias("failed_files"),
        F.sort_array(F.collect_list(F.when(F.col("_first"), F.col("path")))).alias("first_failed"))

