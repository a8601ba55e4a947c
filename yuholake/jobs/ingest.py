"""Jobs of ingestion: listings, archives, register files and their landing."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.operators import listings as listing_ops
from yuholake.operators.joins import broadcast_if_small
from yuholake.session import ensure_checkpoint_dir, new_work_dir
from yuholake.sinks import files as file_sinks
from yuholake.sinks.csv import write_headed_csv
from yuholake.sources import archives as arc
from yuholake.sources import listings as src
from yuholake.sources import registers
from yuholake.sources.files import facts_load as load_fact_files
from yuholake.sources.text import UTF16BE_BOM, UTF16LE_BOM
from yuholake.tables import FACT_COLUMNS, FILING_COLUMNS, read_table

# Default window of the whole-span jobs: 2025-01-01 for 546 days, today 2026-06-30,
# the span the landed listings cover.
SPAN_START, SPAN_DAYS, SPAN_TODAY = "2025-01-01", 546, "2026-06-30"
# Default window of the listing-window job: 30 days from 2026-06-01, today 2026-06-16.
WINDOW_START, WINDOW_DAYS, WINDOW_TODAY = "2026-06-01", 30, "2026-06-16"


# Rejected register files named in the log at most; the status job lists them all.
LOGGED_FILES = 20
log = logging.getLogger(__name__)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_responses")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives")


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every landed listing response, with its position."""
    return src.listing_scan(_responses(spark, data_dir))


def listing_window(spark: SparkSession, data_dir: str, start: str = WINDOW_START,
                   days: int = WINDOW_DAYS, today: str = WINDOW_TODAY) -> DataFrame:
    """Listing entries of the days from a start date, never past today."""
    return src.listing_window(_responses(spark, data_dir), start, days, today)


def classify_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual-report originals and amendments among all listing entries."""
    return listing_ops.classify_filings(src.listing_scan(_responses(spark, data_dir)))


def ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest classified filing per company and raw period, as ingestion keeps it."""
    return listing_ops.ingest_dedup(classify_filings(spark, data_dir))


def daily_intake(spark: SparkSession, data_dir: str, start: str = SPAN_START,
                 days: int = SPAN_DAYS, today: str = SPAN_TODAY) -> DataFrame:
    """Per day: entries, whether the day was empty, originals and their running total."""
    return listing_ops.daily_intake(spark, _responses(spark, data_dir), start, days, today)


def listing_days_to_refetch(spark: SparkSession, data_dir: str, start: str = SPAN_START,
                            days: int = SPAN_DAYS, today: str = SPAN_TODAY) -> DataFrame:
    """Days whose listing never arrived or can't be read."""
    return listing_ops.listing_days_to_refetch(spark, _responses(spark, data_dir), start, days, today)


def run_daily_ingest(spark: SparkSession, responses: DataFrame, out_dir: str,
                     start: str | None = None, days: int = 1,
                     today: str | dt.date | None = None, bom: bool = False,
                     strict: bool = False) -> DataFrame:
    """Daily ingestion of one run: window -> classify -> de-duplicate -> metadata CSV.

    The default run is yesterday in Tokyo, one day. The kept rows are written
    as one headed CSV under ``out_dir``; nothing is written when no row is
    kept; ``bom`` starts the file with a UTF-8 byte-order mark for
    spreadsheet tools. A bad start date or ``days <= 0`` raises ``ValueError``;
    with ``strict``, so does a listing entry that lacks a field the
    classification reads (a JSON null is accepted).
    """
    day = src.tokyo_yesterday()
    start = start or day.isoformat()
    today = today or day
    if strict:
        entries = src.require_complete_entries(src.listing_scan(
            src.responses_in_window(responses, start, days, today), strict=True))
    else:
        entries = src.listing_window(responses, start, days, today)
    return land_metadata(entries, out_dir, bom)


def land_metadata(entries: DataFrame, out_dir: str, bom: bool = False) -> DataFrame:
    """The annual filings kept of one run's listing entries, written as one headed CSV if there are any."""
    kept = listing_ops.ingest_dedup(listing_ops.classify_filings(entries)).select(*FILING_COLUMNS)
    if not kept.isEmpty():
        write_headed_csv(kept, out_dir, bom=bom, single_file=True)
    return kept


def daily_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion over the whole data span as one run, landing its metadata CSV."""
    return run_daily_ingest(spark, _responses(spark, data_dir),
                            new_work_dir(spark, "metadata"), SPAN_START, SPAN_DAYS, SPAN_TODAY)


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual documents of each run (fetch day + 1) not yet landed in that run's folder."""
    filings = read_table(spark, data_dir, "filings")
    wanted = (filings.where(F.col("docTypeCode").isin("120", "130"))
              .select(F.date_add("fetchDate", 1).alias("run_date"), "docID").distinct())
    landed = (read_table(spark, data_dir, "archives").where(F.col("length") > 0)
              .select(arc.run_date_from_path().alias("run_date"),
                      arc.doc_id_from_path().alias("docID")))
    return wanted.join(landed, ["run_date", "docID"], "left_anti")


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual-report member of each archive, with status extracted, skipped or failed."""
    return arc.archive_extract(_archives(spark, data_dir)).select(
        "path", "docID", "member", "status", "content")


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted members and register files decoded by byte-order mark."""
    members = arc.extracted_members(_archives(spark, data_dir)).select("path", "content")
    register = read_table(spark, data_dir, "register_files").select("path", "content")
    return arc.decode_files(members.unionByName(register))


def _extracted_with_run(archives: DataFrame, with_content: bool = True) -> DataFrame:
    return (arc.archive_extract(archives, with_content=with_content)
            .withColumn("run_date", arc.run_date_from_path()))


def payload_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracted members of all archives, by run date and docID."""
    extracted = (_extracted_with_run(_archives(spark, data_dir))
                 .where(F.col("status") == "extracted")
                 .select("run_date", "docID", "member", F.col("content").alias("payload")))
    return file_sinks.payload_sink(extracted, new_work_dir(spark, "payloads"))


def failed_archives(archives: DataFrame) -> DataFrame:
    """Archives whose content is empty or not a ZIP, with run date and docID."""
    return (_extracted_with_run(archives, with_content=False).where(F.col("status") == "failed")
            .select("run_date", "docID"))


def failure_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that could not be read, listed one docID per line per run date."""
    return file_sinks.failure_manifest(failed_archives(_archives(spark, data_dir)),
                                       new_work_dir(spark, "failures"))


def download_run(archives: DataFrame, landing_path: str, manifest_dir: str) -> DataFrame:
    """Land the annual-report member of every pending archive and record failures.

    Archives already landed under the same run date are skipped. Returns one
    row per processed archive: docID, run_date, member and payload (set only
    when landed) and status 'landed', 'skipped' (no member) or 'failed'.
    """
    spark = archives.sparkSession
    candidates = archives.select("path", "content",
                                 arc.run_date_from_path().alias("run_date"),
                                 arc.doc_id_from_path().alias("docID"))
    try:
        # Only the runs at hand, so that the keys stay few and the archives stay where they are.
        runs = candidates.select("run_date").distinct()
        landed = spark.read.parquet(landing_path).select("run_date", "docID").join(runs, "run_date", "left_semi")
        landed, _ = broadcast_if_small(landed)
        candidates = candidates.join(landed, ["run_date", "docID"], "left_anti")
    except AnalysisException:  # no landing table yet: nothing landed
        pass
    extracted = (arc.archive_extract(candidates.select("path", "content"))
                 .withColumn("run_date", arc.run_date_from_path()))
    result = extracted.select(
        "docID", "run_date",
        F.when(F.col("status") == "extracted", F.col("member")).alias("member"),
        F.when(F.col("status") == "extracted", F.lit("landed")).otherwise(F.col("status"))
        .alias("status"),
        F.when(F.col("status") == "extracted", F.col("content")).alias("payload"))
    ensure_checkpoint_dir(spark)
    # Checkpointed so the archives are unzipped once for the landing, the
    # manifest and the returned rows.
    result = result.checkpoint()
    file_sinks.payload_sink(result.where(F.col("status") == "landed"), landing_path)
    file_sinks.failure_manifest(result.where(F.col("status") == "failed"), manifest_dir)
    return result


def document_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each pending archive's member and record failures, one row per archive."""
    root = new_work_dir(spark, "download")
    return download_run(_archives(spark, data_dir), f"{root}/payloads", f"{root}/failures")


def land_fact_files(archives: DataFrame, folder: str) -> int:
    """Land each UTF-16 annual-report member as ``<folder>/<run date>/<docID>.csv``; returns the count.

    A document that was downloaded in two runs keeps both files. Members not starting with a UTF-16 byte-order mark are skipped, since the
    positional UTF-16 load cannot read them.
    """
    members = arc.archive_extract(archives).where(F.col("status") == "extracted")
    head = F.substring("content", 1, 2)
    utf16 = members.where((head == F.lit(UTF16LE_BOM)) | (head == F.lit(UTF16BE_BOM)))
    return file_sinks.land(file_sinks.write_files(
        utf16.select(F.concat_ws("/", arc.run_date_from_path().cast("string"), F.concat("docID", F.lit(".csv"))).alias("name"),
                     "content"), folder))


def facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land annual-report members as fact files, then load them by position."""
    folder = new_work_dir(spark, "fact_files")
    land_fact_files(_archives(spark, data_dir), folder)
    return load_fact_files(spark, folder).drop("raw_file_name", "loaded_at")


def checked_load(archives: DataFrame, table_path: str, require_member: bool = True) -> tuple[DataFrame, DataFrame]:
    """Header-checked fact load: (raw facts with source file and load time, status per archive).

    ``table_path`` must be a new folder. Its part ``record=fact`` is the raw
    facts table and ``record=status`` the outcome of each archive; one write
    gives both, so the archives are unzipped once. With ``require_member``, no
    annual-report member in any archive is an error.
    """
    passed = arc.facts_checked_pass(archives).withColumn("loaded_at", F.localtimestamp())
    passed.write.mode("errorifexists").partitionBy("record").parquet(table_path)
    written = archives.sparkSession.read.schema(passed.schema).parquet(table_path)
    _, status = arc.split_checked_pass(written)
    facts = written.where(F.col("record") == "fact").select(
        *FACT_COLUMNS, F.col("path").alias("raw_file_name"), "loaded_at")
    if not require_member:
        return facts, status
    had_member = (F.col("status") == "loaded") | F.col("reason").startswith("missing headers") \
        | (F.col("reason") == "empty file") | F.col("reason").startswith("unreadable member")
    if status.where(had_member).isEmpty():
        raise ValueError("no annual-report member in any archive")
    return facts, status


def facts_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts loaded from the archives by their nine required headers."""
    facts, _ = checked_load(_archives(spark, data_dir), new_work_dir(spark, "checked_load"))
    return facts.select(*FACT_COLUMNS)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, loaded and failed archive files of a checked load, first failures."""
    ensure_checkpoint_dir(spark)
    passed = arc.facts_checked_pass(_archives(spark, data_dir), with_facts=False)
    _, status = arc.split_checked_pass(passed)
    # Checkpointed so the archives are unzipped once for both uses of the status.
    return arc.load_summary(status.checkpoint())


def transcode(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite register files as UTF-8 without a mark, one file per input, line ends kept.

    Each output file keeps the input's relative path under ``folder``.
    Returns path and the written text read back; an empty file gives empty text.
    """
    spark = files.sparkSession
    decoded = registers.decode_register_files(files)
    relative = F.regexp_replace(F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:", ""), r"^/+", "")
    named = decoded.select(relative.alias("name"), F.encode("text", "UTF-8").alias("content"))
    file_sinks.land(file_sinks.write_files(named, folder))
    back = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.col("path").alias("_written"), F.decode("content", "UTF-8").alias("text")))
    marker = "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/"
    back = back.select(F.substring_index("_written", marker, -1).alias("name"), "text")
    return (files.select("path", relative.alias("name")).join(back, "name", "left")
            .select("path", F.coalesce("text", F.lit("")).alias("text")))


def transcode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register files rewritten as UTF-8, read back."""
    return transcode(read_table(spark, data_dir, "register_files"), new_work_dir(spark, "utf8"))


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the register files as up to thirteen text fields."""
    return registers.delimited_scan(read_table(spark, data_dir, "register_files"))


def register_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed register files load and which are rejected, with the columns they lack."""
    return registers.register_file_status(read_table(spark, data_dir, "register_files"))


def companies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows by their seven required headers; rejected files load nothing and are logged."""
    ensure_checkpoint_dir(spark)
    # Checkpointed so the files are parsed once for the rows and the log.
    passed = registers.register_pass(read_table(spark, data_dir, "register_files")).checkpoint()
    rows, status = registers.split_register_pass(passed)
    rejected = status.where(F.col("status") == "rejected")
    for file in rejected.orderBy("path").take(LOGGED_FILES):
        log.warning("register file %s rejected: %s", file.path, file.reason)
    return rows
