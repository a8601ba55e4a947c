"""The growth mart kept current while listings, archives and register files arrive.

One streaming query takes in all three, so a batch is one step that either
happens as a whole or is repeated. What a batch brings is reduced to what the
mart needs and appended to small tables: annual reports of the listings, the
revenue series of each archive's document and the register rows. After each
batch the mart is derived from these tables, so no archive is opened twice and
amendments, archives and register files count however late they come.

Neither the order of arrival nor the size of the batches matters: the reports,
the largest sales value and the newest register row are chosen among all that
has arrived. Appends go by the batch's number, so a repeated batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.functions.values import NET_SALES_ELEMENT, SALES_OLDEST_FIRST
from yuholake.operators.filings import annual_filings, latest_report
from yuholake.operators.growth import growth_analysis, growth_with_industry
from yuholake.operators.listings import KEPT_FIELDS, classify_filings, ingest_dedup
from yuholake.operators.revenue import revenue_series
from yuholake.plans.mart import write_mart
from yuholake.session import ensure_checkpoint_dir
from yuholake.sinks.csv import as_text
from yuholake.sinks.tables import append_once, read_current, table_exists, table_versions
from yuholake.sources.archives import facts_checked_pass
from yuholake.sources.files import typed_filings
from yuholake.sources.listings import listing_scan
from yuholake.sources.registers import register_pass
from yuholake.streaming.feeds import newest_company_rows
from yuholake.tables import COMPANY_COLUMNS

_KEPT = {
    "reports": ", ".join(["path string", "position int", "kind string", *[f"{c} string" for c in KEPT_FIELDS], "fetchDate date"]),
    "series": ", ".join(["docID string", *[f"{c} long" for c in SALES_OLDEST_FIRST]]),
    "register": ", ".join([*[f"{c} string" for c in COMPANY_COLUMNS], "line long", "modificationTime timestamp_ntz", "raw_file_name string"]),
    "failures": "source string, path string, reason string",
}


def _kept(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables that the batches append to; empty before the first batch."""
    if not table_exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], _KEPT[name])
    return spark.read.schema(_KEPT[name]).parquet(f"{root}/{name}").select(*spark.createDataFrame([], _KEPT[name]).columns)


def _arrivals(responses: DataFrame, archives: DataFrame, register_files: DataFrame) -> DataFrame:
    """The three streams as one: source, path, fetch_date and body of listings, modificationTime and content of files."""
    nothing = {"fetch_date": "date", "body": "string", "modificationTime": "timestamp_ntz", "content": "binary"}

    def part(rows: DataFrame, source: str, *own: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), "path", *[
            (F.col(c) if c in own else F.lit(None)).cast(kind).alias(c) for c, kind in nothing.items()])

    return (part(responses, "listing", "fetch_date", "body")
            .unionByName(part(archives, "archive", "content"))
            .unionByName(part(register_files, "register", "modificationTime", "content")))


def _take_in(batch: DataFrame, root: str, load: str) -> None:
    """Append what a batch brings to the kept tables."""
    def of(source: str) -> DataFrame:
        return batch.where(F.col("source") == source)

    append_once(classify_filings(listing_scan(of("listing"))), f"{root}/reports", load)
    status = F.col("record") == "status"
    # Kept until both are written, so each archive and register file is read once; of the facts only net sales.
    opened = facts_checked_pass(of("archive")).where(status | (F.col("element_id") == NET_SALES_ELEMENT)).checkpoint()
    register = register_pass(of("register"), carry=("modificationTime",)).checkpoint()
    append_once(revenue_series(opened.where(~status)), f"{root}/series", load)
    append_once(register.where(~status).select(*COMPANY_COLUMNS, "line", "modificationTime", F.col("path").alias("raw_file_name")),
                f"{root}/register", load)
    failed = [rows.where(status & (F.col("status") != "loaded")).select(F.lit(source).alias("source"), "path", "reason")
              for source, rows in (("archive", opened), ("register", register))]
    append_once(failed[0].unionByName(failed[1]), f"{root}/failures", load)


def _refresh_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart of all that has arrived, with its checks."""
    filings = typed_filings(as_text(ingest_dedup(_kept(spark, root, "reports"))), tokens=False)
    series = _kept(spark, root, "series").groupBy("docID").agg(*[F.max(c).alias(c) for c in SALES_OLDEST_FIRST])
    growth = growth_analysis(latest_report(annual_filings(filings)), series)
    return write_mart(growth_with_industry(growth, newest_company_rows(_kept(spark, root, "register"))), f"{root}/mart").mart


def stream_growth_mart(responses: DataFrame, archives: DataFrame, register_files: DataFrame, root: str) -> DataFrame:
    """Bring the mart under ``root`` up to date with what has arrived since the last run; returns the mart.

    The inputs are streams: listing responses (path, fetch_date, body),
    archives (path, content) and register files (path, modificationTime,
    content), say of Spark's ``binaryFile`` source. ``root`` belongs to this
    feed alone and holds its progress, so a stopped feed goes on where it was.
    Archives and register files that don't load are listed by
    :func:`feed_failures`; they change no other company's figures.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    root = root.rstrip("/")

    def step(batch: DataFrame, number: int) -> None:
        _take_in(batch, root, str(number))
        _refresh_mart(spark, root)

    query = (_arrivals(responses, archives, register_files).writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, f"{root}/mart") if table_versions(spark, f"{root}/mart") else _refresh_mart(spark, root)


def feed_failures(spark: SparkSession, root: str) -> DataFrame:
    """(source, path, reason): the archives and register files of the feed at ``root`` that did not load."""
    return _kept(spark, root.rstrip("/"), "failures").distinct()
