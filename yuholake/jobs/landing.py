"""Jobs that start from landed files alone: listings, archives and register files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.jobs import ingest
from yuholake.operators.filings import annual_report_filter, first_per_group
from yuholake.operators.listings import classify_filings
from yuholake.operators.reconciliation import intake_reconciliation as reconcile
from yuholake.plans.mart import build_growth_mart
from yuholake.session import new_work_dir
from yuholake.sinks.csv import read_headed_csv_as_text
from yuholake.sinks.tables import table_for, table_refresh
from yuholake.sources.archives import archive_extract
from yuholake.sources.files import typed_filings, with_lineage
from yuholake.sources.listings import listing_scan
from yuholake.sources.registers import register_pass
from yuholake.tables import COMPANY_COLUMNS, FILING_COLUMNS, read_table


@dataclass
class LandedTables:
    metadata: DataFrame         # the kept listing entries, as landed in the metadata CSV
    filings: DataFrame          # raw tables with source file and load time
    facts: DataFrame
    companies: DataFrame        # newest register row per company
    archive_status: DataFrame   # path, docID, status, reason
    register_status: DataFrame  # path, status, reason


def load_landed(responses: DataFrame, archives: DataFrame, register_files: DataFrame, root: str) -> LandedTables:
    """Write the raw tables from landed files under ``root``, a new folder.

    All responses are one run, whose entries are landed in one metadata CSV
    and loaded from it. A damaged archive or register file adds nothing, and
    its status says why.
    """
    spark = responses.sparkSession
    metadata = ingest.land_metadata(listing_scan(responses), f"{root}/metadata")
    if metadata.isEmpty():
        text = spark.createDataFrame([], ", ".join(f"{c} string" for c in FILING_COLUMNS))
        filings = with_lineage(typed_filings(text, tokens=False), file_column=F.lit(None).cast("string"))
    else:
        text = read_headed_csv_as_text(spark, f"{root}/metadata", FILING_COLUMNS)
        filings = with_lineage(typed_filings(text, tokens=False))
    facts, archive_status = ingest.checked_load(archives, f"{root}/facts", require_member=False)
    passed = table_refresh(register_pass(register_files, carry=("modificationTime",)), f"{root}/register")
    companies = table_refresh(
        passed.where(F.col("record") == "row").select(
            *COMPANY_COLUMNS, F.col("path").alias("raw_file_name"), "line",
            F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at")), f"{root}/companies")
    newest = first_per_group(companies.where(F.col("edinetCode").isNotNull()), ["edinetCode"],
                             [F.desc_nulls_last(c) for c in ("loaded_at", "raw_file_name", "line")])
    return LandedTables(
        metadata=metadata, filings=table_refresh(filings, f"{root}/filings"), facts=facts, companies=newest.drop("line"),
        archive_status=archive_status,
        register_status=passed.where(F.col("record") == "status").select("path", "status", "reason"))


def _all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives").unionByName(read_table(spark, data_dir, "older_archives"))


def mart_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth mart from landed listings, archives and register files, without any loaded table."""
    landed = load_landed(read_table(spark, data_dir, "listing_responses"), _all_archives(spark, data_dir),
                         read_table(spark, data_dir, "register_files"), new_work_dir(spark, "landing"))
    return build_growth_mart(spark, landed.filings, landed.facts, landed.companies,
                             table_for(spark, data_dir, "growth_mart_from_landing")).mart


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's way through listing, metadata, archive and facts, and where it got lost."""
    return reconcile(classify_filings(listing_scan(read_table(spark, data_dir, "listing_responses"))),
                     annual_report_filter(read_table(spark, data_dir, "filings")),
                     archive_extract(_all_archives(spark, data_dir), with_content=False),
                     read_table(spark, data_dir, "facts"))
