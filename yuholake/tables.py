"""Raw table names, column lists and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("listing_responses", "filings", "facts", "companies",
              "register_files", "archives")

# The ten data columns of a loaded filing (metadata CSV line).
FILING_COLUMNS = ["docID", "edinetCode", "filerName", "docDescription",
                  "periodStart", "periodEnd", "submitDateTime", "formCode",
                  "docTypeCode", "fetchDate"]

# The nine columns of a fact file, in file order, after the document ID.
FACT_FILE_COLUMNS = ["element_id", "item_name", "context_id", "relative_year",
                     "consolidated_type", "period_type", "unit_id", "unit_name",
                     "value_text"]
FACT_COLUMNS = ["docID", *FACT_FILE_COLUMNS]

# Lineage columns carried by every raw table.
LINEAGE_COLUMNS = ["raw_file_name", "loaded_at"]

# The seven register attributes used by the mart, by their column names.
COMPANY_COLUMNS = ["edinetCode", "master_filerName", "industry", "secCode",
                   "fiscal_year_end", "listing_status", "has_consolidated"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (a Parquet file or folder) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
