"""Jobs of the data-quality checks over the raw tables and the model stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yuholake.operators import quality
from yuholake.operators.revenue import revenue_pivot as pivot
from yuholake.plans.mart import declared_not_null_checks, mart_stages
from yuholake.tables import RAW_TABLES, read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facts")


def _stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return mart_stages(*[read_table(spark, data_dir, t) for t in ("filings", "facts", "companies")])


def distinct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without exact repeats (nine columns, unit_id dropped)."""
    return quality.distinct_facts(_facts(spark, data_dir))


def facts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents with the most fact rows."""
    return quality.facts_per_document(_facts(spark, data_dir))


def duplicate_filing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document IDs loaded more than once, ranked by how often."""
    return quality.duplicate_filing_ids(read_table(spark, data_dir, "filings"))


def duplicate_latest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company code and name pairs repeated among latest reports."""
    return quality.duplicate_latest_companies(_stages(spark, data_dir)["latest"])


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact groups by document, item, context, value and element with repeats."""
    return quality.duplicate_fact_keys(_facts(spark, data_dir))


def duplicate_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest repeated (document, item, value) groups."""
    return quality.duplicate_fact_values(_facts(spark, data_dir))


def duplicate_fact_rows_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top repeated fact rows before and after removing exact repeats."""
    return quality.duplicate_fact_rows_before_after(_facts(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and null counts of key columns over the de-duplicated facts."""
    return quality.null_profile(_facts(spark, data_dir))


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many companies have each sales value and growth metric."""
    return quality.metric_coverage(_stages(spark, data_dir)["growth"])


def non_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent fact values that are not numbers."""
    return quality.non_numeric_values(_facts(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared not-null checks with their violation counts."""
    return declared_not_null_checks(
        *[read_table(spark, data_dir, t) for t in ("filings", "facts", "companies")])


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated document IDs in the revenue series (expected none)."""
    return quality.check_unique(pivot(_facts(spark, data_dir)), "docID") \
        .select("docID", "row_count")


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently loaded filings and facts."""
    return quality.recent_loads(read_table(spark, data_dir, "filings"), _facts(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten fact rows, for a quick look; reads no more than it needs."""
    return quality.preview_rows(_facts(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six raw tables."""
    return quality.table_counts({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


def amendments_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose chosen report has no net-sales facts, amendment or not."""
    stages = _stages(spark, data_dir)
    return quality.amendments_without_facts(stages["latest"], _facts(spark, data_dir))
