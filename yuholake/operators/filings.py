"""Filing metadata: annual-report filter, period backfill and version resolution.

The latest-report choice is a top-1-per-group problem. It is written as
``row_number() == 1`` over a window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its best row
per key, so even a company holding a third of all filings sends one row per
map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yuholake.functions.values import (PERIOD_END_PATTERN, PERIOD_START_PATTERN,
                                       description_date)
from yuholake.tables import FILING_COLUMNS

# Document types of an annual securities report (120) and its amendment (130),
# and the matching form codes (030000 original, 030001 amendment).
ANNUAL_DOC_TYPES = ("120", "130")
ANNUAL_FORM_CODES = ("030000", "030001")
AMENDMENT_DOC_TYPE = "130"


# Final tie-breakers after the stated order, so that rows tied on it (reloads
# of one document) resolve the same way on every run.
FILING_TIE_COLUMNS = ("fetchDate", "filerName", "docDescription", "periodStart", "formCode",
                      "docTypeCode")


def _filing_ties() -> list[Column]:
    return [F.desc_nulls_last(c) for c in FILING_TIE_COLUMNS]


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (null keys form groups)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def annual_report_filter(filings: DataFrame) -> DataFrame:
    """Annual reports and their amendments, with the ten data columns.

    Document type and form code are tested independently, so a type-120 row
    with form 030001 passes. Repeated rows stay repeated; lineage is dropped.
    """
    return (filings
            .where(F.col("docTypeCode").isin(*ANNUAL_DOC_TYPES)
                   & F.col("formCode").isin(*ANNUAL_FORM_CODES))
            .select(*FILING_COLUMNS))


def period_backfill(annual: DataFrame) -> DataFrame:
    """Fill a null period start or end from the date range in ``docDescription``.

    Each bound is filled on its own and an existing date wins. No match (for
    instance an ASCII hyphen between the dates) or an impossible date such as
    2025/02/30 leaves it null.
    """
    desc = F.col("docDescription")
    return annual.withColumns({
        "periodStart": F.coalesce(F.col("periodStart"), description_date(desc, PERIOD_START_PATTERN)),
        "periodEnd": F.coalesce(F.col("periodEnd"), description_date(desc, PERIOD_END_PATTERN)),
    })


def annual_filings(filings: DataFrame) -> DataFrame:
    """Annual filings with backfilled periods: the staging view of the mart."""
    return period_backfill(annual_report_filter(filings))


def latest_version(staged: DataFrame) -> DataFrame:
    """Latest submission per company and backfilled period.

    An amendment replaces its original. Null period bounds form their own
    group; the latest ``submitDateTime`` wins (nulls last), ties go to the
    greater ``docID``. Rows without a company code are dropped.
    """
    return first_per_group(
        staged.where(F.col("edinetCode").isNotNull()),
        ["edinetCode", "periodStart", "periodEnd"],
        [F.desc_nulls_last("submitDateTime"), F.desc_nulls_last("docID"), *_filing_ties()])


def latest_report(staged: DataFrame) -> DataFrame:
    """One report per company: the latest period end, then the latest submission.

    Choosing the best (periodEnd, submitDateTime, docID) over all of a
    company's annual filings equals choosing it among the per-period latest
    versions: the overall best row is also the best of its own period group.
    So one window (one shuffle, pre-limited map-side) does both steps. A late
    amendment to an older year never displaces a newer year.
    """
    return first_per_group(
        staged.where(F.col("edinetCode").isNotNull()),
        ["edinetCode"],
        [F.desc_nulls_last("periodEnd"), F.desc_nulls_last("submitDateTime"),
         F.desc_nulls_last("docID"), *_filing_ties()])


def latest_report_via_versions(staged: DataFrame) -> DataFrame:
    """The two-step form of :func:`latest_report`, kept to test their equality."""
    return first_per_group(
        latest_version(staged), ["edinetCode"],
        [F.desc_nulls_last("periodEnd"), F.desc_nulls_last("submitDateTime"),
         F.desc_nulls_last("docID"), *_filing_ties()])


def missing_periods(latest: DataFrame) -> DataFrame:
    """Latest reports whose period start or end is still null after the backfill."""
    return (latest.where(F.col("periodStart").isNull() | F.col("periodEnd").isNull())
            .select("edinetCode", "docID", "docDescription", "periodStart", "periodEnd"))


def amendment_lag(annual: DataFrame) -> DataFrame:
    """Days from the original report to its first and last amendment, per company and fiscal year.

    ``annual`` has backfilled periods. A fiscal year is one exact pair of
    period bounds; years without an original or without an amendment, and rows
    with a null company, bound or submission, are left out. Calendar days
    count, so an amendment that came first gives a negative number.
    """
    day = F.to_date("submitDateTime")
    original, amended = F.col("docTypeCode") == "120", F.col("docTypeCode") == "130"
    year = ["edinetCode", "periodStart", "periodEnd"]
    found = (annual.dropna(subset=[*year, "submitDateTime"]).groupBy(*year)
             .agg(F.min(F.when(original, day)).alias("original_submitted"),
                  F.min(F.when(amended, day)).alias("first_amended"),
                  F.max(F.when(amended, day)).alias("last_amended"),
                  F.count_distinct(F.when(amended, F.col("docID"))).alias("amendment_count"))
             .dropna(subset=["original_submitted", "first_amended"]))
    return found.select(*year, "original_submitted", "first_amended", "last_amended",
                        F.date_diff("first_amended", "original_submitted").alias("days_to_first"),
                        F.date_diff("last_amended", "original_submitted").alias("days_to_last"), "amendment_count")
