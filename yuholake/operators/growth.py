"""Joins that build the growth mart: latest report x revenue series x register.

Join strategy is left to adaptive execution: both joins are plain equi-joins,
and AQE turns one into a broadcast only when the runtime size of a side is
under ``spark.sql.autoBroadcastJoinThreshold``. No side is broadcast by hint,
because the company register and the latest reports both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yuholake.functions.values import SALES_OLDEST_FIRST
from yuholake.operators.filings import annual_filings, first_per_group, latest_report
from yuholake.operators.revenue import (RATE_COLUMNS, STREAK_COLUMNS, revenue_series,
                                        with_growth_measures)
from yuholake.tables import COMPANY_COLUMNS

GROWTH_COLUMNS = ["edinetCode", "filerName", "docID", "periodStart", "periodEnd",
                  *SALES_OLDEST_FIRST, *RATE_COLUMNS, *STREAK_COLUMNS]
ATTRIBUTE_COLUMNS = ["industry", "secCode", "fiscal_year_end", "listing_status",
                     "has_consolidated"]
MART_COLUMNS = ["edinetCode", "filerName", *ATTRIBUTE_COLUMNS, "docID", "periodStart",
                "periodEnd", *SALES_OLDEST_FIRST, *RATE_COLUMNS, *STREAK_COLUMNS]


def growth_analysis(latest: DataFrame, series: DataFrame) -> DataFrame:
    """Each company's latest report joined to its revenue series, with growth measures.

    A left join on ``docID``: a report without sales facts keeps null sales,
    null rates and false streaks. The row count equals the latest reports'.
    """
    joined = latest.select("edinetCode", "filerName", "docID", "periodStart", "periodEnd") \
        .join(series, "docID", "left")
    return with_growth_measures(joined).select(*GROWTH_COLUMNS)


def company_newest_snapshot(companies: DataFrame) -> DataFrame:
    """The newest register row per company from appended snapshots.

    Newest is the latest ``loaded_at``; ties go to the greater file name, then
    the greater ``master_filerName``. Values are passed through untrimmed.
    """
    newest = first_per_group(
        companies.where(F.col("edinetCode").isNotNull()), ["edinetCode"],
        [F.desc_nulls_last("loaded_at"), F.desc_nulls_last("raw_file_name"),
         F.desc_nulls_last("master_filerName"),
         *[F.desc_nulls_last(c) for c in ATTRIBUTE_COLUMNS]])
    return newest.select(*COMPANY_COLUMNS, "loaded_at")


def growth_with_industry(growth: DataFrame, newest_companies: DataFrame) -> DataFrame:
    """Add the five register attributes by ``edinetCode``, keeping absent filers.

    ``filerName`` comes from the filing, not the register.
    """
    attrs = newest_companies.select("edinetCode", *ATTRIBUTE_COLUMNS)
    return growth.join(attrs, "edinetCode", "left").select(*MART_COLUMNS)


def growth_mart(filings: DataFrame, facts: DataFrame, companies: DataFrame) -> DataFrame:
    """The per-company growth mart (22 columns, one row per ``edinetCode``).

    Plan: annual filings -> backfill -> latest report (one window, pre-limited
    map-side); facts filtered to the sales element at the scan -> per-document
    series (partial aggregation); left join on ``docID``; newest register row
    per company; left join on ``edinetCode``.
    """
    latest = latest_report(annual_filings(filings))
    growth = growth_analysis(latest, revenue_series(facts))
    return growth_with_industry(growth, company_newest_snapshot(companies))
