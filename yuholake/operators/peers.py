"""Companies compared: with their industry, by segment, and with their own past in the growth screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yuholake.functions.values import size_band
from yuholake.operators.figures import number_reading
from yuholake.operators.reports import UNKNOWN_INDUSTRY
from yuholake.operators.revenue import revenue_series, with_growth_measures
from yuholake.operators.screens import MIN_BASE_SALES, cagr_condition

# Contexts of a segment: the year, then the segment's name.
SEGMENT_CONTEXT = r"^(CurrentYear|Prior1Year)Duration_(jpcrp.*Segment.*Member)\z"


def peer_comparison(mart: DataFrame) -> DataFrame:
    """Every company's place and share among those of its industry, by CAGR and by sales.

    Companies without an industry or a CAGR have no peers and are left out.
    Equal values share a rank, and the median is exact.
    """
    peers = mart.where(F.col("industry").isNotNull() & F.col("four_year_cagr").isNotNull())
    totals = peers.groupBy("industry").agg(F.count(F.lit(1)).alias("peer_count"), F.median("four_year_cagr").alias("median_cagr"),
                                           F.sum("current_sales").alias("total"))

    def place(column: str):
        return F.rank().over(Window.partitionBy("industry").orderBy(F.desc_nulls_last(column))).cast("long")

    ranked = peers.select("edinetCode", "filerName", "industry", "four_year_cagr", "current_sales",
                          place("four_year_cagr").alias("cagr_rank"), place("current_sales").alias("sales_rank"))
    return ranked.join(totals, "industry").select(
        "edinetCode", "filerName", "industry", "four_year_cagr", "current_sales", "peer_count", "cagr_rank", "sales_rank",
        "median_cagr", (F.col("four_year_cagr") - F.col("median_cagr")).alias("cagr_gap"),
        F.try_divide(F.col("current_sales").cast("double"), "total").alias("sales_share"))


def high_growth_odds(mart: DataFrame) -> DataFrame:
    """How many companies grow fast in each industry and size band, in each of them alone, and in all.

    The base are all companies with a CAGR and enough sales four years ago, not
    only the screened ones. A null band or industry stands for all of them.
    """
    groups = (mart.where(F.col("four_year_cagr").isNotNull() & (F.col("sales_4_years_ago") >= MIN_BASE_SALES))
              .select(F.coalesce("industry", F.lit(UNKNOWN_INDUSTRY)).alias("industry"),
                      size_band(F.col("sales_4_years_ago")).alias("size_band"), cagr_condition().alias("high"))
              .cube("industry", "size_band")
              .agg(F.count(F.lit(1)).alias("company_count"), F.count_if("high").alias("high_growth_count")))
    return groups.withColumn("high_growth_percent", 100.0 * F.col("high_growth_count") / F.col("company_count"))


def segment_growth(latest: DataFrame, facts: DataFrame) -> DataFrame:
    """What each business segment adds to the growth of its company, for every figure of the latest report.

    A segment's contribution is its change, divided by last year's total of the
    segments that have both values. Of several values the largest counts.
    """
    year = F.regexp_extract("context_id", SEGMENT_CONTEXT, 1)
    values = (facts.where(F.col("context_id").rlike(SEGMENT_CONTEXT))
              .select("docID", "element_id", F.regexp_extract("context_id", SEGMENT_CONTEXT, 2).alias("segment"),
                      (year == "CurrentYear").alias("current"), number_reading("value_text").alias("number"))
              .where(F.col("number").isNotNull()).groupBy("docID", "element_id", "segment")
              .agg(F.max(F.when(F.col("current"), F.col("number"))).alias("current_value"),
                   F.max(F.when(~F.col("current"), F.col("number"))).alias("previous_value")))
    change = F.col("current_value") - F.col("previous_value")
    both = F.when(change.isNotNull(), F.col("previous_value"))
    # A window over the segments of one figure of one report.
    total = F.sum(both).over(Window.partitionBy("edinetCode", "element_id"))
    return latest.select("edinetCode", "docID").join(values, "docID").select(
        "edinetCode", "element_id", "segment", "docID", "current_value", "previous_value", change.alias("change"),
        F.try_divide(change, "previous_value").alias("growth_rate"), F.try_divide(change, total).alias("contribution"))


def screen_history(annual: DataFrame, facts: DataFrame) -> DataFrame:
    """When each company entered or left the CAGR screen, by the reports submitted up to then.

    ``annual`` has backfilled periods. After each submission, the company's
    report is the one with the latest period end so far, then the latest
    submission. Filings loaded again change nothing.
    """
    reports = annual.where(F.col("edinetCode").isNotNull() & F.col("submitDateTime").isNotNull()).select(
        "edinetCode", "submitDateTime", "periodEnd", "docID").distinct()
    # Filings submitted at the same time count together. A null period end is the least.
    so_far = Window.partitionBy("edinetCode").orderBy("submitDateTime").rangeBetween(Window.unboundedPreceding, 0)
    chosen = reports.select("edinetCode", "submitDateTime", F.max(F.struct("periodEnd", "submitDateTime", "docID"))
                            .over(so_far)["docID"].alias("docID")).distinct()
    screened = (chosen.join(with_growth_measures(revenue_series(facts)), "docID", "left")
                .withColumn("inside", F.coalesce(cagr_condition(), F.lit(False))))
    before = F.lag("inside", 1, False).over(Window.partitionBy("edinetCode").orderBy("submitDateTime"))
    return (screened.withColumn("before", before).where(F.col("inside") != F.col("before"))
            .select("edinetCode", "submitDateTime", F.when(F.col("inside"), "entered").otherwise("left").alias("event"),
                    "docID", "four_year_cagr"))
