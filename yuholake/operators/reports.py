"""Report tables behind the growth charts and listings.

The chart reports (ranking, size bands, industry shares, industry mean CAGR)
read the CAGR screen, not the whole mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yuholake.functions.values import percent_one_decimal, size_band, yen_label
from yuholake.operators.ranking import global_row_number
from yuholake.operators.screens import four_year_total_condition, one_year_condition

# Label of companies whose industry is unknown.
UNKNOWN_INDUSTRY = "不明"


def sales_size_band(screen: DataFrame) -> DataFrame:
    """Band each screened company by its sales four years ago, with CAGR in percent."""
    return screen.select(
        "edinetCode", "filerName", "sales_4_years_ago",
        size_band(F.col("sales_4_years_ago")).alias("size_band"),
        yen_label(F.col("sales_4_years_ago")).alias("base_label"),
        (F.col("four_year_cagr") * 100).alias("cagr_percent"))


def industry_share(screen: DataFrame) -> DataFrame:
    """Count and percentage share of screened companies per industry.

    Unknown industry counts as 不明. The share divides by the screen size,
    taken as a sum over the grouped rows (one per industry), and is rounded
    half to even to one decimal.
    """
    counts = (screen.groupBy(F.coalesce(F.col("industry"), F.lit(UNKNOWN_INDUSTRY)).alias("industry"))
              .agg(F.count(F.lit(1)).alias("company_count")))
    total = F.sum("company_count").over(Window.partitionBy())
    return counts.select(
        "industry", "company_count",
        percent_one_decimal(F.col("company_count") * 100.0 / total).alias("share_percent"))


def industry_avg_cagr(screen: DataFrame, min_companies: int = 2, top_n: int = 10) -> DataFrame:
    """Industries with at least ``min_companies`` screened companies, best mean CAGR first.

    Unknown industry is left out. Keeps the ``top_n`` best, ties by name.
    """
    return (screen.where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.count(F.lit(1)).alias("company_count"),
                 F.avg(F.col("four_year_cagr") * 100).alias("avg_cagr_percent"))
            .where(F.col("company_count") >= min_companies)
            .orderBy(F.desc("avg_cagr_percent"), F.asc("industry"))
            .limit(top_n))


def cagr_ranking(screen: DataFrame, limit: int | None = None) -> DataFrame:
    """Screened companies with CAGR in percent and their rank (1 = best).

    Ties are broken by company code. Without ``limit`` every company is
    ranked, with a distributed row number rather than a one-task window.
    """
    # Ranked before the change to percent, which makes some close values equal.
    ranked = global_row_number(screen.select("edinetCode", "filerName", "four_year_cagr"),
                               [F.desc_nulls_last("four_year_cagr"), F.asc("edinetCode")])
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("edinetCode", "filerName", (F.col("four_year_cagr") * 100).alias("cagr_percent"), "rank")


def top_growth(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` leaders of the one-year and four-year total screens.

    One list per metric, ties by company code; the base is the previous year's
    sales or the sales four years ago. Both lists come from one pass over the
    mart.
    """
    def entry(metric: str, cond, rate: str, base: str):
        return F.when(cond, F.struct(F.lit(metric).alias("metric"), F.col(rate).alias("rate"),
                                     F.col(base).alias("base_sales")))

    entries = F.array(
        entry("one_year", one_year_condition(), "one_year_growth_rate", "previous_sales"),
        entry("four_year_total", four_year_total_condition(), "four_year_total_growth_rate", "sales_4_years_ago"))
    place = F.row_number().over(Window.partitionBy("metric").orderBy(F.desc_nulls_last("rate"), F.asc("edinetCode")))
    return (mart.select("edinetCode", "filerName", "current_sales", F.explode(F.array_compact(entries)).alias("entry"))
            .select("entry.metric", "edinetCode", "filerName", "entry.rate", "entry.base_sales", "current_sales")
            .withColumn("place", place).where(F.col("place") <= n).drop("place").orderBy(F.desc("metric"), F.desc("rate"), "edinetCode"))


def streak_listing(cagr_screen: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows of the CAGR and strict screens, streak flag false first.

    The flag-first order is what the listing has always used; CAGR descending
    and company code break ties.
    """
    def listing(name: str, df: DataFrame) -> DataFrame:
        return (df.select(F.lit(name).alias("list"), "edinetCode", "filerName",
                          "four_year_cagr", "four_year_consecutive_growth")
                .orderBy(F.asc("four_year_consecutive_growth"), F.desc_nulls_last("four_year_cagr"),
                         F.asc("edinetCode"))
                .limit(n))

    strict = cagr_screen.where(F.col("four_year_consecutive_growth"))
    return listing("cagr", cagr_screen).unionByName(listing("strict", strict))


def industry_cagr_median(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median CAGR per industry over the whole mart, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a dominant
    industry is summarised map-side instead of sorted in one task; with the
    default accuracy the rank error is at most 1/10000 of the group size.
    """
    return (mart.where(F.col("four_year_cagr").isNotNull())
            .groupBy(F.coalesce(F.col("industry"), F.lit(UNKNOWN_INDUSTRY)).alias("industry"))
            .agg(F.count(F.lit(1)).alias("company_count"),
                 F.percentile_approx("four_year_cagr", 0.5, accuracy).alias("median_cagr")))


def industry_cagr_spread(mart: DataFrame) -> DataFrame:
    """Spread of four-year CAGR per industry over the whole mart.

    Companies with a CAGR only; unknown industry as 不明. Count, mean, sample
    standard deviation (null for a single company), minimum and maximum; all
    partial aggregates, so a dominant industry is summed map-side.
    """
    return (mart.where(F.col("four_year_cagr").isNotNull())
            .groupBy(F.coalesce(F.col("industry"), F.lit(UNKNOWN_INDUSTRY)).alias("industry"))
            .agg(F.count(F.lit(1)).alias("company_count"),
                 F.avg("four_year_cagr").alias("mean_cagr"),
                 F.stddev_samp("four_year_cagr").alias("stddev_cagr"),
                 F.min("four_year_cagr").alias("min_cagr"),
                 F.max("four_year_cagr").alias("max_cagr")))


def sales_increase_ranking(mart: DataFrame) -> DataFrame:
    """Companies ranked by absolute revenue increase over four years, largest first."""
    rows = (mart.where(F.col("current_sales").isNotNull() & F.col("sales_4_years_ago").isNotNull())
            .select("edinetCode", "filerName", "industry",
                    F.try_subtract(F.col("current_sales"), F.col("sales_4_years_ago"))
                    .alias("increase")))
    return global_row_number(rows, [F.desc_nulls_last("increase"), F.asc("edinetCode")]) \
        .select("edinetCode", "filerName", "industry", "increase", "rank")


def growth_report_tables(cagr_screen: DataFrame) -> dict[str, DataFrame]:
    """The four chart tables over the CAGR screen, by report name."""
    return {
        "cagr_ranking": cagr_ranking(cagr_screen),
        "sales_size_band": sales_size_band(cagr_screen),
        "industry_share": industry_share(cagr_screen),
        "industry_avg_cagr": industry_avg_cagr(cagr_screen),
    }


def growth_report_long(cagr_screen: DataFrame) -> DataFrame:
    """The chart tables stacked into one long table.

    Columns: report, item (company code, size band or industry), label
    (company name or band label), company_count and value (CAGR or share in
    percent). Size bands are summarised to company counts and mean CAGR.
    """
    tables = growth_report_tables(cagr_screen)
    ranking = tables["cagr_ranking"].select(
        F.lit("cagr_ranking").alias("report"), F.col("edinetCode").alias("item"),
        F.col("filerName").alias("label"), F.lit(1).cast("bigint").alias("company_count"),
        F.col("cagr_percent").alias("value"))
    bands = (tables["sales_size_band"].groupBy("size_band")
             .agg(F.count(F.lit(1)).alias("company_count"), F.avg("cagr_percent").alias("value"))
             .select(F.lit("sales_size_band").alias("report"), F.col("size_band").alias("item"),
                     F.col("size_band").alias("label"), "company_count", "value"))
    shares = tables["industry_share"].select(
        F.lit("industry_share").alias("report"), F.col("industry").alias("item"),
        F.col("industry").alias("label"), "company_count", F.col("share_percent").alias("value"))
    means = tables["industry_avg_cagr"].select(
        F.lit("industry_avg_cagr").alias("report"), F.col("industry").alias("item"),
        F.col("industry").alias("label"), "company_count",
        F.col("avg_cagr_percent").alias("value"))
    return ranking.unionByName(bands).unionByName(shares).unionByName(means)

