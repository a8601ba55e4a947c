"""High-growth screens over the mart.

Thresholds are inclusive and compare unrounded values, so (140 - 100) / 100
passes 0.40 while exactly 40 % a year compounded (0.3999999999999999) fails.
Each screen is a filter plus a sort; their sizes come from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Growth at or above 40 % (as a fraction) and a base of at least 100 million yen.
MIN_GROWTH_RATE = 0.40
MIN_BASE_SALES = 100_000_000


def one_year_condition(min_rate: float = MIN_GROWTH_RATE) -> Column:
    return F.col("one_year_growth_rate") >= min_rate


def four_year_total_condition(min_rate: float = MIN_GROWTH_RATE,
                              min_base: int = MIN_BASE_SALES) -> Column:
    return (F.col("four_year_total_growth_rate") >= min_rate) & (
        F.col("sales_4_years_ago") >= min_base)


def cagr_condition(min_rate: float = MIN_GROWTH_RATE, min_base: int = MIN_BASE_SALES) -> Column:
    return (F.col("four_year_cagr") >= min_rate) & (F.col("sales_4_years_ago") >= min_base)


def strict_condition(min_rate: float = MIN_GROWTH_RATE, min_base: int = MIN_BASE_SALES) -> Column:
    return cagr_condition(min_rate, min_base) & F.col("four_year_consecutive_growth")


def _screen(mart: DataFrame, cond: Column, metric: str) -> DataFrame:
    # A null condition (null rate) never passes; ties are broken by company code
    # so the order is total and repeatable.
    return mart.where(cond).orderBy(
        F.desc_nulls_last(metric), F.asc("edinetCode"))


def screen_one_year(mart: DataFrame, min_rate: float = MIN_GROWTH_RATE) -> DataFrame:
    """One-year growth at or above ``min_rate``, highest first; no size floor."""
    return _screen(mart, one_year_condition(min_rate), "one_year_growth_rate")


def screen_four_year_total(mart: DataFrame, min_rate: float = MIN_GROWTH_RATE,
                           min_base: int = MIN_BASE_SALES) -> DataFrame:
    """Four-year total growth at or above ``min_rate`` from a base of ``min_base`` yen."""
    return _screen(mart, four_year_total_condition(min_rate, min_base),
                   "four_year_total_growth_rate")


def screen_cagr(mart: DataFrame, min_rate: float = MIN_GROWTH_RATE,
                min_base: int = MIN_BASE_SALES) -> DataFrame:
    """Four-year CAGR at or above ``min_rate`` from a base of ``min_base`` yen.

    This is the flagship list of high-growth companies.
    """
    return _screen(mart, cagr_condition(min_rate, min_base), "four_year_cagr")


def screen_strict(mart: DataFrame, min_rate: float = MIN_GROWTH_RATE,
                  min_base: int = MIN_BASE_SALES) -> DataFrame:
    """The CAGR screen restricted to revenue rising in each of the last four years."""
    return _screen(mart, strict_condition(min_rate, min_base), "four_year_cagr")


def screen_counts(mart: DataFrame, min_rate: float = MIN_GROWTH_RATE,
                  min_base: int = MIN_BASE_SALES) -> DataFrame:
    """Sizes of the four screens in one aggregation; always four rows, zeros included."""
    conds = {
        "one_year": one_year_condition(min_rate),
        "four_year_total": four_year_total_condition(min_rate, min_base),
        "four_year_cagr": cagr_condition(min_rate, min_base),
        "strict": strict_condition(min_rate, min_base),
    }
    counts = mart.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name)
                        for name, c in conds.items()])
    return counts.unpivot([], list(conds), "metric", "company_count")
