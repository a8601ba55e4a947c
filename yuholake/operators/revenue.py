"""Revenue series from the fact table and the growth measures computed on it.

The series lives inside one filing: the prior years are contexts of the same
document, not earlier filings, so no cross-filing ``lag`` is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yuholake.functions.values import (IFRS_REVENUE_ELEMENT, NET_SALES_ELEMENT, SALES_COLUMNS, SALES_CONTEXTS,
                                       SALES_OLDEST_FIRST, compound_growth, growth_rate,
                                       integer_reading, strictly_rising)

# Revenue-series columns in output order: oldest year first.
REVENUE_COLUMNS = ["docID", *SALES_OLDEST_FIRST]
RATE_COLUMNS = ["one_year_growth_rate", "four_year_total_growth_rate",
                "four_year_cagr", "five_year_growth_rate"]
STREAK_COLUMNS = ["two_year_consecutive_growth", "four_year_consecutive_growth"]


def _is_sales_fact(element: str = NET_SALES_ELEMENT):
    return (F.col("element_id") == element) & F.col("context_id").isin(
        *SALES_CONTEXTS.values())


def _series_aggregates():
    """Largest integer reading per context, one aggregate per series column."""
    value = integer_reading(F.col("value_text"))
    return [F.max(F.when(F.col("context_id") == SALES_CONTEXTS[n], value)).alias(SALES_COLUMNS[n])
            for n in range(5, -1, -1)]


def revenue_pivot(facts: DataFrame, element: str = NET_SALES_ELEMENT) -> DataFrame:
    """One row per distinct ``docID`` of the facts with its six yearly net sales.

    Each column is the largest integer reading among the document's facts of
    the element in exactly that context (suffixed contexts never match). A
    document with no such fact still gets a row, all null. One hash
    aggregation: map-side partial aggregates collapse repeats and large
    documents before the shuffle on ``docID``.
    """
    value = integer_reading(F.col("value_text"))
    match = _is_sales_fact(element)
    aggs = [F.max(F.when(match & (F.col("context_id") == SALES_CONTEXTS[n]), value))
            .alias(SALES_COLUMNS[n]) for n in range(5, -1, -1)]
    return facts.groupBy("docID").agg(*aggs)


def revenue_series(facts: DataFrame, element: str = NET_SALES_ELEMENT) -> DataFrame:
    """Like :func:`revenue_pivot` but only for documents that have a sales fact.

    The element and context filter reaches the Parquet scan, so the fact
    table's other rows are dropped before any shuffle. Use it under a left
    join from the documents of interest, where the missing rows come back as
    nulls anyway.
    """
    return (facts.where(_is_sales_fact(element))
            .groupBy("docID").agg(*_series_aggregates()))


def with_growth_measures(series: DataFrame) -> DataFrame:
    """Add the simple rates, the four-year CAGR and the two streak flags.

    A negative base is allowed in the simple rates (-10 to -30 gives 2.0);
    the CAGR needs both ends positive. Streaks need a positive oldest value
    and strictly rising years; any null makes them false.
    """
    y = {n: F.col(c) for n, c in SALES_COLUMNS.items()}
    # One projection (withColumns) keeps the plan shallow to analyse.
    return series.withColumns({
        "one_year_growth_rate": growth_rate(y[0], y[1]),
        "four_year_total_growth_rate": growth_rate(y[0], y[4]),
        "four_year_cagr": compound_growth(y[0], y[4], 4),
        "five_year_growth_rate": growth_rate(y[0], y[5]),
        "two_year_consecutive_growth": strictly_rising([y[2], y[1], y[0]]),
        "four_year_consecutive_growth": strictly_rising([y[4], y[3], y[2], y[1], y[0]]),
    })


def growth_rates(facts: DataFrame) -> DataFrame:
    """Simple one-, four- and five-year growth rates per document."""
    return with_growth_measures(revenue_pivot(facts)).select(
        "docID", "one_year_growth_rate", "four_year_total_growth_rate", "five_year_growth_rate")


def cagr(facts: DataFrame) -> DataFrame:
    """Four-year compound annual growth rate per document."""
    return with_growth_measures(revenue_pivot(facts)).select("docID", "four_year_cagr")


def consecutive_growth(facts: DataFrame) -> DataFrame:
    """Two- and four-year strictly rising revenue flags per document."""
    return with_growth_measures(revenue_pivot(facts)).select("docID", *STREAK_COLUMNS)


def ifrs_only_series(facts: DataFrame) -> DataFrame:
    """The revenue series of documents with IFRS revenue and no readable net sales.

    One pass over the facts of both elements, which the scan is filtered to.
    """
    value = integer_reading(F.col("value_text"))
    years = {n: F.max(F.when((F.col("element_id") == IFRS_REVENUE_ELEMENT) & (F.col("context_id") == context), value))
             .alias(SALES_COLUMNS[n]) for n, context in SALES_CONTEXTS.items()}
    found = (facts.where(_is_sales_fact(NET_SALES_ELEMENT) | _is_sales_fact(IFRS_REVENUE_ELEMENT)).groupBy("docID")
             .agg(F.max(F.when(F.col("element_id") == NET_SALES_ELEMENT, value)).alias("_net_sales"),
                  *[years[n] for n in range(5, -1, -1)]))
    return (found.where(F.col("_net_sales").isNull() & F.coalesce(*SALES_OLDEST_FIRST).isNotNull())
            .drop("_net_sales"))


def restated_sales(annual: DataFrame, facts: DataFrame) -> DataFrame:
    """Fiscal years whose net sales differ between their first and their latest report.

    ``annual`` has backfilled periods. Every report states six years; a value
    belongs to the month its year ended in. Reports are ordered by submission,
    document and value, so a value changed and later changed back gives no row.
    """
    reports = annual.dropna(subset=["edinetCode", "periodEnd", "submitDateTime"]).select(
        "edinetCode", "docID", "periodEnd", "submitDateTime")
    years = F.array(*[F.col(SALES_COLUMNS[n]) for n in range(6)])
    stated = (reports.join(revenue_series(facts), "docID")
              .select("edinetCode", "docID", "submitDateTime", "periodEnd", F.posexplode(years).alias("ago", "sales"))
              .where(F.col("sales").isNotNull()))
    month = F.date_format(F.add_months("periodEnd", F.col("ago") * -12), "yyyy-MM")
    statement = F.struct("submitDateTime", "docID", "sales")
    found = (stated.groupBy("edinetCode", month.alias("fiscal_month"))
             .agg(F.min(statement).alias("first"), F.max(statement).alias("latest"))
             .where(F.col("first.sales") != F.col("latest.sales")))
    return found.select(
        "edinetCode", "fiscal_month", F.col("first.docID").alias("first_docID"),
        F.col("first.sales").alias("first_sales"), F.col("latest.docID").alias("latest_docID"),
        F.col("latest.sales").alias("latest_sales"),
        F.try_subtract(F.col("latest.sales"), F.col("first.sales")).alias("difference"))
