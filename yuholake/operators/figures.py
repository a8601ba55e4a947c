"""Key figures and disclosure texts of the reports, one analyst-ready row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements of the five-year summary at the head of every annual report, and of long texts.
SUMMARY_SUFFIX = "SummaryOfBusinessResults"
TEXT_SUFFIX = "TextBlock"
# Years before the reported one that a summary covers.
YEARS = range(6)
KINDS = ("Duration", "Instant")
# Optional sign, ASCII digits and fraction between spaces.
_FIGURE = r"^ *([+-]?[0-9]+(\.[0-9]+)?) *\z"


def number_reading(value: str) -> Column:
    """A figure's text as a number, or null if it is none."""
    return F.nullif(F.regexp_extract(value, _FIGURE, 1), F.lit("")).cast("double")


def _context(years_ago: int, kind: str) -> str:
    return f"CurrentYear{kind}" if years_ago == 0 else f"Prior{years_ago}Year{kind}"


def company_financial_trend(latest: DataFrame, facts: DataFrame) -> DataFrame:
    """Every summary figure of each company's latest report by year, with its yearly growth.

    A figure's largest number counts, so repeated facts change nothing; what
    is no plain number is left out. Growth compares with the same element one
    year before in the same kind of context, and is null without such a value
    or if it is zero. One aggregation gathers a figure's years side by side.
    """
    contexts = [_context(n, kind) for kind in KINDS for n in YEARS]
    instant = F.col("context_id").endswith("Instant")
    by_year = [F.max(F.when(F.col("context_id").isin(*[_context(n, k) for k in KINDS]), F.col("number")))
               for n in YEARS]
    series = (facts.where(F.col("element_id").endswith(SUMMARY_SUFFIX) & F.col("context_id").isin(*contexts))
              .select("docID", "element_id", "context_id", instant.alias("instant"), number_reading("value_text").alias("number"))
              .where(F.col("number").isNotNull())
              .groupBy("docID", "element_id", "instant").agg(F.array(*by_year).alias("values")))
    names = F.when(F.col("instant"), F.array(*[F.lit(_context(n, "Instant")) for n in YEARS])).otherwise(
        F.array(*[F.lit(_context(n, "Duration")) for n in YEARS]))
    reports = latest.select("edinetCode", "docID", "filerName", "periodEnd")
    rows = reports.join(series, "docID").select(
        "*", names.alias("names"), F.posexplode("values").alias("years_ago", "value")).where(F.col("value").isNotNull())
    earlier = F.get("values", F.col("years_ago") + 1)
    return rows.select(
        "edinetCode", "element_id", F.get("names", "years_ago").alias("context_id"), "docID", "filerName",
        (F.year("periodEnd") - F.col("years_ago")).alias("fiscal_year"), "value",
        F.when(earlier != 0, (F.col("value") - earlier) / earlier).alias("growth_rate"))


def report_texts(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Every different long text of each report beside the report's own columns.

    Texts stay whole and unchanged. Repeats of a text are dropped before the
    join with the reports.
    """
    texts = (facts.where(F.col("element_id").endswith(TEXT_SUFFIX) & (F.col("value_text") != ""))
             .groupBy("docID", "element_id", F.col("value_text").alias("text"))
             .agg(F.max("item_name").alias("item_name")))
    return reports.join(texts, "docID").select(*reports.columns, "element_id", "item_name", "text")


def disclosure_texts(versions: DataFrame, facts: DataFrame, newest_companies: DataFrame) -> DataFrame:
    """The long texts of each company's reports, with company, industry and period."""
    reports = (versions.select("edinetCode", "periodStart", "periodEnd", "docID", "filerName")
               .join(newest_companies.select("edinetCode", "industry"), "edinetCode", "left"))
    return report_texts(reports, facts)
