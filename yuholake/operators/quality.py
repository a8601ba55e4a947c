"""Data-quality checks: duplicates, null profiles, coverage and declared tests.

Every check is an aggregation that Spark pre-aggregates map-side, so a
document or key holding a large share of the rows is counted in each map
task before the shuffle. Top-k lists use sort plus limit, which Spark runs as
a per-partition top-k and a final merge.

Disclosure texts are long, so rows are grouped by a digest of fixed size. The
texts themselves are fetched only for the rows that a check returns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yuholake.functions.values import NET_SALES_ELEMENT, is_number_text
from yuholake.operators.joins import broadcast_if_small
from yuholake.operators.ranking import global_row_number
from yuholake.session import ensure_checkpoint_dir
from yuholake.tables import FACT_COLUMNS

# Fact columns compared when removing exact repeats: all but unit_id.
DISTINCT_FACT_COLUMNS = ["docID", "element_id", "item_name", "context_id", "relative_year",
                         "consolidated_type", "period_type", "unit_name", "value_text"]
# Fact columns that identify a repeated row: all but the two unit columns.
FACT_ROW_KEY = ["docID", "element_id", "item_name", "context_id", "relative_year",
                "consolidated_type", "period_type", "value_text"]


# Hashes up to this many are broadcast: about 100 MB.
MAX_BROADCAST_HASHES = 4_000_000
# Characters of a text by which top lists are sorted before whole texts are fetched.
SORTED_BY = 64


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell the values of several text columns apart; a null equals only a null."""
    # A hash passes over nulls, so each column follows a flag for them.
    values = [value for c in columns for value in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"hash{seed}") for seed in (1, 2)])


def _with_ties(found: DataFrame, first: DataFrame, order: list[str]) -> DataFrame:
    """Rows of ``found`` that equal one of the few rows ``first`` in all columns that order them.

    A rank would do the same, but in one task.
    """
    places = first.select(*[F.col(c).alias(f"_{c}") for c in order]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order]
    return found.join(F.broadcast(places), same, "left_semi")


def _with_texts(found: DataFrame, facts: DataFrame, digest: Column) -> DataFrame:
    """``found``, which has the digest ``row``, with the ``value_text`` of such a fact."""
    ensure_checkpoint_dir(facts.sparkSession)
    found = found.checkpoint()
    rows, _ = broadcast_if_small(found.select("row").distinct())
    texts = facts.select(digest.alias("row"), "value_text").join(rows, "row", "left_semi").dropDuplicates(["row"])
    return found.join(texts, "row")


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Distinct fact rows over nine columns (``unit_id`` dropped); nulls equal nulls."""
    return facts.select(*DISTINCT_FACT_COLUMNS).distinct()


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count",
                   n: int | None = None) -> DataFrame:
    """Key groups holding more than one row, with their size (null keys group together).

    With ``n``, only the ``n`` largest groups, ties by the keys ascending.
    """
    dups = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
    if n is not None:
        dups = dups.orderBy(F.desc(count_name), *[F.asc_nulls_first(k) for k in keys]).limit(n)
    return dups


def facts_per_document(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` documents with the most fact rows (repeats counted), ties by ``docID``."""
    return (facts.groupBy("docID").agg(F.count(F.lit(1)).alias("fact_count"))
            .orderBy(F.desc("fact_count"), F.asc("docID")).limit(n))


def duplicate_filing_ids(filings: DataFrame) -> DataFrame:
    """Document IDs loaded more than once, ranked by group size then ``docID``.

    The top-20 view is ``where(rank <= 20)``.
    """
    dups = duplicate_keys(filings.where(F.col("docID").isNotNull()), ["docID"])
    return global_row_number(dups, [F.desc("row_count"), F.asc("docID")]) \
        .select("docID", "row_count", "rank")


def duplicate_latest_companies(latest: DataFrame) -> DataFrame:
    """(edinetCode, filerName) pairs occurring more than once among latest reports."""
    return duplicate_keys(latest, ["edinetCode", "filerName"])


def duplicate_fact_keys(facts: DataFrame) -> DataFrame:
    """Fact groups by document, item, context, value and element with more than one row.

    Hashes that occur once rule out most rows, so that only the texts of the
    others are grouped.
    """
    keys = ["docID", "item_name", "context_id", "value_text", "element_id"]
    digest = F.xxhash64(*[value for c in keys for value in (F.col(c).isNull(), F.col(c))]).alias("row")
    ensure_checkpoint_dir(facts.sparkSession)
    repeated, _ = broadcast_if_small(duplicate_keys(facts.select(digest), ["row"]).select("row").checkpoint(), MAX_BROADCAST_HASHES)
    return duplicate_keys(facts.select(digest, *keys).join(repeated, "row", "left_semi"), keys)


def duplicate_fact_values(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest repeated (document, item, value) groups."""
    digest = row_digest(["docID", "item_name", "value_text"])
    ensure_checkpoint_dir(facts.sparkSession)
    groups = duplicate_keys(facts.select(digest.alias("row"), "docID", "item_name"), ["row", "docID", "item_name"]).checkpoint()
    order = [F.desc("row_count"), F.asc_nulls_first("docID"), F.asc_nulls_first("item_name")]
    found = _with_ties(groups, groups.orderBy(*order).limit(n), ["row_count", "docID", "item_name"])
    return (_with_texts(found, facts, digest).orderBy(*order, F.asc_nulls_first("value_text")).limit(n)
            .select("docID", "item_name", "value_text", "row_count"))


def duplicate_fact_rows_before_after(facts: DataFrame, n: int = 10) -> DataFrame:
    """Top repeated fact rows (all columns but the units) before and after de-duplication.

    One pass over the facts: counting rows per (key, unit_name) removes exact
    repeats; summing those counts per key gives the raw group size and
    counting them gives the size after de-duplication, since the de-duplicated
    rows of a key differ only in ``unit_name``. Both stages then take their
    top ``n`` with a per-stage row number, which Spark limits map-side.
    """
    digest, sorted_by = row_digest(FACT_ROW_KEY), ["docID", "element_id", "context_id"]
    key = ["row", *sorted_by]
    per_unit = (facts.select(digest.alias("row"), *sorted_by, "unit_name").groupBy(*key, "unit_name")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_unit.groupBy(*key).agg(F.sum("_n").alias("raw"), F.count(F.lit(1)).alias("distinct"))
    stages = per_key.unpivot(key, ["raw", "distinct"], "stage", "row_count").where(F.col("row_count") > 1)
    order = [F.desc("row_count"), *[F.asc_nulls_first(c) for c in sorted_by]]
    # A rank keeps rows that only their texts tell apart.
    place = F.rank().over(Window.partitionBy("stage").orderBy(*order))
    found = stages.withColumn("place", place).where(F.col("place") <= n).drop("place")
    top = first_n_per_group(_with_texts(found, facts, digest), ["stage"], [*order, F.asc_nulls_first("value_text")], n)
    return top.select("stage", "docID", "element_id", "context_id", "value_text", "row_count")


def first_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key group under ``order``, limited map-side."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def null_profile(facts: DataFrame) -> DataFrame:
    """Total rows and null counts of key columns over the de-duplicated facts."""
    profiled = ["docID", "item_name", "element_id", "value_text"]
    rows = facts.select(row_digest(DISTINCT_FACT_COLUMNS).alias("row"),
                        *[F.col(c).isNull().alias(f"null_{c}") for c in profiled]).distinct()
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(f"null_{c}").alias(f"null_{c}") for c in profiled])


def metric_coverage(growth: DataFrame) -> DataFrame:
    """Companies in the growth analysis and how many have each sales value and metric."""
    measured = ["current_sales", "previous_sales", "sales_4_years_ago", "one_year_growth_rate",
                "four_year_total_growth_rate", "four_year_cagr"]
    return growth.agg(F.count(F.lit(1)).alias("total_companies"),
                      *[F.count(c).alias(c) for c in measured])


def non_numeric_values(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent de-duplicated fact values that are not numbers."""
    texts = facts.where(F.col("value_text").isNotNull() & ~is_number_text(F.col("value_text")))
    digest = row_digest(["value_text"])
    ensure_checkpoint_dir(facts.sparkSession)
    groups = (texts.select(row_digest(DISTINCT_FACT_COLUMNS).alias("fact"), digest.alias("row"),
                           F.substring("value_text", 1, SORTED_BY).alias("start")).distinct()
              .groupBy("row", "start").agg(F.count(F.lit(1)).alias("row_count")).checkpoint())
    order = [F.desc("row_count"), F.asc("start")]
    found = _with_ties(groups, groups.orderBy(*order).limit(n), ["row_count", "start"])
    return (_with_texts(found, texts, digest).orderBy(F.desc("row_count"), F.asc("value_text")).limit(n)
            .select("value_text", "row_count"))


def check_not_null(df: DataFrame, column: str, check_name: str) -> DataFrame:
    """One row: the check's name and the number of rows where ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
        F.lit(check_name).alias("check_name"), "violations")


def not_null_violations(checks: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Run named not-null checks ``{name: (df, column)}``; zero counts are reported too."""
    rows = [check_not_null(df, col, name) for name, (df, col) in checks.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their count."""
    return duplicate_keys(df.where(F.col(column).isNotNull()).select(column), [column])


def recent_loads(filings: DataFrame, facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently loaded rows of the raw filings and of the raw facts."""
    def latest(name: str, df: DataFrame, ties: list[str]) -> DataFrame:
        return (df.orderBy(F.desc_nulls_last("loaded_at"), *[F.asc(c) for c in ties]).limit(n)
                .select(F.lit(name).alias("table_name"), "docID", "raw_file_name", "loaded_at"))

    return latest("filings", filings, ["docID", "raw_file_name"]).unionByName(
        latest("facts", facts, ["docID", "raw_file_name", "element_id", "context_id"]))


def preview_rows(facts: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw facts, data columns only."""
    return facts.select(*FACT_COLUMNS).limit(n)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of named tables, one row each, repeats included."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def amendments_without_facts(latest: DataFrame, facts: DataFrame,
                             element: str = NET_SALES_ELEMENT) -> DataFrame:
    """Latest reports with no fact of the sales element, and whether an amendment won.

    The documents with sales facts are made distinct first, so a document
    with many such facts (segment breakdowns) is one row per map task before
    the anti-join's shuffle.
    """
    with_sales = facts.where(F.col("element_id") == element).select("docID").distinct()
    return (latest.join(with_sales, "docID", "left_anti")
            .select("edinetCode", "docID", "docTypeCode",
                    F.coalesce(F.col("docTypeCode") == "130", F.lit(False)).alias("is_amendment")))
