"""Incremental maintenance of the growth mart.

A full rebuild reads every filing and fact. When only a slice of the raw
tables is new, only the companies it can affect need recomputing:

* companies with a newly loaded annual filing (their latest report may change),
* companies whose chosen document received new facts (their series changes),
* companies with a new register row (their attributes change).

Facts are by far the largest table, and a merge reads only the new ones. The
revenue series is a maximum per document and year, and a maximum can be taken
in steps: each load adds the series of its own facts to a table beside the
mart, and the largest value over all loads is the document's. Filings and
register rows are few and are read whole for the affected companies. The
result equals a full rebuild, and merging the same slice again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.functions.values import SALES_OLDEST_FIRST
from yuholake.operators.filings import annual_filings
from yuholake.operators.growth import MART_COLUMNS
from yuholake.operators.revenue import revenue_series
from yuholake.plans.mart import stages_from_series
from yuholake.session import ensure_checkpoint_dir
from yuholake.sinks.tables import table_refresh


def keep_series(facts: DataFrame, series_path: str) -> DataFrame:
    """Add the revenue series of newly loaded facts to the table at ``series_path``; returns the whole table's."""
    revenue_series(facts).write.mode("append").parquet(series_path)
    return kept_series(facts.sparkSession, series_path)


def kept_series(spark: SparkSession, series_path: str) -> DataFrame:
    """The revenue series of all facts ever added: one row per document."""
    return (spark.read.parquet(series_path).groupBy("docID")
            .agg(*[F.max(c).alias(c) for c in SALES_OLDEST_FIRST]))


def affected_companies(mart: DataFrame, filings: DataFrame, facts: DataFrame,
                       companies: DataFrame, since: dt.datetime) -> DataFrame:
    """Company codes whose mart row may change with the rows loaded after ``since``."""
    after = loaded_after(since)
    by_filing = annual_filings(filings.where(after)).where(F.col("edinetCode").isNotNull()) \
        .select("edinetCode")
    new_fact_docs = facts.where(after).select("docID").distinct()
    by_facts = mart.join(new_fact_docs, "docID", "left_semi").select("edinetCode")
    by_register = companies.where(after & F.col("edinetCode").isNotNull()).select("edinetCode")
    return by_filing.unionByName(by_facts).unionByName(by_register).distinct()


def loaded_after(since: dt.datetime):
    """Whether a raw row was loaded later; the condition reaches the scans."""
    return F.col("loaded_at") > F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")


def upsert_mart(mart: DataFrame, filings: DataFrame, facts: DataFrame, companies: DataFrame,
                since: dt.datetime, table_path: str, series_path: str) -> DataFrame:
    """Merge the rows loaded after ``since`` into ``mart`` and replace the table at ``table_path``.

    ``filings`` and ``companies`` are the raw tables after the new load. Of
    ``facts`` only the rows loaded after ``since`` are read; the earlier ones
    are known from ``series_path``, to which :func:`keep_series` has added every
    load before. The merged mart becomes a new version of the table; the set of
    affected companies is checkpointed, as it is used three times.
    """
    ensure_checkpoint_dir(mart.sparkSession)
    series = keep_series(facts.where(loaded_after(since)), series_path)
    changed = affected_companies(mart, filings, facts, companies, since).checkpoint()
    stages = stages_from_series(filings.join(changed, "edinetCode", "left_semi"), series,
                                companies.join(changed, "edinetCode", "left_semi"))
    kept = mart.join(changed, "edinetCode", "left_anti")
    # A new version of the table: the version being read is left untouched.
    return table_refresh(kept.unionByName(stages["mart"].select(*MART_COLUMNS)), table_path)
