"""Listing entries: classification, ingestion de-duplication and daily intake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yuholake.operators.filings import first_per_group
from yuholake.sources.listings import LISTING_SCHEMA, listing_scan, parsed_body, responses_in_window, window_bounds

# Codes of an annual securities report under the disclosure ordinance (010):
# the original (form 030000, type 120, with its CSV rendition available) and
# its amendment (form 030001, type 130, whatever its CSV flag).
ORDINANCE = "010"
ORIGINAL_FORM, ORIGINAL_TYPE = "030000", "120"
AMENDMENT_FORM, AMENDMENT_TYPE = "030001", "130"
CSV_AVAILABLE = "1"

# Fields kept for a classified entry.
KEPT_FIELDS = ["docID", "edinetCode", "filerName", "docDescription", "periodStart", "periodEnd",
               "submitDateTime", "formCode", "docTypeCode"]


def is_original(ordinance: str = ORDINANCE, form: str = ORIGINAL_FORM,
                doc_type: str = ORIGINAL_TYPE) -> Column:
    return ((F.col("ordinanceCode") == ordinance) & (F.col("formCode") == form)
            & (F.col("docTypeCode") == doc_type) & (F.col("csvFlag") == CSV_AVAILABLE))


def is_amendment(ordinance: str = ORDINANCE) -> Column:
    return ((F.col("ordinanceCode") == ordinance) & (F.col("formCode") == AMENDMENT_FORM)
            & (F.col("docTypeCode") == AMENDMENT_TYPE))


def classify_filings(entries: DataFrame, ordinance: str = ORDINANCE, form: str = ORIGINAL_FORM,
                     doc_type: str = ORIGINAL_TYPE) -> DataFrame:
    """Annual-report originals and amendments among listing entries.

    Comparisons are exact on text and a null never matches, so type 120 with
    form 030001 is dropped. Keeps path, position, kind, nine fields and the
    fetch day as ``fetchDate``.
    """
    kind = (F.when(F.coalesce(is_original(ordinance, form, doc_type), F.lit(False)), "original")
            .when(F.coalesce(is_amendment(ordinance), F.lit(False)), "amendment"))
    return (entries.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("path", "position", "kind", *KEPT_FIELDS,
                    F.col("fetch_date").alias("fetchDate")))


def ingest_dedup(classified: DataFrame) -> DataFrame:
    """Latest classified filing per company and raw period text (nulls equal).

    All of a company's null-period filings collapse to one. The greatest
    ``submitDateTime`` as text wins; ties go to the original, then the earlier
    fetch day, path and position (the first one seen).
    """
    kept = first_per_group(
        classified, ["edinetCode", "periodStart", "periodEnd"],
        [F.desc_nulls_last("submitDateTime"), (F.col("kind") != "original").asc(),
         F.asc_nulls_last("fetchDate"), F.asc_nulls_last("path"), F.asc_nulls_last("position")])
    return kept.select("edinetCode", "periodStart", "periodEnd", "docID", "filerName",
                       "docDescription", "submitDateTime", "formCode", "docTypeCode", "fetchDate")


def window_days(spark: SparkSession, start: str, days: int, today: str | dt.date) -> DataFrame:
    """(day): the calendar days of a listing window."""
    first, last = window_bounds(start, days, today)
    if first > last:
        # A start after today is an empty window (sequence would count backwards).
        return spark.createDataFrame([], "day date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))


def daily_intake(spark: SparkSession, responses: DataFrame, start: str, days: int,
                 today: str | dt.date) -> DataFrame:
    """Per day of the window: entries, whether it was empty, originals and their running total.

    Days without any response appear with zero entries. The running total is
    a window over the window's days, whose count is the ``days`` parameter,
    not the data size.
    """
    first, last = window_bounds(start, days, today)
    calendar = window_days(spark, start, days, today)
    in_window = responses.where(F.col("fetch_date").between(F.lit(first), F.lit(last)))
    per_day = (listing_scan(in_window)
               .groupBy(F.col("fetch_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("entries"),
                    F.count_if(F.coalesce(is_original(), F.lit(False))).alias("originals")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "day", "left")
            .select("day", F.coalesce("entries", F.lit(0)).alias("entries"),
                    F.coalesce("originals", F.lit(0)).alias("originals"))
            .select("day", "entries", (F.col("entries") == 0).alias("empty_day"), "originals",
                    F.sum("originals").over(running).alias("running_originals")))


def listing_days_to_refetch(spark: SparkSession, responses: DataFrame, start: str, days: int,
                            today: str | dt.date) -> DataFrame:
    """Days of the window whose listing never arrived, or can't be read in its latest run.

    A run is all that was fetched for a day on one date; a later run replaces
    an earlier one. A response is readable if it has a ``results`` array, even
    an empty one.
    """
    unreadable = F.col("body.results").isNull()
    runs = (responses_in_window(responses, start, days, today)
            .select("path", F.col("fetch_date").alias("day"), F.to_date("fetched_at").alias("last_run"),
                    parsed_body(LISTING_SCHEMA).alias("body"))
            .groupBy("day", "last_run").agg(F.sort_array(F.collect_list(F.when(unreadable, F.col("path")))).alias("paths")))
    latest = runs.groupBy("day").agg(F.max(F.struct("last_run", "paths")).alias("run"))
    found = window_days(spark, start, days, today).join(latest, "day", "left")
    return found.where(F.col("run").isNull() | (F.size("run.paths") > 0)).select(
        "day", F.when(F.col("run").isNull(), "missing").otherwise("unreadable").alias("reason"), F.col("run.last_run").alias("last_run"),
        F.coalesce("run.paths", F.array().cast("array<string>")).alias("unreadable_paths"))
