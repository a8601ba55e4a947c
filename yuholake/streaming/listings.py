"""Listing responses as a stream: classified annual reports as they arrive.

Every response's entries are classified on arrival and appended to a log, once
each across restarts. Nothing is kept in a state store, so the feed can run for
years: reading the log takes, per document, the entry of the first response
that listed it (the smallest fetched_at, then path, then position), whatever
the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from yuholake.operators.listings import is_amendment, is_original
from yuholake.sources.listings import ENTRY_FIELDS, LISTING_SCHEMA, parsed_body

RESPONSE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("fetch_date", DateType()),
    StructField("fetched_at", TimestampNTZType()), StructField("http_status", IntegerType()),
    StructField("body", StringType())])
INTAKE_FIELDS = ["kind", "edinetCode", "filerName", "docDescription", "periodStart", "periodEnd",
                 "submitDateTime", "fetchDate"]


def classified_entries(responses: DataFrame) -> DataFrame:
    """Classified annual-report entries of each response, with the response's fetch time."""
    parsed = responses.select("path", "fetched_at", "fetch_date",
                              parsed_body(LISTING_SCHEMA).alias("_body"))
    entries = parsed.select("path", "fetched_at", "fetch_date",
                            F.posexplode("_body.results").alias("_pos", "_entry")).select(
        "path", "fetched_at", F.col("fetch_date").alias("fetchDate"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_entry")[f].alias(f) for f in ENTRY_FIELDS])
    kind = (F.when(F.coalesce(is_original(), F.lit(False)), "original")
            .when(F.coalesce(is_amendment(), F.lit(False)), "amendment"))
    return entries.withColumn("kind", kind).where(F.col("kind").isNotNull())


def resolve_intake(log: DataFrame) -> DataFrame:
    """The intake table from the log: per document, the entry of the first response that listed it."""
    first = F.min(F.struct("fetched_at", "path", "position", *INTAKE_FIELDS)).alias("first")
    return log.groupBy("docID").agg(first).select("docID", *[F.col(f"first.{c}").alias(c) for c in INTAKE_FIELDS])


def stream_listing_intake(spark: SparkSession, src: str, log_path: str,
                          checkpoint: str) -> StreamingQuery:
    """Process the listing responses (Parquet files) that arrived in ``src`` since the last run."""
    responses = spark.readStream.schema(RESPONSE_SCHEMA).parquet(src)
    query = (classified_entries(responses).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(log_path))
    query.awaitTermination()
    return query
