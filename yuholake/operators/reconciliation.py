"""Where documents got lost on their way from a listing to their facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Outcomes of an archive, the best first.
OUTCOMES = ["extracted", "skipped", "failed"]


def intake_reconciliation(listed: DataFrame, filings: DataFrame, archives: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per document of any stage: which stages hold it and the first that does not.

    Every stage brings a ``docID``; ``archives`` also a ``status``, of which a
    document's best counts. The stages are stacked and aggregated once, so
    repeats collapse before the shuffle however large a document is.
    """
    stages = {"listed": listed, "in_filings": filings, "archive": archives, "has_facts": facts}
    rank = F.array_position(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("status"))
    marks = [df.where(F.col("docID").isNotNull())
             .select("docID", F.lit(stage).alias("stage"),
                     (rank if stage == "archive" else F.lit(None)).cast("int").alias("outcome"))
             for stage, df in stages.items()]

    def seen(stage: str):
        return F.max(F.col("stage") == stage).alias(stage)

    found = (reduce(DataFrame.unionByName, marks).groupBy("docID")
             .agg(seen("listed"), seen("in_filings"), F.min("outcome").alias("outcome"), seen("has_facts"))
             .withColumn("archive_status", F.get(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("outcome") - 1)))
    gap = (F.when(~F.col("listed"), "listing").when(~F.col("in_filings"), "metadata")
           .when(~F.col("archive_status").eqNullSafe("extracted"), "archive").when(~F.col("has_facts"), "facts"))
    return found.select("docID", "listed", "in_filings", "archive_status", "has_facts", gap.alias("first_gap"))
