"""Distributed global ranking.

A window with ``orderBy`` but no ``partitionBy`` pulls every row into one
task. For rankings whose size grows with the data (every screened company,
every repeated key) this module numbers rows without that bottleneck: a range
shuffle sorts the rows across partitions, each partition numbers its own rows,
and a per-partition offset (one small row per partition) makes the numbers
global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yuholake.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be repeatable. The rows are shuffled by range once and stored
    with their place, from which both the numbers within a partition and the
    counts before it are taken: a second range shuffle would draw other
    boundaries. The offset table has one row per partition, so its broadcast
    is bounded by the partition count, not by the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The place holds the partition in its upper bits and the row's position within it in the lower 33.
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.col("_offset") + within + 1).cast("int"))
            .drop("_place", "_part", "_offset"))
