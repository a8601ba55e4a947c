"""Mixing sources to target weights along a training run.

Each source gets a target number of words from its weight, limited to a number
of passes over its text. Its weight changes over the run by a schedule; the
integral of the schedule says how much of the source the run has used up at
any time, and its inverse gives each document its position. Sorting by position
gives the order of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in their order, repeating, and the start of each one's
# schedule: a source's rate runs in a line from ``start`` to ``2 - start``
# times its mean, so above 1 it is used mainly early and below 1 mainly late.
WEIGHTS = (5, 2, 1)
STARTS = (1.5, 1.0, 0.5)
# Documents of a source are dealt to so many parts, so that sums over a source
# that holds most rows do not run in one task.
PARTS = 1024


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_passes: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS, starts: tuple[float, ...] = STARTS) -> DataFrame:
    """(source, source_size, target, start) from rows of (source, size).

    Sources are ordered by code point, null last, and take the weights in
    turn. Together they get ``total_share`` of all words; a source stops at
    ``max_passes`` of its own and the excess goes to the others by weight.
    The windows run over one row per source.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1

    def pick(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (turn % len(values) + 1).cast("int"))

    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .select("source", "source_size", pick(weights).alias("weight"), pick(starts).alias("start"))
               .withColumn("limit", F.col("source_size") * max_passes)
               .withColumn("wanted", F.sum("source_size").over(everything) * total_share))
    # Sources fill up in the order of limit over weight. With the first k full, the others share
    # what is left by weight; the right k is the first at which the next one does not fill up.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level)
            .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
            .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
            .select("source", "source_size", "start",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def used_before(rows: DataFrame, group: str, size: str, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``size`` over the earlier rows of ``group``, in the order of a hash.

    Each group is cut at fixed hash values into parts that are summed apart.
    """
    part = F.pmod(F.col("_order"), F.lit(PARTS))
    dealt = rows.withColumn("_order", F.xxhash64(*order)).withColumn("_part", part)
    parts = dealt.groupBy(group, "_part").agg(F.sum(size).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_part").orderBy("_order", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn("before", F.col("_base") + F.col("_within"))
            .drop("_order", "_part", "_within", "_group", "_of", "_base"))


def position(used: Column, start: Column) -> Column:
    """When in the run (0 to 1) a source has given the share ``used`` of its words.

    The rate start + 2 (1 - start) t integrates to start t + (1 - start) t^2,
    which is solved for t in the form that also holds for start = 1.
    """
    return 2 * used / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * (1 - start) * used)))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **shares) -> DataFrame:
    """(id, source, size, source_size, target, passes, taken, positions): one row per document.

    ``size`` counts words separated by ASCII white space; a null text has none.
    A source is passed over in a fixed pseudo-random order until its target is
    met: whole documents only, so it ends within half a document of it.
    ``passes`` says how often the mix takes a document, ``taken`` how many
    words that makes, and ``positions`` where in the run each pass stands.
    Documents without words are taken once, so that none is lost for its size.
    Repeated rows and rows with a null id are documents of their own.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "sizes")
    targets = source_targets(sized, **shares).withColumnRenamed("source", "_of_source")
    placed = (used_before(sized, "source", "size", ["id", "size"])
              .join(targets, F.col("source").eqNullSafe(F.col("_of_source"))).drop("_of_source"))
    # Pass k takes a document if the middle of its words in that pass lies before the target.
    middle = F.col("before") + F.col("size") / 2
    passes = F.ceil((F.col("target") - middle) / F.greatest(F.col("source_size"), F.lit(1)))
    placed = placed.withColumn("passes", F.when(F.col("size") == 0, 1).otherwise(
        F.greatest(F.lit(0), passes)).cast("int"))
    # A null ends sequence() for documents that are not taken.
    turns = F.when(F.col("passes") > 0, F.sequence(F.lit(0), F.col("passes") - 1))
    positions = F.transform(turns, lambda k: position(
        F.least(F.lit(1.0), F.coalesce((middle + k * F.col("source_size"))
                                       / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0))), F.col("start")))
    return placed.select("id", "source", "size", "source_size", "target", "passes",
                         (F.col("passes") * F.col("size")).alias("taken"),
                         F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **shares) -> DataFrame:
    """The documents in the order of training, with their own columns, whatever these are called.

    A document appears once per pass, or not at all if its source has met its
    target without it. Rows with the same id, null included, are mixed alike.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, **shares)
    plan = (plan.groupBy(F.col("id").alias("planned")).agg(F.max("positions").alias("positions"))
            .select("planned", F.explode("positions").alias("position")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return (rows.join(plan, F.col("id").eqNullSafe(F.col("planned")))
            .repartitionByRange("position", "id").sortWithinPartitions("position", "id").select("row.*"))
