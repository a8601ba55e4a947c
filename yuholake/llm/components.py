"""Connected components of a link table, by alternating star contractions.

Every round replaces links by shorter ones to smaller neighbours, so that each
component ends as a star around its smallest member after about log(size)
rounds. Only minima are aggregated per node, which combines map-side; a node
with very many links is an ordinary skewed join key, split at run time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` indices over the given pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(before, root):
            return root


def _to_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = links.join(least, "a")
    if larger_only:
        joined = joined.where(F.col("b") > F.col("a"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (two integer columns).

    ``component_id`` is the smallest id reachable, the id itself included.
    Links to itself, with a null end, repeated or in either direction do no
    harm; ids without any other partner are absent from the result.
    """
    a, b = links.columns
    now = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
           .distinct())
    now, seen = stored(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_minimum(both, larger_only=True).distinct()
        small = _to_minimum(large, larger_only=False).where(F.col("a") != F.col("b")).distinct()
        now = stored(small, "links")
