"""Near-duplicate embeddings by counting collisions over many one-dimensional projections.

Each of a number of tables sorts the vectors of a label by a random
projection, within cells given by the signs of a few more. A pair collides in
a table if it shares the cell and stands within a window of the projection
around either vector. Pairs that collide often enough are verified by their
exact cosine. The number of tables and the count asked for follow from the
recall wanted at the threshold itself; closer pairs are found more surely.

A task that holds a pair knows all its collisions from the two vectors, so
pairs are counted once, where they first collide, and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.components import connected_components, local_roots
from yuholake.llm.storage import stored

SEED = 7
MIN_COUNT = 2
# The window holds this share of the pairs at the threshold.
WINDOW_SHARE = 0.99
# Vectors that a cell should hold on average, and the most that meet in one task.
CELL_ROWS = 256
TILE_ROWS = 4096
CELL = ["label", "dims", "table", "cell"]
# Pairs compared at a time.
PAIRS = 1 << 17


@dataclass(frozen=True)
class Tables:
    """How many tables, how many sign bits a cell has, and half the window's width."""

    n: int
    bits: int
    width: float


def calibrated(n_rows: int, threshold: float, recall: float) -> Tables:
    """Cells that stay small for ``n_rows``, and as many tables as the recall needs."""
    bits = min(30, max(2, math.ceil(math.log2(max(1, n_rows) / CELL_ROWS))) if n_rows > CELL_ROWS else 2)
    distance = math.sqrt(2 - 2 * threshold)
    # The 99 % point of a normal variable's absolute value is 2.576.
    hit = WINDOW_SHARE * (1 - math.acos(threshold) / math.pi) ** bits
    n = MIN_COUNT
    while 1 - sum(math.comb(n, k) * hit ** k * (1 - hit) ** (n - k) for k in range(MIN_COUNT)) < recall:
        n += 1
    return Tables(n, bits, 2.576 * distance)


def project(unit: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """The cell and the projection of each unit vector in each table."""
    random = np.random.default_rng(SEED).standard_normal((unit.shape[1], tables.n, tables.bits + 1))
    values = np.einsum("nd,dtb->ntb", unit, random, optimize=True)
    return (values[..., 1:] > 0) @ (1 << np.arange(tables.bits)), values[..., 0]


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled first, so that squares of very large or small components stay finite.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells(tables: Tables):
    """Task function: a row per vector and table, with its cell."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("dims"):
                cells, _ = project(_unit(rows["vector"]), tables)
                yield pd.DataFrame({"key": np.repeat(rows["key"].to_numpy(), tables.n),
                                    "table": np.tile(np.arange(tables.n), len(rows)), "cell": cells.reshape(-1)})

    return run


def _compare(tables: Tables, threshold: float):
    """Task function: counts of links and stars of linked vectors for each group of sorted rows."""

    def group_links(rows: pd.DataFrame) -> pd.DataFrame:
        table, first, second = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
        unit = _unit(rows["vector"])
        cells, at = project(unit, tables)
        order = np.argsort(at[:, table], kind="stable")
        unit, cells, at = unit[order], cells[order], at[order]
        key, copies, tile = (rows[c].to_numpy()[order] for c in ("key", "copies", "tile"))
        width = np.searchsorted(at[:, table], at[:, table] + tables.width, side="right") - np.arange(len(at)) - 1
        total = np.r_[0, np.cumsum(width)]
        links, roots, row = np.zeros(len(key), np.int64), np.arange(len(key)), 0
        while row < len(key):
            stop = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS)))
            n = width[row:stop]
            left = np.repeat(np.arange(row, row + len(n)), n)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            # Tiles of a large cell meet pairwise: two rows of one tile are compared where it meets itself.
            here = (np.minimum(tile[left], tile[right]) == first) & (np.maximum(tile[left], tile[right]) == second)
            left, right = left[here], right[here]
            hits = (cells[left] == cells[right]) & (np.abs(at[left] - at[right]) <= tables.width)
            mine = (hits.argmax(axis=1) == table) & (hits.sum(axis=1) >= MIN_COUNT)
            left, right = left[mine], right[mine]
            close = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
            left, right = left[close], right[close]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            roots = local_roots(len(key), np.r_[np.arange(len(key)), left], np.r_[roots, right])
            row = stop
        linked = links > 0
        return pd.DataFrame({"key": key[linked], "links": links[linked], "root": key[roots[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, keys = [], [*CELL, "low", "high"]
        for batch in batches:
            groups = [g for _, g in batch.groupby(keys, sort=False)]
            if rest and groups and (rest[0][keys].iloc[0] != groups[0][keys].iloc[0]).any():
                yield group_links(pd.concat(rest))
                rest = []
            for group in groups[:-1]:
                yield group_links(pd.concat([*rest, group]))
                rest = []
            rest.extend(groups[-1:])
        if rest:
            yield group_links(pd.concat(rest))

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept): one row per vector.

    Vectors of the same label (not null) and length link if their cosine is at
    least ``threshold``; no pair below it links, and a pair at the threshold is
    found with probability ``recall``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable and
    ``kept`` marks its row. Equal vectors are compared once and count one by
    one. Rows without a usable vector, label or id link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label"))
    able = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    # The key tells different vectors with the same id apart.
    distinct = stored(rows.where(able).groupBy("label", "vector")
                      .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                      .withColumns({"dims": F.size("vector"), "key": F.monotonically_increasing_id()}),
                      "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables = calibrated(largest, threshold, recall)
    dealt = stored(distinct.select("key", "vector", "dims").mapInPandas(_cells(tables), "key long, table int, cell long")
                   .join(distinct.select("key", "label", "dims"), "key"), "cells")
    sizes = dealt.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
    met = (dealt.join(sizes.where("n > 1").drop("n"), CELL)
           .withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles")))
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
           .select("key", *CELL, "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
           .join(distinct.select("key", "vector", "copies"), "key"))
    found = stored(met.repartition(*CELL, "low", "high").sortWithinPartitions(*CELL, "low", "high")
                   .mapInPandas(_compare(tables, threshold), "key long, links long, root long"), "similar_vectors")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("key", "root")).withColumnRenamed("id", "key")
    classes = stored(distinct.select("key", "label", "vector", "least", "copies").join(links, "key", "left")
                     .join(components, "key", "left")
                     .select("label", "vector", "least", F.coalesce("component_id", "key").alias("component"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_classes")
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "component").select("label", "vector", "n_links", "component_id")
    known = rows.where(able).join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~able).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
