"""Near-duplicate texts by SimHash fingerprints, compared through pivot distance tables.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most ``max_distance`` bits agree on all the bits of some
choice of blocks, so each fingerprint is dealt out under every such choice and
only those that share one meet. There, the table of their distances to a set
of pivot fingerprints discards most pairs: by the triangle inequality, the
distances of a close pair to any pivot differ by ``max_distance`` at most.
What is left is compared bit by bit.

Where very many fingerprints meet, as those of a large group of near copies
do, they are dealt out again under choices of the bits they do not yet share,
until every group is small enough for one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.components import connected_components, local_roots
from yuholake.llm.storage import stored

HASH_SEED = 42
# Blocks beyond ``max_distance`` that a pair must share: more give smaller groups but more copies.
SHARED_BLOCKS = 2
N_PIVOTS = 16
# Fingerprints compared in one group at most; larger groups are split by further bits.
GROUP_ROWS = 1 << 14
# Shingles counted at a time, and pairs compared at a time: bounds on a task's memory.
CHUNK = 1 << 16
PAIRS = 1 << 20


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half of its shingles' hashes.

    Only A-Z are lower-cased and only ASCII white space separates words. Fewer
    words than a shingle holds make one shingle; no word at all gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    joined, last = b" ".join(words), max(1, len(words) - shingle_words + 1)
    starts, ends = [0, *ends[:last - 1]], ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for i in range(0, last, CHUNK):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e - 1], HASH_SEED)
                            for s, e in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 5, key: Column | None = None) -> DataFrame:
    """(id, fingerprint) per row; the fingerprint's 64 bits are kept in a signed long.

    ``key``, a long to tell rows with the same id apart, is added as a third column.
    """
    extra = [] if key is None else ["key"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             names=["id", "fingerprint", *extra])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        *[key.alias(name) for name in extra])
            .mapInArrow(compute, ", ".join(f"{name} long" for name in ["id", "fingerprint", *extra])))


def block_masks(max_distance: int, shared: int = 0) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on one at least.

    The fingerprints are known to agree on the bits of ``shared``, which every mask includes.
    """
    n = max_distance + SHARED_BLOCKS
    free = [1 << i for i in range(64) if not shared >> i & 1]
    edges = [round(len(free) * i / n) for i in range(n + 1)]
    blocks = [sum(free[a:b]) for a, b in zip(edges, edges[1:])]
    return [shared | sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Distances (rows x pivots) of fingerprints to fixed, pseudo-random pivots."""
    pivots = np.array([xxhash.xxh64_intdigest(f"pivot {i}", HASH_SEED) for i in range(N_PIVOTS)], np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def close_pairs(group: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions, equal in ``group``, whose fingerprints are close.

    Rows must be sorted by group, and within it by the distance to the first
    pivot: each row then only meets the rows up to ``max_distance`` further on.
    """
    table = pivot_table(prints)
    order = group.astype(np.int64) * 256 + table[:, 0]
    until = np.searchsorted(order, order + max_distance, side="right")
    width = until - np.arange(len(order)) - 1
    total = np.r_[0, np.cumsum(width)]
    at = 0
    while at < len(width):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS)))
        n = width[at:stop]
        left = np.repeat(np.arange(at, at + len(n)), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        near = np.ones(len(left), bool)
        for pivot in range(1, N_PIVOTS):
            near = np.abs(table[left, pivot] - table[right, pivot]) <= max_distance
            left, right = left[near], right[near]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        yield left[near], right[near]
        at = stop


def _links(max_distance: int):
    """Task function: links within each block key of its sorted rows, as stars."""

    def link(keys: list[np.ndarray], prints: np.ndarray) -> pd.DataFrame:
        group = np.cumsum(np.r_[False, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
        roots = np.arange(len(prints))
        for left, right in close_pairs(group, prints, max_distance):
            # Stars found so far are kept as links, so each chunk of pairs is merged into them.
            roots = local_roots(len(prints), np.r_[np.arange(len(prints)), left], np.r_[roots, right])
        linked = roots != np.arange(len(prints))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[roots[linked]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            whole, rest = rows[~last], rows[last]
            if len(whole):
                yield link([whole["mask"].to_numpy(), whole["key"].to_numpy()],
                           whole["fingerprint"].to_numpy().view(np.uint64))
        if rest is not None and len(rest):
            yield link([rest["mask"].to_numpy(), rest["key"].to_numpy()],
                       rest["fingerprint"].to_numpy().view(np.uint64))

    return run


def _deal(rows: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, mask, key): each fingerprint under all masks that extend its present one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shared, group in batch.groupby("mask"):
                masks = np.array(block_masks(max_distance, int(shared) % (1 << 64)), np.uint64).view(np.int64)
                prints = np.repeat(group["fingerprint"].to_numpy(), len(masks))
                masks = np.tile(masks, len(group))
                yield pd.DataFrame({"fingerprint": prints, "mask": masks, "key": prints & masks})

    return rows.select("fingerprint", "mask").mapInPandas(run, "fingerprint long, mask long, key long")


def fingerprint_links(distinct: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all close fingerprints of a column of distinct ones.

    Close pairs that are already connected through others are left out, so a
    group of many near copies gives a row per member, not per pair. No more
    than ``group_rows`` fingerprints, at least 2 ** max_distance, meet at once.
    """
    if group_rows < 1 << max_distance:
        raise ValueError(f"groups must hold {1 << max_distance} fingerprints at least")
    first_pivot = int(np.array([xxhash.xxh64_intdigest("pivot 0", HASH_SEED)], np.uint64).view(np.int64)[0])
    to_pivot = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(first_pivot)))
    group, links = ["mask", "key"], None
    dealt = _deal(distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), max_distance)
    while True:
        crowded = stored(dealt.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") > group_rows).select(*group), "crowded")
        found = (dealt.join(crowded, group, "left_anti").repartition(*group)
                 .sortWithinPartitions(*group, to_pivot).mapInPandas(_links(max_distance), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        if crowded.isEmpty():
            return links
        # Different masks may extend to the same one.
        dealt = stored(_deal(dealt.join(crowded, group, "left_semi"), max_distance).distinct(), "dealt")


def _groups(prints: DataFrame, least: Column, max_distance: int) -> DataFrame:
    """(fingerprint, least, component): each distinct fingerprint, an aggregate of its rows, and its group."""
    distinct = stored(prints.groupBy("fingerprint").agg(least.alias("least")), "distinct_fingerprints")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    return (distinct.join(components, distinct["fingerprint"] == components["id"], "left")
            .select("fingerprint", "least", F.coalesce("component_id", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id): one row per document.

    Documents link when their fingerprints differ in ``max_distance`` bits or
    fewer; ``component_id`` is the smallest id reachable by links. Null texts
    count as empty, and all empty texts share the fingerprint zero. Repeated
    ids give repeated rows. A row with a null id is compared like any other
    but names no component; a component of such rows alone has a null one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    grouped = _groups(prints, F.min("id"), max_distance)
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    members = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component_id")


def fingerprint_hex(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the smallest id stays.

    Rows keep their columns, whatever these are called. Rows that repeat an id and its text are one
    document, of which one row stays; different texts with the same id are
    documents of their own. Rows with a null id are never dropped.
    """
    key = F.xxhash64(text_col)
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words, key), "fingerprints")
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "key")))
    kept = (_groups(prints, first, max_distance).groupBy("component").agg(F.min("least").alias("least"))
            .select(F.col("least.id").alias("kept_id"), F.col("least.key").alias("kept_key")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), key.alias("key"))
    same = (F.col("id") == F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    stay = rows.where(F.col("id").isNotNull()).join(kept, same, "left_semi").dropDuplicates(["id", "key"])
    return stay.select("row.*").unionByName(docs.where(F.col(id_col).isNull()))
