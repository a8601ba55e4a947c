"""Ranked search of documents by words, in trees of their shared terms.

Each task arranges its documents, as lists of the queried terms they hold with
the most frequent first, in a tree: documents that begin with the same terms
share a path. Every node knows the highest count of each term below it and the
shortest document, so it bounds the score of all documents below. A query goes
down the most promising path first and leaves out every node whose bound is
below the results it already has. The best of all tasks are then ranked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
# Queries searched in one pass over the documents, and the most bytes that their texts hold.
BLOCK_ITEMS = 2048
BLOCK_BYTES = 1 << 24
# Documents in one tree, and those of a node that are scored without looking further down.
TREE_DOCS = 1 << 14
LEAF_DOCS = 64


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).lower().split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): the number of terms of each document, and how often it holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                size.append(len(found))
                terms.append(list(held.keys()))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id long, n long, terms array<int>, counts array<long>"))


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term contributes to a score for each unit of its weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * length)


@dataclass
class Node:
    """Children of a tree node: a row of terms and their highest possible impact for each.

    ``below`` holds a node for each child, or nothing if the children are
    documents, whose positions are ``docs``.
    """

    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    below: list[Node] | None = None
    docs: np.ndarray | None = None

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each child's score, or the highest that a document below it can have."""
        return np.add.reduceat(weights[self.terms] * self.impacts, self.starts)


def term_tree(offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Node:
    """The tree of documents given as rows of ``terms`` (numbered by falling frequency) and their counts.

    No document may be without terms.
    """
    rows = [terms[a:b].astype(">u4").tobytes() for a, b in zip(offsets, offsets[1:])]
    order = np.array(sorted(range(len(rows)), key=rows.__getitem__), np.int64)
    sizes = np.diff(offsets)[order]
    starts = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(offsets[order] - starts[:-1], sizes) + np.arange(starts[-1])
    terms, counts, lengths = terms[at], counts[at], lengths[order]

    def build(low: int, high: int, depth: int) -> Node:
        """Documents ``low`` to ``high``, which share their first ``depth`` terms."""
        first, last = (terms[starts[i]:starts[i + 1]] for i in (low, high - 1))
        if high - low <= LEAF_DOCS or np.array_equal(first, last):
            a, b = starts[low], starts[high]
            return Node(starts[low:high] - a, terms[a:b],
                        impact(counts[a:b], np.repeat(lengths[low:high], sizes[low:high])), docs=order[low:high])
        shared = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:shared] != last[depth:shared])
        depth = depth + int(differs[0]) if len(differs) else shared
        ended = sizes[low:high] <= depth
        branch = np.where(ended, -1, terms[np.minimum(starts[low:high] + depth, len(terms) - 1)])
        edges = [low, *(low + 1 + np.flatnonzero(np.diff(branch))).tolist(), high]
        highest = []
        for a, b in zip(edges, edges[1:]):
            held, counted = terms[starts[a]:starts[b]], counts[starts[a]:starts[b]]
            sort = np.argsort(held, kind="stable")
            new = np.flatnonzero(np.r_[True, np.diff(held[sort]) > 0])
            highest.append((held[sort][new], impact(np.maximum.reduceat(counted[sort], new), lengths[a:b].min())))
        widths = [len(held) for held, _ in highest]
        return Node(np.r_[0, np.cumsum(widths[:-1])].astype(np.int64), np.concatenate([t for t, _ in highest]),
                    np.concatenate([i for _, i in highest]), below=[build(a, b, depth) for a, b in zip(edges, edges[1:])])

    return build(0, len(order), 0)


def best_documents(tree: Node, ids: np.ndarray, weights: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
    """``found`` (rows of minus score and id, best first) with the tree's documents merged in, ``most`` at most."""
    paths = [(0, tree)]
    while paths:
        bound, node = paths.pop()
        least = -found[-1, 0] if len(found) == most else 1
        if paths and bound < least:
            continue
        scores = node.scores(weights)
        good = np.flatnonzero(scores >= least)
        if node.below is None:
            new = np.c_[-scores[good], ids[node.docs[good]]]
            found = np.concatenate([found, new])
            found = found[np.lexsort((found[:, 1], found[:, 0]))][:most]
        else:
            paths.extend((scores[i], node.below[i]) for i in good[np.argsort(scores[good], kind="stable")])
    return found


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], ranks: np.ndarray, total: int, terms_total: int, most: int):
    """Task function: the best documents of a task for each item (key, term numbers, weights)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in items]
        weights = np.zeros(len(ranks), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                n = part.column(1).to_numpy()
                offsets = np.r_[0, np.cumsum(part.column(2).value_lengths().to_numpy())]
                terms = ranks[part.column(2).flatten().to_numpy()]
                row = np.repeat(np.arange(len(n)), np.diff(offsets))
                order = np.lexsort((terms, row))
                tree = term_tree(offsets, terms[order], part.column(3).flatten().to_numpy()[order],
                                 75 + 25 * n * total // terms_total)
                ids = part.column(0).to_numpy()
                for i, (_, held, weight) in enumerate(items):
                    weights[held] = weight
                    best[i] = best_documents(tree, ids, weights, best[i], most)
                    weights[held] = 0
        key = np.repeat([key for key, _, _ in items], [len(b) for b in best]).astype(np.int64)
        rows = np.concatenate([*best, np.zeros((0, 2), np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(rows[:, 1]), pa.array(-rows[:, 0])],
                                         names=["key", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], most: int, id_col: str,
                  text_col: str) -> DataFrame:
    """(key, doc_id, score): the best documents of every task for each item (key, terms)."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in block for term in terms}))}
    vectors = stored(term_vectors(docs, vocabulary, id_col, text_col), "term_vectors")
    total, terms_total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    # A row per queried term, whatever the number of documents.
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    ranks = np.empty(len(held), np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(len(held))
    items = []
    for key, terms in block:
        wanted = Counter(vocabulary[term] for term in terms)
        weights = [n * math.floor(1000 * math.log((2 * total + 2) / (2 * int(held[t]) + 1))) for t, n in wanted.items()]
        items.append((key, ranks[list(wanted)], np.array(weights, np.int64)))
    usable = vectors.where((F.size("terms") > 0) & F.col("id").isNotNull())
    return usable.mapInArrow(_search(items, ranks, total, max(1, terms_total), most), "key long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents that match each item best, and no score of zero.

    A term weighs more the fewer documents hold it, and counts less with every
    repetition and in long documents; all scores are whole numbers. Equal
    scores are ranked by the smaller id. Null texts hold no terms. Repeated
    documents take a rank each, and repeated items are ranked each. Documents
    without an id count in the statistics but are never returned.
    """
    keyed = stored(items.select(F.monotonically_increasing_id().alias("key"), F.col(item_id_col).alias("item_id"),
                                F.col(item_text_col).cast("binary").alias("text")), "items")
    n, size = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    found = None
    for i in range(blocks):
        block = [(row.key, terms_of(row.text)) for row in
                 keyed.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == i).select("key", "text").toLocalIterator()]
        best = _search_block(docs, [(key, terms) for key, terms in block if terms], most, id_col, text_col)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(keyed.select("key", "item_id"), "key").select("item_id", "rank", "doc_id", "score")
