"""Short codes for embeddings: product quantization with integer codebooks.

Every vector is cut into equal parts, and each part is replaced by the number
of its nearest entry in that part's codebook. Entries are found by Orchard's
search: every entry keeps the others sorted by distance, and a point that finds
a nearer entry goes on in that entry's list. Once a list is further away than
twice the point's present distance, the triangle inequality says that nothing
nearer is left. All arithmetic is on integers, so results never depend on the
order in which tasks end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components are held within this, so that squared distances fit a long.
LARGEST = 1 << 20
# Neighbours that a point looks at before it moves on to a nearer entry.
STEP = 32


def complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong, F.lit(False))


def scaled(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Integer components, a row per vector; shorter vectors are filled up with zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return found


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance.

    Points at the same entry go through its list together. All values are whole
    numbers below 2 ** 53, which floating-point products keep exactly.
    """
    points, entries = points.astype(np.float64), entries.astype(np.float64)
    sizes, norms = (points ** 2).sum(axis=1), (entries ** 2).sum(axis=1)
    twice = 2 * entries
    gaps = norms[:, None] - twice @ entries.T + norms
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, neighbours, axis=1)
    best, error = np.zeros(len(points), np.int64), sizes - points @ twice[0] + norms[0]
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    started = np.zeros(len(points), bool)
    live = np.arange(len(points))
    while len(live):
        live = live[np.argsort(best[live] * 2 + started[live], kind="stable")]
        place = best[live] * 2 + started[live]
        here, marks, stays = points[live], visited[live], np.zeros(len(live), bool)
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(live)]
        for low, high in zip(edges, edges[1:]):
            group, entry, later = live[low:high], place[low] >> 1, place[low] & 1
            reach = int(np.searchsorted(gaps[entry], 4 * error[group].max(), side="right"))
            # The nearest neighbours first; only points that stay here need the rest of the list.
            stop = reach if later else min(reach, STEP)
            met = np.sort(neighbours[entry, STEP if later else 0:stop])
            met = met[~marks[low:high].all(axis=0)[met]]
            nearer = np.zeros(len(group), bool)
            if len(met):
                marks[low:high, met] = True
                away = here[low:high] @ twice[met].T
                np.subtract(norms[met], away, out=away)
                column = away.argmin(axis=1)
                least, found = away[np.arange(len(group)), column] + sizes[group], met[column]
                nearer = (least < error[group]) | ((least == error[group]) & (found < entry))
                best[group[nearer]], error[group[nearer]] = found[nearer], least[nearer]
            started[group] = ~nearer
            stays[low:high] = stop < reach
        visited[live] = marks
        live = live[stays]
    return best, error.astype(np.int64)


def _totals(books: np.ndarray):
    """Task function: how many parts each entry is nearest to, and the sums of their components."""
    parts, k, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, k), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            rows = scaled(batch.column(0), parts * width).reshape(-1, parts, width)
            for part in range(parts):
                entry, _ = nearest(rows[:, part], books[part])
                counts[part] += np.bincount(entry, minlength=k)
                np.add.at(sums[part], entry, rows[:, part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return run


def fit_codebooks(rows: DataFrame, width: int) -> np.ndarray:
    """Codebooks (parts x entries x components) for complete vectors (id, vector).

    They start as the parts of the vectors with the smallest ids, and every
    round moves each entry to the mean of the parts nearest to it.
    """
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    start = scaled(first.column(0).combine_chunks(), width * PARTS)
    books = np.ascontiguousarray(start.reshape(-1, PARTS, width).swapaxes(0, 1))
    for _ in range(ROUNDS):
        totals = (rows.select("vector").mapInArrow(_totals(books), "part int, entry int, n long, sums array<long>")
                  .groupBy("part", "entry")
                  .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
        books = books.copy()
        # A row per entry, whatever the number of vectors.
        for total in totals.collect():
            books[total.part, total.entry] = np.array(total.sums, np.int64) // total.n
    return books


def _encode(books: np.ndarray):
    """Task function: the code of each vector and its squared distance from what the code stands for."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(batch.column(2), parts * width).reshape(-1, parts, width)
            found = [nearest(rows[:, part], books[part]) for part in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], names=["id", "label", "code", "error"])

    return run


def codebooks_text(books: np.ndarray) -> str:
    """All components in the order of part, entry and position, with commas between them."""
    return ",".join(map(str, books.reshape(-1).tolist()))


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256): one row per complete vector.

    ``code`` has two hexadecimal digits per part; ``error`` is the squared
    distance between the scaled vector and its entries, and ``label_error`` its
    sum over the label (nulls are one label). Rows without a vector, or with a
    null or non-finite component, are left out. Repeated rows and ids are coded
    one by one. Vectors of other lengths are filled up with zeros to the
    longest one, and components beyond 1,024 either way count as 1,024.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector")).where(complete("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    books = fit_codebooks(rows, max(1, -(-longest // PARTS)))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = stored(rows.mapInArrow(_encode(books), f"id {types['id']}, label {types['label']}, code string, error long"),
                   "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(codebooks_text(books).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
