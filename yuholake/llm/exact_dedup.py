"""Exact duplicate texts, found with a Bloom filter in two passes.

The first pass hashes every text and counts how often each slot of the filter
is hit; slots hit at least twice stay set. In the second pass, a text of which
any slot is clear cannot have a copy, so its row goes straight through. Only
the remaining rows are shuffled and grouped, by their full SHA-256.

Where whole documents are filtered, the first filter only ever meets digests.
The documents meet a second one, made of the texts that do have copies: single
texts pass it however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
N_SLOTS = 2
SLOTS_PER_ROW = 32
# Bits of one row of the filter table: the size of Spark's bitmap aggregates.
SEGMENT_BITS = 32768
# A filter is broadcast: 128 MB at most. Beyond some forty million texts (the second
# filter: texts with copies) more single ones take the shuffle, which costs time but no result.
MAX_FILTER_BITS = 1 << 30
# Texts with more copies than this, and than this share of all rows, are joined without a shuffle.
MANY_COPIES, MANY_COPIES_SHARE = 1000, 1e-5


def text_sha256(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def _slots(digest: str, filter_bits: int) -> list[Column]:
    """The filter slots of a digest."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(filter_bits)) for i in range(N_SLOTS)]


def filter_size(n_rows: int) -> int:
    """Bits of the filter for so many rows, a power of two within fixed bounds."""
    return min(MAX_FILTER_BITS, max(SEGMENT_BITS, 1 << (n_rows * SLOTS_PER_ROW).bit_length()))


def repeated_filter(digests: DataFrame, digest: str, filter_bits: int) -> DataFrame:
    """(segment, bits): the slots that at least two rows hit, as 4 KB bitmaps."""
    hit = (digests.select(F.explode(F.array_distinct(F.array(*_slots(digest, filter_bits)))).alias("slot"))
           .groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return (hit.groupBy(F.floor(F.col("slot") / SEGMENT_BITS).alias("segment"))
            .agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(SEGMENT_BITS))).alias("bits")))


def filter_of(digests: DataFrame, digest: str, filter_bits: int) -> DataFrame:
    """(segment, bits): the slots of all ``digests``, as 4 KB bitmaps."""
    return (digests.select(F.explode(F.array(*_slots(digest, filter_bits))).alias("slot"))
            .groupBy(F.floor(F.col("slot") / SEGMENT_BITS).alias("segment"))
            .agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(SEGMENT_BITS))).alias("bits")))


def maybe_repeated(rows: DataFrame, digest: str, repeated: DataFrame, filter_bits: int,
                   flag: str) -> DataFrame:
    """Add the column ``flag``: whether all slots of the row's digest are set."""
    found, every = rows, F.lit(True)
    for i, slot in enumerate(_slots(digest, filter_bits)):
        segment, bits = f"_segment{i}", f"_bits{i}"
        at = F.pmod(slot, F.lit(SEGMENT_BITS))
        # Bounded by MAX_FILTER_BITS, whatever the number of rows.
        part = F.broadcast(repeated.select(F.col("segment").alias(segment), F.col("bits").alias(bits)))
        found = found.join(part, F.floor(slot / SEGMENT_BITS) == F.col(segment), "left")
        byte = F.conv(F.hex(F.substring(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_set = byte.bitwiseAND(F.pow(F.lit(2), F.pmod(at, F.lit(8))).cast("int")) > 0
        every = every & F.coalesce(is_set, F.lit(False))
    return found.withColumn(flag, every).select(*[rows[c] for c in rows.columns], flag)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): one row per document.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. ``keep_id`` is the largest id of the equal texts and ``kept`` marks
    its row. Repeated rows count in ``group_size`` and are marked alike. A
    null id is smaller than any other.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_sha256(text_col).alias("text_sha256")),
                     "text_digests")
    n = digests.count()
    bits = filter_size(n)
    repeated = stored(repeated_filter(digests, "text_sha256", bits), "repeated_texts")
    flagged = maybe_repeated(digests, "text_sha256", repeated, bits, "maybe")
    single = flagged.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    rest = flagged.where("maybe").drop("maybe")
    groups = stored(rest.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                    "equal_texts")
    # A text with very many copies would fill one task of a join by text. There are never more than
    # 1 / MANY_COPIES_SHARE such texts, so their groups go to the rows instead.
    many = F.col("group_size") > max(MANY_COPIES, MANY_COPIES_SHARE * n)
    large = F.broadcast(groups.where(many))
    found = (single.unionByName(rest.join(large, "text_sha256"))
             .unionByName(rest.join(large, "text_sha256", "left_anti").join(groups.where(~many), "text_sha256")))
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts one row with the largest id stays.

    Rows keep their columns, whatever these are called, and rows whose text
    cannot have a copy are never shuffled. Of rows that tie in text and id, one
    stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_sha256(text_col).alias("sha256"))
    digests = stored(rows.select("id", "sha256"), "text_digests")
    bits = filter_size(digests.count())
    repeated = stored(repeated_filter(digests, "sha256", bits), "repeated_texts")
    copied = stored(maybe_repeated(digests, "sha256", repeated, bits, "maybe").where("maybe")
                    .groupBy("sha256").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sha256"), "copied_texts")
    bits = filter_size(copied.count())
    known = stored(filter_of(copied, "sha256", bits), "copied_filter")
    # Single texts that pass the second filter by chance are among those to keep.
    keep = (maybe_repeated(digests, "sha256", known, bits, "maybe").where("maybe")
            .groupBy(F.col("sha256").alias("keep_sha256")).agg(F.max("id").alias("keep_id")))
    flagged = maybe_repeated(rows, "sha256", known, bits, "maybe")
    chosen = (flagged.where("maybe")
              .join(keep, (F.col("sha256") == F.col("keep_sha256")) & F.col("id").eqNullSafe(F.col("keep_id")), "left_semi")
              .dropDuplicates(["sha256"]))
    return flagged.where(~F.col("maybe")).select("row.*").unionByName(chosen.select("row.*"))
