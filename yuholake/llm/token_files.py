"""Token files: whole texts as token ids, packed with one shared frequency table.

A token folder is a Parquet data set with a row per block, in ascending order
of document id. A block names its documents and their lengths and holds their
ids, rANS-coded in segments that carry their own start states and checksums
(see ``rans``). Files are committed by Spark's own writer, so they can live in
any store that Spark writes to and a lost task leaves nothing behind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yuholake.llm.byte_bpe import TO_CHARACTERS, Remembered
from yuholake.llm.rans import Coder, scaled_frequencies
from yuholake.llm.storage import stored

# A block closes with the document that brings it to this many ids. A document is never cut,
# so the longest one, which its text's row holds whole as well, bounds the largest block.
BLOCK_TOKENS = 1 << 20
# Distinct words whose ids a worker remembers.
REMEMBERED = 500_000
# ASCII punctuation (but for apostrophes) between a letter and white space makes tokens of its own.
# Letters are those of ASCII and Latin-1, in UTF-8. The pattern begins with the punctuation, which
# is searched for much faster than what lies before it.
PUNCTUATION = rb"[!-&(-/:-@\[-`{-~]"
WORD_END = re.compile(PUNCTUATION + rb"(?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))" + PUNCTUATION
                      + rb"*(?=[ \t\n\r\x0b\x0c]|$)")


# First bytes, in UTF-8, of the marks that combine with the letter before them.
COMBINING = b"\xcc", b"\xcd"


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and drops white space.

    Words between ASCII white space are encoded apart, each distinct one only once.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known = Remembered(lambda word: np.array(self._word_ids(word), self.id_type).tobytes(), REMEMBERED)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian integers of ``id_type``."""
        # Lower-casing could make a special token, or a letter that combines with its mark where the capital does not.
        if b"<|" not in text and COMBINING[0] not in text and COMBINING[1] not in text:
            text = WORD_END.sub(rb" \g<0>", text.lower())
        return b"".join(map(self.known.__getitem__, text.split()))

    def _word_ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Nothing to normalise or split: only merges are left to do.
            return [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(TO_CHARACTERS))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with what it has seen for a worker's next task."""
    return WordEncoder(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(id, tokens): the ids of each whole text and ``end_id``, as integers of the encoder's ``id_type``.

    The tokenizer must drop white space. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.id_type).tobytes()
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                tokens = [encoder.encode(t.as_py() or b"") + end for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())],
                                                 names=["id", "tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id long, tokens binary"))


def token_counts(tokens: DataFrame, id_type: str) -> DataFrame:
    """(token, n) over all documents; counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), id_type)
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    return tokens.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenize ``docs`` and write them to the folder ``path``, which must not exist yet."""
    tokens = stored(tokenize(docs, tokenizer_file, end_id, id_col, text_col), "tokens")
    # At most one row per entry of the vocabulary.
    id_type = word_encoder(tokenizer_file).id_type
    counts = token_counts(tokens, id_type).toPandas()
    by_token = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    by_token[counts["token"]] = counts["n"]
    frequencies = scaled_frequencies(by_token)
    spark = docs.sparkSession
    spark.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(
        f"{path}/table")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, start, width = Coder(frequencies), TaskContext.get().partitionId(), 0, int(id_type[-1])
        ids: list[int | None] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            data = coder.encode(np.frombuffer(b"".join(texts), id_type))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "start": start, "ids": ids, "lengths": [len(t) // width for t in texts],
                "data": data}], pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(pa.int64())),
                                           ("lengths", pa.list_(pa.int64())), ("data", pa.binary())]))

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                texts.append(text.as_py())
                size += len(texts[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, size, ids, texts = start + size, 0, [], []
        if ids:
            yield block()

    (tokens.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(pack, "shard int, start long, ids array<long>, lengths array<long>, data binary")
     .write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, tokens) per document of a token folder, blocks decoded in parallel.

    ``start`` counts the ids of all documents before it, ``tokens`` holds the
    ids as little-endian 32-bit integers. A damaged block is an error.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    table = np.frombuffer(spark.read.parquet(f"{path}/table").first()["frequencies"], "<u4").astype(np.int64)
    # One row per written file: the ids in the files before it.
    sizes = (blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
             .groupBy("shard").agg(F.sum("n").alias("n")))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for row in range(len(batch)):
                start, ids, lengths, data = (batch.column(i)[row] for i in range(4))
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                found = coder.decode(data.as_py()).astype("<u4")
                tokens = [found[e - n:e].tobytes() for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.as_py(), pa.int64()), pa.array(start.as_py() + ends - lengths),
                     pa.array(tokens, pa.binary())], names=["id", "start", "tokens"])

    return (blocks.join(F.broadcast(bases), "shard")
            .select((F.col("start") + F.col("base")).alias("start"), "ids", "lengths", "data")
            .mapInArrow(unpack, "id long, start long, tokens binary"))
