"""Log-probability of documents under a lattice of words and subword pieces.

A word is either a unit known from the training documents, or it is spelled
from the pieces of an existing vocabulary. Its probability sums over all of
these readings: a forward recursion in log space runs over every way to cut the
word into pieces. Pieces never cross a word's end, so the probability of a
document is the product over its words. What has been read of a document makes
its words likelier to come again, as in a Pólya urn filled with the corpus's
probabilities.

The pieces' weights start from the vocabulary's own scores and are updated by
the words of the training documents, each counted once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

# The end of a document is a token of its own; no word is empty.
END = b""
# Stands before the first piece of a word; no word contains white space.
START = "\n"
# How many occurrences the vocabulary's own scores count for, all pieces together.
PRIOR = 100.0
# Tokens that a document must hold for its own counts to weigh as much as the corpus.
CONCENTRATION = 2000.0
# Words counted in a task before they are handed on.
COUNTED = 1 << 18
# Words whose scores every task holds, and the longest of them in bytes; rarer ones are joined.
FREQUENT = 1 << 17
FREQUENT_BYTES = 64


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text_col: str, learn: Column) -> DataFrame:
    """(word, total, known): occurrences in all documents and in those to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def rows(learned: bool) -> pa.RecordBatch:
            found = counts[learned]
            counts[learned] = Counter()
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()),
                 pa.array([learned] * len(found), pa.bool_())], names=["word", "n", "learned"])

        for batch in batches:
            for text, learned in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[learned].update(words_of(text.as_py()))
                counts[learned][END] += 1
                if len(counts[learned]) > COUNTED:
                    yield rows(learned)
        yield from (rows(learned) for learned in counts)

    found = (docs.select(F.col(text_col).cast("binary"), F.coalesce(learn, F.lit(False)))
             .mapInArrow(run, "word binary, n long, learned boolean"))
    return found.groupBy("word").agg(F.sum("n").alias("total"),
                                     F.coalesce(F.sum(F.when(F.col("learned"), F.col("n"))), F.lit(0)).alias("known"))


@dataclass(frozen=True)
class Speller:
    """Probabilities of spelling words from pieces.

    ``weights`` holds the log-probability of each piece; those that begin a word
    start with ``START``. ``byte_weights`` are those of the 256 single bytes, for
    characters without a piece, and ``stop`` is that of ending the word.
    """

    weights: dict[str, float]
    byte_weights: list[float]
    stop: float

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, weight in self.weights.items():
            found.add_word(piece, (len(piece), weight))
        found.make_automaton()
        return found

    def log_probability(self, word: bytes) -> float:
        """Of the word, summed over all its segmentations."""
        text = START + word.decode("utf-8", "replace")
        arcs = self.pieces.iter(text)
        bare = [(i, (1, sum(self.byte_weights[b] for b in char.encode())))
                for i, char in enumerate(text) if char not in self.weights]
        if bare:
            arcs = sorted([*arcs, *bare], key=lambda arc: arc[0])
        reached = [0.0] + [-math.inf] * len(text)
        for last, (length, weight) in arcs:
            high, low = reached[last + 1], reached[last + 1 - length] + weight
            if high < low:
                high, low = low, high
            reached[last + 1] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
        return reached[-1] + self.stop


def fit_speller(words: DataFrame, vocabulary: str) -> Speller:
    """Weights of the pieces of a vocabulary file, from its scores and the words (binary ``word``).

    A score is minus the place of the piece in the vocabulary's order of merges;
    how often a piece occurs falls about as its place grows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        counts = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            for ids in model.encode([w.as_py().decode("utf-8", "replace") for w in batch.column(0)], num_threads=1):
                np.add.at(counts, ids, 1)
        piece = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(counts[piece])], names=["piece", "n"])

    # A row per piece of the vocabulary, whatever the number of words.
    seen = {r.piece: r.n for r in words.select("word").mapInArrow(run, "piece long, n long")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    size = model.get_piece_size()
    usable = [i for i in range(size) if not model.is_control(i) and not model.is_unknown(i)]
    # Single bytes carry no order and count as the last.
    prior = {i: 1 / (1 + (size if model.is_byte(i) else -model.get_score(i))) for i in usable}
    scale = PRIOR / sum(prior.values())
    first, later, single = {}, {}, [0.0] * 256
    for i in usable:
        count, piece = seen.get(i, 0) + prior[i] * scale, model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = count
        elif piece.startswith("▁") and "▁" not in piece[1:]:
            first[START + piece[1:]] = count
        elif "▁" not in piece:
            later[piece] = count
    ended = words.count() + 1
    firsts, laters = sum(first.values()), sum(later.values()) + sum(single) + ended
    return Speller({p: math.log(n / firsts) for p, n in first.items()} | {p: math.log(n / laters) for p, n in later.items()},
                   [math.log(n / laters) for n in single], math.log(ended / laters))


@dataclass(frozen=True)
class LatticeModel:
    """``words`` has (word, total, known, base, weight): counts and the log-probabilities of every word."""

    words: DataFrame
    train_tokens: int


def fit(docs: DataFrame, vocabulary: str, learn: Column | None = None, text_col: str = "text") -> LatticeModel:
    """A model of the documents for which ``learn`` holds, or of all.

    The words of the others are weighed too, so that they can be scored.
    ``base`` is the decimal logarithm of a plain word frequency with one added
    to every count; ``weight`` is the natural one of the lattice.
    """
    counts = stored(count_words(docs, text_col, F.lit(True) if learn is None else learn), "word_counts")
    is_word, known = F.col("word") != END, F.col("known")
    n, types, units, once, twice, ends = counts.agg(
        F.coalesce(F.sum("known"), F.lit(0)), F.count_if(known > 0), F.count_if(is_word & (known > 0)),
        F.count_if(is_word & (known == 1)), F.count_if(is_word & (known == 2)),
        F.coalesce(F.sum(F.when(~is_word, known)), F.lit(0))).first()
    # Absolute discounting: what is taken off the known words goes to spelled ones.
    discount = once / (once + 2 * twice) if once else 0.5
    spelled = discount * units + 1
    speller = fit_speller(counts.where(is_word & (known > 0)), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for word, count in zip(batch.column(0), batch.column(2).to_pylist()):
                if word.as_py() == END:
                    weights.append(math.log((ends + 1) / (n + 2)))
                    continue
                weight = math.log(spelled) + speller.log_probability(word.as_py())
                if count:
                    weight = math.log(count - discount + math.exp(weight))
                weights.append(weight - math.log(n + 2))
            base = np.log10((batch.column(2).to_numpy() + 1) / (n + types + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(weights, pa.float64())],
                                             names=["word", "total", "known", "base", "weight"])

    weighed = counts.select("word", "total", "known").mapInArrow(
        run, "word binary, total long, known long, base double, weight double")
    return LatticeModel(stored(weighed, "word_weights"), n)


def frequent_words(words: DataFrame, most: int = FREQUENT) -> dict[bytes, tuple[bool, float, float]]:
    """(known, base, weight) of the words that occur most, ``most`` of them at the most.

    Words are taken by classes of similar frequency, so no sort is needed.
    """
    of_class = F.floor(F.log2("total") * 4)
    short = words.where(F.octet_length("word") <= FREQUENT_BYTES).withColumn("class", of_class)
    least, held = None, 0
    for row in short.groupBy("class").count().orderBy(F.desc("class")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["class"]
    if least is None:
        return {}
    found = short.where(F.col("class") >= least).select("word", F.col("known") > 0, "base", "weight").toArrow()
    return {word: rest for word, *rest in zip(*(column.to_pylist() for column in found.columns))}


def repeated(count: int, weight: float) -> float:
    """Log-weight of ``count`` occurrences of a word in one document, before the document's length counts."""
    first = math.log(CONCENTRATION) + weight
    if count == 1:
        return first
    share = CONCENTRATION * math.exp(weight)
    return first + math.lgamma(count + share) - math.lgamma(1 + share)


def _repeated(count: Column, weight: Column) -> Column:
    """``repeated`` as a column expression."""
    share = CONCENTRATION * F.exp(weight)
    more = F.aggregate(F.sequence(F.lit(1).cast("long"), count - 1), F.lit(0.0), lambda sum_, k: sum_ + F.log(k + share))
    return math.log(CONCENTRATION) + weight + F.when(count > 1, more).otherwise(0.0)


def score_documents(docs: DataFrame, model: LatticeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score): one row per document, logarithms to base 10.

    The documents must be among those the model was fitted with, whether it
    learned from them or not. Null texts count as empty: they hold the end of
    the document alone. Repeated rows and ids are scored one by one.
    """
    frequent = frequent_words(model.words)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["key", "id", "n_tokens", "n_known", "base", "weight", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, rare = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                counts = Counter(words_of(text.as_py()))
                counts[END] = 1
                n_known, base, weight = 0, 0.0, 0.0
                for word, n in counts.items():
                    found = frequent.get(word)
                    if found is None:
                        rare.append((key, word, n))
                        continue
                    n_known += n * found[0]
                    base += n * found[1]
                    weight += repeated(n, found[2])
                n_tokens = counts.total()
                length = math.lgamma(CONCENTRATION + n_tokens) - math.lgamma(CONCENTRATION)
                totals.append((n_tokens, n_known, base, weight - length))
            sums = [pa.array(column, type_) for column, type_ in zip(
                zip(*totals), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))] if totals else []
            if totals:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *sums, pa.nulls(len(totals), pa.binary()),
                     pa.nulls(len(totals), pa.int64())], names=names)
            if rare:
                key, word, n = zip(*rare)
                empty = [pa.nulls(len(rare), a.type) for a in (batch.column(1), *sums)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), *empty, pa.array(word, pa.binary()), pa.array(n, pa.int64())], names=names)

    parts = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"),
                               F.col(text_col).cast("binary").alias("text"))
                   .mapInArrow(run, f"key long, id {kind}, n_tokens long, n_known long, base double, weight double, "
                                    "word binary, n long"), "document_weights")
    rare = (parts.where(F.col("word").isNotNull()).select("key", "word", "n")
            .join(model.words, "word")
            .select("key", F.lit(None).cast(kind).alias("id"), F.lit(None).cast("long").alias("n_tokens"),
                    F.when(F.col("known") > 0, F.col("n")).otherwise(0).alias("n_known"),
                    (F.col("n") * F.col("base")).alias("base"), _repeated(F.col("n"), F.col("weight")).alias("weight")))
    both = parts.where(F.col("word").isNull()).drop("word", "n").unionByName(rare)
    return (both.groupBy("key").agg(F.max("id").alias("id"), F.max("n_tokens").alias("n_tokens"),
                                    F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"),
                                    (F.sum("weight") / math.log(10)).alias("score")).drop("key"))
