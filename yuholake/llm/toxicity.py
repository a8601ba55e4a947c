"""Toxicity scores from a classifier that does not lean on identity terms.

A logistic model over words and their letter groups is fitted to labelled
documents. For every training text that names a group of people, the same text
with another group in its place is scored too, and any change of the score is
penalised. So the model cannot learn a group's name as a sign of toxicity from
the company it keeps in the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

WORD = re.compile(r"\w+")
# Letter groups of a word with its start marked: they carry over to unseen forms of a word.
GROUP_LETTERS = 5
# Terms for people that may take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "deaf", "blind", "autistic"))
# Distinct words whose features a worker remembers.
CACHED_WORDS = 300_000


def word_features(word: str) -> tuple[str, ...]:
    """The features of a lower-cased word: itself and its letter groups."""
    marked = f"<{word}"
    groups = {marked[i:i + GROUP_LETTERS] for i in range(len(marked) - GROUP_LETTERS + 1)}
    return (f"{word}>", *groups)


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with each identity term replaced by the next of its kind."""
    change = {a: b for kind in terms for a, b in zip(kind, (*kind[1:], kind[0]))}
    return {change.get(w, w) for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, and the intercept."""

    weights: dict[str, float]
    intercept: float


def _feature_counts(texts: DataFrame) -> DataFrame:
    """(feature, toxic, clean): in how many texts of (text, toxic) a feature occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update({f for w in words_of(text) for f in word_features(w)})
            features = list(toxic | clean)
            yield pd.DataFrame({"feature": features, "toxic": [toxic[f] for f in features],
                                "clean": [clean[f] for f in features]})

    return (texts.select("text", "toxic").mapInPandas(count, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _chosen_features(texts: DataFrame, n_toxic: int, n_clean: int, n_features: int) -> dict[str, float]:
    """The features whose share among toxic and clean texts differs most surely, by log-likelihood ratio.

    Each comes with the logarithm of how much more common it is in toxic texts.
    """
    toxic, clean = F.col("toxic").cast("double"), F.col("clean").cast("double")
    share = (toxic + clean) / (n_toxic + n_clean)

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    gain = (part(toxic, share * n_toxic) + part(n_toxic - toxic, (1 - share) * n_toxic)
            + part(clean, share * n_clean) + part(n_clean - clean, (1 - share) * n_clean))
    # Only signs of toxicity: what clean texts have more of says little about a long text.
    rows = (_feature_counts(texts).where((toxic >= 3) & (toxic / n_toxic > clean / n_clean))
            .orderBy(gain.desc(), "feature").limit(n_features).collect())
    return {r["feature"]: float(np.log((r["toxic"] + 0.5) / (n_toxic + 1) * (n_clean + 1) / (r["clean"] + 0.5)))
            for r in rows}


def _examples(texts: DataFrame, features: list[str], terms: tuple[tuple[str, ...], ...]) -> pd.DataFrame:
    """Per text: its label, and the numbers of its features as written and with identity terms swapped."""
    number = {f: i for i, f in enumerate(features)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[sorted({number[f] for w in words for f in word_features(w) if f in number})
                      for words in (own, swapped(own, terms))] for own in map(words_of, batch["text"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "own": [f[0] for f in found], "other": [f[1] for f in found]})

    return texts.select("text", "toxic").mapInPandas(run, "toxic int, own array<int>, other array<int>").toPandas()


def _matrix(rows: pd.Series, scales: np.ndarray) -> np.ndarray:
    found = np.zeros((len(rows), len(scales)), np.float32)
    for i, numbers in enumerate(rows):
        found[i, numbers] = scales[numbers]
    return found


def fit_weights(own: np.ndarray, other: np.ndarray, toxic: np.ndarray, swap_penalty: float,
                ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus ``swap_penalty`` times the squared change of a text's logit by a swap.

    Adam on all examples; both classes weigh the same.
    """
    change = (own - other)[np.any(own != other, axis=1)]
    toxic = toxic.astype(np.float32)
    balance = np.where(toxic > 0, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())).astype(np.float32)
    x = np.c_[own, np.ones(len(own), np.float32)]
    w, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((score - toxic) * balance)
        slope[:-1] += ridge * w[:-1]
        if len(change):
            slope[:-1] += 2 * swap_penalty * change.T @ (change @ w[:-1]) / len(change)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        w -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_rows: int = 12_000, n_features: int = 1_000, swap_penalty: float = 1.0,
        identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to the labelled documents.

    At most ``max_rows`` of them are used, half of them toxic if there are as
    many, chosen by a hash of the id; that bounds what the model is fitted on.
    Rows without a label (0 or 1) are ignored. Without examples of both kinds
    the model gives every text the score 0.
    """
    order = F.xxhash64("_id")
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
             .where(F.col("toxic").isin(0, 1) & F.col("_id").isNotNull()).dropDuplicates(["_id"]))
    sample = (known.where("toxic = 1").orderBy(order, "_id").limit(max_rows // 2)
              .unionByName(known.where("toxic = 0").orderBy(order, "_id").limit(max_rows - max_rows // 2)))
    # Bounded by max_rows.
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(sample), "_id").select("text", "toxic"), "labelled_texts")
    n = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return ToxicityModel({}, -30.0)
    terms = {f for kind in identity_terms for term in kind for f in word_features(term)}
    # Features weigh by how telling they are alone, so that one rare but sure sign is enough.
    scale_of = {f: 1.0 for f in sorted(terms)} | _chosen_features(texts, n[1], n[0], n_features)
    features, scales = list(scale_of), np.array(list(scale_of.values()), np.float32)
    examples = _examples(texts, features, identity_terms)
    weights, intercept = fit_weights(_matrix(examples["own"], scales), _matrix(examples["other"], scales),
                                     examples["toxic"].to_numpy(float), swap_penalty)
    return ToxicityModel({f: float(w) for f, w in zip(features, weights * scales) if abs(w) > 1e-3}, intercept)


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the score, from 0 to 1, of a text column. Null scores as an empty text."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, known = model.weights, {}
        for batch in texts:
            logits = np.empty(len(batch))
            for i, text in enumerate(batch):
                words = words_of(text.as_py())
                new = words.difference(known)
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = words
                for word in new:
                    known[word] = tuple(f for f in word_features(word) if f in weights)
                features = {f for found in map(known.__getitem__, words) if found for f in found}
                logits[i] = model.intercept + sum(weights[f] for f in sorted(features))
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return docs.where(scorer(model)(F.col(text_col)) < threshold)
