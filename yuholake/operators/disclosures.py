"""What companies write in their reports: sentences that come and go, and search by question.

Both work on the table of disclosure texts, one row per report, element and
text. Texts are long, so they are moved as seldom as possible: a search ranks
by digests and fetches the texts of its hits only.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yuholake.session import ensure_checkpoint_dir

# A sentence ends after its full stop or at a line break.
_SENTENCE = "[^。\r\n]+。?|。"
_AROUND = " 　\t"
# BM25: how fast repeats of a term stop counting, and how much a text's length does.
SATURATION, LENGTH_SHARE = 1.2, 0.75
SCORE_DIGITS = 6


def sentences(text: str) -> Column:
    """The sentences of a text without the spaces around them; empty ones are left out."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_SENTENCE), F.lit(0)), lambda s: F.btrim(s, F.lit(_AROUND)))
    return F.filter(found, lambda s: s != "")


def disclosure_changes(texts: DataFrame) -> DataFrame:
    """Sentences that a report adds to an element, or drops from it, against the company's report before.

    A report is compared with the last earlier one that holds the element.
    Reports without a period end are left out; of several with one period end
    the greatest docID counts. Every sentence of a text is sent once, to where
    all reports that hold it meet. There they are put in order, so that each is
    compared with the holder before and after it and no list of them is kept.
    """
    element = ["edinetCode", "element_id"]
    dated = texts.where(F.col("periodEnd").isNotNull()).select(*element, "periodEnd", "docID", "text")
    in_order = Window.partitionBy(*element).orderBy("periodEnd")
    held = dated.select(*element, "periodEnd", "docID").distinct()
    chosen = held.groupBy("edinetCode", "periodEnd").agg(F.max("docID").alias("docID"))
    report = F.struct("periodEnd", "docID")
    reports = (held.join(chosen, ["edinetCode", "periodEnd", "docID"], "left_semi")
               .select("*", F.lag(report).over(in_order).alias("before"), F.lead(report).over(in_order).alias("after"))
               .where("before IS NOT NULL OR after IS NOT NULL"))
    holders = (dated.join(reports, [*element, "periodEnd", "docID"])
               .select(*element, report.alias("this"), "before", "after", F.explode(F.array_distinct(sentences("text"))).alias("sentence")))
    same_sentence = Window.partitionBy(*element, "sentence").orderBy("this")

    def change(kind: str, later: str, earlier: str, other: str, holder: str) -> Column:
        # The holder can be this report itself, by another of its texts, which then stands for both.
        absent = F.col(other).isNotNull() & ~F.coalesce(F.col(holder).isin(F.col(other), F.col("this")), F.lit(False))
        return F.when(absent, F.struct(F.lit(kind).alias("change"), F.col(later).alias("later"), F.col(earlier).alias("earlier")))

    changes = F.array(change("added", "this", "before", "before", "holder_before"),
                      change("removed", "after", "this", "after", "holder_after"))
    return (holders.select("*", F.lag("this").over(same_sentence).alias("holder_before"), F.lead("this").over(same_sentence).alias("holder_after"))
            .select(*element, "sentence", F.explode(F.array_compact(changes)).alias("c"))
            .select(*element, F.col("c.later.periodEnd").alias("periodEnd"),
                    F.col("c.earlier.periodEnd").alias("previous_periodEnd"), F.col("c.later.docID").alias("docID"),
                    F.col("c.earlier.docID").alias("previous_docID"), F.col("c.change").alias("change"), "sentence"))


def search_form(text: str) -> str:
    """A text as it is searched: one width and case, without white space."""
    return "".join(unicodedata.normalize("NFKC", text).lower().split())


def _terms(query: str) -> list[str]:
    """The different pairs of neighbouring characters in a query."""
    form = search_form(query)
    return sorted({form[i:i + 2] for i in range(len(form) - 1)})


def _term_counts(texts: DataFrame, terms: list[str]) -> DataFrame:
    """``texts`` with the number of all terms of each text and how often it holds each of ``terms``, without the text."""
    # A pair of two equal characters can overlap itself, which str.count would miss.
    overlapping = {t: re.compile(f"(?={re.escape(t)})") for t in terms if t[0] == t[1]}

    def occurrences(form: str) -> list[int]:
        return [sum(1 for _ in overlapping[t].finditer(form)) if t in overlapping else form.count(t) for t in terms]

    @F.pandas_udf("length int, counts array<int>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            forms = batch.map(search_form)
            yield pd.DataFrame({"length": [max(len(f) - 1, 0) for f in forms], "counts": [occurrences(f) for f in forms]})

    return texts.withColumn("_found", measure("text")).select(
        *[c for c in texts.columns if c != "text"], "_found.length", "_found.counts")


def disclosure_search(texts: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` texts that answer each query best, by BM25 over pairs of neighbouring characters.

    Pairs need no dictionary to find words in Japanese. Case, width and white
    space don't matter. A text that several reports hold counts once and is
    shown with the newest. Texts without any of a query's pairs are never
    returned; equal scores are ordered by text. Only the scores of all texts
    are shuffled, under a digest of the text.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    queries = list(dict.fromkeys(queries))
    terms = sorted({t for q in queries for t in _terms(q)})
    shown = ["edinetCode", "filerName", "docID", "element_id"]
    digest = F.sha2("text", 256)
    newest = F.max(F.struct(F.col("periodEnd").isNotNull(), "periodEnd", "docID", "element_id", "edinetCode", "filerName"))
    # Written once: the sums over all texts come before the first score.
    measured = (_term_counts(texts.select(*shown, "periodEnd", digest.alias("digest"), "text"), terms)
                .groupBy("digest").agg(newest.alias("report"), F.any_value("length").alias("length"),
                                       F.any_value("counts").alias("counts")).checkpoint())
    total = measured.agg(F.count("*").alias("texts"), F.avg("length").alias("mean"),
                         F.array(*[F.count_if(F.get("counts", F.lit(i)) > 0) for i in range(len(terms))]).cast("array<long>").alias("holding")).first()
    rarity = {t: math.log(1 + (total.texts - n + 0.5) / (n + 0.5)) for t, n in zip(terms, total.holding)}
    weights = [F.struct(F.lit(q).alias("query"), F.array(*[F.lit(rarity[t] if t in _terms(q) else 0.0) for t in terms]).cast("array<double>").alias("weights"))
               for q in queries]
    if not terms or not total.mean:
        weights = []
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total.mean or 1.0))
    score = F.aggregate(F.zip_with("weights", "counts", lambda w, f: w * (SATURATION + 1) * f / (f + damping)),
                        F.lit(0.0), lambda total, part: total + part)
    asked = F.array(*weights) if weights else F.array().cast("array<struct<query string, weights array<double>>>")
    scored = (measured.select("digest", "report", "length", "counts", F.inline(asked))
              .select("query", "digest", "report", score.alias("exact")).where("exact > 0")
              .select("query", "digest", "report", F.round("exact", SCORE_DIGITS).alias("score")))
    # Ties at the last place are settled by the texts, so all of them are fetched.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    last = (scored.select("query", "score", place.alias("place")).where(F.col("place") <= k)
            .groupBy("query").agg(F.min("score").alias("last")))
    hits = scored.join(F.broadcast(last), "query").where("score >= last").select("query", "digest", "report", "score")
    found = texts.select(digest.alias("digest"), "text").join(hits.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "text"))
    return hits.join(found, "digest").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query", "rank", "score", *[F.col(f"report.{c}").alias(c) for c in shown], "text")
