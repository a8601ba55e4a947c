"""Sentences that reports add or drop, and the search over disclosure texts."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

import pytest

from tests.conftest import data_dir
from yuholake.jobs import growth
from yuholake.operators.disclosures import disclosure_changes, disclosure_search

TEXTS = "edinetCode string, filerName string, periodEnd date, docID string, element_id string, text string"


def _texts(spark, rows):
    # Reports and their texts are made up for the test.
    return spark.createDataFrame([(c, c, dt.date(y, 3, 31) if y else None, d, e, t) for c, y, d, e, t in rows], TEXTS)


def test_sentences_added_and_removed(spark):
    texts = _texts(spark, [
        ("E1", 2023, "D1", "RiskTextBlock", "為替。\r\n 金利。　金利。災害"),
        ("E1", 2023, "D0", "RiskTextBlock", "古い版。"),                      # a lesser docID of the same period
        ("E1", 2024, "D2", "OtherTextBlock", "一度だけ。"),                   # 2024 lacks the element
        ("E1", 2025, "D3", "RiskTextBlock", "金利。為替。"),
        ("E1", 2025, "D3", "RiskTextBlock", "災害。"),                        # a second text of the element
        ("E1", 2026, "D4", "RiskTextBlock", "　\t"),                      # holds the element, says nothing
        ("E1", None, "D5", "RiskTextBlock", "期間なし。")])
    got = {tuple(str(v) for v in r) for r in disclosure_changes(texts).collect()}
    first, second = ("2025-03-31", "2023-03-31", "D3", "D1"), ("2026-03-31", "2025-03-31", "D4", "D3")
    assert got == {("E1", "RiskTextBlock", *first, "removed", "災害"), ("E1", "RiskTextBlock", *first, "added", "災害。"),
                   *[("E1", "RiskTextBlock", *second, "removed", s) for s in ("金利。", "為替。", "災害。")]}


def test_sentences_shared_by_texts_of_a_report_change_once(spark):
    texts = _texts(spark, [
        ("E1", 2023, "D1", "A", "始め。残る。残る。"), ("E1", 2023, "D1", "A", "残る。始め。"), ("E1", 2023, "D1", "A", None),
        ("E1", 2024, "D2", "A", "残る。"), ("E1", 2024, "D2", "A", "残る。途中。"), ("E1", 2024, "D2", "A", "途中。"),
        ("E1", 2025, "D3", "A", "始め。残る。"), ("E1", 2025, "D3", "A", "始め。"),
        (None, 2023, "D4", "A", "会社なし。"), (None, 2024, "D5", "A", "別。"), ("E1", 2024, "D2", None, "要素なし。")])
    got = sorted((r.docID, r.previous_docID, r.change, r.sentence) for r in disclosure_changes(texts).collect())
    assert got == sorted([("D2", "D1", "removed", "始め。"), ("D2", "D1", "added", "途中。"),
                          ("D3", "D2", "removed", "途中。"), ("D3", "D2", "added", "始め。")])
    assert disclosure_changes(texts.limit(0)).count() == 0


def test_sentences_are_sent_on_as_they_are_cut(spark):
    plan = disclosure_changes(_texts(spark, [("E1", 2024, "D1", "A", "x")]))._jdf.queryExecution().executedPlan().toString()
    # Whatever gathers or sorts sentences before the shuffle would hold all of a task's.
    before_shuffle = re.search(r"Exchange hashpartitioning\([^)]*sentence#.*?Generate", plan, re.DOTALL).group()
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle, plan


def _form(text):
    return "".join(c for c in unicodedata.normalize("NFKC", text).lower() if not c.isspace())


def _plain_search(rows, queries, k):
    """The definition, text by text."""
    newest = {}
    for r in sorted(rows, key=lambda r: (r["periodEnd"] is not None, r["periodEnd"] or dt.date.min, r["docID"], r["element_id"])):
        newest[r["text"]] = r
    grams = {t: Counter(a + b for a, b in zip(_form(t), _form(t)[1:])) for t in newest}
    mean = sum(sum(g.values()) for g in grams.values()) / len(grams)
    out = []
    for q in queries:
        scores = []
        for text, g in grams.items():
            score = 0.0
            for term in {a + b for a, b in zip(_form(q), _form(q)[1:])}:
                n = sum(term in other for other in grams.values())
                f = g[term]
                score += math.log(1 + (len(grams) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * sum(g.values()) / mean))
            if score:
                scores.append((-round(score, 6), text.encode()))
        out += [(q, i + 1, -s, newest[t.decode()]["docID"], newest[t.decode()]["element_id"], t.decode())
                for i, (s, t) in enumerate(sorted(scores)[:k])]
    return out


def _found(df):
    return [(r.query, r["rank"], r.score, r.docID, r.element_id, r.text) for r in df.orderBy("query", "rank").collect()]


def _same(got, expected):
    expected = sorted(expected)
    assert [g[:2] + g[3:] for g in got] == [e[:2] + e[3:] for e in expected]
    assert all(math.isclose(g[2], e[2], abs_tol=2e-6) for g, e in zip(got, expected))


def test_search_ranks_as_defined(spark):
    texts = _texts(spark, [
        ("E1", 2024, "D1", "A", "為替リスクと金利"), ("E2", 2025, "D2", "A", "為替リスクと金利"),   # one text, two reports
        ("E3", None, "D9", "A", "為替リスクと金利"), ("E4", 2024, "D3", "A", "ｶﾜｾ RISK"),
        ("E5", 2024, "D4", "A", "ああああ為替"), ("E6", 2024, "D5", "A", "無関係"), ("E7", 2024, "D6", "A", "x"),
        *[("E8", 2024, f"T{i}", "A", f"同点{c}") for i, c in enumerate("えうい")]])
    queries = ["為替リスク", "あああ", "risk", "同点", "一", "ない言葉"]
    rows = texts.collect()
    for k in (2, 10):
        _same(_found(disclosure_search(texts, queries, k)), _plain_search(rows, queries, k))
    one, other = (disclosure_search(texts, [q]).drop("query").orderBy("rank").collect() for q in ("risk", " Ｒi　ＳK"))
    assert one == other and len(one) == 1


def test_search_without_texts_or_terms(spark):
    texts = _texts(spark, [("E1", 2024, "D1", "A", "x")])
    assert disclosure_search(texts, ["為替"]).count() == 0
    assert disclosure_search(texts.limit(0), ["為替"]).count() == 0
    assert disclosure_search(texts, ["x"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_over_reports(spark, data_root, folder):
    path = data_dir(data_root, folder)
    texts = growth.disclosure_text_table(spark, path)
    _same(_found(growth.disclosure_search(spark, path)), _plain_search(texts.collect(), growth.SEARCHED, 10))
