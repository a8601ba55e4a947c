"""Document search, vector codes and document likelihood against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from yuholake.llm import jobs, lattice_lm, lexical_search, vector_codes

DOC_SCHEMA = "doc_id long, text string, key string, id int, word string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _documents() -> list[tuple[int | None, str | None]]:
    """Documents made up for the test: copies, ties, nulls, odd characters and a long one."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    made = [(i, " ".join(random.choice(words, 1 + int(random.integers(80)), p=np.arange(60, 0, -1) / 1830)))
            for i in range(400)]
    return [*made, (400, made[3][1]), (401, made[3][1].upper()), (402, made[3][1]), (402, made[3][1]), (403, None),
            (404, ""), (405, "É-w3_É\x85w3  w3"), (406, "w1,w1;W1 " * 5000), (None, "w5 w6 w7"), (407, " \t\n"),
            (408, "a\x00b w59 w59")]


def _score_items(docs, items, most=20):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    found = [(i, Counter(re.findall(pattern, _lower(t)))) for i, t in docs]
    total, terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    held = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in found:
            m = 75 + (25 * counts.total() * total) // max(1, terms)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in re.findall(pattern, _lower(text)) if counts[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("leaf,tree,block", [(64, 1 << 14, 2048), (2, 150, 3), (1, 40, 2048)])
def test_search_finds_the_best_documents(spark, monkeypatch, leaf, tree, block):
    for name, value in (("LEAF_DOCS", leaf), ("TREE_DOCS", tree), ("BLOCK_ITEMS", block)):
        monkeypatch.setattr(lexical_search, name, value)
    docs = _documents()
    items = [(1, "w1 w2 w59"), (2, docs[3][1]), (3, None), (4, "unheard of"), (5, "w58 w58 W57"), (5, "w58 w58 W57"),
             (6, "É w3"), (None, "w40"), (7, " ".join(d[1] or "" for d in docs[:9]))]
    got = lexical_search.search(
        spark.createDataFrame([(i, t, "k", 1, "x") for i, t in docs], DOC_SCHEMA).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _score_items(docs, items)


def test_search_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert lexical_search.search(docs, spark.createDataFrame([], none)).collect() == []
    assert lexical_search.search(docs.limit(0), spark.createDataFrame([(1, "a")], none)).collect() == []


def _codes(rows):
    """The quantizer written out with whole numbers: {id: (code, error)} and the codebooks."""
    kept = [(i, [math.floor(1024 * x) for x in np.array(v, np.float32).tolist()]) for i, v in rows]
    width = len(kept[0][1]) // 4
    cut = {i: [v[p * width:(p + 1) * width] for p in range(4)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:256]] for p in range(4)]

    def find(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[p]))

    for _ in range(4):
        members = [[[] for _ in b] for b in books]
        for parts in cut.values():
            for p, part in enumerate(parts):
                members[p][find(part, p)[1]].append(part)
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(b, ms)] for b, ms in zip(books, members)]
    found = {i: [find(part, p) for p, part in enumerate(parts)] for i, parts in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(e for e, _ in f)) for i, f in found.items()}, books


def test_vector_codes(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random.normal(size=8) * 0.2 * (i % 5)).tolist(), i % 3 or None) for i in range(500)]
    # Equal vectors, a zero one and one that a constant shift makes equally near to others.
    rows += [(500, rows[1][1], 1), (501, [0.0] * 8, 1), (502, [-0.5, 0.5] * 4, 1)]
    bad = [(600, None, 1), (601, [float("nan")] * 8, 1), (602, [None] + [1.0] * 7, 2), (603, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + bad],
                                  "vec_id long, embedding array<float>, label int, code string, of int").repartition(4)
    got = {r.id: r for r in vector_codes.encode_vectors(table).collect()}
    expected, books = _codes([(i, v) for i, v, _ in rows])
    assert {i: (r.code, r.error) for i, r in got.items()} == expected
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1]
    assert all(got[i].label_error == by_label[label] for i, _, label in rows)
    text = ",".join(str(x) for b in books for e in b for x in e)
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_nearest_entry_with_ties_in_every_list_order():
    random = np.random.default_rng(1)
    for width, spread in ((1, 40), (2, 6), (3, 300), (16, 500)):
        entries, points = random.integers(-spread, spread, (256, width)), random.integers(-spread, spread, (700, width))
        away = ((points[:, None] - entries) ** 2).sum(axis=2)
        entry, error = vector_codes.nearest(points, entries)
        assert (entry == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()


def test_vector_codes_of_few_short_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, [1.0], 1), (1, [1.0], 1), (2, [], None), (None, [0.5] * 6, None), (3, [1e300] * 5, 1)]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.id), r.error) for r in got) == [("1", 0), ("1", 0), ("2", 0), ("3", 0), ("None", 0)]
    assert vector_codes.encode_vectors(spark.createDataFrame([], schema)).collect() == []
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1)], schema)).collect() == []


def test_spelling_sums_over_all_segmentations():
    weights = {"\n": -3.0, "\na": -1.0, "\nab": -2.0, "a": -1.5, "b": -1.2, "ab": -2.5, "ba": -2.2, "aba": -4.0}
    speller = lattice_lm.Speller(weights, [-6.0] * 256, -0.5)

    def ways(text):
        if not text:
            return 1.0
        single = text[0] not in weights and math.exp(-6.0 * len(text[0].encode())) * ways(text[1:])
        return single + sum(math.exp(w) * ways(text[len(p):]) for p, w in weights.items() if text.startswith(p))

    for word in [*map("".join, product("ab", repeat=6)), "aéb", "é", "ab▁a", "日本"]:
        assert speller.log_probability(word.encode()) == pytest.approx(math.log(ways("\n" + word)) - 0.5)
    assert math.isfinite(speller.log_probability(b"\xff" + b"ab" * 100_000))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [1 << 17, 20, 0])
def test_document_likelihood(spark, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "COUNTED", 50)
    monkeypatch.setattr(lattice_lm.frequent_words, "__defaults__", (frequent,))
    docs = [*_documents(), (409, "x" * 200_000 + " unseen unseen unseen")]
    table = spark.createDataFrame([(i, t, "k", 1, "x") for i, t in docs], DOC_SCHEMA).repartition(3)
    model = lattice_lm.fit(table, _vocabulary(), F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)) & (F.col("doc_id") != 409))
    got = sorted((tuple(r) for r in lattice_lm.score_documents(table, model).collect()), key=str)
    split = [(i, _lower(t).encode().split()) for i, t in docs]
    known = Counter(w for i, ws in split if i is not None and i % 5 and i != 409 for w in [*ws, b""])
    n, types = known.total(), len(known)
    assert model.train_tokens == n
    weights = {bytes(r.word): r.weight for r in model.words.collect()}
    expected = []
    for i, words in split:
        counts, seen, score = [*words, b""], Counter(), 0.0
        # The urn drawn from one word after the other.
        for at, word in enumerate(counts):
            share = lattice_lm.CONCENTRATION * math.exp(weights[word])
            score += (math.log(share + seen[word]) if share + seen[word] else
                      math.log(lattice_lm.CONCENTRATION) + weights[word]) - math.log(lattice_lm.CONCENTRATION + at)
            seen[word] += 1
        expected.append((i, len(counts), sum(known[w] > 0 for w in counts),
                         sum(math.log10((known[w] + 1) / (n + types + 1)) for w in counts), score / math.log(10)))
    expected.sort(key=str)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert g[3:] == pytest.approx(e[3:], rel=1e-9)
    # Known words and one unit of spelling share all probability that is left.
    assert sum(math.exp(w) for word, w in weights.items() if known[word]) < 1


def test_likelihood_of_empty_tables_and_without_learning(spark):
    table = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for docs, learn in ((table.limit(0), None), (table, F.lit(False))):
        model = lattice_lm.fit(docs, _vocabulary(), learn)
        got = lattice_lm.score_documents(docs, model).collect()
        assert model.train_tokens == 0 and len(got) == docs.count()
        assert all(math.isfinite(r.score) and r.n_known == 0 and r.base_score == 0 for r in got)


def test_jobs_over_the_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    found = jobs.benchmark_search(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _score_items(list(docs.items()), items)
    scored = jobs.document_likelihood(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scored} == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    assert all(r.n_tokens == len(_lower(docs[r.doc_id]).encode().split()) + 1 for r in scored)
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    coded = {r.vec_id: (r.code, r.error) for r in jobs.embedding_codes(spark, folder).collect()}
    assert coded == _codes([(i, v) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)])[0]
