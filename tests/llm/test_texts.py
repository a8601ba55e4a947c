"""Fingerprints, exact copies, mixing and toxicity against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from yuholake.llm import exact_dedup, mixing, simhash, toxicity
from yuholake.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, kept string, _extra int"
WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, n: int = 300) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Documents are made up for the test: copies, near copies, odd white space, nulls and a long text.
BASE = _text(1)
DOCS = [
    (1, BASE, "a"), (2, BASE.upper(), "a"), (3, BASE + " more", "b"), (3, BASE + " more", "b"), (4, None, "b"),
    (5, "", None), (6, " \t\n", "b"), (7, "one two", "c"), (8, "É É", "c"), (9, "é é", "c"), (10, _text(2, 20_000), "a"),
    (None, BASE, "a"), (None, "alone", None), (11, _text(3), "a"), (12, _text(4) + "\x1cx\x85y", "c")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in DOCS], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {j: 100 for j in range(101, 160)}


def _fingerprint(text: str | None, k: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    got = simhash.near_duplicates(docs, shingle_words=4, max_distance=4).collect()
    prints = [_fingerprint(t, 4) for _, t, _ in DOCS]
    group = list(range(len(DOCS)))
    for _ in DOCS:
        for a, p in enumerate(prints):
            for b, q in enumerate(prints):
                if (p ^ q).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((DOCS[i][0] for i in range(len(DOCS)) if group[i] == g and DOCS[i][0]), default=None) for g in group}
    expected = Counter((DOCS[i][0], prints[i], least[group[i]]) for i in range(len(DOCS)))
    assert Counter((r.id, r.fingerprint % 2 ** 64, r.component_id) for r in got) == expected
    kept = simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted({v for v in least.values() if v})


def test_different_texts_with_the_same_id_are_kept(spark):
    # Documents are made up for the test: 5 stands for three texts, of which one is a copy of 2's.
    rows = [(2, _text(1)), (5, _text(1)), (5, _text(2)), (5, _text(3)), (5, _text(3)), (5, _text(3).upper()), (8, _text(2))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text.lower()) for r in kept.collect()) == sorted(
        [(2, _text(1)), (5, _text(2)), (5, _text(3))])


def test_all_close_fingerprints_are_connected(spark):
    random = np.random.default_rng(5)
    prints = random.integers(0, 2 ** 63, 300, np.uint64)
    near = prints.copy()
    for _ in range(4):
        near ^= np.uint64(1) << random.integers(0, 64, 300).astype(np.uint64)
    every = np.unique(np.r_[prints, near])
    df = spark.createDataFrame([(int(p),) for p in every.view(np.int64)], "fingerprint long")
    found = {r.id: r.component_id for r in connected_components(simhash.fingerprint_links(df, 4)).collect()}
    for a, b in zip(prints.view(np.int64).tolist(), near.view(np.int64).tolist()):
        assert found.get(a, a) == found.get(b, b)


def test_crowded_groups_of_fingerprints_are_split_without_losing_links(spark):
    random = np.random.default_rng(6)
    # Every fourth bit varies, so that many fingerprints agree on any choice of blocks.
    prints = sorted({sum(int(b) << 4 * i for i, b in enumerate(random.integers(0, 2, 16))) for _ in range(400)})
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.fingerprint_links(df, 2, group_rows=4).collect()]
    close = [(p, q) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= 2]

    def groups(pairs):
        of = {p: {p} for p in prints}
        for p, q in pairs:
            if of[p] is not of[q]:
                of[p] |= of[q]
                of |= dict.fromkeys(of[q], of[p])
        return {frozenset(g) for g in of.values()}

    assert len(groups(close)) > 20
    assert groups(links) == groups(close)


@pytest.mark.parametrize("many", [1000, 1])
def test_exact_duplicates(docs, monkeypatch, many):
    monkeypatch.setattr(exact_dedup, "MANY_COPIES", many)
    groups = defaultdict(list)
    for i, text, _ in DOCS:
        groups[hashlib.sha256(_lower(text).encode()).hexdigest()].append(i)
    best = {h: max((i for i in ids if i), default=None) for h, ids in groups.items()}
    expected = Counter((i, best[h], len(ids), i == best[h], h) for h, ids in groups.items() for i in ids)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(best.values())


def test_columns_of_any_name_pass_all_stages(spark):
    names = ["_sha256", "_maybe", "_segment0", "_keep_id", "_keep_sha256", "_key", "_position", "_id", "row", "id", "key",
             "sha256", "maybe", "position", "positions", "planned", "segment", "bits", "_bits0"]
    rows = [(i, text, "s", *[f"{n}{i}" for n in names]) for i, text in enumerate([BASE, BASE, _text(2), "", None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (exact_dedup.drop_exact_duplicates, simhash.keep_one_of_each, mixing.mix):
        kept = stage(table)
        assert kept.columns == table.columns
        assert kept.count() and {tuple(r) for r in kept.collect()} <= set(rows)


def test_full_filters_lose_no_text(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", exact_dedup.SEGMENT_BITS)
    table = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), (F.col("id") % 40_000).cast("string")).alias("text"))
    kept = exact_dedup.drop_exact_duplicates(table)
    assert kept.count() == 40_000 and kept.agg(F.min("doc_id")).first()[0] == 20_000


def test_only_repeated_texts_pass_the_filter(spark):
    rows = spark.range(20_000).select(F.sha2(F.greatest("id", F.lit(50)).cast("string").cast("binary"), 256).alias("d"))
    bits = exact_dedup.filter_size(20_000)
    found = exact_dedup.maybe_repeated(rows, "d", exact_dedup.repeated_filter(rows, "d", bits), bits, "maybe")
    assert 51 <= found.where("maybe").count() < 500


def test_mixing(docs):
    plan = mixing.mix_plan(docs)
    rows = plan.collect()
    assert len(rows) == len(DOCS) and plan.exceptAll(mixing.mix_plan(docs.orderBy("text"))).isEmpty()
    size = Counter()
    for i, text, source in DOCS:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert {r.source: r.source_size for r in rows} == size
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(r.target <= 2 * r.source_size + 1e-6 and r.taken <= 2 * r.size for r in rows)
    assert all(0 <= p <= 1 for r in rows for p in r.positions)
    mixed = mixing.mix(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert mixed.columns == docs.columns


def test_targets_share_what_full_sources_leave(spark):
    # By hand: of 1.5 * 130 = 195 words, a (weight 5) stops at 20 and c at 20; b takes the other 155.
    sizes = spark.createDataFrame([("a", 10), ("b", 110), ("c", 10)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20, "b": 155, "c": 20})


def test_positions_invert_the_schedule(spark):
    for start in (0.5, 1.0, 1.5):
        used = spark.range(11).select(mixing.position(F.col("id") / 10, F.lit(start)).alias("t")).collect()
        assert [start * r.t + (1 - start) * r.t ** 2 for r in used] == pytest.approx([i / 10 for i in range(11)])


def test_toxicity_learns_insults_and_not_group_names(spark):
    # Sentences are made up for the test; the insult is an invented word.
    random = np.random.default_rng(8)
    rows = []
    for i in range(600):
        words = list(random.choice(WORDS, 30))
        toxic = i % 3 == 0
        if toxic:
            words[random.integers(30)] = "grobblehead"
        if random.random() < (0.8 if toxic else 0.05):
            words[random.integers(30)] = "muslims"
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([("w1 muslims w2",), ("w1 w2",), ("such a grobblehead w5",), ("",), (None,)], "text string")

    def scores(penalty: float) -> list[float]:
        model = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"), swap_penalty=penalty)
        return [r[0] for r in tests.select(toxicity.scorer(model)(F.col("text"))).collect()]

    fair, plain = scores(10.0), scores(0.0)
    assert fair[2] > 0.7 > max(fair[1], fair[3], fair[4]) and fair[3] == fair[4]
    assert fair[0] < 0.7 and fair[0] - fair[1] < plain[0] - plain[1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0
    assert mixing.mix_plan(none).count() == mixing.mix(none).count() == 0
    model = toxicity.fit(none, none.withColumn("toxic", F.lit(1)))
    assert toxicity.drop_toxic(docs, model).count() == len(DOCS)
