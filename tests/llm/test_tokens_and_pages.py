"""Token ids, web archives, main texts, licences and embeddings against references and round trips."""

from __future__ import annotations

import os
import time
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yuholake.llm import byte_bpe, embedding_dedup, licenses, main_text, token_files, warc
from yuholake.llm.rans import Coder, scaled_frequencies

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["a", "B", "'", "'s", "ll", " ", "  ", "\n", "\t", "é", "é", " ", "　", "\x1c", "中文", "12", "!?", ".",
          "%%", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "Σ", "İ", "😀", "̸", "\0", "don't", "word."]
TEXTS = st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=3)), max_size=12).map("".join)


LIBRARY_BYTES, LIBRARY_WORDS = Tokenizer.from_file(BYTES), Tokenizer.from_file(WORDS)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoders_agree_with_the_library(text):
    own, words = byte_bpe.byte_bpe(BYTES), token_files.word_encoder(WORDS)
    ids = LIBRARY_BYTES.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text.encode()), np.int32).tolist() == ids
    assert own.decode(ids) == LIBRARY_BYTES.decode(ids, skip_special_tokens=False)
    assert (np.frombuffer(words.encode(text.encode()), words.id_type).tolist()
            == LIBRARY_WORDS.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("n,kinds", [(0, 5), (1, 1), (1000, 1), (70_000, 300), (300_000, 49_000)])
def test_token_blocks_round_trip(n, kinds):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), kinds) - 1
    coder = Coder(scaled_frequencies(np.bincount(ids, minlength=kinds)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    assert (coder.decode(block, 1, 3) == ids[65_536:3 * 65_536]).all()
    if n > 1000:
        broken = bytearray(block)
        broken[len(block) // 2] ^= 1
        with pytest.raises(ValueError):
            coder.decode(bytes(broken))


def test_byte_bpe_of_a_table(spark):
    texts = {3: "Hello, world", 1: None, 2: "", 9: "long text " * 30_000, 7: "<|endoftext|>"}
    docs = spark.createDataFrame([(i, t, [1]) for i, t in texts.items()], "doc_id long, text string, ids array<int>")
    expected = {i: (LIBRARY_BYTES.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}
    apart = byte_bpe.decode(byte_bpe.encode(docs, BYTES), BYTES)
    for found in (byte_bpe.round_trip(docs, BYTES), apart):
        assert {r.id: (r.ids, r.text) for r in found.collect()} == expected
    assert byte_bpe.round_trip(docs.limit(0), BYTES).isEmpty()


def test_token_files(spark, tmp_path):
    texts = {3: "Hello, world", 1: None, 2: "", 9: "long text " * 30_000, 7: "<|endoftext|>"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "t"), WORDS, end_id=1)
    start = 0
    for row in token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("id").collect():
        ids = [*LIBRARY_WORDS.encode(texts[row.id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_tokens(docs.limit(0), str(tmp_path / "e"), WORDS, end_id=1)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_web_archives(spark, tmp_path):
    # Payloads are made up for the test; some hold whole records of their own.
    long = "x" * 300
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: inner * 2 + long, 6: None, 7: "é\r\n\r\nWARC/1.1\r\n",
             8: "WARC/1.1\r\n" * 40}
    df = spark.createDataFrame([(i, "http://a/b c", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_warc(df.coalesce(1), str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")  # so that tasks start within records
    try:
        rows = warc.read_warc(spark, str(tmp_path / "w")).withColumn("id", warc.page_id("record_id")).collect()
    finally:
        spark.conf.set(key, before)
    assert len(rows) == len(pages)
    for row in rows:
        html = (pages[row.id] or "").encode()
        assert row.payload_bytes == len(html)
        assert row.payload is None if row.id == 2 else bytes(row.payload) == html
    assert [(r.id, r.refers_to) for r in rows if r.record_type == "revisit"] == [(2, "<urn:page:1>")]


def test_main_text():
    # The page is made up for the test.
    line = "A long paragraph of the article with commas, many words and something to read for everyone. "
    page = f"""<html><head><title>T</title></head><body class="has-sidebar"><header><h2>Site</h2></header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div id="cookie-notice">We use cookies.</div>
      <div class=layout><div class=content><h1>Title &amp; more</h1><p>{line * 3}<p>{line}<a href=x>link</a>  tail
      <ul><li>one<li>two</ul><p>Short.</p></div><div class="sidebar"><p>{line}</p></div>
      <section id=comments><p>{line * 9}</p></section></div><form>Search</form><footer>{line}</footer></body></html>"""
    assert main_text.main_text(page).split("\n") == [
        "Title & more", (line * 3).strip(), line + "link tail", "one", "two", "Short."]
    assert [main_text.main_text(h) for h in (None, "", "<p>", "plain &lt;text")] == ["", "", "", "plain <text"]
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_of_articles_in_several_parts():
    # The pages are made up for the test.
    line = ("word " * 60).strip()
    body, top = f"<p>{line}</p>" * 5, "<ul class=menu><li><a href=/>Home</a></ul>"
    whole = ["Title", *[line] * 10]
    pages = [
        f"<article><h1>Title</h1><section>{body}</section><section>{body}</section></article>",
        f"<article><h1>Title</h1><div>{body}{body}</div></article>",
        f"<div><h1>Title</h1><div>{body}{body}</div></div>",
        f"<div><h2>Title</h2><div>{body}{body}</div></div>",
        f"<main><div><h1>Title</h1></div><div>{body}{body}</div></main>",
        f"<div><header><h1>Title</h1></header><div>{body}{body}</div></div>",
        f"<h1>Title</h1><section>{body}</section><section>{body}</section>"]
    for page in pages:
        assert main_text.main_text(f"<body>{top}{page}<footer>{line}</footer>").split("\n") == whole, page
    short = f"<h1>Title</h1><section>{body}{body}</section><section><h2>End</h2><p>Short.</p></section>"
    for tag in ("article", "div"):
        assert main_text.main_text(f"{top}<{tag}>{short}</{tag}>").split("\n") == [*whole, "End", "Short."]


def test_main_text_in_parts_with_misleading_names():
    # The pages are made up for the test.
    line = ("word " * 60).strip()
    text = f"<p>{line}</p>" * 3
    related = "<div class=related><h3>More</h3><a href=a>One</a> <a href=b>Another one</a></div>"
    pages = [
        f"<div class='widget Blog'><h1>Title</h1>{text}</div>",
        "<div class=elementor-widget><h1>Title</h1></div>" + f"<div class=elementor-widget><p>{line}</p></div>" * 3,
        f"<form id=aspnetForm><div><h1>Title</h1>{text}</div><div class=sidebar>{line}</div></form>",
        f"<article><h1>Title</h1><div class=paywall>{text}</div>{related}<div id=comments>{text * 9}</div></article>",
        f"<div class='layout-sidebar'><main><h1>Title</h1>{text}</main></div><div class=comments>{text * 9}</div>"]
    for page in pages:
        assert main_text.main_text(f"<body>{page}<form>Search</form>").split("\n") == ["Title", *[line] * 3], page
    page = f"<article><h1>Title</h1>{text}<h2 id=search>Search</h2><section id=discussion><p>{line}</p></section></article>"
    assert main_text.main_text(page).split("\n") == ["Title", *[line] * 3, "Search", line]


def test_licences(spark):
    # Files are made up for the test.
    files = [(1, "p/LICENSE", "Released under the MIT License."), (2, "p/src/a.py", "code"), (3, "p/src/sub/b.py", None),
             (4, "p/src/sub/LICENSE", "intro\nLicensed under the Apache License, Version 2.0."), (5, "q/c.py", "the license of it"),
             (6, "p/d.py", "x\nThis work is licensed under the GNU General Public License, version 3.\ny"), (7, None, "code")]
    got = {r.id: (r.license, r.inherited_from) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "p"), 3: ("Apache-2.0", "p/src/sub"), 4: ("Apache-2.0", None),
                   5: (None, None), 6: ("GPL-3.0", None), 7: (None, None)}


def test_wrapped_licences(spark):
    # Files are made up for the test, with the licences' usual wording and line breaks.
    def wrapped(text, mark=""):
        return "\n".join(mark + line for p in text.strip().split("\n") for line in textwrap.wrap(p, 70))

    rights = "Copyright (c) 2020, Jane Doe\nAll rights reserved.\n\n"
    bsd2 = licenses.BSD_CONDITIONS + licenses.BSD_WARRANTY
    bsd3 = licenses.BSD_CONDITIONS + licenses.BSD_NAMES + licenses.BSD_WARRANTY
    gnu = licenses.GNU_HEADER
    code = "\n\nimport os\n" + "\n".join(f"value{i} = compute{i}(argument{i})" for i in range(200))
    condition = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
                 "that the following conditions are met:")
    files = {
        "BSD-3-Clause": [rights + wrapped(bsd3), wrapped(rights + bsd3, "# ") + code, rights + condition],
        "BSD-2-Clause": [rights + wrapped(bsd2), f"/*\n{wrapped(rights + bsd2, ' * ')}\n */" + code],
        "MIT": ["MIT License\n\n" + rights + wrapped(licenses.MIT_TEXT)],
        "Apache-2.0": ["    Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n   TERMS"],
        "GPL-3.0": ["    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007",
                    "# A tool.\n#\n" + wrapped(gnu.format("General Public License", "3"), "# ") + code],
        "GPL-2.0": ["    GNU GENERAL PUBLIC LICENSE\n      Version 2, June 1991\n\n Copyright (C) 1989",
                    "/*\n" + wrapped(gnu.format("General Public License", "2"), " * ") + "\n */" + code],
        "Proprietary": [rights + "code"]}
    rows = [(i, f"{i}/LICENSE", t, k) for i, (k, t) in enumerate((k, t) for k, ts in files.items() for t in ts)]
    df = spark.createDataFrame(rows, "doc_id long, path string, text string, expected string")
    got = {r.id: r.license for r in licenses.scan_licenses(df).collect()}
    assert got == {i: k for i, _, _, k in rows}


def test_licences_of_repeated_ids(spark):
    # Files are made up for the test.
    weak = "the license of some other library that this text only mentions"
    files = [(1, "a/x.py", weak)] * 9 + [(2, "b/x.py", "Released under the MIT License."), (2, "c/x.py", "code"),
                                         (2, "d/x.py", "Licensed under the Apache License, Version 2.0.")]
    got = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert sorted((r.path, r.license or "") for r in got) == [("a/x.py", "")] * 9 + [
        ("b/x.py", "MIT"), ("c/x.py", ""), ("d/x.py", "Apache-2.0")]
    assert all(r.similarity is None or r.similarity < 1.001 for r in got)


def test_similar_vectors(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((60, 16))
    near = np.repeat(base[:20], 30, axis=0) + 0.08 * random.standard_normal((600, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (base[0] * 3).tolist()]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.similar_vectors(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    side = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.93) & (side[:, None] == side)
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.where(linked, group, len(vectors)).min(axis=1)
    found = sum(got[i][0] for i in range(len(vectors))) / (linked.sum() - len(vectors))
    assert 0.995 <= found <= 1
    assert np.mean([got[i][1] == group[i] for i in range(len(vectors))]) > 0.99
    assert all(got[i] == (0, i, True) for i in (900, 901, 902, 903))


def test_main_text_without_site_headers_notices_and_long_comments():
    # Pages are made up for the test.
    post, talk = "<p>A short post about tides.</p>", "<p>" + "I once saw the sea and it was large. " * 40 + "</p>"
    head = "<header><h1>The Harbour Blog</h1><p>Words from the coast</p></header>"
    assert main_text.main_text(f"<body>{head}<main>{post * 3}</main>") == "\n".join(["A short post about tides."] * 3)
    assert "Harbour" not in main_text.main_text(f"<body>{head}<div>{post * 9}</div>")
    assert main_text.main_text(f"<div>{post}</div><div class=comments>{talk}</div>") == "A short post about tides."
    assert "large" in main_text.main_text(f"<div class=comments>{talk}</div>")
    boxed = f"<article>{post * 2}<div class=notice>We use your data.</div>{post}</article>"
    assert main_text.main_text(boxed) == "\n".join(["A short post about tides."] * 3)


def test_main_text_of_a_very_deep_page():
    started = time.monotonic()
    deep = "<div></b></i></p>" * 100_000
    assert main_text.main_text(f"{deep}<p>At the bottom.</p>") == "At the bottom."
    assert time.monotonic() - started < 30


def test_letters_that_combine_only_in_lower_case():
    encoder = token_files.word_encoder(WORDS)
    for text in ("H\u0331amas", "J\u030c T\u0308 W\u030a", "Y\u030aX, abc", "A\u0301B\u0327\u0308 c"):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), encoder.id_type).tolist() == expected


def test_long_header_comments_and_named_licence_files(spark):
    long = "\n".join(["# " + "x" * 20] * 300 + ["# Licensed under the Apache License,", "# Version 2.0.", "#", "code = 1"])
    assert "Version 2.0" in spark.range(1).select(licenses._line_comment(F.lit(long))).first()[0]
    files = [(1, "a/LICENSE-MIT", "Released under the MIT License."), (2, "a/x.py", "code"), (3, "b/long.py", long),
             (4, "c/UNLICENSE", "This is free and unencumbered software released into the public domain."), (5, "c/y.py", "z"),
             (6, "d/license_check.py", "Released under the MIT License."), (7, "d/z.py", "code")]
    got = {r.id: r.license for r in licenses.scan_licenses(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: "MIT", 2: "MIT", 3: "Apache-2.0", 4: "Unlicense", 5: "Unlicense", 6: "MIT", 7: None}
