"""Licences of files: by their own notices, or by the licence file of the nearest directory above.

Every part of a file that speaks of a licence is compared with the texts of
common licences and the notices that name them, as sparse TF-IDF vectors over
their words. The parts are the file, its header comment, its paragraphs with
their line breaks joined, and their sentences and lines. Files without a notice
of their own take the licence that a licence file sets for their directory or
the closest one above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yuholake.llm.storage import stored

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
              "version.")
# Texts of licences and of the notices that refer to them, with SPDX identifiers where there is one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", MIT_TEXT),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
)
# Many licences reserve the rights that they do not grant, so this one gives way to any other.
LAST = "Proprietary"
# Every template has one of these words, so a part without any of them cannot be a notice.
CUES = r"(?i)licen[sc]e|permission|permitted|public domain|rights reserved"
NOT_WORD = r"[^\p{L}\p{N}.]+|\.(?=\s|$)|\.+(?=[^\p{N}])"
# What may stand before the text of a line in a comment.
MARKS = r"[ \t\r/*#;%!-]*"
# The first comment of a file: a block, or lines that each begin with a mark.
BLOCK_COMMENT = r"/\*[\s\S]*?\*/|<!--[\s\S]*?-->"
LINE_COMMENT, BLANK = r"^[ \t]*(#|//|--|;|%)", r"^[ \t\r]*$"
# Lines that name the owner, whose rare words are no part of the licence.
OWNERS = rf"(?im)^{MARKS}(?:copyright\s*(?:\(c\)|©|\d|<|\[)|\(c\)|©).*$"
# Also with the licence's name, as in LICENSE-MIT.
LICENSE_FILES = (r"(?i)(^|/)(un)?(licen[sc]e|copying|notice)([-_.](apache|mit|bsd|gpl|lgpl|agpl|mpl|cc)[a-z0-9.-]*)?"
                 r"(\.[a-z]+)?$")


def terms(text: str | Column) -> Column:
    """The distinct lower-cased words of a text; points stay within version numbers only."""
    return F.array_distinct(F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != ""))


def template_terms(templates: DataFrame) -> DataFrame:
    """(template, license, term): a row per word of each template sentence."""
    return templates.select("template", "license", F.explode(terms("sentence")).alias("term"))


def inverse_frequencies(docs: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """(term, weight): how rare each template word is among all documents. One row per template word."""
    vocabulary = [r["term"] for r in words.select("term").distinct().orderBy("term").collect()]
    known = F.array(*[F.lit(w) for w in vocabulary])
    total = docs.count()
    found = (docs.select(F.explode(F.array_intersect(F.split(F.lower(text_col), NOT_WORD), known)).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    return (words.select("term").distinct().join(found, "term", "left")
            .select("term", F.log(F.lit(total + 1) / (F.coalesce("n", F.lit(0)) + 1) + 1).alias("weight")))


def _paragraphs(text: Column) -> Column:
    """Paragraphs with their line breaks joined; a comment's marks alone on a line separate them too."""
    return F.transform(F.split(text, rf"\n{MARKS}(?=\n)"), lambda p: F.regexp_replace(p, rf"\n{MARKS}", " "))


def _line_comment(text: Column) -> Column:
    """The first lines that each begin with a comment's mark, and blank ones among them."""
    lines = F.split(text, "\n")
    first = F.array_position(F.transform(lines, lambda line: line.rlike(LINE_COMMENT)), True)
    rest = F.slice(lines, F.greatest(first, F.lit(1)).cast("int"), F.size(lines))
    end = F.array_position(F.transform(rest, lambda line: line.rlike(LINE_COMMENT) | line.rlike(BLANK)), False)
    held = F.slice(rest, F.lit(1), F.when(end > 0, end - 1).otherwise(F.size(rest)).cast("int"))
    return F.when(first > 0, F.array_join(held, "\n")).otherwise("")


def parts(text: str | Column) -> Column:
    """The parts of a text, from the whole to single lines, that may be a licence or a notice of one."""
    text = F.col(text) if isinstance(text, str) else text
    terms_only = F.regexp_replace(text, OWNERS, "")
    sentences = F.flatten(F.transform(_paragraphs(text), lambda p: F.split(p, r"(?<=[.:!?])\s+(?=\p{Lu})")))
    comments = F.regexp_extract(terms_only, BLOCK_COMMENT, 0), _line_comment(terms_only)
    every = F.concat(F.array(terms_only, *comments), _paragraphs(terms_only), sentences,
                     F.split(text, r"\r?\n"))
    return F.array_distinct(F.filter(every, lambda p: p.rlike(CUES)))


def row_key(id_col: str, text_col: str) -> Column:
    """A digest of id and text: rows that share only the id differ in it."""
    return F.sha2(F.concat_ws("\n", F.col(id_col).cast("string"), text_col), 256)


def notices(docs: DataFrame, templates: DataFrame, min_similarity: float, id_col: str, text_col: str) -> DataFrame:
    """(key, license, similarity): the most similar template over all parts of a document.

    Rows that repeat id and text are one document, with one ``row_key``. Reserved rights come last.
    """
    words = template_terms(templates)
    weights = stored(inverse_frequencies(docs, words, text_col), "term_weights")
    # Words that no template has weigh as much as one that no document has.
    rarest = F.log(F.lit(docs.count() + 1.0) + 1)
    found = (docs.where(F.col(text_col).rlike(CUES))
             .select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
             .select("key", F.posexplode(parts("text")).alias("part", "words"))
             .select("key", "part", terms("words").alias("words")))
    # Both tables have a row per word of the templates, whatever the data.
    vectors = words.join(weights, "term")
    norms = vectors.groupBy("template").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("template_norm"))
    own = (found.withColumn("term", F.explode("words")).join(F.broadcast(weights), "term", "left")
           .groupBy("key", "part").agg(F.sqrt(F.sum(F.pow(F.coalesce("weight", rarest), F.lit(2)))).alias("norm")))
    shared = (found.withColumn("term", F.explode("words")).join(F.broadcast(vectors), "term")
              .groupBy("key", "part", "template", "license").agg(F.sum(F.pow("weight", F.lit(2))).alias("product")))
    alike = (shared.join(own, ["key", "part"]).join(F.broadcast(norms), "template")
             .withColumn("similarity", F.col("product") / F.col("norm") / F.col("template_norm"))
             .where(F.col("similarity") >= min_similarity))
    best = F.max(F.struct((F.col("license") != LAST).alias("granted"), "similarity", "license"))
    return alike.groupBy("key").agg(best.alias("best")).select("key", "best.license", "best.similarity")


def directory(path: str | Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def ancestors(folder: str | Column) -> Column:
    """A directory and all those above it, the top (empty) included."""
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(above, F.array(F.lit(""))))


def scan_licenses(files: DataFrame, min_similarity: float = 0.6, id_col: str = "doc_id", path_col: str = "path",
                  text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """(id, path, license, similarity, inherited_from): one row per file.

    ``inherited_from`` is the directory whose licence file applies, and null
    for a file with a notice of its own or without any licence. Of several
    licence files in one directory the first by path decides. Null texts have
    no notice, and a null path lies in no directory. Repeated rows give
    repeated rows.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, sentence string")
    own = stored(notices(files, known, min_similarity, id_col, text_col), "notices")
    rows = (files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), row_key(id_col, text_col).alias("key"))
            .join(own, "key", "left").withColumn("folder", directory("path")))
    by_folder = (rows.where(F.col("path").rlike(LICENSE_FILES) & F.col("license").isNotNull())
                 .groupBy("folder").agg(F.min_by("license", "path").alias("set")))
    # Each directory looks up those above it once, however many files it holds.
    above = rows.select("folder").where(F.col("folder").isNotNull()).distinct().select(
        F.col("folder").alias("below"), F.explode(ancestors("folder")).alias("folder"))
    nearest = (above.join(by_folder, "folder").groupBy("below")
               .agg(F.max_by(F.struct("folder", "set"), F.length("folder")).alias("nearest")))
    found = rows.join(nearest, F.col("folder") == F.col("below"), "left")
    return found.select("id", "path", F.coalesce("license", "nearest.set").alias("license"), "similarity",
                        F.when(F.col("license").isNull(), F.col("nearest.folder")).alias("inherited_from"))
