"""One job per operation on a folder of corpus tables: (spark, data_dir) -> DataFrame.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. Each job runs an operation over the whole table with production
settings and returns a row per document, page or vector, with digests in place
of texts and ids so that results are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yuholake.llm import (byte_bpe, embedding_dedup, exact_dedup, lattice_lm, lexical_search, main_text, mixing,
                          simhash, token_files, toxicity, vector_codes, warc)
from yuholake.session import new_work_dir
from yuholake.tables import read_table

END_OF_TEXT = 1
TOXIC_FROM = 0.7
FETCHED = "2026-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each one's ids."""
    path = new_work_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"),
                             END_OF_TEXT)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def held_out(doc_id: str, parts: int = 3, part: int = 1) -> Column:
    """Whether a document is in the part, chosen by a checksum of the ids, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    return toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         toxicity.scorer(toxicity_model(spark, docs, data_dir))(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return embedding_dedup.similar_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    return bpe_round_trip(read_table(spark, data_dir, "documents"))


def bpe_round_trip(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    both = byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.json"))
    return both.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: size, digest and kind of each page's record."""
    path = new_work_dir(spark, "web_archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path, FETCHED)
    return warc.read_warc(spark, path).select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_id("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), simhash.fingerprint_hex("fingerprint").alias("fingerprint"),
                        "component_id")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mixture takes, and where in the run.

    Documents are sorted by their first position; those not taken come last.
    """
    plan = mixing.mix_plan(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding and how far it is from what the code stands for."""
    return vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, as candidates for leaked passages."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = lattice_lm.fit(docs, tokenizer_file("piece_bpe_32k.model"), ~held_out("doc_id", 7, 2))
    scored = lattice_lm.score_documents(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
