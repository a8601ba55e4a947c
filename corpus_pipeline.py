"""Corpus preparation from raw documents to token ids, as a chain of stages.

Each stage takes (spark, docs, data_dir), reads what the stage before it kept
and returns documents with their own columns; the last one returns the digests
of their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yuholake.llm import exact_dedup, jobs, mixing, simhash, toxicity
from yuholake.llm.storage import stored
from yuholake.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, data_dir), jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order of training, as often as their source's target asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return jobs.bpe_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each over the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
