"""From raw documents to packed training sequences.

Language identification and toxicity drop documents, near-duplicate removal keeps one of each group, and
packing lays the rest out in training sequences. Every stage is written as Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopledger.llm import language_id, near_duplicates, packing, toxicity
from hopledger.llm.queries import word_vocabulary
from hopledger.llm.storage import read_table, stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the known languages."""
    return language_id.keep_identified(docs, language_id.train(language_id.sample_labelled(docs)))


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return toxicity.keep_civil(docs, toxicity.train(toxicity.sample_labelled(docs, read_table(spark, sf_dir, "labels"))))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_distinct(docs, size=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, word_vocabulary(), capacity=4096, end_id=1)


STAGES = [("language identification", identified), ("toxicity", civil), ("near-duplicate removal", distinct), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
