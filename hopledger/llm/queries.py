"""Ready-to-run corpus jobs: (spark, data_dir) -> DataFrame.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.llm import archive, bpe, embedding_duplicates, language_id, near_duplicates, nearest_neighbours, packing, quality, toxicity
from hopledger.llm.storage import read_table


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(parts: int, part: int) -> Column:
    """Rows kept from training: one remainder of the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    decoded = bpe.transcribe_documents(read_table(spark, data_dir, "documents"), word_vocabulary())
    return decoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(language_id.sample_labelled(docs, ~held_out(4, 2)))
    return language_id.identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), size=2, percent=80)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train(toxicity.sample_labelled(docs, labels, ~held_out(3, 1)))
    return toxicity.score_documents(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score",
                                                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train(quality.sample_labelled(docs, labels, ~held_out(5, 0)))
    return quality.score_documents(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score",
                                                       (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return embedding_duplicates.near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"), least=0.93)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each document ended by token 1."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), word_vocabulary(), capacity=4096, end_id=1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, count=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back through the capture index."""
    return archive.archive_and_read(read_table(spark, data_dir, "pages"))
