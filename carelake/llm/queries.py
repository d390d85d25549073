"""The corpus operators applied to the stored tables, one function per job.

Each takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontamination, embedding_duplicates, language_model, learning, neighbours, quality, simhash, suffix_dedup, token_files, toxicity
from carelake.session import work_folder
from carelake.sources.tables import read_table


def word_tokenizer() -> str:
    """Path of the word-level BPE definition, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the
    ids (decimal, joined by one space) and of the decoded text."""
    coded = bpe.encode(read_table(spark, tables, "documents"), word_tokenizer(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, written to compact files in order of doc_id
    and read back: where each starts, how many ids, and their CRC-32."""
    path = f"{work_folder(spark, 'tokens')}/ids"
    token_files.write_tokens(read_table(spark, tables, "documents"), path, word_tokenizer(), end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _judged(spark: SparkSession, tables: str, label: str, score: Callable[[DataFrame, DataFrame], DataFrame], threshold: float) -> DataFrame:
    labels = learning.training_labels(read_table(spark, tables, "labels"), label)
    scored = score(read_table(spark, tables, "documents"), labels)
    return scored.select(
        "doc_id",
        learning.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality; good from 0.7 on."""
    return _judged(spark, tables, "quality", quality.score, 0.7)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic; toxic from 0.3 on."""
    return _judged(spark, tables, "toxic", toxicity.score, 0.3)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles, and the
    group of documents linked by fingerprints at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_with_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items' ids."""
    found = decontamination.find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words and mean score under the corpus's trigram counts; what
    only the document itself says counts as unseen."""
    return language_model.score(read_table(spark, tables, "documents"), order=3, least_count=2)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the bytes of strings of 200 bytes that occur again."""
    cut = suffix_dedup.without_repeats(read_table(spark, tables, "documents"), length=200)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links to others of its label at a cosine of 0.93 or more, and
    the one that stands for all it is connected to."""
    found = embedding_duplicates.near_duplicates(read_table(spark, tables, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
