"""Prepares a document table for language-model training.

The stages run in order over all that the one before kept: poor documents go, one
document of each near-duplicate group stays, long repeated strings are cut out,
documents that hold benchmark items go, and the rest is encoded. Each stage takes
(spark, docs, tables), where `tables` is the folder of the stored tables, and its
result is written before the next one starts, so a lost executor costs at most the
stage at work.

Null and empty texts pass a stage unless its operator decides against them. Each
row is judged by its own text, also if its doc_id is null or stands on other rows;
only rows equal in doc_id and text are copies. An empty table stays empty; further
columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontamination, learning, quality, simhash, suffix_dedup
from carelake.llm.queries import word_tokenizer
from carelake.session import work_folder
from carelake.sources.tables import read_table

GOOD_QUALITY = 0.7


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with `_row`, never null and equal only for equal id and text."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def by_row_key(keyed: DataFrame) -> DataFrame:
    """The texts with the row key as their doc_id."""
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    keyed = with_row_key(docs)
    labels = learning.training_labels(read_table(spark, tables, "labels"), "quality")
    labels = keyed.join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "label").distinct()
    good = quality.score(by_row_key(keyed), labels).where(F.col("score") >= GOOD_QUALITY)
    return keyed.join(good.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; a null id is
    the smallest, and among equal ids a hash of the text decides."""
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = simhash.near_duplicates(by_row_key(keyed), shingle_words=3, distance=2)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without strings of 200 bytes that occur again; those of
    which nothing is left go. A character cut in two is dropped."""
    cut = suffix_dedup.without_repeats(docs, length=200).where((F.size("removed") == 0) | (F.octet_length("kept") > 0))
    text = F.when(F.size("removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    rest = {c: F.col(f"document.`{c}`") for c in docs.columns if c not in ("doc_id", "text")}
    if "n_chars" in rest:
        rest["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    columns = {"doc_id": F.col("doc_id"), "text": text} | rest
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    keyed = with_row_key(docs)
    found = decontamination.find_items(by_row_key(keyed), read_table(spark, tables, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, word_tokenizer()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_benchmark_holders),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
