import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import quality

ITEM = "Which river flows through the old town before it reaches the northern sea?"


def some_text(seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(40))


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(stage, spark, rows, tables):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, tables).collect()), key=str)


ROWS = [(None, some_text(1)), (None, some_text(2)), (1, some_text(3)), (1, some_text(4)), (2, some_text(5))]


@pytest.mark.parametrize("name", ["quality", "near_duplicates", "repeated_strings", "decontamination"])
def test_null_and_repeated_ids_are_kept(spark, tables, name):
    assert kept(dict(corpus_pipeline.STAGES)[name], spark, ROWS, tables) == sorted(ROWS, key=str)


def test_only_the_poor_rows_of_an_id_go(spark, tables, monkeypatch):
    monkeypatch.setattr(quality, "score", lambda docs, labels: docs.select("doc_id", F.when(F.col("text").startswith("poor"), 0.1).otherwise(0.9).alias("score")))
    poor = [(None, "poor text"), (1, "poor text")]
    assert kept(corpus_pipeline.keep_good_quality, spark, ROWS + poor, tables) == sorted(ROWS, key=str)


def test_one_of_equal_rows_stays(spark, tables):
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, ROWS + ROWS[1:4], tables) == sorted(ROWS, key=str)


def test_only_the_rows_with_an_item_go(spark, tables):
    holders = [(None, f"{some_text(6)} {ITEM}"), (1, f"{some_text(7)} {ITEM}")]
    assert kept(corpus_pipeline.drop_benchmark_holders, spark, ROWS + holders, tables) == sorted(ROWS, key=str)
