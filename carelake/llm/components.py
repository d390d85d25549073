"""Connected components of a large graph, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): the smallest node reachable.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows (large-star and small-star), until nothing
    changes. Rounds grow with the logarithm of the graph. A node with very many
    links costs partial minima and a join whose large partitions Spark splits,
    not a group in one task.
    """
    links = checkpointed(_distinct(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = checkpointed(_distinct(small.where("a != b")))
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _distinct(links: DataFrame) -> DataFrame:
    return links.select("a", "b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
