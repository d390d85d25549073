"""Nearest neighbours by counting collisions of projections.

Vectors lie in blocks of a bounded size. A block keeps, for each of several random
directions, its vectors sorted by their projection. A query opens a window around
its own projection in each of these arrays and widens all windows step by step;
a vector that lies in enough windows is verified by its exact distance. The search
of a block ends when the windows are wide enough for the worst neighbour found:
by then a nearer vector would very likely have been counted.

Every query meets every block, in groups of a bounded size, and the best of each
block are merged. Vectors that are null, zero, or hold a null, infinite or
undefined component take no part; vectors are compared with those of equal length
only. Rows with a query's own id are not among its neighbours; ids that repeat
are queries once. Equal distances are ordered by id. An empty table has no
neighbours. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.batches import ranges
from carelake.session import ship_package

BLOCK_ROWS = 16_384
QUERY_ROWS = 16_384

DIRECTIONS = 160
# Share of the windows that a vector must lie in to be verified, and half the
# windows' width at the end, as a multiple of the worst neighbour's distance.
# A vector at that distance lies in 68 % of the windows on average; farther ones in fewer.
ENOUGH = 0.65
REACH = 1.0
WIDENING = 1.25


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class SortedProjections:
    """The vectors of a block, sorted along each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(11).normal(size=(vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        self.typical = float(projected.std()) or 1.0
        order = np.argsort(projected, axis=0, kind="stable")
        # The sorted arrays lie end to end, each moved past the one before, so that one
        # search finds the places in all of them.
        self.least, self.most = projected.min() - self.typical, projected.max() + self.typical
        self.shifts = np.arange(DIRECTIONS) * (self.most - self.least) - self.least
        self.sorted = (np.take_along_axis(projected, order, axis=0) + self.shifts).T.ravel()
        self.order = order.T.astype(np.int32).ravel()

    def places(self, values: np.ndarray, side: str = "left") -> np.ndarray:
        """Where each direction's value belongs in the joined arrays."""
        return np.searchsorted(self.sorted, np.clip(values, self.least, self.most) + self.shifts, side=side)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found, nearest first."""
        n = len(self.ids)
        centre = query @ self.directions
        hits = np.zeros(n, np.int64)
        distance = np.full(n, np.inf)
        verified = self.ids == query_id  # the query itself needs no check
        low = high = self.places(centre)
        half = self.typical / 4
        while True:
            wider_low, wider_high = self.places(centre - half), self.places(centre + half, side="right")
            fresh = ranges(np.concatenate([wider_low, high]), np.concatenate([low - wider_low, wider_high - high]))
            hits += np.bincount(self.order[fresh], minlength=n)
            low, high = wider_low, wider_high
            check = np.flatnonzero((hits >= ENOUGH * DIRECTIONS) & ~verified)
            distance[check] = np.sqrt(((self.vectors[check] - query) ** 2).sum(axis=1))
            verified[check] = True
            worst = np.partition(distance, k - 1)[k - 1] if n >= k else np.inf
            if half >= REACH * worst or (high - low == n).all():
                break
            half *= WIDENING
        within = np.flatnonzero(distance <= worst) if np.isfinite(worst) else np.flatnonzero(np.isfinite(distance))
        best = within[np.lexsort((self.ids[within], distance[within]))][:k]
        return self.ids[best], distance[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table["vec_id"].to_numpy(), vectors.reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) for the `k` nearest of `vectors` to each of
    `queries`, both (vec_id, embedding); `score` is the Euclidean distance."""
    ship_package(vectors.sparkSession)
    vectors, queries = (
        df.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.size("embedding").alias("length"))
        for df in (vectors, queries)
    )
    queries = queries.dropDuplicates(["vec_id"])
    n_blocks = vectors.count() // BLOCK_ROWS + 1
    n_groups = queries.count() // QUERY_ROWS + 1
    hashed = F.xxhash64("vec_id")
    placed = vectors.withColumn("block", F.pmod(hashed, F.lit(n_blocks))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    asked = queries.withColumn("group", F.pmod(hashed, F.lit(n_groups)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and queries.num_rows:
            projections = SortedProjections(*_matrix(block))
            found = [(query_id, *projections.nearest(query_id, query, k)) for query_id, query in zip(*_matrix(queries))]
        return pa.table(
            {
                "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])),
                "score": pa.array(np.concatenate([np.zeros(0), *(f[2] for f in found)])),
            }
        )

    keys = ["length", "block", "group"]
    best = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
