"""Steps shared by the classifiers: labelled rows, ridge sums and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier learns from at most, chosen by a hash of the id.
MOST_LABELLED = 200_000

SCORE_BINS = 4096


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_labels(labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """(doc_id, label) of the rows to learn from: one per document, not held
    out, about `most` of them if there are more."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    n = labels.count()
    return known if n <= most else known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most)


def normal_equations(rows: DataFrame, design: Callable[[pd.DataFrame], np.ndarray], partitions: int = 8) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, X'y and the row count, where X = design(rows) and y = rows.label.

    Every partition sums its own rows; the driver adds one matrix per partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xx: np.ndarray | float = 0.0
        xy: np.ndarray | float = 0.0
        n = 0
        for batch in batches:
            x = design(batch)
            xx, xy, n = xx + x.T @ x, xy + x.T @ batch["label"].to_numpy(), n + len(batch)
        if n:
            yield pd.DataFrame({"n": [n], "xx": [np.asarray(xx).tobytes()], "xy": [np.asarray(xy).tobytes()]})

    sums = rows.coalesce(partitions).mapInPandas(run, "n long, xx binary, xy binary").collect()
    if not sums:
        return np.zeros((0, 0)), np.zeros(0), 0
    xy = sum(np.frombuffer(r.xy) for r in sums)
    return sum(np.frombuffer(r.xx) for r in sums).reshape(len(xy), len(xy)), xy, sum(r.n for r in sums)


def isotonic(scored: DataFrame, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Knots (score, share of label 1) of the best rising fit of `label` to `raw`.

    The rows are first counted in equal bins between `low` and `high`, so the
    driver sees one row per bin, however many rows there are.
    """
    place = F.floor((F.greatest(F.least("raw", F.lit(high)), F.lit(low)) - low) / (high - low) * SCORE_BINS)
    bins = scored.groupBy(place.alias("bin")).agg(F.avg("raw").alias("at"), F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    blocks: list[list[float]] = []
    for row in bins:
        blocks.append([row["at"] * row["n"], row["ones"], row["n"]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])
