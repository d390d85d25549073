"""Upsert by key: the row with the highest precedence wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding the `values` of the row that is largest by `order`.

    Written as an aggregation (max_by over a struct) rather than a window, so
    each task combines its rows before the shuffle and a key that holds a
    large share of the rows never lands whole in one task.
    """
    rank = F.struct(*[F.col(c) for c in order])
    packed = F.struct(*[F.col(c) for c in values])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, rank).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in values])
    )
