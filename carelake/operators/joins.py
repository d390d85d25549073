"""Joins against small dimensions (registry, operator sizes).

A dimension is broadcast only when the optimizer's size estimate of its plan
is below a bound. For file scans that estimate derives from the bytes on disk,
so it is an upper bound that does not depend on the data we are about to
read; everything above the bound is left to a shuffle join, which adaptive
execution may still turn into a broadcast once real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In-memory rows take more room than compressed Parquet on disk.
_DECOMPRESSION_FACTOR = 8


def estimated_bytes(df: DataFrame) -> int:
    """Optimizer estimate of the plan's output size in bytes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def within_bound(dim: DataFrame, max_bytes: int) -> bool:
    """True when the estimated in-memory size of `dim` is within `max_bytes`."""
    return estimated_bytes(dim) * _DECOMPRESSION_FACTOR <= max_bytes


def broadcast_if_bounded(dim: DataFrame, max_bytes: int) -> DataFrame:
    """`dim` marked for broadcast when its estimated size is within `max_bytes`."""
    if within_bound(dim, max_bytes):
        return F.broadcast(dim)
    return dim


def flag_presence(facts: DataFrame, dim_keys: DataFrame, key: str, flag: str, max_bytes: int) -> DataFrame:
    """Left join that keeps every fact once per matching dimension row and adds a
    boolean `flag` telling whether a match exists."""
    marked = dim_keys.select(key, F.lit(True).alias(flag))
    joined = facts.join(broadcast_if_bounded(marked, max_bytes), key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
