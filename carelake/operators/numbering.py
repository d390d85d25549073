"""Global 1-based row positions in a given order, computed without one task
seeing all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from carelake.session import checkpointed


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """`df` sorted by `order` with a `name` column numbering the rows 1, 2, 3...

    The sorted rows are checkpointed (to the session's checkpoint folder) so
    that partition numbers and row order are fixed; each partition's row
    count is then a small table (one row per partition) whose running sum
    gives the partition's first position. That table is bounded by the
    number of partitions and is broadcast.
    """
    sorted_rows = checkpointed(df.orderBy(*order))
    tagged = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_seq") + 1).cast("long")).drop(
        "_part", "_seq", "_offset"
    )
