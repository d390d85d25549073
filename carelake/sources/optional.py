"""Inputs that may be absent: a missing file contributes no rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.sinks.hadoop_fs import FileSystem


def read_optional(
    spark: SparkSession, path: str | None, read: Callable[[str], DataFrame], schema: str
) -> DataFrame:
    """`read(path)` when the path exists, else an empty DataFrame of `schema`.

    Only absence is tolerated: a file that exists but cannot be read fails.
    """
    if path is None or not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return read(path)
