"""Stored tables, replaced whole by writing a new version.

A table is a folder of versions. Each write goes to a new version folder
whose name sorts after the earlier ones; Spark's commit marker (`_SUCCESS`)
is written last, so readers that take the newest committed version never see
a half-written table, and a failed write leaves the previous version in use.
The job may even read the current version while writing the next one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.sinks.hadoop_fs import FileSystem

COMMIT_MARKER = "_SUCCESS"


def _version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    fs = FileSystem(spark, table)
    names = [n for n in fs.list_names(table) if n.startswith("v=")]
    return [f"{table}/{n}" for n in names if fs.exists(f"{table}/{n}/{COMMIT_MARKER}")]


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Store `df` as the new current version of `table`; returns its folder."""
    folder = f"{table.rstrip('/')}/{_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of `table`."""
    folder = current_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    return spark.read.parquet(folder)


def new_version_folder(output: str) -> str:
    """A new version folder under `output` for files that are published together."""
    return f"{output.rstrip('/')}/{_version_name()}"


def commit_version(spark: SparkSession, folder: str) -> str:
    """Mark a version folder complete; readers ignore folders without the marker."""
    FileSystem(spark, folder).write_bytes(f"{folder}/{COMMIT_MARKER}", b"")
    return folder
