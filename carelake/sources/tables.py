"""The jobs' input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "operators",
    "operators_earlier",
    "operators_cancelled",
    "member_records",
    "ledger_lines",
    "listing_pages",
    "history_stored",
    "history_workbook",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` stored under folder `base`."""
    return spark.read.parquet(table_path(base, name))
