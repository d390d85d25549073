"""Spreadsheet workbooks (XLSX): typed cells of the first sheet, and the
hand-kept member history workbook built from them.

Each workbook is decoded by one task on an executor; cells come out in a
long (row, column, type, value) shape and everything after that, headers
included, is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import strip_text
from carelake.sources.files import open_input
from carelake.sources.xlsx_codec import iter_first_sheet_cells
from carelake.session import ship_package

CELL_SCHEMA = "path string, sheet_row long, col int, kind string, text string, number double"
_BATCH = 50_000

# Header names of the history workbook and our column names.
HISTORY_HEADERS = (("DATA_REF", "month"), ("Visao", "segment"), ("Modalidade", "modality"), ("Porte", "size_band"))
# A header equal to this once stripped, lower-cased and with spaces as '_'
# names the member count column.
COUNT_HEADER = "beneficiarios_ativos"


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "sheet_row", "col", "kind", "text", "number"]
    for batch in batches:
        for path in batch["path"]:
            buf = []
            with open_input(path) as f:
                for row, col, kind, text, number in iter_first_sheet_cells(f):
                    buf.append((path, row, col, kind, text, number))
                    if len(buf) >= _BATCH:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
            if buf:
                yield pd.DataFrame(buf, columns=columns)


def read_workbook_cells(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every non-empty cell of the first sheet of each workbook."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(paths).select("path")
    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    return spread.mapInPandas(_cells, CELL_SCHEMA)


def cell_text():
    """A cell as text: text cells as they are, whole numbers without '.0'."""
    n = F.col("number")
    as_number = F.when(n == F.floor(n), F.floor(n).cast("long").cast("string")).otherwise(n.cast("string"))
    return F.coalesce(F.col("text"), as_number)


def read_history_workbook(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The history workbook's rows: (row_no, month, segment, modality,
    size_band, members_number, members_text); row_no is the sheet row minus 1.

    Header names are stripped; the count column is recognised by a loose
    header, and when several headers qualify each row takes the first
    non-empty one from the left. A number cell goes to members_number, a
    text cell to members_text.
    """
    cells = read_workbook_cells(spark, paths)
    stripped = strip_text(cell_text())
    mapping = F.create_map(*[x for raw, ours in HISTORY_HEADERS for x in (F.lit(raw), F.lit(ours))])
    name = F.when(F.lower(F.replace(stripped, F.lit(" "), F.lit("_"))) == COUNT_HEADER, F.lit("members")).otherwise(
        mapping[stripped]
    )
    named = cells.where(F.col("sheet_row") == 1).select("path", "col", name.alias("name")).where(F.col("name").isNotNull())
    # A repeated header keeps its first column, except the count, where each
    # row takes the first non-empty cell of all its columns.
    first_cols = named.groupBy("path", "name").agg(F.min("col").alias("col"))
    headers = named.join(first_cols, ["path", "name", "col"], "left_semi").unionByName(
        named.where(F.col("name") == "members").join(first_cols, ["path", "name", "col"], "left_anti")
    )
    data = cells.where(F.col("sheet_row") > 1).join(F.broadcast(headers), ["path", "col"], "inner")

    def first_of(column: str):
        hit = F.col("name") == column
        return F.min_by(F.when(hit, cell_text()), F.when(hit, F.col("col")))

    count_hit = F.col("name") == "members"
    count_cell = F.min_by(F.when(count_hit, F.struct("kind", "text", "number")), F.when(count_hit, F.col("col")))
    rows = data.groupBy("path", "sheet_row").agg(
        first_of("month").alias("month"),
        first_of("segment").alias("segment"),
        first_of("modality").alias("modality"),
        first_of("size_band").alias("size_band"),
        count_cell.alias("_count"),
    )
    return rows.select(
        (F.col("sheet_row") - 1).alias("row_no"),
        "month",
        "segment",
        "modality",
        "size_band",
        F.when(F.col("_count.kind") == "number", F.col("_count.number")).alias("members_number"),
        F.when(F.col("_count.kind") == "text", F.col("_count.text")).alias("members_text"),
    )
