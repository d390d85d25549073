"""One spreadsheet workbook per group (say, per period), written by the
executors: each group is one task that builds its workbook and writes it to
the shared output folder."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.files import published_output
from carelake.sources.xlsx_codec import build_workbook
from carelake.session import checkpointed, ship_package

WORKBOOK_SCHEMA = "group_value string, workbook string, path string, rows long"


def safe_file_part(text: str) -> str:
    """`text` as part of a file name, different for different texts: what is no
    letter, digit, '_' or '-' is written as its code between two "=" signs."""
    return re.sub(r"[^0-9A-Za-z_-]", lambda m: f"={ord(m[0]):x}=", text) or "="


def write_workbooks(
    df: DataFrame,
    group: str,
    fields: Sequence[tuple[str, Column | str]],
    order: Sequence[str],
    out_dir: str,
    prefix: str,
    max_rows: int = 1_048_576,
) -> DataFrame:
    """Write one XLSX per distinct `group` value; rows sorted by `order`
    (as text), columns `fields` (header, column). Amounts should be doubles
    (number cells), text columns strings (text cells).

    A group with more rows than a sheet holds fails the job; the sizes are
    checked with one small aggregate before any group is gathered.
    Returns the written workbooks as a materialised manifest.
    """
    ship_package(df.sparkSession)
    oversized = df.groupBy(group).count().where(F.col("count") > max_rows - 1).limit(1).collect()
    if oversized:
        raise ValueError(
            f"{group}={oversized[0][group]} has {oversized[0]['count']} rows, more than a sheet holds ({max_rows - 1})"
        )
    headers = [h for h, _ in fields]
    cols = [(F.col(c) if isinstance(c, str) else c).alias(f"f{i}") for i, (_, c) in enumerate(fields)]
    keyed = df.select(F.col(group).cast("string").alias("_group"), *cols)
    order_idx = [f"f{headers.index(o)}" for o in order]

    def build(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        value = pdf["_group"].iloc[0]
        if len(pdf) > max_rows - 1:
            raise ValueError(f"{group}={value} has more rows than a sheet holds")
        body = pdf.sort_values(order_idx, kind="mergesort") if order_idx else pdf
        values = body[[f"f{i}" for i in range(len(headers))]].astype(object).where(body.notna(), None)
        name = f"{prefix}_{safe_file_part(str(value))}.xlsx"
        data = build_workbook([headers, *values.values.tolist()])
        target = f"{out_dir}/{name}"
        with published_output(target) as out:
            out.write(data)
        yield pd.DataFrame([(value, name, target, len(pdf))], columns=["group_value", "workbook", "path", "rows"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(list(build(pdf)))

    return checkpointed(keyed.groupBy("_group").applyInPandas(run, WORKBOOK_SCHEMA))
