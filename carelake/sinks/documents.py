"""Published documents: one file each (a JSON array, a delimited text file),
as the consumers of the dashboard expect.

Record lines are rendered and written in parallel as text parts, in the
order of the parts; a task then joins the parts into the one published file
by streaming them in order. Nothing is collected: the file is never held
whole in any process, and none of it passes the Spark driver. Outputs are written to a new folder and the finished
file is moved into place last, so a failed run never leaves half a document.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import with_positions
from carelake.session import apply_runtime_options
from carelake.sinks.hadoop_fs import FileSystem
from carelake.sources.files import join_files


def _write_lines(lines: DataFrame, folder: str, encoding: str) -> None:
    """Write each row's `value` as one line, verbatim, in `encoding`."""
    if encoding.upper().replace("-", "") == "UTF8":
        lines.write.mode("errorifexists").text(folder)
        return
    # The delimited writer encodes; with quoting, trimming and escaping off it
    # writes each pre-rendered line as it is.
    apply_runtime_options(lines.sparkSession)
    (
        lines.write.mode("errorifexists")
        .option("encoding", encoding)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(folder)
    )


def publish_lines(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    head: str,
    tail: str,
    encoding: str,
    leading_separator: bool,
) -> str:
    fs = FileSystem(spark, target)
    staging = f"{target}.parts-{uuid.uuid4().hex[:12]}"
    _write_lines(lines, f"{staging}/body", encoding)
    body = [f"{staging}/body/{n}" for n in fs.list_names(f"{staging}/body") if n.startswith("part-")]
    body = [p for p in body if fs.size(p) > 0]
    fs.write_bytes(f"{staging}/head", head.encode(encoding))
    fs.write_bytes(f"{staging}/tail", tail.encode(encoding))
    first = body[0] if (leading_separator and body) else None
    if fs.exists(target):
        raise FileExistsError(target)
    join_files(spark, [f"{staging}/head", *body, f"{staging}/tail"], f"{staging}/document", skip_first_byte_of=first)
    fs.rename(f"{staging}/document", target)
    fs.delete(staging)
    return target


def json_record(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """One JSON object with the given field names, nulls written as null."""
    cols = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def write_json_array(
    spark: SparkSession,
    df: DataFrame,
    fields: Sequence[tuple[str, Column | str]],
    target: str,
    order: Sequence[Column | str] | None = None,
) -> str:
    """Write `df` as one UTF-8 file holding a JSON array of objects.

    With `order`, the array follows it; each object sits on its own line,
    so the file can also be read back in parallel.
    """
    rows = df.orderBy(*order) if order else df
    lines = rows.select(F.concat(F.lit(","), json_record(fields)).alias("value"))
    return publish_lines(spark, lines, target, "[\n", "]\n", "UTF-8", leading_separator=True)


def write_json_lists(
    spark: SparkSession,
    lists: Mapping[str, tuple[DataFrame, Sequence[tuple[str, Column | str]], Column | str]],
    metadata: Mapping[str, str],
    target: str,
) -> str:
    """Write one UTF-8 JSON object: `metadata`, and under each key of `lists` an array of
    its rows with the given fields, in the order of the given column. Every object sits
    on its own line."""
    lines = []
    for place, (key, (df, fields, order)) in enumerate(lists.items()):
        numbered = with_positions(df, [order], "_position")
        comma = F.when(F.col("_position") > 1, ",").otherwise("")
        lines.append(numbered.select(F.lit(place).alias("_list"), "_position", F.concat(comma, json_record(fields)).alias("value")))
        ends = [(place, 0, f"{json.dumps(key, ensure_ascii=False)}: ["), (place, None, "]" if place == len(lists) - 1 else "],")]
        lines.append(spark.createDataFrame(ends, "_list int, _position long, value string"))
    every = reduce(DataFrame.unionByName, lines).orderBy("_list", F.asc_nulls_last("_position")).select("value")
    head = '{"metadata": ' + json.dumps(dict(metadata), ensure_ascii=False) + ",\n"
    return publish_lines(spark, every, target, head, "}\n", "UTF-8", leading_separator=False)


def csv_field(c: Column, sep: str) -> Column:
    """Text of a CSV field: quoted when it holds the separator, a quote or a line
    break, with inner quotes doubled; null is an empty field."""
    text = c.cast("string")
    needs_quotes = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def write_delimited(
    spark: SparkSession,
    df: DataFrame,
    fields: Sequence[tuple[str, Column | str]],
    target: str,
    sep: str = ";",
    encoding: str = "UTF-8",
    order: Sequence[Column | str] | None = None,
) -> str:
    """Write `df` as one delimited text file with a header line."""
    rows = df.orderBy(*order) if order else df
    cols = [csv_field(F.col(c) if isinstance(c, str) else c, sep) for _, c in fields]
    lines = rows.select(F.concat_ws(sep, *cols).alias("value"))
    header = sep.join(name for name, _ in fields) + "\n"
    return publish_lines(spark, lines, target, header, "", encoding, leading_separator=False)


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The objects of a document written by this module (one object per line
    inside an array), parsed in parallel; opening and closing lines are skipped."""
    text = spark.read.text(path)
    body = F.regexp_replace(F.col("value"), r"^\s*,|\s+$", "")
    return (
        text.where(body.startswith("{") & body.endswith("}"))
        .select(F.from_json(body, schema, {"mode": "FAILFAST"}).alias("r"))
        .select("r.*")
    )
