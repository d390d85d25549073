"""Delimited text as the regulator publishes it: ';'-separated, with a header,
in UTF-8, CP1252 or ISO-8859-1, sometimes ragged or malformed.

Every column is read as text (ids keep their leading zeros) except the
numeric ids named in each schema.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import clean_key
from carelake.sources.files import open_input
from carelake.session import apply_runtime_options, ship_package, staged_parquet

CORRUPT = "_corrupt_record"

REGISTRY_COLUMNS = (
    "operator_id", "cnpj", "company_name", "trade_name", "modality", "state", "city", "registered_on",
)
MEMBER_COLUMNS = (
    "record_id", "source_file", "competence", "operator_id", "state", "municipality_code", "coverage",
    "contract_type", "sex", "age_band", "enrolled_on",
)
LEDGER_COLUMNS = ("line_id", "source_file", "period", "operator_id", "account", "description", "opening", "closing")

# Headers of the published files, by our column names. Case and padding vary.
PUBLISHED_HEADERS = {
    "REGISTRO_OPERADORA": "operator_id",
    "REGISTRO_ANS": "operator_id",
    "REG_ANS": "operator_id",
    "NOME_FANTASIA": "trade_name",
    "MODALIDADE": "modality",
    "DATA": "period",
    "CD_CONTA_CONTABIL": "account",
    "VL_SALDO_INICIAL": "opening",
    "VL_SALDO_FINAL": "closing",
}


def column_name(header: str) -> str:
    """Our name of the column under `header`; an unknown header names itself."""
    stripped = header.strip()
    return PUBLISHED_HEADERS.get(stripped.upper(), stripped)


def text_schema(columns: Sequence[str], longs: Sequence[str] = (), corrupt: bool = False) -> T.StructType:
    fields = [T.StructField(c, T.LongType() if c in longs else T.StringType(), True) for c in columns]
    if corrupt:
        fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


def _reader(spark: SparkSession, schema: T.StructType, encoding: str, **options):
    apply_runtime_options(spark)
    reader = spark.read.schema(schema).option("sep", ";").option("header", "true").option("encoding", encoding)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def _read_csv(spark: SparkSession, schema: T.StructType, encoding: str, files: Sequence[str], **options) -> DataFrame:
    return _reader(spark, schema, encoding, **options).csv(files)


def _read_quoted_lines(spark: SparkSession, schema: T.StructType, encoding: str, files: Sequence[str], **options) -> DataFrame:
    """As `_read_csv`, but each line is also judged as a whole: the parser takes a
    quote that the last field leaves open for closed, while a line with an odd number
    of quotes is malformed, whichever field is open."""
    whole = _reader(spark, text_schema(["line"]), encoding, quote="").option("sep", "\u0001").csv(files)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    fields = whole.select("line", F.from_csv("line", columns, {"sep": ";", **options}).alias("f"), F.col("_metadata.file_name").alias("file_name"))
    return fields.select("f.*", "line", "file_name").withColumn(CORRUPT, F.when(quotes % 2 == 1, F.col("line")).otherwise(F.col(CORRUPT))).drop("line")


@dataclass(frozen=True)
class CheckedRead:
    """Well-formed rows of a read, and the raw text of the lines dropped."""

    rows: DataFrame
    malformed: DataFrame

    def dropped_lines(self) -> int:
        return self.malformed.count()


def _checked(raw: DataFrame, columns: Sequence[str], with_file_name: bool = False) -> CheckedRead:
    """Split a parse into well-formed rows and malformed lines.

    The parse is staged once as Parquet in the shared work folder: every line
    is judged on its whole set of fields, whichever columns later queries
    select, and counting the malformed lines needs no second parse.
    """
    named = raw if "file_name" in raw.columns else raw.withColumn("file_name", F.col("_metadata.file_name"))
    parsed = staged_parquet(named, "parsed-csv")
    keep = [*columns, "file_name"] if with_file_name else list(columns)
    good = parsed.where(F.col(CORRUPT).isNull()).select(*keep)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return CheckedRead(good, bad)


def read_registry_csv(spark: SparkSession, paths: str | Sequence[str], with_file_name: bool = False) -> CheckedRead:
    """The operator registry: UTF-8, quoted fields may hold ';', '"' or line
    breaks; lines with too few or too many fields are dropped and reported.

    Quoted line breaks make each file one parse task; the registry has one
    row per operator, so its files stay small.
    """
    raw = _read_by_header(
        spark, paths, REGISTRY_COLUMNS, (), "UTF-8", True, ("operator_id", "modality"), multiLine="true", quote='"', escape='"',
        mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT,
    )
    return _checked(raw, REGISTRY_COLUMNS, with_file_name)


def read_registry_latin1(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The second registry file of the dental jobs: ISO-8859-1 text."""
    required = ("operator_id", "modality")
    rows = _read_by_header(spark, paths, REGISTRY_COLUMNS, (), "ISO-8859-1", False, required, quote='"', escape='"', mode="PERMISSIVE")
    return rows.drop("file_name")


def read_member_csv(spark: SparkSession, paths: str | Sequence[str], with_file_name: bool = False) -> DataFrame:
    """Member files (CP1252, one per state): short lines are padded with nulls,
    extra trailing fields ignored; record_id is a long, the rest text. Files
    are matched by header name, so a file with reordered columns still reads
    right. With `with_file_name` the rows carry the name of their file."""
    rows = _read_by_header(spark, paths, MEMBER_COLUMNS, ("record_id",), "windows-1252", False, ("operator_id",), mode="PERMISSIVE")
    return rows if with_file_name else rows.drop("file_name")


def read_ledger_csv(spark: SparkSession, paths: str | Sequence[str], with_file_name: bool = False) -> CheckedRead:
    """Quarterly ledger files (CP1252): quoted text with doubled quotes;
    malformed lines (unclosed quote, wrong field count) are dropped. With
    `with_file_name` the rows carry the name of the file they came from."""
    raw = _read_by_header(
        spark, paths, LEDGER_COLUMNS, ("line_id",), "windows-1252", True, ("period", "operator_id", "account", "opening", "closing"),
        read=_read_quoted_lines, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT,
    )
    return _checked(raw, LEDGER_COLUMNS, with_file_name)


def read_header(spark: SparkSession, path: str, encoding: str) -> list[str]:
    """Column names on the first line of one file (reads one line)."""
    return headers_of(spark, [path], encoding)[path]


def _first_lines(encoding: str):
    def run(batches):
        for batch in batches:
            out = []
            for path in batch["path"]:
                with open_input(path) as f:
                    head = b""
                    while b"\n" not in head and (more := f.read(1 << 16)):
                        head += more
                head = head.split(b"\n", 1)[0].rstrip(b"\r").removeprefix(codecs.BOM_UTF8)
                out.append((path, head.decode(encoding.replace("windows-", "cp"), errors="replace")))
            yield pd.DataFrame(out, columns=["path", "header"])

    return run


def headers_of(spark: SparkSession, paths: Sequence[str], encoding: str, sep: str = ";") -> dict[str, list[str]]:
    """Header fields of every file, read by the executors in one job (only
    each file's first line is read); one small row per file comes back."""
    ship_package(spark)
    spark.read.text(list(paths))  # names a missing path before any task starts
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    spread = files.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism)))
    lines = spread.mapInPandas(_first_lines(encoding), "path string, header string").collect()
    return {r.path: [h.strip('"') for h in r.header.split(sep)] for r in lines}


def by_header(spark: SparkSession, paths: str | Sequence[str], encoding: str) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their header line, so that each group is read by
    column name rather than by position."""
    listed = [paths] if isinstance(paths, str) else list(paths)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers_of(spark, listed, encoding).items():
        groups.setdefault(tuple(header), []).append(path)
    return groups


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    longs: Sequence[str],
    encoding: str,
    corrupt: bool,
    required: Sequence[str],
    read: Callable[..., DataFrame] = _read_csv,
    **options,
) -> DataFrame:
    """Read files whose headers may order the columns differently: each group
    of files with one header is read with that order, then the groups are
    stacked by name. Published headers get our names. A file without a
    `required` column fails the read; other columns that it lacks are null, and
    unknown ones are dropped."""
    parts = []
    for published, files in by_header(spark, paths, encoding).items():
        header = [column_name(h) for h in published]
        if missing := [c for c in required if c not in header]:
            raise ValueError(f"{files[0]} has no column for {', '.join(missing)}; its header is {published}")
        schema = text_schema([h if h in columns else f"_extra{i}" for i, h in enumerate(header)], longs, corrupt)
        raw = read(spark, schema, encoding, files, **options)
        file_name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name").alias("file_name")
        keep = [F.col(c) if c in header else F.lit(None).cast("long" if c in longs else "string").alias(c) for c in columns]
        if corrupt:
            keep.append(F.col(CORRUPT))
        parts.append(raw.select(*keep, file_name))
    return _union(parts)


def annual_header_faults(spark: SparkSession, paths: Sequence[str], encoding: str = "ISO-8859-1") -> dict[str, str]:
    """What `read_annual_ledger` lacks in the headers of `paths`, by path."""
    faults = {}
    for path, header in (headers_of(spark, paths, encoding) if paths else {}).items():
        names = {h.upper().strip() for h in header}
        missing = [*({"REG_ANS", "CD_CONTA_CONTABIL"} - names), *([] if names & {"VL_SALDO_FINAL", "VALOR"} else ["VL_SALDO_FINAL"])]
        if missing:
            faults[path] = f"no column {', '.join(sorted(missing))}"
    return faults


def read_annual_ledger(
    spark: SparkSession, paths: Sequence[str], encoding: str = "ISO-8859-1", file_years: DataFrame | None = None
) -> DataFrame:
    """Fourth-quarter ledger files whose headers vary in case and padding.

    Headers are upper-cased and stripped; the value column is VL_SALDO_FINAL
    when a file has it, else VALOR, chosen per file. Files are grouped by
    header so that each group is read by name, never by position. year comes
    from the file name ('...4T2024...').
    """
    parts = []
    for header, files in by_header(spark, paths, encoding).items():
        names = [h.upper().strip() for h in header]
        value = "VL_SALDO_FINAL" if "VL_SALDO_FINAL" in names else "VALOR"
        schema = T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(len(names))])
        raw = _reader(spark, schema, encoding, quote='"', escape='"', mode="PERMISSIVE").csv(files)
        raw = raw.withColumn("_file", F.col("_metadata.file_name"))
        if file_years is None:
            year = F.regexp_extract(F.col("_file"), r"4T([0-9]{4})", 1).try_cast("int")
        else:
            raw = raw.join(F.broadcast(file_years.withColumnRenamed("file_name", "_file")), "_file", "left")
            year = F.col("year").cast("int")
        col = {n: F.col(f"c{i}") for i, n in reversed(list(enumerate(names)))}
        parts.append(
            raw.select(
                year.alias("year"),
                col["LINE_ID"].cast("long").alias("line_id") if "LINE_ID" in col else F.lit(None).cast("long").alias("line_id"),
                clean_key(col["REG_ANS"]).alias("operator_id"),
                clean_key(col["CD_CONTA_CONTABIL"]).alias("account"),
                col[value].alias("value_text"),
            )
        )
    return _union(parts)


# Stored member history ------------------------------------------------------

# Header names of the stored history and our column names; the count column
# is recognised loosely (stripped, lower-cased, spaces as '_').
STORED_HISTORY_HEADERS = (("DATA_REF", "month"), ("Visao", "segment"), ("Modalidade", "modality"), ("Porte", "size_band"))
COUNT_HEADER = "beneficiarios_ativos"
STORED_HISTORY_SCHEMA = "row_no long, month string, segment string, modality string, size_band string, members long"


def history_header_name(header: str) -> str | None:
    stripped = header.strip()
    if stripped.lower().replace(" ", "_") == COUNT_HEADER:
        return "members"
    return dict(STORED_HISTORY_HEADERS).get(stripped)


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history CSV (';', UTF-8, header) as (row_no, month, segment,
    modality, size_band, members). Headers are matched after stripping, the
    count column loosely; when two columns name the count, the first
    non-empty one from the left is taken, and any other repeated header keeps
    its first column. row_no follows the file's line
    order (a single file is split into byte ranges in order)."""
    header = read_header(spark, path, "UTF-8")
    names = [history_header_name(h) for h in header]
    schema = T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(len(header))])
    raw = _reader(spark, schema, "UTF-8", quote='"', escape='"', mode="PERMISSIVE").csv(path)

    def first_of(name: str):
        # The count takes the first non-empty of its columns; any other
        # repeated header keeps its first column.
        cols = [F.col(f"c{i}") for i, n in enumerate(names) if n == name]
        if not cols:
            return F.lit(None).cast("string")
        return F.coalesce(*cols) if name == "members" else cols[0]

    return raw.select(
        F.monotonically_increasing_id().alias("row_no"),
        first_of("month").alias("month"),
        first_of("segment").alias("segment"),
        first_of("modality").alias("modality"),
        first_of("size_band").alias("size_band"),
        first_of("members").try_cast("long").alias("members"),
    )
