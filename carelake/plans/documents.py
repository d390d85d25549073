"""Published documents in the field names the dashboard front end reads.

Each function writes its files into the given folder and returns the rows
read back from what was written, so the result is the published content.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import with_positions
from carelake.plans import annual, history, quarterly
from carelake.plans.history import HISTORY_KEYS
from carelake.rules import DEFAULT_RULES, Rules
from carelake.sinks.documents import publish_lines, json_record, read_json_records, write_delimited, write_json_array, write_json_lists
from carelake.sinks.workbooks import write_workbooks
from carelake.sources.workbook import cell_text, read_workbook_cells

DASHBOARD_FIELDS = (
    ("DATA", "period"),
    ("Visao", "segment"),
    ("Modalidade", "modality"),
    ("Porte", "size_band"),
    ("Contraprestacoes_Efetivas", "revenue"),
    ("Eventos_Indenizaveis", "claims"),
)
AUDIT_FIELDS = (
    ("REG_ANS", "operator_id"),
    ("DATA", "period"),
    ("CD_CONTA_CONTABIL", "account"),
    ("SALDO_TRIMESTRE", "movement"),
    ("Status_Auditoria", "status"),
)
FINANCIAL_FIELDS = (
    ("DATA", "period"),
    ("REG_ANS", "operator_id"),
    ("Contraprestacoes_Efetivas", "revenue"),
    ("Eventos_Indenizaveis", "claims"),
)
HISTORY_FIELDS = (
    ("DATA_REF", "month"),
    ("Visao", "segment"),
    ("Modalidade", "modality"),
    ("Porte", "size_band"),
    ("Beneficiarios_Ativos", "members"),
)
MEDICAL_DOCUMENT_KEY = "evoluçãoGeral"


def dashboard_document(spark: SparkSession, dashboard_rows: DataFrame, folder: str) -> DataFrame:
    """dashboard.json: one JSON array of records; amounts as plain JSON numbers."""
    target = write_json_array(spark, dashboard_rows, DASHBOARD_FIELDS, f"{folder}/dashboard.json")
    return read_json_records(
        spark,
        target,
        "DATA string, Visao string, Modalidade string, Porte string, "
        "Contraprestacoes_Efetivas double, Eventos_Indenizaveis double",
    )


def audit_document(spark: SparkSession, audit_rows: DataFrame, folder: str) -> DataFrame:
    """auditoria.csv: the audit lines, ';'-separated, with a header."""
    target = write_delimited(spark, audit_rows, AUDIT_FIELDS, f"{folder}/auditoria.csv")
    return (
        spark.read.option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .schema("REG_ANS string, DATA string, CD_CONTA_CONTABIL string, SALDO_TRIMESTRE double, Status_Auditoria string")
        .csv(target)
    )


def read_sheet_rows(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of first sheets whose header row names `columns` ((header, type)),
    with the workbook file name and the 1-based row below the header."""
    cells = read_workbook_cells(spark, paths)
    headers = cells.where(F.col("sheet_row") == 1).select("path", "col", cell_text().alias("header"))
    body = cells.where(F.col("sheet_row") > 1).join(F.broadcast(headers), ["path", "col"])
    aggs = []
    for header, kind in columns:
        hit = F.col("header") == header
        value = F.col("number") if kind == "double" else cell_text()
        aggs.append(F.min_by(F.when(hit, value), F.when(hit, F.col("col"))).cast(kind).alias(header))
    rows = body.groupBy("path", "sheet_row").agg(*aggs)
    return rows.select(
        F.substring_index("path", "/", -1).alias("workbook"), (F.col("sheet_row") - 1).alias("sheet_row"), *[h for h, _ in columns]
    )


def financial_workbooks(
    spark: SparkSession, financials: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One workbook per period, rows ascending by operator id."""
    fields = [(h, F.col(c).cast("double") if c in ("revenue", "claims") else F.col(c)) for h, c in FINANCIAL_FIELDS]
    written = write_workbooks(
        financials, "period", fields, ["REG_ANS"], folder, "financeiro", max_rows=rules.sheet_max_rows
    )
    paths = [r.path for r in written.select("path").collect()]
    if not paths:
        return spark.createDataFrame(
            [], "workbook string, sheet_row long, DATA string, REG_ANS string, "
            "Contraprestacoes_Efetivas double, Eventos_Indenizaveis double"
        )
    return read_sheet_rows(
        spark,
        paths,
        [("DATA", "string"), ("REG_ANS", "string"), ("Contraprestacoes_Efetivas", "double"), ("Eventos_Indenizaveis", "double")],
    )


def history_document(spark: SparkSession, history_rows: DataFrame, folder: str) -> DataFrame:
    """The member history as ';' CSV in key order and as a JSON array in the
    same order; returns the rows with their 1-based line number."""
    numbered = with_positions(history_rows, [F.col(k) for k in HISTORY_KEYS], "line_no")
    # The numbered rows are stored in their order, so no file sorts them again.
    write_delimited(spark, numbered, HISTORY_FIELDS, f"{folder}/historico_acumulado.csv")
    write_json_array(spark, numbered, HISTORY_FIELDS, f"{folder}/beneficiarios.json")
    return numbered.select("line_no", *[F.col(c).alias(h) for h, c in HISTORY_FIELDS])


def _year_order(years: Sequence[int]):
    return F.array_position(F.array(*[F.lit(str(y)) for y in years]), F.col("year"))


def dental_audit_document(spark: SparkSession, audit_rows: DataFrame, folder: str) -> DataFrame:
    """auditoria_Y.csv per year with rows: ISO-8859-1, ';', REG_ANS;RECEITA;DESPESA."""
    years = [r.year for r in audit_rows.select("year").distinct().orderBy("year").collect()]
    fields = (("REG_ANS", "operator_id"), ("RECEITA", "revenue"), ("DESPESA", "claims"))
    targets = [
        write_delimited(spark, audit_rows.where(F.col("year") == y), fields, f"{folder}/auditoria_{y}.csv", encoding="ISO-8859-1")
        for y in years
    ]
    if not targets:
        return spark.createDataFrame([], "file string, REG_ANS string, RECEITA double, DESPESA double")
    read = (
        spark.read.option("sep", ";").option("header", "true").option("encoding", "ISO-8859-1")
        .schema("REG_ANS string, RECEITA double, DESPESA double").csv(targets)
    )
    return read.select(F.col("_metadata.file_name").alias("file"), "REG_ANS", "RECEITA", "DESPESA")


def dental_annual_document(spark: SparkSession, annual_rows: DataFrame, years: Sequence[int], folder: str) -> DataFrame:
    """A JSON array of {ano, receita, despesa} in year-list order."""
    fields = (("ano", "year"), ("receita", "revenue"), ("despesa", "claims"))
    numbered = with_positions(annual_rows.withColumn("_o", _year_order(years)), [F.col("_o")], "position")
    write_json_array(spark, numbered, fields, f"{folder}/dados_odonto.json", order=[F.col("position")])
    return numbered.select("position", *[F.col(c).alias(h) for h, c in fields])


def medical_annual_document(spark: SparkSession, annual_rows: DataFrame, years: Sequence[int], folder: str) -> DataFrame:
    """One JSON object whose single key holds the yearly records in year-list order."""
    fields = (("ano", "year"), ("receita", "revenue"), ("despesaAssistencial", "claims"), ("sinistralidade", "loss_ratio"))
    numbered = with_positions(annual_rows.withColumn("_o", _year_order(years)), [F.col("_o")], "position")
    lines = numbered.orderBy("position").select(F.concat(F.lit(","), json_record(fields)).alias("value"))
    publish_lines(
        spark, lines, f"{folder}/dados_medico.json", '{"' + MEDICAL_DOCUMENT_KEY + '": [\n', "]}\n", "UTF-8",
        leading_separator=True,
    )
    return numbered.select("position", *[F.col(c).alias(h) for h, c in fields])


OVERVIEW_FIELDS = (
    ("ano", "year"),
    ("receita", "revenue"),
    ("despesaAssistencial", "claims"),
    ("sinistralidade", "loss_ratio"),
    ("combinado", "combined_ratio"),
)
SHARE_FIELDS = (("nome", "name"), ("share", "share"))
SHARES_KEY = "dadosSegmentacaoOdonto"


def dental_overview_document(
    spark: SparkSession, overview: DataFrame, shares: DataFrame, folder: str, updated: datetime | None = None
) -> DataFrame:
    """dados_odonto.json of the dental board: yearly figures and members' shares by
    contract type under keys of their own, with the time of the update. Returns the
    records of both lists read back, tagged by `list`; columns of the other are null.

    The document has one row per year and contract type, so it is read as a whole.
    """
    lists = {MEDICAL_DOCUMENT_KEY: (overview, OVERVIEW_FIELDS, "year"), SHARES_KEY: (shares, SHARE_FIELDS, "position")}
    stamp = (updated or datetime.now()).strftime("%d/%m/%Y %H:%M")
    target = write_json_lists(spark, lists, {"ultima_atualizacao": stamp}, f"{folder}/dados_odonto.json")
    years = "ano: string, receita: double, despesaAssistencial: double, sinistralidade: double, combinado: double"
    schema = f"`{MEDICAL_DOCUMENT_KEY}` array<struct<{years}>>, {SHARES_KEY} array<struct<nome: string, share: double>>"
    written = spark.read.schema(schema).option("multiLine", "true").json(target)
    yearly = written.select(F.lit(MEDICAL_DOCUMENT_KEY).alias("list"), F.inline(MEDICAL_DOCUMENT_KEY)).withColumnRenamed("ano", "nome")
    shared = written.select(F.lit(SHARES_KEY).alias("list"), F.inline(SHARES_KEY))
    return yearly.unionByName(shared, allowMissingColumns=True)


# Expected results as DuckDB SQL over the input tables -----------------------

DASHBOARD_DOCUMENT_SQL = (
    f"SELECT period AS DATA, segment AS Visao, modality AS Modalidade, size_band AS Porte, "
    f"CAST(revenue AS DOUBLE) AS Contraprestacoes_Efetivas, CAST(claims AS DOUBLE) AS Eventos_Indenizaveis "
    f"FROM ({quarterly.DASHBOARD_SQL})"
)
AUDIT_DOCUMENT_SQL = (
    f"SELECT operator_id AS REG_ANS, period AS DATA, account AS CD_CONTA_CONTABIL, CAST(movement AS DOUBLE) AS SALDO_TRIMESTRE, "
    f"status AS Status_Auditoria FROM ({quarterly.AUDIT_LINES_SQL})"
)
FINANCIAL_WORKBOOKS_SQL = (
    "SELECT 'financeiro_' || trim(regexp_replace(period, '[^0-9A-Za-z_.-]+', '-', 'g'), '-') || '.xlsx' AS workbook, "
    "row_number() OVER (PARTITION BY period ORDER BY operator_id) AS sheet_row, period AS DATA, operator_id AS REG_ANS, "
    "CAST(revenue AS DOUBLE) AS Contraprestacoes_Efetivas, CAST(claims AS DOUBLE) AS Eventos_Indenizaveis "
    f"FROM ({quarterly.OPERATOR_FINANCIALS_SQL})"
)
HISTORY_DOCUMENT_SQL = (
    "SELECT row_number() OVER (ORDER BY month, segment, modality, size_band) AS line_no, month AS DATA_REF, "
    f"segment AS Visao, modality AS Modalidade, size_band AS Porte, members AS Beneficiarios_Ativos FROM ({history.MEMBER_HISTORY_SQL})"
)
DENTAL_AUDIT_DOCUMENT_SQL = (
    "SELECT 'auditoria_' || year || '.csv' AS file, operator_id AS REG_ANS, CAST(revenue AS DOUBLE) AS RECEITA, "
    f"CAST(claims AS DOUBLE) AS DESPESA FROM ({annual.DENTAL_AUDIT_SQL})"
)


def _year_position_sql(years) -> str:
    return "CASE year " + " ".join(f"WHEN '{y}' THEN {i}" for i, y in enumerate(years, start=1)) + " END"


DENTAL_ANNUAL_DOCUMENT_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_year_position_sql(DEFAULT_RULES.dental_years)}) AS position, year AS ano, "
    f"revenue AS receita, claims AS despesa FROM ({annual.DENTAL_ANNUAL_SQL})"
)
MEDICAL_ANNUAL_DOCUMENT_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_year_position_sql(DEFAULT_RULES.medical_years)}) AS position, year AS ano, "
    f"revenue AS receita, claims AS despesaAssistencial, loss_ratio AS sinistralidade FROM ({annual.MEDICAL_ANNUAL_SQL})"
)
