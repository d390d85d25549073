"""The scheduled chains: the quarterly dashboard refresh and the annual
indicators.

Each step stores its result as a new version of a table (or a new version
folder of files) and the next steps read what was stored, which cuts the
lineage and lets every step be rerun on its own. A step that fails leaves
the earlier version of its output in use and stops the steps after it; a
rerun after a stop produces the same tables and files as one clean pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import annual, documents, history, quarterly
from carelake.rules import DEFAULT_RULES, Rules
from carelake.sinks.published import publish_together
from carelake.sinks.tables import commit_version, current_version, new_version_folder, read_current, replace_table
from carelake.sources import delimited, workbook
from carelake.sources.optional import read_optional
from carelake.session import checkpointed

HISTORY_CSV = "historico_acumulado.csv"
WORKBOOK_SCHEMA = (
    "row_no long, month string, segment string, modality string, size_band string, "
    "members_number double, members_text string"
)


@dataclass(frozen=True)
class QuarterlyInputs:
    """Raw inputs of the quarterly chain, as read from the sources."""

    operators: DataFrame
    member_records: DataFrame
    ledger_lines: DataFrame


def quarterly_refresh(
    spark: SparkSession, inputs: QuarterlyInputs, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The quarterly chain, ending in `output`/published/dashboard.json, which is always
    the newest complete dashboard. Returns the dashboard rows."""
    board, document = quarterly_outputs(spark, inputs, output, rules)
    publish_together(spark, {"dashboard.json": document}, f"{output}/published")
    return board


def quarterly_outputs(spark: SparkSession, inputs: QuarterlyInputs, output: str, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, str]:
    """Rebuild the registry, operator size and ledger tables under `output`,
    then write the audit extract, the financial workbooks and the dashboard. Returns the
    dashboard rows read from the stored tables, and the path of their document."""
    tables = {
        "registry": f"{output}/tables/registry",
        "operator_size": f"{output}/tables/operator_size",
        "ledger": f"{output}/tables/ledger",
    }
    replace_table(quarterly.active_registry(inputs.operators, rules), tables["registry"])
    replace_table(quarterly.operator_size(inputs.member_records, rules), tables["operator_size"])
    replace_table(quarterly.ledger_movements(inputs.ledger_lines, rules), tables["ledger"])

    registry = read_current(spark, tables["registry"])
    sizes = read_current(spark, tables["operator_size"])
    ledger = read_current(spark, tables["ledger"]).select("line_id", "period", "operator_id", "account", "movement")

    audit = new_version_folder(f"{output}/audit")
    documents.audit_document(spark, quarterly.audit_lines(ledger, registry, rules), audit)
    commit_version(spark, audit)

    financial = new_version_folder(f"{output}/financial")
    documents.financial_workbooks(spark, quarterly.operator_financials(ledger, rules), financial, rules)
    commit_version(spark, financial)

    board = quarterly.dashboard(ledger, registry, sizes, rules)
    published = new_version_folder(f"{output}/dashboard")
    documents.dashboard_document(spark, board, published)
    commit_version(spark, published)
    return board, f"{published}/dashboard.json"


def annual_refresh(
    spark: SparkSession,
    operators: DataFrame,
    ledger_lines: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Dental and medical yearly indicators with their extracts and documents.

    `ledger_lines` holds the readable fourth-quarter lines; a year whose
    archive could not be read is simply absent and drops from its segment. The
    lines are read once, into sums per operator and account.
    """
    dental_ids = annual.dental_operator_set(operators, rules)
    years = sorted({*rules.dental_years, *rules.medical_years})
    values = checkpointed(annual.summed_values(annual.fourth_quarter_values(ledger_lines, years, rules), rules))
    dental_values = values.where(F.col("year").isin(*rules.dental_years))
    medical_values = values.where(F.col("year").isin(*rules.medical_years))

    dental_rows = annual.dental_annual(dental_values, dental_ids, rules)
    medical_rows = annual.medical_annual(medical_values, rules)

    folder = new_version_folder(f"{output}/annual")
    documents.dental_audit_document(spark, annual.dental_audit(dental_values, dental_ids, rules), folder)
    documents.dental_annual_document(spark, dental_rows, rules.dental_years, folder)
    documents.medical_annual_document(spark, medical_rows, rules.medical_years, folder)
    commit_version(spark, folder)
    publish_together(spark, {name: f"{folder}/{name}" for name in ("dados_odonto.json", "dados_medico.json")}, f"{output}/published")
    return annual.annual_indicators(dental_rows, medical_rows, rules)


def current_history_csv(spark: SparkSession, output: str) -> str | None:
    """The history CSV of the newest committed version under `output`."""
    folder = current_version(spark, output)
    return f"{folder}/{HISTORY_CSV}" if folder else None


def history_refresh(
    spark: SparkSession,
    snapshot: DataFrame,
    output: str,
    workbook_path: str | None = None,
    stored_csv: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the workbook rows and the new snapshot into the stored history
    and publish the result as a new version under `output` (CSV in key order
    and a JSON array). The stored history defaults to the CSV of the current
    version; a missing stored history or workbook contributes no rows. The
    snapshot is computed first, so a failing snapshot writes nothing, and the
    input version is never overwritten."""
    snapshot_rows = checkpointed(snapshot)
    stored_path = stored_csv if stored_csv is not None else current_history_csv(spark, output)
    stored = read_optional(spark, stored_path, lambda p: delimited.read_stored_history(spark, p), delimited.STORED_HISTORY_SCHEMA)
    book = read_optional(spark, workbook_path, lambda p: workbook.read_history_workbook(spark, p), WORKBOOK_SCHEMA)
    rows = history.member_history(history.history_rows_clean(stored, book, snapshot_rows, rules))
    folder = new_version_folder(output)
    published = documents.history_document(spark, rows, folder)
    commit_version(spark, folder)
    return published


def board_publication(
    spark: SparkSession,
    inputs: QuarterlyInputs,
    stored_history: DataFrame,
    history_workbook: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Everything behind the board's dashboards from one set of inputs: the quarterly
    chain, the member history and both annual documents. The four files that the front
    end reads change together under `output`/published, after the last one is complete.

    Returns a control row per file: its records and the sums of the figures in it, in
    the file's own unit.
    """
    board, dashboard_path = quarterly_outputs(spark, inputs, output, rules)
    sizes = read_current(spark, f"{output}/tables/operator_size")
    registry = read_current(spark, f"{output}/tables/registry")
    clean = history.history_rows_clean(stored_history, history_workbook, quarterly.member_snapshot(sizes, registry, rules), rules)
    replace_table(history.member_history(clean), f"{output}/tables/history")
    members = read_current(spark, f"{output}/tables/history")

    dental_ids = annual.dental_operator_set(inputs.operators, rules)
    years = sorted({*rules.dental_years, *rules.medical_years, *rules.dental_overview_years})
    values = checkpointed(annual.summed_values(annual.fourth_quarter_values(inputs.ledger_lines, years, rules), rules))
    medical = annual.medical_annual(values.where(F.col("year").isin(*rules.medical_years)), rules)
    overview = annual.dental_overview(values.where(F.col("year").isin(*rules.dental_overview_years)), dental_ids, rules)

    folder = new_version_folder(f"{output}/documents")
    documents.history_document(spark, members, folder)
    documents.medical_annual_document(spark, medical, rules.medical_years, folder)
    dental = documents.dental_overview_document(spark, overview, annual.contract_shares(inputs.member_records, rules), folder)
    audit = annual.dental_audit(values.where(F.col("year").isin(*rules.dental_years)), dental_ids, rules)
    documents.dental_audit_document(spark, audit, folder)
    commit_version(spark, folder)
    rest = {name: f"{folder}/{name}" for name in ("beneficiarios.json", "dados_medico.json", "dados_odonto.json")}
    publish_together(spark, {"dashboard.json": dashboard_path, **rest}, f"{output}/published")

    money = {"revenue": F.col("revenue"), "claims": F.col("claims")}
    shown = {"revenue": F.col("receita"), "claims": F.col("despesaAssistencial")}
    controls = [
        _control_row("dashboard.json", board, money),
        _control_row("beneficiarios.json", members, {"members": F.col("members")}),
        _control_row("dados_medico.json", medical, money),
        _control_row("dados_odonto.json", dental, shown),
    ]
    return reduce(DataFrame.unionByName, controls)


def _control_row(document: str, records: DataFrame, sums: dict[str, Column]) -> DataFrame:
    kinds = {"revenue": "double", "claims": "double", "members": "long"}
    totals = (F.coalesce(F.sum(sums[c]), F.lit(0)).cast(k).alias(c) if c in sums else F.lit(None).cast(k).alias(c) for c, k in kinds.items())
    return records.agg(F.count(F.lit(1)).alias("records"), *totals).select(F.lit(document).alias("document"), "records", *kinds)
