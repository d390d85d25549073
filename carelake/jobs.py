"""Ready-to-run jobs over the stored input tables.

Each job takes a session and the folder holding the input tables
(`operators`, `member_records`, `ledger_lines`, `listing_pages`,
`history_stored`, `history_workbook`, one Parquet dataset each) and returns
the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import annual, documents, history, ledger_store, market, oversight, quality, quarterly, reconciliation, refresh
from carelake.rules import DEFAULT_RULES, Rules
from carelake.session import work_folder
from carelake.sources import listing
from carelake.sources.tables import read_table


# Quarterly chain ----------------------------------------------------------


def active_registry(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.active_registry(read_table(spark, tables, "operators"), rules)


def operator_size(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.operator_size(read_table(spark, tables, "member_records"), rules)


def ledger_movements(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.ledger_movements(read_table(spark, tables, "ledger_lines"), rules)


def operator_financials(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.operator_financials(ledger_movements(spark, tables, rules), rules)


def audit_lines(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.audit_lines(ledger_movements(spark, tables, rules), active_registry(spark, tables, rules), rules)


def dashboard(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flagship: revenue and claims by period, segment, modality and size band."""
    return quarterly.dashboard(
        ledger_movements(spark, tables, rules),
        active_registry(spark, tables, rules),
        operator_size(spark, tables, rules),
        rules,
    )


def member_snapshot(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.member_snapshot(operator_size(spark, tables, rules), active_registry(spark, tables, rules), rules)


def quarterly_loss_ratio(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.quarterly_loss_ratio(dashboard(spark, tables, rules), rules)


def operator_loss_ratio(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.operator_loss_ratio(operator_financials(spark, tables, rules), operator_size(spark, tables, rules), rules)


def dashboard_history(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The dashboard over every ledger file of every year."""
    every_line = quarterly.movements(read_table(spark, tables, "ledger_lines"), rules)
    return quarterly.dashboard(
        every_line, active_registry(spark, tables, rules), operator_size(spark, tables, rules), rules
    )


def operator_financials_history(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    every_line = quarterly.movements(read_table(spark, tables, "ledger_lines"), rules)
    return quarterly.operator_financials(every_line, rules)


def size_band_distribution(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarterly.size_band_distribution(
        operator_size(spark, tables, rules), active_registry(spark, tables, rules), rules
    )


# Annual indicators --------------------------------------------------------


def dental_operator_set(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.dental_operator_set(read_table(spark, tables, "operators"), rules)


def _values(spark: SparkSession, tables: str, years, rules: Rules) -> DataFrame:
    return annual.fourth_quarter_values(read_table(spark, tables, "ledger_lines"), years, rules)


def dental_audit(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.dental_audit(
        _values(spark, tables, rules.dental_years, rules), dental_operator_set(spark, tables, rules), rules
    )


def dental_annual(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.dental_annual(
        _values(spark, tables, rules.dental_years, rules), dental_operator_set(spark, tables, rules), rules
    )


def dental_annual_all_years(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.dental_annual(_values(spark, tables, None, rules), dental_operator_set(spark, tables, rules), rules)


def medical_annual(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.medical_annual(_values(spark, tables, rules.medical_years, rules), rules)


def medical_annual_all_years(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.medical_annual(_values(spark, tables, None, rules), rules)


def medical_annual_by_operator(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.medical_annual_by_operator(_values(spark, tables, rules.medical_years, rules), rules)


def annual_indicators(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return annual.annual_indicators(dental_annual(spark, tables, rules), medical_annual(spark, tables, rules), rules)


# Member history -----------------------------------------------------------


def history_month_normalize(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history.history_month_normalize(
        read_table(spark, tables, "history_stored"), read_table(spark, tables, "history_workbook"), rules
    )


def history_rows_clean(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history.history_rows_clean(
        read_table(spark, tables, "history_stored"),
        read_table(spark, tables, "history_workbook"),
        member_snapshot(spark, tables, rules),
        rules,
    )


def member_history(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history.member_history(history_rows_clean(spark, tables, rules))


def history_totals_by_month(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history.history_totals_by_month(member_history(spark, tables, rules))


def member_history_growth(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history.member_history_growth(member_history(spark, tables, rules))


# Data-quality reports -----------------------------------------------------


def registry_segments(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.registry_segments(read_table(spark, tables, "operators"), rules)


def ledger_amount_quality(spark: SparkSession, tables: str) -> DataFrame:
    return quality.ledger_amount_quality(read_table(spark, tables, "ledger_lines"))


def registry_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    return quality.registry_duplicate_ids(read_table(spark, tables, "operators"))


def member_repeated_records(spark: SparkSession, tables: str) -> DataFrame:
    return quality.member_repeated_records(read_table(spark, tables, "member_records"))


def ledger_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    return quality.ledger_repeated_lines(read_table(spark, tables, "ledger_lines"))


def ledger_quarter_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return quality.ledger_quarter_coverage(read_table(spark, tables, "ledger_lines"))


def unregistered_operators(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.unregistered_operators(
        read_table(spark, tables, "member_records"),
        read_table(spark, tables, "ledger_lines"),
        read_table(spark, tables, "operators"),
        active_registry(spark, tables, rules),
    )


def late_ledger_lines(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.late_ledger_lines(read_table(spark, tables, "ledger_lines"), rules)


def ledger_parent_child_gaps(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    moved = ledger_store.ledger_rows(read_table(spark, tables, "ledger_lines"), rules)
    return quality.ledger_parent_child_gaps(moved, rules)


def ledger_late_line_effect(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality.ledger_late_line_effect(ledger_store.ledger_rows(read_table(spark, tables, "ledger_lines"), rules), rules)


def operator_member_mix(spark: SparkSession, tables: str) -> DataFrame:
    return quarterly.operator_member_mix(read_table(spark, tables, "member_records"))


def members_distinct_approx(spark: SparkSession, tables: str) -> DataFrame:
    return quality.members_distinct_approx(read_table(spark, tables, "member_records"))


def registry_changes(spark: SparkSession, tables: str) -> DataFrame:
    return reconciliation.registry_changes(*(read_table(spark, tables, t) for t in ("operators", "operators_earlier", "operators_cancelled")))


def quarterly_annual_reconciliation(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reconciliation.quarterly_annual_reconciliation(read_table(spark, tables, "ledger_lines"), rules)


def history_series_breaks(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reconciliation.history_series_breaks(member_history(spark, tables, rules))


# Market analysis ------------------------------------------------------------


def operator_peer_comparison(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return market.operator_peer_comparison(
        operator_financials(spark, tables, rules), operator_size(spark, tables, rules), active_registry(spark, tables, rules), rules
    )


def trailing_year_loss_ratio(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return market.trailing_year_loss_ratio(dashboard_history(spark, tables, rules), rules)


def market_concentration(spark: SparkSession, tables: str) -> DataFrame:
    return market.market_concentration(read_table(spark, tables, "member_records"))


def state_financials(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return market.state_financials(ledger_movements(spark, tables, rules), active_registry(spark, tables, rules), read_table(spark, tables, "member_records"), rules)


def member_profile_cube(spark: SparkSession, tables: str) -> DataFrame:
    return market.member_profile_cube(read_table(spark, tables, "member_records"))


# Checks around the dashboard ---------------------------------------------------


def dashboard_reconciliation(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return oversight.dashboard_reconciliation(ledger_movements(spark, tables, rules), read_table(spark, tables, "operators"), rules)


def registry_edition_impact(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    editions = (read_table(spark, tables, t) for t in ("operators", "operators_earlier"))
    return oversight.registry_edition_impact(ledger_movements(spark, tables, rules), *editions, operator_size(spark, tables, rules), rules)


def filing_gaps(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    every_movement = quarterly.movements(read_table(spark, tables, "ledger_lines"), rules)
    return oversight.filing_gaps(every_movement, active_registry(spark, tables, rules), rules)


def loss_streaks(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return oversight.loss_streaks(operator_financials_history(spark, tables, rules), rules=rules)


# Published documents and refresh chains -------------------------------------
# `output` is a folder for the written files; by default a new folder under
# the session's shared checkpoint folder.


def dashboard_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.dashboard_document(spark, dashboard(spark, tables, rules), output or work_folder(spark, "dashboard"))


def audit_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.audit_document(spark, audit_lines(spark, tables, rules), output or work_folder(spark, "audit"))


def financial_workbooks(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.financial_workbooks(
        spark, operator_financials(spark, tables, rules), output or work_folder(spark, "financial"), rules
    )


def history_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.history_document(spark, member_history(spark, tables, rules), output or work_folder(spark, "history"))


def dental_audit_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.dental_audit_document(spark, dental_audit(spark, tables, rules), output or work_folder(spark, "dental"))


def dental_annual_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.dental_annual_document(
        spark, dental_annual(spark, tables, rules), rules.dental_years, output or work_folder(spark, "dental")
    )


def medical_annual_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return documents.medical_annual_document(
        spark, medical_annual(spark, tables, rules), rules.medical_years, output or work_folder(spark, "medical")
    )


def dental_overview_document(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The dental board document: yearly figures with the combined ratio, and members'
    shares by contract type."""
    overview = annual.dental_overview(_values(spark, tables, rules.dental_overview_years, rules), dental_operator_set(spark, tables, rules), rules)
    shares = annual.contract_shares(read_table(spark, tables, "member_records"), rules)
    return documents.dental_overview_document(spark, overview, shares, output or work_folder(spark, "dental-overview"))


def _quarterly_inputs(spark: SparkSession, tables: str) -> refresh.QuarterlyInputs:
    return refresh.QuarterlyInputs(*(read_table(spark, tables, t) for t in ("operators", "member_records", "ledger_lines")))


def quarterly_refresh(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole quarterly chain over the stored input tables."""
    return refresh.quarterly_refresh(spark, _quarterly_inputs(spark, tables), output or work_folder(spark, "quarterly"), rules)


def board_publication(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The scheduled run behind the board's dashboards: all four files, together."""
    stored, workbook = (read_table(spark, tables, t) for t in ("history_stored", "history_workbook"))
    return refresh.board_publication(spark, _quarterly_inputs(spark, tables), stored, workbook, output or work_folder(spark, "board"), rules)


def annual_refresh(spark: SparkSession, tables: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The annual indicators with their extracts and documents."""
    return refresh.annual_refresh(
        spark,
        read_table(spark, tables, "operators"),
        read_table(spark, tables, "ledger_lines"),
        output or work_folder(spark, "annual"),
        rules,
    )


# Listing pages ------------------------------------------------------------


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    return listing.extract_links(read_table(spark, tables, "listing_pages"))


def file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return listing.file_manifest(extract_links(spark, tables))


def latest_year(spark: SparkSession, tables: str) -> DataFrame:
    return listing.latest_year(extract_links(spark, tables))
