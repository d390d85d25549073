"""Every job against its expected-result SQL, run by DuckDB over the same tables."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from carelake import jobs
from carelake.plans import annual, documents, history, market, quality, quarterly, reconciliation
from carelake.sources import listing
from carelake.sources.tables import TABLES
from tests.conftest import data_dir

CASES = {
    "active_registry": (jobs.active_registry, quarterly.ACTIVE_REGISTRY_SQL),
    "operator_size": (jobs.operator_size, quarterly.OPERATOR_SIZE_SQL),
    "ledger_movements": (jobs.ledger_movements, quarterly.LEDGER_MOVEMENTS_SQL),
    "operator_financials": (jobs.operator_financials, quarterly.OPERATOR_FINANCIALS_SQL),
    "audit_lines": (jobs.audit_lines, quarterly.AUDIT_LINES_SQL),
    "dashboard": (jobs.dashboard, quarterly.DASHBOARD_SQL),
    "member_snapshot": (jobs.member_snapshot, quarterly.MEMBER_SNAPSHOT_SQL),
    "quarterly_loss_ratio": (jobs.quarterly_loss_ratio, quarterly.QUARTERLY_LOSS_RATIO_SQL),
    "operator_loss_ratio": (jobs.operator_loss_ratio, quarterly.OPERATOR_LOSS_RATIO_SQL),
    "dashboard_history": (jobs.dashboard_history, quarterly.DASHBOARD_HISTORY_SQL),
    "operator_financials_history": (jobs.operator_financials_history, quarterly.OPERATOR_FINANCIALS_HISTORY_SQL),
    "size_band_distribution": (jobs.size_band_distribution, quarterly.SIZE_BAND_DISTRIBUTION_SQL),
    "dental_operator_set": (jobs.dental_operator_set, annual.DENTAL_OPERATOR_SET_SQL),
    "dental_audit": (jobs.dental_audit, annual.DENTAL_AUDIT_SQL),
    "dental_annual": (jobs.dental_annual, annual.DENTAL_ANNUAL_SQL),
    "dental_annual_all_years": (jobs.dental_annual_all_years, annual.DENTAL_ANNUAL_ALL_YEARS_SQL),
    "medical_annual": (jobs.medical_annual, annual.MEDICAL_ANNUAL_SQL),
    "medical_annual_all_years": (jobs.medical_annual_all_years, annual.MEDICAL_ANNUAL_ALL_YEARS_SQL),
    "medical_annual_by_operator": (jobs.medical_annual_by_operator, annual.MEDICAL_ANNUAL_BY_OPERATOR_SQL),
    "annual_indicators": (jobs.annual_indicators, annual.ANNUAL_INDICATORS_SQL),
    "history_month_normalize": (jobs.history_month_normalize, history.HISTORY_MONTH_NORMALIZE_SQL),
    "history_rows_clean": (jobs.history_rows_clean, history.HISTORY_ROWS_CLEAN_SQL),
    "member_history": (jobs.member_history, history.MEMBER_HISTORY_SQL),
    "history_totals_by_month": (jobs.history_totals_by_month, history.HISTORY_TOTALS_BY_MONTH_SQL),
    "member_history_growth": (jobs.member_history_growth, history.MEMBER_HISTORY_GROWTH_SQL),
    "registry_segments": (jobs.registry_segments, quality.REGISTRY_SEGMENTS_SQL),
    "ledger_amount_quality": (jobs.ledger_amount_quality, quality.LEDGER_AMOUNT_QUALITY_SQL),
    "registry_duplicate_ids": (jobs.registry_duplicate_ids, quality.REGISTRY_DUPLICATE_IDS_SQL),
    "member_repeated_records": (jobs.member_repeated_records, quality.MEMBER_REPEATED_RECORDS_SQL),
    "ledger_repeated_lines": (jobs.ledger_repeated_lines, quality.LEDGER_REPEATED_LINES_SQL),
    "ledger_quarter_coverage": (jobs.ledger_quarter_coverage, quality.LEDGER_QUARTER_COVERAGE_SQL),
    "unregistered_operators": (jobs.unregistered_operators, quality.UNREGISTERED_OPERATORS_SQL),
    "late_ledger_lines": (jobs.late_ledger_lines, quality.LATE_LEDGER_LINES_SQL),
    "ledger_parent_child_gaps": (jobs.ledger_parent_child_gaps, quality.LEDGER_PARENT_CHILD_GAPS_SQL),
    "operator_member_mix": (jobs.operator_member_mix, quarterly.OPERATOR_MEMBER_MIX_SQL),
    "ledger_late_line_effect": (jobs.ledger_late_line_effect, quality.LEDGER_LATE_LINE_EFFECT_SQL),
    "registry_changes": (jobs.registry_changes, reconciliation.REGISTRY_CHANGES_SQL),
    "quarterly_annual_reconciliation": (jobs.quarterly_annual_reconciliation, reconciliation.QUARTERLY_ANNUAL_RECONCILIATION_SQL),
    "history_series_breaks": (jobs.history_series_breaks, reconciliation.HISTORY_SERIES_BREAKS_SQL),
    "operator_peer_comparison": (jobs.operator_peer_comparison, market.OPERATOR_PEER_COMPARISON_SQL),
    "trailing_year_loss_ratio": (jobs.trailing_year_loss_ratio, market.TRAILING_YEAR_LOSS_RATIO_SQL),
    "market_concentration": (jobs.market_concentration, market.MARKET_CONCENTRATION_SQL),
    "member_profile_cube": (jobs.member_profile_cube, market.MEMBER_PROFILE_CUBE_SQL),
    "dashboard_document": (jobs.dashboard_document, documents.DASHBOARD_DOCUMENT_SQL),
    "audit_document": (jobs.audit_document, documents.AUDIT_DOCUMENT_SQL),
    "financial_workbooks": (jobs.financial_workbooks, documents.FINANCIAL_WORKBOOKS_SQL),
    "history_document": (jobs.history_document, documents.HISTORY_DOCUMENT_SQL),
    "dental_audit_document": (jobs.dental_audit_document, documents.DENTAL_AUDIT_DOCUMENT_SQL),
    "dental_annual_document": (jobs.dental_annual_document, documents.DENTAL_ANNUAL_DOCUMENT_SQL),
    "medical_annual_document": (jobs.medical_annual_document, documents.MEDICAL_ANNUAL_DOCUMENT_SQL),
    "dental_overview_document": (jobs.dental_overview_document, annual.DENTAL_OVERVIEW_SQL),
    "quarterly_refresh": (jobs.quarterly_refresh, quarterly.DASHBOARD_SQL),
    "extract_links": (jobs.extract_links, listing.EXTRACT_LINKS_SQL),
    "file_manifest": (jobs.file_manifest, listing.FILE_MANIFEST_SQL),
    "latest_year": (jobs.latest_year, listing.LATEST_YEAR_SQL),
    "annual_refresh": (jobs.annual_refresh, annual.ANNUAL_INDICATORS_SQL),
}
SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


def normalised(rows):
    def value(v):
        if isinstance(v, list):
            return tuple(v)
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return Counter(tuple(value(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = con.execute(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in expected.description]
    assert normalised(got.collect()) == normalised(expected.fetchall())


def test_decimal_columns_stay_exact(spark, tables):
    folder, _ = tables
    schema = dict((f.name, f.dataType.simpleString()) for f in jobs.dashboard(spark, folder).schema.fields)
    assert schema["revenue"] == "decimal(20,2)" and schema["claims"] == "decimal(20,2)"
    assert all(isinstance(r.revenue, Decimal) for r in jobs.dashboard(spark, folder).limit(3).collect())
