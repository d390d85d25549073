"""Reports around the dashboard on hand-worked rows and against its totals. All ids and
amounts below are invented for the tests."""

import json
from datetime import date
from decimal import Decimal as D

import pytest

from carelake import jobs
from carelake.plans import market, oversight, quarterly, refresh
from tests import fixtures
from tests.conftest import data_dir

MOVEMENT = "operator_id string, period string, account string, movement decimal(20,2)"
REGISTRY = [
    ("1", "Um", "Medicina de Grupo"), ("1 ", "Um de novo", "Autogestão"), ("2", "Dois", "Administradora de Benefícios"),
    ("3", "Três", None), ("4", "Quatro", "Outra coisa"), ("5", "Cinco", "Odontologia de Grupo"),
]


def movements(spark, rows):
    return spark.createDataFrame([(op, period, account, D(amount)) for op, period, account, amount in rows], MOVEMENT)


def test_outcomes_of_ledger_amounts(spark):
    rows = [(op, "2026-01-01", "311", 10**i) for i, op in enumerate("123456")] + [("1", "2026-01-01", "411", 7), ("1", "2026-01-01", "999", 5)]
    found = oversight.dashboard_reconciliation(movements(spark, rows), fixtures.operators(spark, REGISTRY)).collect()
    assert {r.outcome: (r.operators, int(r.revenue), int(r.claims)) for r in found} == {
        "published": (2, 10_001, 7), "repeated": (1, 1, 7), "excluded": (2, 110, 0), "other modality": (1, 1000, 0), "unregistered": (1, 100_000, 0)
    }


def test_published_and_repeated_add_up_to_the_dashboard(spark):
    tables = data_dir("sf0.001")
    shown = {r.period: r.total for r in jobs.dashboard(spark, tables).groupBy("period").agg({"revenue": "sum"}).withColumnRenamed("sum(revenue)", "total").collect()}
    outcomes = jobs.dashboard_reconciliation(spark, tables).where("outcome IN ('published', 'repeated')").collect()
    assert {p: sum(r.revenue for r in outcomes if r.period == p) for p in shown} == shown
    spread = jobs.state_financials(spark, tables).collect()
    assert {p: pytest.approx(float(total)) for p, total in shown.items()} == {p: sum(r.revenue for r in spread if r.period == p) for p in shown}


def test_changes_by_a_new_registry_edition(spark):
    rows = movements(spark, [("1", "2026-01-01", "311", 5), ("5", "2026-01-01", "311", 3)])
    sizes = quarterly.operator_size(fixtures.member_records(spark, {"1": 2}))
    now, before = (fixtures.operators(spark, edition) for edition in (REGISTRY, [REGISTRY[0], ("5", "Cinco", "Autogestão")]))
    found = {(r.modality, r.size_band): (r.earlier_revenue, r.revenue) for r in oversight.registry_edition_impact(rows, now, before, sizes).collect()}
    assert found == {
        ("Autogestão", "Pequeno"): (None, D(5)), ("Autogestão", "Sem Informação"): (D(3), None), ("Odontologia de Grupo", "Sem Informação"): (None, D(3))
    }
    assert oversight.registry_edition_impact(rows, now, now, sizes).count() == 0


def test_quarters_that_an_operator_did_not_file(spark):
    rows = [
        ("1", "01/01/2025", "311", 9), ("1", "2025-01-31", "411", 4), ("1", "01/10/2025", "1", 5),
        ("5", "2025-04-01", "1", 1), ("6", "2025-07-01", "1", 1), ("6", "2026-01-01", "1", 1),
    ]
    registry = quarterly.active_registry(fixtures.operators(spark, REGISTRY))
    found = oversight.filing_gaps(movements(spark, rows), registry).collect()
    assert sorted((r.operator_id, r.quarter.isoformat(), r.last_filed.isoformat(), int(r.revenue), int(r.claims), r.resumed) for r in found) == [
        ("1", "2025-04-01", "2025-01-01", 9, 4, True), ("1", "2025-07-01", "2025-01-01", 9, 4, True), ("1", "2026-01-01", "2025-10-01", 0, 0, False),
        ("5", "2025-07-01", "2025-04-01", 0, 0, False), ("5", "2025-10-01", "2025-04-01", 0, 0, False), ("5", "2026-01-01", "2025-04-01", 0, 0, False),
    ]
    with pytest.raises(Exception, match="malformed period"):
        oversight.filing_gaps(movements(spark, [("1", "2025/01/01", "1", 1)]), registry).collect()


def test_runs_of_loss_quarters(spark):
    quarters = [("a", "01/10/2024", 1, 2), ("a", "2025-01-01", 1, 3), ("a", "2025-04-01", 5, 5), ("a", "2025-07-01", 0, 1), ("a", "2026-01-01", 0, 1),
                ("b", "2025-10-01", 1, 2), ("b", "01/01/2026", 1, 4), ("b", "2026-01-01", 1, 0)]
    financials = spark.createDataFrame([(o, p, D(r), D(c)) for o, p, r, c in quarters], "operator_id string, period string, revenue decimal(20,2), claims decimal(20,2)")
    found = sorted(map(tuple, oversight.loss_streaks(financials).collect()))
    assert found == [("a", date(2024, 10, 1), date(2025, 1, 1), 2, D(2), D(5), False), ("b", date(2025, 10, 1), date(2026, 1, 1), 2, D(3), D(6), True)]
    assert oversight.loss_streaks(financials, least_quarters=1).count() == 4


def test_figures_are_spread_over_states_by_members(spark):
    members = spark.createDataFrame([("1", "SP"), (" 1", "SP"), ("1", "RJ"), ("1", None)], "operator_id string, state string")
    registry = quarterly.active_registry(fixtures.operators(spark, [REGISTRY[0], REGISTRY[5]]))
    rows = movements(spark, [("1", "2026-01-01", "311", 8), ("1", "2026-01-01", "411", 2), ("5", "2026-01-01", "311", 0)])
    found = {(r.segment[:3], r.state): (r.revenue, r.claims, r.loss_ratio) for r in market.state_financials(rows, registry, members).collect()}
    assert found == {("Méd", "SP"): (4, 1, 25), ("Méd", "RJ"): (2, 0.5, 25), ("Méd", None): (2, 0.5, 25), ("Exc", None): (0, 0, None)}


def test_the_boards_files_change_together(spark, scratch, monkeypatch):
    tables, names = data_dir("sf0.001"), ["beneficiarios.json", "dados_medico.json", "dados_odonto.json", "dashboard.json"]
    rows = {r.document: r for r in jobs.board_publication(spark, tables, scratch).collect()}
    files = {n: open(f"{scratch}/published/{n}", encoding="utf-8").read() for n in names}
    assert sorted(rows) == names
    history = json.loads(files["beneficiarios.json"])
    assert (rows["beneficiarios.json"].records, rows["beneficiarios.json"].members) == (len(history), sum(r["Beneficiarios_Ativos"] for r in history))
    assert rows["dados_odonto.json"].records == 5 and rows["dashboard.json"].members is None
    assert rows["dashboard.json"].revenue == pytest.approx(sum(r["Contraprestacoes_Efetivas"] for r in json.loads(files["dashboard.json"])))
    monkeypatch.setattr(refresh.documents, "dental_overview_document", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.board_publication(spark, tables, scratch)
    assert files == {n: open(f"{scratch}/published/{n}", encoding="utf-8").read() for n in names}
