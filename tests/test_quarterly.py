"""The quarterly chain on the hand-worked case."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from carelake.plans import quarterly
from tests import fixtures


@pytest.fixture(scope="module")
def inputs(spark):
    registry = quarterly.active_registry(fixtures.operators(spark))
    sizes = quarterly.operator_size(fixtures.member_records(spark))
    moves = quarterly.ledger_movements(fixtures.ledger_lines(spark))
    return registry, sizes, moves


def test_active_registry_drops_administrators_and_null_modality(inputs):
    registry, _, _ = inputs
    assert sorted(r.operator_id for r in registry.collect()) == ["100001", "100002", "100004", "100005"]


def test_operator_size_bounds(inputs):
    _, sizes, _ = inputs
    got = {r.operator_id: (r.members, r.size_band) for r in sizes.collect()}
    assert got == {
        "100001": (100000, "Grande"),
        "100002": (20000, "Médio"),
        "100003": (99999, "Médio"),
        "100005": (19999, "Pequeno"),
    }


def test_movements_treat_empty_balance_as_zero(inputs):
    _, _, moves = inputs
    got = [r.movement for r in moves.orderBy("line_id").collect()]
    assert got == [D(x) for x in ("1000.50", "-50.25", "999.00", "700.00", "400.00", "150.00", "70.00", "0.00", "80.00", "-10.00")]
    assert {r.operator_id for r in moves.collect()} >= {"100001"}


def test_operator_financials(inputs):
    _, _, moves = inputs
    got = {r.operator_id: (r.revenue, r.claims) for r in quarterly.operator_financials(moves).collect()}
    assert got == {
        "100001": (D("950.25"), D("700.00")),
        "100002": (D("400.00"), D("150.00")),
        "100003": (D("70.00"), D("0.00")),
        "100005": (D("80.00"), D("0.00")),
        "999999": (D("0.00"), D("-10.00")),
    }


def test_audit_lines_flag_inactive(inputs):
    registry, _, moves = inputs
    rows = quarterly.audit_lines(moves, registry).collect()
    assert len(rows) == 9
    assert {r.operator_id for r in rows if r.status == "INATIVA"} == {"100003", "999999"}


def test_dashboard(inputs):
    registry, sizes, moves = inputs
    got = {(r.modality, r.size_band): (r.segment, r.revenue, r.claims) for r in quarterly.dashboard(moves, registry, sizes).collect()}
    assert got == {
        ("Medicina de Grupo", "Grande"): ("Médico-Hospitalar", D("950.25"), D("700.00")),
        ("Odontologia de Grupo", "Médio"): ("Exclusivamente Odontológico", D("400.00"), D("150.00")),
        ("Autogestão", "Sem Informação"): ("Médico-Hospitalar", D("0.00"), D("0.00")),
    }


def test_repeated_registry_id_multiplies_facts(spark, inputs):
    _, sizes, moves = inputs
    twice = quarterly.active_registry(fixtures.operators(spark, fixtures.REGISTRY_ROWS + [("100001", "Alfa Dois", "Medicina de Grupo")]))
    board = {(r.modality, r.size_band): r.revenue for r in quarterly.dashboard(moves, twice, sizes).collect()}
    assert board[("Medicina de Grupo", "Grande")] == D("1900.50")


def test_member_snapshot(inputs):
    registry, sizes, _ = inputs
    got = {(r.month, r.segment, r.modality, r.size_band): r.members for r in quarterly.member_snapshot(sizes, registry).collect()}
    assert got == {
        ("2026-03", "Médico-Hospitalar", "Medicina de Grupo", "Grande"): 100000,
        ("2026-03", "Exclusivamente Odontológico", "Odontologia de Grupo", "Médio"): 20000,
    }


def test_latest_year_only(spark):
    old = fixtures.ledger_lines(spark, source_file="2025/4T2025.zip")
    new = fixtures.ledger_lines(spark).withColumn("line_id", F.col("line_id") + 100)
    moves = quarterly.ledger_movements(old.unionByName(new))
    assert sorted(r.line_id for r in moves.collect()) == list(range(101, 111))


def test_loss_ratios(inputs):
    registry, sizes, moves = inputs
    rows = quarterly.quarterly_loss_ratio(quarterly.dashboard(moves, registry, sizes)).collect()
    got = {(r.segment, r.size_band): r.loss_ratio for r in rows}
    assert got[("Médico-Hospitalar", "Grande")] == 73.7
    assert got[("Médico-Hospitalar", "Sem Informação")] == 0.0
    per_op = {r.operator_id: (r.loss_ratio, r.size_band) for r in quarterly.operator_loss_ratio(quarterly.operator_financials(moves), sizes).collect()}
    assert per_op["100002"] == (37.5, "Médio")
    assert per_op["999999"] == (0.0, None)
