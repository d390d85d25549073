"""The annual indicators on the hand-worked case."""

import json
from datetime import datetime
from decimal import Decimal as D

import pytest

from carelake.plans import annual, documents
from tests import fixtures

ANNUAL_ROWS = [
    ("100001", "31111", "2000000000,00"),
    ("100001", "31171", "1.000,50"),
    ("100001", "41111", "-1500000000,00"),
    ("100001", "41191", "-300000000,00"),
    ("100002", "31112", "800000000,00"),
    ("100002", "41192", "-250000000,00"),
    ("100007", "41112", "-50000000,00"),
]


@pytest.fixture(scope="module")
def values(spark):
    ledger = fixtures.ledger_lines(spark, [("01/10/2024", op, acct, None, closing) for op, acct, closing in ANNUAL_ROWS], "2024/4T2024.zip")
    return annual.fourth_quarter_values(ledger, [2024])


@pytest.fixture(scope="module")
def dental_ids(spark):
    rows = fixtures.REGISTRY_ROWS + [("100007", "Eta", "Cooperativa Odontológica"), (" 100002", "Beta", "Odontologia de Grupo")]
    return annual.dental_operator_set(fixtures.operators(spark, rows))


def test_dental_set_is_distinct_and_exact(dental_ids):
    assert sorted(r.operator_id for r in dental_ids.collect()) == ["100002", "100007"]


def test_dental_audit_needs_a_revenue_line(values, dental_ids):
    rows = annual.dental_audit(values, dental_ids).collect()
    assert [(r.year, r.operator_id, r.revenue, r.claims) for r in rows] == [(2024, "100002", D("800000000.00"), D("250000000.00"))]


def test_dental_annual_keeps_claim_sign(values, dental_ids):
    rows = annual.dental_annual(values, dental_ids).collect()
    assert [(r.year, r.revenue, r.claims) for r in rows] == [("2024", 0.8, -0.3)]


def test_medical_annual(values):
    rows = annual.medical_annual(values).collect()
    assert [(r.year, r.revenue, r.claims, r.loss_ratio) for r in rows] == [("2024", 2.0, 1.5, 75.0)]


def test_year_without_matches_gives_zeros(spark, dental_ids):
    ledger = fixtures.ledger_lines(spark, [("01/10/2025", "100001", "1", None, "5,00")], "2025/4T2025.zip")
    vals = annual.fourth_quarter_values(ledger, [2024, 2025])
    assert [tuple(r) for r in annual.medical_annual(vals).collect()] == [("2025", 0.0, 0.0, 0.0)]
    assert [tuple(r) for r in annual.dental_annual(vals, dental_ids).collect()] == [("2025", 0.0, 0.0)]


def test_every_annual_file(spark):
    a = fixtures.ledger_lines(spark, [("x", "1", "31111", None, "1000000000,00")], "2023/4T2023.zip")
    b = fixtures.ledger_lines(spark, [("x", "1", "31111", None, "1000000000,00")], "2023/3T2023.zip")
    c = fixtures.ledger_lines(spark, [("x", "1", "31111", None, "1000000000,00")], "2024/4T2023.zip")
    vals = annual.fourth_quarter_values(a.unionByName(b).unionByName(c), None)
    assert [r.year for r in vals.collect()] == [2023]


def test_failed_year_status(spark, values):
    measures = annual.medical_annual(values)
    failures = spark.createDataFrame([("2025", "BadZipFile: truncated")], "year string, error string")
    rows = {r.year: r for r in annual.with_year_status(measures, failures).collect()}
    assert rows["2024"].status == "ok" and rows["2024"].loss_ratio == 75.0 and rows["2024"].error is None
    assert rows["2025"].status == "failed" and rows["2025"].revenue is None and rows["2025"].error


def test_dental_overview_and_its_document(spark, values, dental_ids, scratch):
    overhead = spark.createDataFrame(
        [(2024, "100002", "43", D("-90000000.00")), (2024, "100007", "46", D("10000000.00")), (2024, "100001", "43", D("5.00")), (2025, "100001", "311", D("1.00"))],
        "year int, operator_id string, account string, value decimal(20,2)",
    )
    overview = annual.dental_overview(values.unionByName(overhead), dental_ids)
    # 250 and 50 million of claims and 80 million of overhead on 800 million of revenue
    assert sorted(map(tuple, overview.collect())) == [("2024", 0.8, 0.3, 37.5, 47.5), ("2025", 0.0, 0.0, 0.0, 0.0)]

    kinds = ["Coletivo empresarial"] * 5 + ["Coletivo por adesão"] * 3 + [None, "Outro"]
    members = spark.createDataFrame([("Odontológico", k) for k in kinds] + [("Médico-hospitalar", kinds[0])], "coverage string, contract_type string")
    shares = annual.contract_shares(members)
    assert [(r.name, r.share) for r in shares.orderBy("position").collect()] == [("Empresarial", 62.5), ("Individual", 0.0), ("Adesão", 37.5)]
    assert {r.share for r in annual.contract_shares(members.limit(0)).collect()} == {0.0}

    rows = documents.dental_overview_document(spark, overview, shares, scratch, updated=datetime(2026, 4, 13, 2, 29)).collect()
    written = json.load(open(f"{scratch}/dados_odonto.json", encoding="utf-8"))
    assert written["metadata"] == {"ultima_atualizacao": "13/04/2026 02:29"}
    assert [r["ano"] for r in written["evoluçãoGeral"]] == ["2024", "2025"]
    assert written["dadosSegmentacaoOdonto"][0] == {"nome": "Empresarial", "share": 62.5}
    assert len(rows) == 5 and {r.nome for r in rows if r.receita is None} == {"Empresarial", "Individual", "Adesão"}
