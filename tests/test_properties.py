"""Worked cases of the cleaning rules, and properties of generated values."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import clean_count_text, normalize_month, parse_amount_lenient
from carelake.plans import quarterly

MONTHS = {
    None: "nan", "": "", "  ": "", "0": "0", "999": "999", "1000": "1902-09", "45352": "2024-03", " 45352.0 ": "2024-03",
    "132320": "2262-04", "132321": "132321", "99999999999999999999": "99999999999999999999",
    "2024-03": "2024-03", "2024-3": "2024-03", "2024-03-01 00:00:00": "2024-03", "2024/3/9": "2024-03",
    "31/12/2300": "2300-12", "01/01/1500": "1500-01", "02/03/2024": "2024-02", "13/03/2024": "2024-03", "3/2024": "2024-03",
    "2024-13-45": "2024-13", "mar/2025": "mar/2025", "abcd-efghi": "abcd-ef",
}
COUNTS = {
    None: 0, "": 0, "n/d": 0, "-": 0, "0": 0, " -5": 5, "12,5": 125, "123.0": 123, "1.234.567": 1234567, "1.0.0": 10,
    "9223372036854775807": 9223372036854775807,
}


def model_amount(raw):
    if raw is None or not re.fullmatch(r"-?[0-9]+(,[0-9]+)?", raw):
        return Decimal("0.00")
    return Decimal(raw.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_months(spark):
    df = spark.createDataFrame([(r,) for r in MONTHS], "raw string")
    assert {r.raw: r.month for r in df.select("raw", normalize_month("raw").alias("month")).collect()} == MONTHS


def test_counts(spark):
    df = spark.createDataFrame([(r,) for r in COUNTS], "raw string")
    assert {r.raw: r.n for r in df.select("raw", clean_count_text("raw").alias("n")).collect()} == COUNTS


def test_a_count_beyond_a_long_fails(spark):
    df = spark.createDataFrame([("9.223.372.036.854.775.808",)], "raw string")
    with pytest.raises(Exception, match="count too large"):
        df.select(clean_count_text("raw")).collect()


def test_a_malformed_amount_on_any_account_fails(spark):
    lines = spark.createDataFrame(
        [(1, "2026/1T2026.zip", "2026-01-01", "000001", "311", "0,00", "5,00"), (2, "2026/1T2026.zip", "2026-01-01", "000001", "999", "0,00", "1.0")],
        "line_id long, source_file string, period string, operator_id string, account string, opening string, closing string",
    )
    registry = spark.createDataFrame([("000001", "Medicina de Grupo")], "operator_id string, modality string")
    sizes = spark.createDataFrame([("000001", 5, "Pequeno")], "operator_id string, members long, size_band string")
    moved = quarterly.ledger_movements(lines)
    for job in (quarterly.operator_financials(moved), quarterly.audit_lines(moved, registry), quarterly.dashboard(moved, registry, sizes)):
        with pytest.raises(Exception, match="malformed closing"):
            job.collect()


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789,.-", max_size=14)), min_size=1, max_size=200))
def test_lenient_amount_matches_model(spark, raws):
    raws = [r if r is None or len(r.replace("-", "").replace(",", "")) < 17 else r[:16] for r in raws]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    assert [r[0] for r in df.select(parse_amount_lenient("raw")).collect()] == [model_amount(r) for r in raws]


def test_hot_operator_counts_whole(spark):
    """One operator holding a third of the rows is counted whole and exactly."""
    rows = spark.range(0, 300_000).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % 3 == 0, F.lit("000001")).otherwise(F.format_string("%06d", (F.col("id") % 997) + 2)).alias("operator_id"),
    )
    sizes = {r.operator_id: r.members for r in quarterly.operator_size(rows.repartition(16)).collect()}
    assert sizes["000001"] == 100_000
    assert sum(sizes.values()) == 300_000


def test_distinct_estimate_within_five_percent(spark):
    """Approximate distinct records stay within 5% of the exact count and
    never above the row count, for small and large operators with repeats."""
    from carelake.plans import quality

    sizes = [1, 7, 150, 4_000, 60_000, 250_000]
    parts = []
    for i, n in enumerate(sizes):
        ids = spark.range(0, n).select((F.col("id") + i * 1_000_000).alias("record_id"), F.lit(f"{i:06d}").alias("operator_id"))
        parts.append(ids.unionByName(ids.limit(n // 10)))
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    got = {r.operator_id: r for r in quality.members_distinct_approx(members).collect()}
    for i, n in enumerate(sizes):
        row = got[f"{i:06d}"]
        assert row.rows == n + n // 10
        assert abs(row.distinct_records - n) <= 0.05 * n and row.distinct_records <= row.rows
