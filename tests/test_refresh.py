"""The quarterly refresh: reruns give the same outputs, and a failing step
keeps its earlier output and stops the steps after it."""

import glob
import json

import pytest

from carelake.plans import refresh
from carelake.sinks.tables import committed_versions
from tests import fixtures


def inputs(spark, ledger_rows=fixtures.LEDGER_ROWS):
    return refresh.QuarterlyInputs(
        fixtures.operators(spark), fixtures.member_records(spark, {"100001": 30, "100002": 5}), fixtures.ledger_lines(spark, ledger_rows)
    )


def dashboards(scratch):
    return [json.load(open(p, encoding="utf-8")) for p in sorted(glob.glob(f"{scratch}/dashboard/v=*/dashboard.json"))]


def test_rerun_and_failed_step(spark, scratch):
    first = sorted(refresh.quarterly_refresh(spark, inputs(spark), scratch).collect())
    second = sorted(refresh.quarterly_refresh(spark, inputs(spark), scratch).collect())
    assert first == second
    docs = dashboards(scratch)
    assert len(docs) == 2 and sorted(map(str, docs[0])) == sorted(map(str, docs[1]))
    bad = fixtures.LEDGER_ROWS + [("2026-01-01", "100001", "311", "1.000,00", "5,00")]
    with pytest.raises(Exception, match="malformed"):
        refresh.quarterly_refresh(spark, inputs(spark, bad), scratch)
    assert len(committed_versions(spark, f"{scratch}/tables/ledger")) == 2
    assert len(committed_versions(spark, f"{scratch}/dashboard")) == 2
    assert len(committed_versions(spark, f"{scratch}/tables/registry")) == 3
