"""The stored ledger and malformed amounts, over small made-up lines."""

import pytest

from carelake.plans import quarterly, reconciliation

SCHEMA = "line_id long, source_file string, period string, operator_id string, account string, description string, opening string, closing string"


def lines(spark, *rows):
    return spark.createDataFrame([(n, file, "2025-01-01", "1", account, "", o, c) for n, (file, account, o, c) in enumerate(rows)], SCHEMA)


def test_only_malformed_amounts_of_the_years_in_use_fail(spark):
    good = ("2025/4T2025.zip", "311", "1,00", "2,00")
    earlier = lines(spark, ("2024/1T2024.zip", "311", "n/d", "1,00"), good)
    assert quarterly.operator_financials(quarterly.ledger_movements(earlier)).count() == 1
    assert [str(r.gap) for r in reconciliation.quarterly_annual_reconciliation(earlier).collect()] == ["-1.00"]
    same = lines(spark, ("2025/1T2025.zip", "999", "n/d", "1,00"), good)
    for query in (lambda x: quarterly.operator_financials(quarterly.ledger_movements(x)), reconciliation.quarterly_annual_reconciliation):
        with pytest.raises(Exception, match="malformed"):
            query(same).collect()
