"""Physical plans: pushed filters, pruned scans, broadcast dimensions, no
Python in the hot path, and results that do not depend on partitioning."""

from carelake import jobs
from carelake.plans import quarterly
from carelake.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_plan(spark):
    df = jobs.dashboard(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    formatted = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(modality), Not(EqualTo(modality,Administradora de Benefícios))" in formatted
    ledger_scan = [line for line in formatted.splitlines() if line.startswith("ReadSchema: struct<source_file:string,period")]
    assert ledger_scan and "description" not in ledger_scan[0] and "line_id" not in ledger_scan[0]


def test_member_scan_reads_one_column(spark):
    df = jobs.operator_size(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<operator_id:string>" in formatted
    assert "partial_count" in formatted


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "ledger_lines")
    registry = quarterly.active_registry(read_table(spark, folder, "operators"))
    sizes = quarterly.operator_size(read_table(spark, folder, "member_records"))
    a = quarterly.dashboard(quarterly.ledger_movements(lines), registry, sizes)
    b = quarterly.dashboard(quarterly.ledger_movements(lines.repartition(13)), registry.repartition(5), sizes.repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())


def test_dashboard_adds_up_to_active_audit_lines(spark):
    """With one registry row per id, the dashboard's totals equal the sums of
    the ATIVA audit lines of operators in a known segment."""
    from pyspark.sql import functions as F

    from carelake.functions import classify_segment

    folder = data_dir("sf0.001")
    operators = read_table(spark, folder, "operators").dropDuplicates(["operator_id"])
    registry = quarterly.active_registry(operators)
    sizes = quarterly.operator_size(read_table(spark, folder, "member_records"))
    moves = quarterly.ledger_movements(read_table(spark, folder, "ledger_lines"))
    board = quarterly.dashboard(moves, registry, sizes).agg(F.sum("revenue"), F.sum("claims")).first()
    known = registry.where(classify_segment("modality") != "Outros").select("operator_id")
    audit = quarterly.audit_lines(moves, registry).where("status = 'ATIVA'").join(known, "operator_id", "left_semi")
    rev = audit.where(F.col("account").isin("311", "312", "313", "32")).agg(F.sum("movement")).first()[0]
    claims = audit.where(F.col("account").isin("411", "412")).agg(F.sum("movement")).first()[0]
    assert (board[0], board[1]) == (rev, claims)


def test_profile_subtotals_are_added_up_where_an_operator_lies(spark):
    text = plan_text(jobs.member_profile_cube(spark, data_dir("sf0.001")))
    assert "Expand" not in text  # no copy of every count for each of the 32 subsets
    assert text.count("Exchange ") == 3  # counting, gathering operators, the result
