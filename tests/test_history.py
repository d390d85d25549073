"""The member history upsert on the hand-worked case."""

from pyspark.sql import functions as F

from carelake.plans import history

STORED = [
    (1, "2026-01", "Médico-Hospitalar", "Filantropia", "Grande", 9),
    (2, "2026-02", "Médico-Hospitalar", "Medicina de Grupo", "Grande", 10),
    (3, "2026-03", "Médico-Hospitalar", "Medicina de Grupo", "Grande", 11),
]
WORKBOOK = [
    (1, "46054", "ASSISTENCIA MEDICA", "Medicina de Grupo", "Grande", None, "1.234"),
    (2, "2026-03-01 00:00:00", "ASSISTÊNCIA MÉDICA", "MEDICINA DE GRUPO", "Grande", 12.0, None),
]
SNAPSHOT = [("2026-03", "Médico-Hospitalar", "Medicina de Grupo", "Grande", 100000)]


def frames(spark):
    stored = spark.createDataFrame(STORED, "row_no long, month string, segment string, modality string, size_band string, members long")
    workbook = spark.createDataFrame(
        WORKBOOK,
        "row_no long, month string, segment string, modality string, size_band string, members_number double, members_text string",
    )
    snapshot = spark.createDataFrame(SNAPSHOT, "month string, segment string, modality string, size_band string, members long")
    return stored, workbook, snapshot


def run(spark, stored, workbook, snapshot):
    return history.member_history(history.history_rows_clean(stored, workbook, snapshot))


def as_set(df):
    return {tuple(r) for r in df.select("month", "segment", "modality", "size_band", "members").collect()}


def test_precedence(spark):
    got = as_set(run(spark, *frames(spark)))
    assert got == {
        ("2026-01", "Médico-Hospitalar", "Filantropia", "Grande", 9),
        ("2026-02", "Médico-Hospitalar", "Medicina de Grupo", "Grande", 1234),
        ("2026-03", "Médico-Hospitalar", "Medicina de Grupo", "Grande", 100000),
        ("2026-03", "Médico-Hospitalar", "MEDICINA DE GRUPO", "Grande", 12),
    }


def test_later_row_of_one_source_wins_and_missing_keys_become_nan(spark):
    stored, workbook, snapshot = frames(spark)
    extra = spark.createDataFrame(
        [(9, "2026-01", "Médico-Hospitalar", "Filantropia", "Grande", 99), (10, "2025-12", None, "X", None, 5)],
        stored.schema,
    )
    got = as_set(run(spark, stored.unionByName(extra), workbook, snapshot))
    assert ("2026-01", "Médico-Hospitalar", "Filantropia", "Grande", 99) in got
    assert ("2025-12", "nan", "X", "nan", 5) in got


def test_second_run_changes_nothing(spark):
    stored, workbook, snapshot = frames(spark)
    first = run(spark, stored, workbook, snapshot)
    again_stored = first.withColumn("row_no", F.monotonically_increasing_id())
    assert as_set(run(spark, again_stored, workbook, snapshot)) == as_set(first)


def test_growth_and_totals(spark):
    rows = spark.createDataFrame(
        [("2026-01", "S", "M", "B", 10), ("2026-02", "S", "M", "B", 15), ("2026-03", "S", "m", "B", 7), ("mar/2025", "S", "M", "B", 1)],
        "month string, segment string, modality string, size_band string, members long",
    )
    growth = {r.month: (r.previous, r.change) for r in history.member_history_growth(rows).collect()}
    assert growth == {"2026-01": (None, None), "2026-02": (10, 5), "2026-03": (None, None), "mar/2025": (None, None)}
    totals = {(r.month, r.segment): (r.members, r.series) for r in history.history_totals_by_month(rows).collect()}
    assert totals[("2026-02", "S")] == (15, 1)


def test_history_refresh_with_missing_inputs_and_failed_snapshot(spark, scratch):
    import pytest

    from carelake.plans import refresh
    from carelake.sinks.tables import committed_versions

    _, _, snapshot = frames(spark)
    output = f"{scratch}/published"
    rows = refresh.history_refresh(spark, snapshot, output, workbook_path=f"{scratch}/absent.xlsx").collect()
    assert [(r.line_no, r.DATA_REF, r.Beneficiarios_Ativos) for r in rows] == [(1, "2026-03", 100000)]
    again = refresh.history_refresh(spark, snapshot, output).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]
    broken = snapshot.withColumn("members", F.raise_error(F.lit("snapshot failed")).cast("long"))
    with pytest.raises(Exception, match="snapshot failed"):
        refresh.history_refresh(spark, broken, output)
    assert len(committed_versions(spark, output)) == 2
