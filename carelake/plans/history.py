"""Monthly member history: the stored history, the hand-kept workbook and the
new snapshot, cleaned to one shape and upserted by key.

Precedence is stored < workbook < snapshot, and within one source the later
row wins. The upsert is an aggregation per key, so it combines partially in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import (
    clean_count_number,
    clean_count_text,
    nan_if_null,
    normalize_month,
    recode_segment,
)
from carelake.operators import keep_latest_per_key
from carelake.plans.quarterly import MEMBER_SNAPSHOT_SQL
from carelake.plans.sql_text import trimmed as _t
from carelake.rules import DEFAULT_RULES, Rules

HISTORY_KEYS = ["month", "segment", "modality", "size_band"]
SOURCE_RANK = {"stored": 1, "workbook": 2, "snapshot": 3}


def history_month_normalize(stored: DataFrame, workbook: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct raw month text of both history sources with its 'YYYY-MM'."""
    raw = stored.select(F.col("month").alias("raw")).unionByName(workbook.select(F.col("month").alias("raw")))
    return raw.distinct().select("raw", normalize_month("raw", rules.day_first).alias("month"))


def _shape(df: DataFrame, source: str, members, rules: Rules) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col("row_no").cast("long").alias("row_no") if "row_no" in df.columns else F.lit(None).cast("long").alias("row_no"),
        normalize_month("month", rules.day_first).alias("month"),
        nan_if_null(recode_segment("segment", rules)).alias("segment"),
        nan_if_null("modality").alias("modality"),
        nan_if_null("size_band").alias("size_band"),
        members.cast("long").alias("members"),
    )


def workbook_count():
    """Count of a workbook row: the number cell truncated, else the cleaned text, else 0."""
    return F.coalesce(clean_count_number("members_number"), clean_count_text("members_text"))


def history_rows_clean(
    stored: DataFrame, workbook: DataFrame, snapshot: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """All history source rows in one shape, one row per input row."""
    stored_rows = _shape(stored, "stored", F.coalesce(F.col("members").cast("long"), F.lit(0)), rules)
    workbook_rows = _shape(workbook, "workbook", workbook_count(), rules)
    snapshot_rows = _shape(snapshot, "snapshot", F.coalesce(F.col("members").cast("long"), F.lit(0)), rules)
    return stored_rows.unionByName(workbook_rows).unionByName(snapshot_rows)


def member_history(clean_rows: DataFrame) -> DataFrame:
    """One row per key; the highest source, then the largest row_no, wins."""
    rank = F.create_map(*[x for k, v in SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])[F.col("source")]
    ranked = clean_rows.withColumn("_rank", rank)
    return keep_latest_per_key(ranked, HISTORY_KEYS, ["_rank", "row_no"], ["members"])


def history_totals_by_month(history: DataFrame) -> DataFrame:
    """Members and number of series per month and segment."""
    return history.groupBy("month", "segment").agg(
        F.sum("members").cast("long").alias("members"), F.count(F.lit(1)).alias("series")
    )


def member_history_growth(history: DataFrame) -> DataFrame:
    """Each history row with the same series' count of the calendar month before."""
    start = F.when(F.col("month").rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"))
    # Rows without a valid month come first and precede none.
    series = Window.partitionBy("segment", "modality", "size_band").orderBy(F.asc_nulls_first("_start"))
    follows = F.lag("_start").over(series) == F.add_months("_start", -1)
    return (
        history.withColumn("_start", start)
        .withColumn("previous", F.when(follows, F.lag("members").over(series)))
        .select(*HISTORY_KEYS, "members", "previous", (F.col("members") - F.col("previous")).alias("change"))
    )


# Expected results as DuckDB SQL over the input tables ----------------------------

_R = DEFAULT_RULES


def _month_sql(raw: str) -> str:
    v = f"regexp_replace({_t(raw)}, '\\.0$', '')"
    head = f"substr({v}, 1, 10)"
    formats = ["%Y-%m-%d", "%Y-%m", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%m/%Y"]
    first = "coalesce(" + ", ".join(f"try_strptime({head}, '{f}')" for f in formats) + ")"
    parsed = first
    return (
        f"CASE WHEN {raw} IS NULL THEN 'nan' "
        f"WHEN regexp_full_match({v}, '[0-9]{{4,}}') THEN CASE WHEN TRY_CAST({v} AS BIGINT) <= 132320 "
        f"THEN strftime(DATE '1899-12-30' + CAST({v} AS INTEGER), '%Y-%m') ELSE {v} END "
        f"WHEN {parsed} IS NOT NULL THEN strftime({parsed}, '%Y-%m') "
        f"WHEN length({v}) >= 7 AND substr({v}, 5, 1) = '-' THEN substr({v}, 1, 7) ELSE {v} END"
    )


def _segment_sql(col: str) -> str:
    cases = " ".join(f"WHEN {col} = '{a}' THEN '{b}'" for a, b in _R.segment_aliases)
    return f"coalesce(CASE {cases} ELSE {col} END, 'nan')"


def _text_count_sql(col: str) -> str:
    digits = f"regexp_replace(regexp_replace({_t(col)}, '\\.0$', ''), '[^0-9]', '', 'g')"
    return f"coalesce(CASE WHEN {digits} <> '' THEN TRY_CAST({digits} AS BIGINT) END, 0)"


HISTORY_MONTH_NORMALIZE_SQL = (
    f"WITH raw AS (SELECT month AS raw FROM history_stored UNION SELECT month FROM history_workbook) "
    f"SELECT raw, {_month_sql('raw')} AS month FROM raw"
)


def _clean_select(source: str, row_no: str, members: str) -> str:
    return (
        f"SELECT '{source}' AS source, {row_no} AS row_no, {_month_sql('month')} AS month, {_segment_sql('segment')} AS segment, "
        f"coalesce(modality, 'nan') AS modality, coalesce(size_band, 'nan') AS size_band, CAST({members} AS BIGINT) AS members"
    )


HISTORY_ROWS_CLEAN_SQL = (
    f"WITH snap AS ({MEMBER_SNAPSHOT_SQL}) "
    f"{_clean_select('stored', 'CAST(row_no AS BIGINT)', 'coalesce(members, 0)')} FROM history_stored UNION ALL "
    f"{_clean_select('workbook', 'CAST(row_no AS BIGINT)', 'CASE WHEN members_number IS NOT NULL AND NOT isnan(members_number) THEN CAST(trunc(members_number) AS BIGINT) ELSE ' + _text_count_sql('members_text') + ' END')} "
    f"FROM history_workbook UNION ALL "
    f"{_clean_select('snapshot', 'CAST(NULL AS BIGINT)', 'coalesce(members, 0)')} FROM snap"
)

MEMBER_HISTORY_SQL = (
    f"WITH clean AS ({HISTORY_ROWS_CLEAN_SQL}), ranked AS (SELECT *, row_number() OVER (PARTITION BY month, segment, "
    f"modality, size_band ORDER BY CASE source WHEN 'snapshot' THEN 3 WHEN 'workbook' THEN 2 ELSE 1 END DESC, "
    f"row_no DESC NULLS LAST) AS rn FROM clean) SELECT month, segment, modality, size_band, members FROM ranked WHERE rn = 1"
)

HISTORY_TOTALS_BY_MONTH_SQL = (
    f"SELECT month, segment, CAST(sum(members) AS BIGINT) AS members, count(*) AS series "
    f"FROM ({MEMBER_HISTORY_SQL}) GROUP BY month, segment"
)

MEMBER_HISTORY_GROWTH_SQL = (
    f"WITH h AS ({MEMBER_HISTORY_SQL}), c AS (SELECT *, CASE WHEN regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}') "
    f"AND try_strptime(month || '-01', '%Y-%m-%d') IS NOT NULL THEN strftime(try_strptime(month || '-01', '%Y-%m-%d') "
    f"- INTERVAL 1 MONTH, '%Y-%m') END AS prior FROM h) SELECT c.month, c.segment, c.modality, c.size_band, c.members, "
    f"p.members AS previous, c.members - p.members AS change FROM c LEFT JOIN h p ON p.month = c.prior "
    f"AND p.segment = c.segment AND p.modality = c.modality AND p.size_band = c.size_band"
)
