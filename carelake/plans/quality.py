"""Data-quality reports on the raw inputs: the repeats, gaps and malformed
amounts that silently change the published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import classify_segment, clean_key, is_well_formed_amount
from carelake.operators import broadcast_if_bounded
from carelake.plans.quarterly import ACTIVE_REGISTRY_SQL
from carelake.plans.sql_text import quoted as _q
from carelake.plans.sql_text import trimmed as _t
from carelake.rules import DEFAULT_RULES, Rules


def registry_segments(operators: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct modality text with its row count, segment and whether the
    quarterly registry filter drops it."""
    counted = operators.groupBy("modality").agg(F.count(F.lit(1)).alias("operators"))
    excluded = F.col("modality").isNull() | (F.col("modality") == F.lit(rules.excluded_modality))
    return counted.select(
        "modality", "operators", classify_segment("modality", rules).alias("segment"), excluded.alias("excluded")
    )


def ledger_amount_quality(ledger: DataFrame) -> DataFrame:
    """Per ledger file: lines, and missing or malformed opening and closing amounts."""

    def bad(c: str):
        return F.count_if(F.col(c).isNotNull() & ~is_well_formed_amount(c))

    return ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("opening").isNull()).alias("opening_null"),
        F.count_if(F.col("closing").isNull()).alias("closing_null"),
        bad("opening").alias("opening_bad"),
        bad("closing").alias("closing_bad"),
    )


def registry_duplicate_ids(operators: DataFrame) -> DataFrame:
    """Trimmed ids on two or more registry rows, with how many distinct trade
    names and modalities they carry."""
    grouped = operators.groupBy(clean_key("operator_id").alias("operator_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trade_name").alias("trade_names"),
        F.count_distinct("modality").alias("modalities"),
    )
    return grouped.where(F.col("rows") >= 2)


def member_repeated_records(members: DataFrame) -> DataFrame:
    """Record ids on two or more member rows, with the record's operator id."""
    grouped = members.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("operator_id", ignorenulls=True).alias("operator_id")
    )
    return grouped.where(F.col("rows") >= 2).select("record_id", "rows", clean_key("operator_id").alias("operator_id"))


def ledger_repeated_lines(ledger: DataFrame) -> DataFrame:
    """Lines repeated within a file: same period, operator, account and amounts."""
    keys = [
        F.col("source_file"),
        F.col("period"),
        clean_key("operator_id").alias("operator_id"),
        clean_key("account").alias("account"),
        F.col("opening"),
        F.col("closing"),
    ]
    grouped = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    return grouped.where(F.col("lines") >= 2)


def ledger_quarter_coverage(ledger: DataFrame) -> DataFrame:
    """Per file and raw period text: distinct operators that filed, and lines."""
    return ledger.groupBy("source_file", "period").agg(
        F.count_distinct(clean_key("operator_id")).alias("operators"), F.count(F.lit(1)).alias("lines")
    )


def unregistered_operators(
    members: DataFrame,
    ledger: DataFrame,
    operators: DataFrame,
    registry: DataFrame,
    max_bytes: int = DEFAULT_RULES.broadcast_max_bytes,
) -> DataFrame:
    """Ids with members or ledger lines that are not in the active registry."""
    member_ids = (
        members.select(clean_key("operator_id").alias("operator_id"))
        .where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.count(F.lit(1)).alias("member_rows"), F.lit(0).cast("long").alias("ledger_lines"))
    )
    ledger_ids = (
        ledger.select(clean_key("operator_id").alias("operator_id"))
        .where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.lit(0).cast("long").alias("member_rows"), F.count(F.lit(1)).alias("ledger_lines"))
    )
    facts = member_ids.unionByName(ledger_ids).groupBy("operator_id").agg(
        F.sum("member_rows").cast("long").alias("member_rows"), F.sum("ledger_lines").cast("long").alias("ledger_lines")
    )
    active = broadcast_if_bounded(registry.select("operator_id"), max_bytes)
    outside = facts.join(active, "operator_id", "left_anti")
    listed = operators.select(clean_key("operator_id").alias("operator_id")).distinct().withColumn("_listed", F.lit(True))
    flagged = outside.join(broadcast_if_bounded(listed, max_bytes), "operator_id", "left")
    return flagged.select(
        "operator_id",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_registry"),
        "member_rows",
        "ledger_lines",
    )


def members_distinct_approx(members: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct record ids per operator.

    HyperLogLog sketches merge across tasks, so the estimate costs one small
    sketch per operator and task whatever the skew; the estimate is capped at
    the exact row count, which it can never truly exceed.
    """
    grouped = members.groupBy(clean_key("operator_id").alias("operator_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("record_id", relative_error).alias("_approx")
    )
    return grouped.select("operator_id", "rows", F.least("_approx", "rows").cast("long").alias("distinct_records"))


QUARTER_FILE = r"^([0-9]{4})/([1-4])T([0-9]{4})\.zip$"


def file_quarter_start(source_file: str = "source_file"):
    """First day of the quarter a quarterly file reports ('2025/1T2025.zip'
    gives 2025-01-01); null for any other file name."""
    year = F.regexp_extract(F.col(source_file), QUARTER_FILE, 1)
    quarter = F.regexp_extract(F.col(source_file), QUARTER_FILE, 2)
    return F.when(year != "", F.make_date(year.cast("int"), (quarter.cast("int") - 1) * 3 + 1, F.lit(1)))


def period_date(period: str = "period"):
    """A ledger period as a date: 'DD/MM/YYYY' in older files, 'YYYY-MM-DD' after."""
    p = F.col(period)
    return F.coalesce(F.try_to_date(p, "yyyy-MM-dd"), F.try_to_date(p, "dd/MM/yyyy"))


def late_ledger_lines(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of a quarterly file whose period is an earlier quarter
    (resubmissions), with the file of that quarter and its line for the same
    operator, account and period when there is one."""
    keyed = ledger.select(
        "line_id", "source_file", "period",
        clean_key("operator_id").alias("operator_id"), clean_key("account").alias("account"),
        "closing", file_quarter_start().alias("file_quarter"), period_date().alias("period_date"),
    )
    late = keyed.where(F.col("period_date") < F.col("file_quarter"))
    earlier = keyed.where(F.col("period_date") == F.col("file_quarter")).select(
        "operator_id", "account", "period_date",
        F.col("source_file").alias("original_file"), F.col("line_id").alias("original_line_id"),
        F.col("closing").alias("original_closing"),
    )
    keys = ["operator_id", "account", "period_date"]
    # A line filed twice is one original: the one with the smallest id.
    originals = F.struct("original_line_id", "original_file", "original_closing")
    earlier = earlier.groupBy(*keys).agg(F.min(originals).alias("_first")).select(*keys, "_first.*")
    return late.join(earlier, keys, "left").select(
        "line_id", "source_file", "period", "operator_id", "account", "closing",
        "original_file", "original_line_id", "original_closing",
    )


def ledger_parent_child_gaps(movement_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per file, period, operator and parent account present with at least one
    direct child (the account with one more digit): the parent's movement, the
    sum of its children's movements and the difference."""
    keys = ["source_file", "period", "operator_id"]
    accounts = movement_rows.groupBy(*keys, "account").agg(F.sum("movement").alias("movement"))
    children = accounts.where(F.length("account") >= 2).groupBy(
        *keys, F.expr("substring(account, 1, length(account) - 1)").alias("account")
    ).agg(F.sum("movement").alias("children_movement"), F.count(F.lit(1)).alias("children"))
    joined = accounts.join(children, [*keys, "account"], "inner")
    t = rules.amount_type
    return joined.select(
        *keys, F.col("account").alias("parent_account"), "children",
        F.col("movement").cast(t).alias("parent_movement"),
        F.col("children_movement").cast(t).alias("children_movement"),
        (F.col("movement") - F.col("children_movement")).cast(t).alias("gap"),
    )


def ledger_late_line_effect(stored_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per period and operator whose dashboard accounts were filed in more than
    one file: revenue and claims as filed (late resubmissions add to the
    original quarter), against the same figures when, for each account, only
    the latest file carrying it counts (resubmissions replace), and the change.

    `stored_rows` are ledger lines in the stored shape (source_file, period,
    trimmed keys, movement). Every step is an aggregation, combined per task
    before its shuffle.
    """
    acct = F.col("account")
    lines = stored_rows.where(acct.isin(*rules.quarterly_accounts)).withColumn("_quarter", file_quarter_start())
    per_file = lines.groupBy("period", "operator_id", "account", "source_file", "_quarter").agg(
        F.sum("movement").alias("movement")
    )
    per_account = per_file.groupBy("period", "operator_id", "account").agg(
        F.sum("movement").alias("filed"),
        F.max_by("movement", F.struct("_quarter", "source_file")).alias("latest"),
        F.count(F.lit(1)).alias("files"),
    )
    zero = F.lit(0).cast(rules.amount_type)
    rev, claim = acct.isin(*rules.revenue_accounts), acct.isin(*rules.claims_accounts)
    t = rules.amount_type
    sums = per_account.groupBy("period", "operator_id").agg(
        F.sum(F.when(rev, F.col("filed")).otherwise(zero)).cast(t).alias("revenue_filed"),
        F.sum(F.when(claim, F.col("filed")).otherwise(zero)).cast(t).alias("claims_filed"),
        F.sum(F.when(rev, F.col("latest")).otherwise(zero)).cast(t).alias("revenue_latest"),
        F.sum(F.when(claim, F.col("latest")).otherwise(zero)).cast(t).alias("claims_latest"),
        F.max("files").alias("_files"),
    )
    return sums.where(F.col("_files") > 1).select(
        "period", "operator_id", "revenue_filed", "claims_filed", "revenue_latest", "claims_latest",
        (F.col("revenue_latest") - F.col("revenue_filed")).cast(t).alias("revenue_change"),
        (F.col("claims_latest") - F.col("claims_filed")).cast(t).alias("claims_change"),
    )


# Expected results as DuckDB SQL over the input tables ----------------------------

_R = DEFAULT_RULES
_WELL = "regexp_full_match({c}, '-?[0-9]+(,[0-9]+)?')"

REGISTRY_SEGMENTS_SQL = (
    f"SELECT modality, count(*) AS operators, CASE WHEN modality IN ({_q(_R.medical_modalities)}) THEN '{_R.medical_segment}' "
    f"WHEN modality IN ({_q(_R.dental_modalities)}) THEN '{_R.dental_segment}' ELSE '{_R.other_segment}' END AS segment, "
    f"(modality IS NULL OR modality = '{_R.excluded_modality}') AS excluded FROM operators GROUP BY modality"
)

LEDGER_AMOUNT_QUALITY_SQL = (
    "SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE opening IS NULL) AS opening_null, "
    "count(*) FILTER (WHERE closing IS NULL) AS closing_null, "
    f"count(*) FILTER (WHERE opening IS NOT NULL AND NOT {_WELL.format(c='opening')}) AS opening_bad, "
    f"count(*) FILTER (WHERE closing IS NOT NULL AND NOT {_WELL.format(c='closing')}) AS closing_bad "
    "FROM ledger_lines GROUP BY source_file"
)

REGISTRY_DUPLICATE_IDS_SQL = (
    f"SELECT {_t('operator_id')} AS operator_id, count(*) AS rows, count(DISTINCT trade_name) AS trade_names, "
    f"count(DISTINCT modality) AS modalities FROM operators GROUP BY 1 HAVING count(*) >= 2"
)

MEMBER_REPEATED_RECORDS_SQL = (
    f"SELECT record_id, count(*) AS rows, any_value({_t('operator_id')}) AS operator_id FROM member_records "
    f"GROUP BY record_id HAVING count(*) >= 2"
)

LEDGER_REPEATED_LINES_SQL = (
    f"SELECT source_file, period, {_t('operator_id')} AS operator_id, {_t('account')} AS account, opening, closing, "
    f"count(*) AS lines FROM ledger_lines GROUP BY ALL HAVING count(*) >= 2"
)

LEDGER_QUARTER_COVERAGE_SQL = (
    f"SELECT source_file, period, count(DISTINCT {_t('operator_id')}) AS operators, count(*) AS lines "
    f"FROM ledger_lines GROUP BY source_file, period"
)

UNREGISTERED_OPERATORS_SQL = (
    f"WITH reg AS ({ACTIVE_REGISTRY_SQL}), m AS (SELECT {_t('operator_id')} AS operator_id, count(*) AS n "
    f"FROM member_records WHERE operator_id IS NOT NULL GROUP BY 1), l AS (SELECT {_t('operator_id')} AS operator_id, "
    f"count(*) AS n FROM ledger_lines WHERE operator_id IS NOT NULL GROUP BY 1), ids AS (SELECT operator_id FROM m "
    f"UNION SELECT operator_id FROM l) SELECT ids.operator_id, EXISTS (SELECT 1 FROM operators o WHERE "
    f"{_t('o.operator_id')} = ids.operator_id) AS in_registry, CAST(coalesce(m.n, 0) AS BIGINT) AS member_rows, "
    f"CAST(coalesce(l.n, 0) AS BIGINT) AS ledger_lines FROM ids LEFT JOIN m ON m.operator_id = ids.operator_id "
    f"LEFT JOIN l ON l.operator_id = ids.operator_id WHERE ids.operator_id NOT IN (SELECT operator_id FROM reg)"
)

_QUARTER_START = (
    "CASE WHEN regexp_full_match(source_file, '[0-9]{4}/[1-4]T[0-9]{4}\\.zip') THEN make_date(CAST(substr(source_file, 1, 4) AS INTEGER), "
    "(CAST(substr(source_file, 6, 1) AS INTEGER) - 1) * 3 + 1, 1) END"
)
_PERIOD_DATE = "coalesce(CAST(try_strptime(period, '%Y-%m-%d') AS DATE), CAST(try_strptime(period, '%d/%m/%Y') AS DATE))"

LATE_LEDGER_LINES_SQL = (
    f"WITH k AS (SELECT line_id, source_file, period, {_t('operator_id')} AS operator_id, {_t('account')} AS account, "
    f"closing, {_QUARTER_START} AS file_quarter, {_PERIOD_DATE} AS period_date FROM ledger_lines) "
    "SELECT l.line_id, l.source_file, l.period, l.operator_id, l.account, l.closing, e.source_file AS original_file, "
    "e.line_id AS original_line_id, e.closing AS original_closing FROM k l LEFT JOIN k e ON e.operator_id = l.operator_id "
    "AND e.account = l.account AND e.period_date = l.period_date AND e.period_date = e.file_quarter "
    "WHERE l.period_date < l.file_quarter"
)

_T = _R.amount_type
_STRICT = "CASE WHEN {c} IS NULL THEN CAST(0 AS " + _T + ") ELSE CAST(replace({c}, ',', '.') AS " + _T + ") END"
LEDGER_PARENT_CHILD_GAPS_SQL = (
    f"WITH m AS (SELECT source_file, period, {_t('operator_id')} AS operator_id, {_t('account')} AS account, "
    f"CAST({_STRICT.format(c='closing')} - {_STRICT.format(c='opening')} AS {_T}) AS movement FROM ledger_lines), "
    "a AS (SELECT source_file, period, operator_id, account, sum(movement) AS movement FROM m GROUP BY ALL), "
    "c AS (SELECT source_file, period, operator_id, substr(account, 1, length(account) - 1) AS account, "
    "sum(movement) AS children_movement, count(*) AS children FROM a WHERE length(account) >= 2 GROUP BY ALL) "
    f"SELECT a.source_file, a.period, a.operator_id, a.account AS parent_account, c.children, CAST(a.movement AS {_T}) AS parent_movement, "
    f"CAST(c.children_movement AS {_T}) AS children_movement, CAST(a.movement - c.children_movement AS {_T}) AS gap "
    "FROM a JOIN c USING (source_file, period, operator_id, account)"
)

LEDGER_LATE_LINE_EFFECT_SQL = (
    f"WITH m AS (SELECT source_file, period, {_t('operator_id')} AS operator_id, {_t('account')} AS account, "
    f"{_QUARTER_START} AS q, CAST({_STRICT.format(c='closing')} - {_STRICT.format(c='opening')} AS {_T}) AS movement "
    "FROM ledger_lines), f AS (SELECT period, operator_id, account, source_file, q, sum(movement) AS movement FROM m "
    f"WHERE account IN ({_q(_R.quarterly_accounts)}) GROUP BY ALL), a AS (SELECT period, operator_id, account, "
    "sum(movement) AS filed, arg_max(movement, (q, source_file)) AS latest, count(*) AS files FROM f GROUP BY ALL), "
    f"s AS (SELECT period, operator_id, CAST(sum(CASE WHEN account IN ({_q(_R.revenue_accounts)}) THEN filed ELSE 0 END) AS {_T}) AS rf, "
    f"CAST(sum(CASE WHEN account IN ({_q(_R.claims_accounts)}) THEN filed ELSE 0 END) AS {_T}) AS cf, "
    f"CAST(sum(CASE WHEN account IN ({_q(_R.revenue_accounts)}) THEN latest ELSE 0 END) AS {_T}) AS rl, "
    f"CAST(sum(CASE WHEN account IN ({_q(_R.claims_accounts)}) THEN latest ELSE 0 END) AS {_T}) AS cl, max(files) AS files "
    "FROM a GROUP BY ALL) SELECT period, operator_id, rf AS revenue_filed, cf AS claims_filed, rl AS revenue_latest, "
    f"cl AS claims_latest, CAST(rl - rf AS {_T}) AS revenue_change, CAST(cl - cf AS {_T}) AS claims_change FROM s WHERE files > 1"
)
