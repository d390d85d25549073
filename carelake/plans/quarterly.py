"""Quarterly chain: registry, operator sizes, ledger movements, the
financial extract, the audit lines and the board dashboard.

All functions are lazy DataFrame transformations; none collects fact rows.
Dimensions (registry rows, one row per operator) are joined by broadcast when
their size is bounded. The ledger is reduced to one row per (period,
operator) before any join, which keeps the joins and the final shuffle
proportional to the number of operators, not to the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import (
    classify_segment,
    clean_key,
    default_label,
    loss_ratio,
    period_movement,
    size_band,
)
from carelake.operators import broadcast_if_bounded, flag_presence, within_bound
from carelake.plans.sql_text import quoted as _q
from carelake.plans.sql_text import strict_amount as _strict
from carelake.plans.sql_text import trimmed as _t
from carelake.rules import DEFAULT_RULES, Rules

LEDGER_YEAR = r"^([0-9]{4})/"


def active_registry(operators: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registry rows used by the quarterly jobs: not benefit administrators and
    not without modality. Repeated ids stay repeated."""
    return operators.where(
        F.col("modality").isNotNull() & (F.col("modality") != F.lit(rules.excluded_modality))
    ).select(clean_key("operator_id").alias("operator_id"), "trade_name", "modality")


def operator_size(members: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Member rows per trimmed operator id, repeats counted, and the size band.

    Each task counts its own rows per operator before the shuffle, so an
    operator holding a large share of all members costs one partial count
    per task, not a hot partition.
    """
    counted = members.groupBy(clean_key("operator_id").alias("operator_id")).agg(
        F.count(F.lit(1)).alias("members")
    )
    return counted.select("operator_id", "members", size_band("members", rules).alias("size_band"))


def ledger_year(source_file: str = "source_file"):
    """Four-digit year folder a ledger file comes from ('2025/1T2025.zip' gives '2025')."""
    return F.regexp_extract(F.col(source_file), LEDGER_YEAR, 1)


def latest_year_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines of the latest year folder only.

    The latest year is a one-row aggregate of the file names joined back, so the
    whole job stays one lazy plan; against a table partitioned by file the join
    prunes the older partitions. The amounts depend on a column of that row,
    which keeps Spark from parsing those of other years before the join: a
    malformed one there must not fail the query.
    """
    tagged = ledger.withColumn("_year", ledger_year())
    latest = tagged.where(F.col("_year") != "").agg(F.max("_year").alias("_latest"), F.count(F.lit(1)).alias("_lines"))
    joined = tagged.join(F.broadcast(latest), F.col("_year") == F.col("_latest"))
    amounts = {c: F.when(F.col("_lines") > 0, F.col(c)) for c in ("opening", "closing")}
    return joined.withColumns(amounts).select(*ledger.columns)


def movements(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarter movement of every given ledger line, keys trimmed, period as text."""
    return ledger.select(
        "line_id",
        "period",
        clean_key("operator_id").alias("operator_id"),
        clean_key("account").alias("account"),
        period_movement("opening", "closing", rules).alias("movement"),
    )


def ledger_movements(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Movements of every line of the latest year, all accounts kept."""
    return movements(latest_year_lines(ledger), rules)


def _of_accounts(movement_rows: DataFrame, accounts: tuple[str, ...]) -> DataFrame:
    """The lines of some accounts. The movement of every line is computed first,
    so a malformed amount on any account fails the query."""
    return movement_rows.where(F.when(F.col("movement").isNotNull(), F.col("account").isin(*accounts)))


def revenue_and_claims(movement_rows: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    """Sums of the dashboard's revenue and claims accounts per `keys`."""
    acct = F.col("account")
    zero = F.lit(0).cast(rules.amount_type)
    return _of_accounts(movement_rows, rules.quarterly_accounts).groupBy(*keys).agg(
        F.sum(F.when(acct.isin(*rules.revenue_accounts), F.col("movement")).otherwise(zero)).alias("revenue"),
        F.sum(F.when(acct.isin(*rules.claims_accounts), F.col("movement")).otherwise(zero)).alias("claims"),
    )


def operator_financials(movement_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue and claims per (period, operator), no registry filter; pairs whose
    both sums are zero are dropped."""
    sums = revenue_and_claims(movement_rows, ["period", "operator_id"], rules)
    return sums.where((F.col("revenue") != 0) | (F.col("claims") != 0)).select(
        "period",
        "operator_id",
        F.col("revenue").cast(rules.amount_type).alias("revenue"),
        F.col("claims").cast(rules.amount_type).alias("claims"),
    )


def audit_lines(movement_rows: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of the six dashboard accounts, flagged ATIVA when the operator is in
    the active registry (once per registry row) and INATIVA otherwise."""
    lines = _of_accounts(movement_rows, rules.quarterly_accounts)
    flagged = flag_presence(lines, registry.select("operator_id"), "operator_id", "_active", rules.broadcast_max_bytes)
    return flagged.select(
        "line_id",
        "operator_id",
        "period",
        "account",
        "movement",
        F.when(F.col("_active"), F.lit("ATIVA")).otherwise(F.lit("INATIVA")).alias("status"),
    )


def dashboard(movement_rows: DataFrame, registry: DataFrame, sizes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue and claims by period, segment, modality and size band over
    registered operators; 'Outros' groups are dropped, zero groups kept.

    Summing per (period, operator) first is exact: every registry row of an
    operator receives that operator's totals, as if each line were joined.
    """
    per_operator = revenue_and_claims(movement_rows, ["period", "operator_id"], rules)
    modality = registry.select("operator_id", "modality").where(
        classify_segment("modality", rules) != rules.other_segment
    )
    bands = sizes.where(F.col("operator_id").isNotNull()).select("operator_id", "size_band")
    registered = broadcast_if_bounded(modality, rules.broadcast_max_bytes)
    if within_bound(modality, rules.broadcast_max_bytes):
        # Sizes of registered operators only: at most one (id, band) row per
        # registry row, so the registry's size check bounds them too.
        ids = F.broadcast(modality.select("operator_id").distinct())
        bands = F.broadcast(bands.join(ids, "operator_id", "left_semi"))
    else:
        bands = broadcast_if_bounded(bands, rules.broadcast_max_bytes)
    joined = per_operator.join(registered, "operator_id", "inner").join(bands, "operator_id", "left")
    grouped = joined.groupBy(
        "period",
        classify_segment("modality", rules).alias("segment"),
        "modality",
        default_label("size_band", rules.unknown_band).alias("size_band"),
    ).agg(F.sum("revenue").alias("revenue"), F.sum("claims").alias("claims"))
    return grouped.select(
        "period",
        "segment",
        "modality",
        "size_band",
        F.col("revenue").cast(rules.amount_type).alias("revenue"),
        F.col("claims").cast(rules.amount_type).alias("claims"),
    )


def member_snapshot(sizes: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES, month: str | None = None) -> DataFrame:
    """Members by segment, modality and size band for the snapshot month."""
    modality = registry.select("operator_id", "modality").where(
        classify_segment("modality", rules) != rules.other_segment
    )
    joined = sizes.where(F.col("operator_id").isNotNull()).join(
        broadcast_if_bounded(modality, rules.broadcast_max_bytes), "operator_id", "inner"
    )
    grouped = joined.groupBy(
        classify_segment("modality", rules).alias("segment"),
        "modality",
        default_label("size_band", rules.unknown_band).alias("size_band"),
    ).agg(F.sum("members").cast("long").alias("members"))
    return grouped.select(
        F.lit(month or rules.snapshot_month).alias("month"), "segment", "modality", "size_band", "members"
    )


def quarterly_loss_ratio(dashboard_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loss ratio per period, segment and size band from the dashboard totals."""
    sums = dashboard_rows.groupBy("period", "segment", "size_band").agg(
        F.sum("revenue").alias("revenue"), F.sum("claims").alias("claims")
    )
    return sums.select(
        "period",
        "segment",
        "size_band",
        F.col("revenue").cast(rules.amount_type).alias("revenue"),
        F.col("claims").cast(rules.amount_type).alias("claims"),
        loss_ratio("claims", "revenue", rules.loss_ratio_places).alias("loss_ratio"),
    )


def operator_loss_ratio(financials: DataFrame, sizes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per period and operator: revenue, claims, loss ratio and size band."""
    bands = sizes.where(F.col("operator_id").isNotNull()).select("operator_id", "size_band")
    joined = financials.join(broadcast_if_bounded(bands, rules.broadcast_max_bytes), "operator_id", "left")
    return joined.select(
        "period",
        "operator_id",
        "revenue",
        "claims",
        loss_ratio("claims", "revenue", rules.loss_ratio_places).alias("loss_ratio"),
        "size_band",
    )


def size_band_distribution(sizes: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registered operators and their members per segment and size band; each
    operator counts once per segment even when listed twice."""
    segments = registry.select("operator_id", classify_segment("modality", rules).alias("segment")).distinct()
    joined = sizes.where(F.col("operator_id").isNotNull()).join(
        broadcast_if_bounded(segments, rules.broadcast_max_bytes), "operator_id", "inner"
    )
    return joined.groupBy("segment", "size_band").agg(
        F.count(F.lit(1)).alias("operators"), F.sum("members").cast("long").alias("members")
    )


def operator_member_mix(members: DataFrame) -> DataFrame:
    """Member rows per trimmed operator id, coverage and contract type."""
    return members.groupBy(
        clean_key("operator_id").alias("operator_id"), "coverage", "contract_type"
    ).agg(F.count(F.lit(1)).alias("members"))


# Expected results as DuckDB SQL over the input tables ----------------------------

_R = DEFAULT_RULES
_T = _R.amount_type
_SEGMENT = (
    f"CASE WHEN modality IN ({_q(_R.medical_modalities)}) THEN '{_R.medical_segment}' "
    f"WHEN modality IN ({_q(_R.dental_modalities)}) THEN '{_R.dental_segment}' ELSE '{_R.other_segment}' END"
)
_REGISTRY_CTE = (
    f"registry AS (SELECT {_t('operator_id')} AS operator_id, trade_name, modality FROM operators "
    f"WHERE modality IS NOT NULL AND modality <> '{_R.excluded_modality}')"
)
_SIZES_CTE = (
    f"sizes AS (SELECT {_t('operator_id')} AS operator_id, count(*) AS members, "
    f"CASE WHEN count(*) <= {_R.small_max} THEN '{_R.band_small}' WHEN count(*) <= {_R.medium_max} "
    f"THEN '{_R.band_medium}' ELSE '{_R.band_large}' END AS size_band FROM member_records GROUP BY 1)"
)


def _movements_cte(latest_only: bool) -> str:
    where = ""
    if latest_only:
        where = (
            "WHERE regexp_extract(source_file, '^([0-9]{4})/', 1) = (SELECT max(regexp_extract(source_file, "
            "'^([0-9]{4})/', 1)) FROM ledger_lines WHERE regexp_matches(source_file, '^[0-9]{4}/'))"
        )
    return (
        f"movements AS (SELECT line_id, period, {_t('operator_id')} AS operator_id, {_t('account')} AS account, "
        f"CAST({_strict('closing', _T)} - {_strict('opening', _T)} AS {_T}) AS movement FROM ledger_lines {where})"
    )


_FIN_SUMS = (
    f"CAST(sum(CASE WHEN account IN ({_q(_R.revenue_accounts)}) THEN movement ELSE 0 END) AS {_T}) AS revenue, "
    f"CAST(sum(CASE WHEN account IN ({_q(_R.claims_accounts)}) THEN movement ELSE 0 END) AS {_T}) AS claims"
)

ACTIVE_REGISTRY_SQL = f"WITH {_REGISTRY_CTE} SELECT operator_id, trade_name, modality FROM registry"

OPERATOR_SIZE_SQL = f"WITH {_SIZES_CTE} SELECT operator_id, CAST(members AS BIGINT) AS members, size_band FROM sizes"

LEDGER_MOVEMENTS_SQL = f"WITH {_movements_cte(True)} SELECT line_id, period, operator_id, account, movement FROM movements"


def _financials_sql(latest_only: bool) -> str:
    return (
        f"WITH {_movements_cte(latest_only)} SELECT * FROM (SELECT period, operator_id, {_FIN_SUMS} "
        f"FROM movements GROUP BY period, operator_id) WHERE revenue <> 0 OR claims <> 0"
    )


OPERATOR_FINANCIALS_SQL = _financials_sql(True)
OPERATOR_FINANCIALS_HISTORY_SQL = _financials_sql(False)

AUDIT_LINES_SQL = (
    f"WITH {_movements_cte(True)}, {_REGISTRY_CTE} "
    f"SELECT m.line_id, m.operator_id, m.period, m.account, m.movement, "
    f"CASE WHEN r.operator_id IS NOT NULL THEN 'ATIVA' ELSE 'INATIVA' END AS status "
    f"FROM movements m LEFT JOIN registry r ON m.operator_id = r.operator_id "
    f"WHERE m.account IN ({_q(_R.quarterly_accounts)})"
)


def _dashboard_sql(latest_only: bool) -> str:
    return (
        f"WITH {_movements_cte(latest_only)}, {_REGISTRY_CTE}, {_SIZES_CTE}, "
        f"joined AS (SELECT m.period, {_SEGMENT} AS segment, r.modality, "
        f"coalesce(s.size_band, '{_R.unknown_band}') AS size_band, m.account, m.movement "
        f"FROM movements m JOIN registry r ON m.operator_id = r.operator_id "
        f"LEFT JOIN sizes s ON m.operator_id = s.operator_id WHERE m.account IN ({_q(_R.quarterly_accounts)})) "
        f"SELECT period, segment, modality, size_band, {_FIN_SUMS} FROM joined "
        f"WHERE segment <> '{_R.other_segment}' GROUP BY period, segment, modality, size_band"
    )


DASHBOARD_SQL = _dashboard_sql(True)
DASHBOARD_HISTORY_SQL = _dashboard_sql(False)

MEMBER_SNAPSHOT_SQL = (
    f"WITH {_REGISTRY_CTE}, {_SIZES_CTE}, joined AS (SELECT {_SEGMENT} AS segment, r.modality, s.size_band, "
    f"s.members FROM sizes s JOIN registry r ON s.operator_id = r.operator_id) "
    f"SELECT '{_R.snapshot_month}' AS month, segment, modality, size_band, CAST(sum(members) AS BIGINT) AS members "
    f"FROM joined WHERE segment <> '{_R.other_segment}' GROUP BY segment, modality, size_band"
)

_LOSS = "CASE WHEN {r} > 0 THEN CAST(round(CAST({c} AS DECIMAL(38,6)) * 100 / {r}, 1) AS DOUBLE) ELSE 0.0 END"

QUARTERLY_LOSS_RATIO_SQL = (
    f"WITH d AS ({DASHBOARD_SQL}), s AS (SELECT period, segment, size_band, sum(revenue) AS r, sum(claims) AS c "
    f"FROM d GROUP BY ALL) SELECT period, segment, size_band, CAST(r AS {_T}) AS revenue, CAST(c AS {_T}) AS claims, "
    f"{_LOSS.format(r='r', c='c')} AS loss_ratio FROM s"
)

OPERATOR_LOSS_RATIO_SQL = (
    f"WITH {_SIZES_CTE}, f AS ({OPERATOR_FINANCIALS_SQL}) "
    f"SELECT f.period, f.operator_id, f.revenue, f.claims, {_LOSS.format(r='f.revenue', c='f.claims')} AS loss_ratio, "
    f"s.size_band FROM f LEFT JOIN sizes s ON f.operator_id = s.operator_id"
)

SIZE_BAND_DISTRIBUTION_SQL = (
    f"WITH {_REGISTRY_CTE}, {_SIZES_CTE}, seg AS (SELECT DISTINCT operator_id, {_SEGMENT} AS segment FROM registry) "
    f"SELECT seg.segment, s.size_band, count(*) AS operators, CAST(sum(s.members) AS BIGINT) AS members "
    f"FROM sizes s JOIN seg ON s.operator_id = seg.operator_id GROUP BY seg.segment, s.size_band"
)

OPERATOR_MEMBER_MIX_SQL = (
    f"SELECT {_t('operator_id')} AS operator_id, coverage, contract_type, count(*) AS members "
    "FROM member_records GROUP BY ALL"
)
