"""Yearly indicators from fourth-quarter ledger files (closing balances).

The dental figures use only operators of the dental modalities; the medical
ones use every operator. Both are aggregated per (year, operator) before any
join, so the registry join sees one row per operator and year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import clean_key, loss_ratio, parse_amount_lenient, to_billions
from carelake.operators import broadcast_if_bounded
from carelake.plans.sql_text import lenient_amount as _lenient
from carelake.plans.sql_text import quoted as _q
from carelake.plans.sql_text import trimmed as _t
from carelake.rules import DEFAULT_RULES, Rules

# A year's annual file is its fourth-quarter file: 'Y/4TY.zip'.
ANNUAL_FILE = r"^([0-9]{4})/4T\1\.zip$"


def annual_file_name(year: int) -> str:
    return f"{year}/4T{year}.zip"


def fourth_quarter_values(ledger: DataFrame, years: Sequence[int] | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(year, operator_id, account, value) of the annual files of `years`, or of
    every year that has one when `years` is None. value is the closing balance
    read leniently: anything but a plain amount counts 0."""
    if years is None:
        lines = ledger.where(F.col("source_file").rlike(ANNUAL_FILE))
    else:
        lines = ledger.where(F.col("source_file").isin(*[annual_file_name(y) for y in years]))
    return lines.select(
        F.regexp_extract("source_file", ANNUAL_FILE, 1).cast("int").alias("year"),
        clean_key("operator_id").alias("operator_id"),
        clean_key("account").alias("account"),
        parse_amount_lenient("closing", rules).alias("value"),
    )


def summed_values(values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The same values with one row per year, operator and account: every yearly
    figure is a sum over them, so several can share this smaller table."""
    return values.groupBy("year", "operator_id", "account").agg(F.sum("value").cast(rules.amount_type).alias("value"))


def _per_operator(values: DataFrame, revenue: Sequence[str], claims: Sequence[str], rules: Rules) -> DataFrame:
    """Signed revenue and claims sums per (year, operator), with line flags."""
    acct = F.col("account")
    zero = F.lit(0).cast(rules.amount_type)
    is_rev, is_claim = acct.isin(*revenue), acct.isin(*claims)
    return values.groupBy("year", "operator_id").agg(
        F.sum(F.when(is_rev, F.col("value")).otherwise(zero)).alias("revenue"),
        F.sum(F.when(is_claim, F.col("value")).otherwise(zero)).alias("claims"),
        F.max(is_rev).alias("has_revenue_line"),
        F.max(is_rev | is_claim).alias("has_line"),
    )


def dental_operator_set(operators: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct trimmed ids of registry rows of exactly a dental modality."""
    return (
        operators.where(F.col("modality").isin(*rules.dental_modalities))
        .select(clean_key("operator_id").alias("operator_id"))
        .distinct()
    )


def _dental_per_operator(values: DataFrame, dental_ids: DataFrame, rules: Rules) -> DataFrame:
    per_op = _per_operator(values, rules.dental_revenue_accounts, rules.dental_claims_accounts, rules)
    ids = broadcast_if_bounded(dental_ids.select("operator_id"), rules.broadcast_max_bytes)
    return per_op.join(ids, "operator_id", "left_semi")


def dental_audit(values: DataFrame, dental_ids: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per dental operator and year with a revenue line: revenue and the
    absolute value of its claims sum."""
    per_op = _dental_per_operator(values, dental_ids, rules)
    return per_op.where(F.col("has_revenue_line")).select(
        "year",
        "operator_id",
        F.col("revenue").cast(rules.amount_type).alias("revenue"),
        F.abs(F.col("claims")).cast(rules.amount_type).alias("claims"),
    )


def _years_with_lines(values: DataFrame) -> DataFrame:
    return values.select("year").distinct()


def dental_annual(values: DataFrame, dental_ids: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dental revenue and signed claims per year in billions; a year whose file
    has lines but no dental operator gives zeros."""
    per_op = _dental_per_operator(values, dental_ids, rules)
    totals = per_op.groupBy("year").agg(F.sum("revenue").alias("r"), F.sum("claims").alias("c"))
    years = _years_with_lines(values)
    zero = F.lit(0).cast(rules.amount_type)
    joined = years.join(totals, "year", "left")
    return joined.select(
        F.col("year").cast("string").alias("year"),
        to_billions(F.coalesce("r", zero), rules.dental_billions_places).alias("revenue"),
        to_billions(F.coalesce("c", zero), rules.dental_billions_places).alias("claims"),
    )


def dental_overview(values: DataFrame, dental_ids: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per year with lines, over the dental operators: revenue and absolute claims in
    billions, the loss ratio, and the combined ratio, which counts overhead as well."""
    acct, zero = F.col("account"), F.lit(0).cast(rules.amount_type)
    accounts = {"r": rules.dental_revenue_accounts, "c": rules.dental_claims_accounts, "e": rules.dental_overhead_accounts}
    ids = broadcast_if_bounded(dental_ids.select("operator_id", F.lit(True).alias("dental")), rules.broadcast_max_bytes)
    sums = {k: F.sum(F.when(F.col("dental") & acct.isin(*codes), F.col("value")).otherwise(zero)) for k, codes in accounts.items()}
    per_account = summed_values(values, rules).join(ids, "operator_id", "left")
    totals = per_account.groupBy("year").agg(sums["r"].alias("r"), F.abs(sums["c"]).alias("c"), F.abs(sums["e"]).alias("e"))
    return totals.select(
        F.col("year").cast("string").alias("year"),
        to_billions("r", rules.medical_billions_places).alias("revenue"),
        to_billions("c", rules.medical_billions_places).alias("claims"),
        loss_ratio("c", "r", rules.loss_ratio_places).alias("loss_ratio"),
        loss_ratio(F.col("c") + F.col("e"), "r", rules.loss_ratio_places).alias("combined_ratio"),
    )


def contract_shares(members: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each listed contract type's percentage of their dental member rows, repeats
    counted, in the order of the list."""
    kinds = {name: F.count_if(F.col("contract_type") == kind) for name, kind in rules.contract_shares}
    dental = members.where(F.col("coverage") == rules.dental_coverage)
    counts = dental.agg(*(count.alias(f"n{i}") for i, count in enumerate(kinds.values())))
    total = sum((F.col(f"n{i}") for i in range(len(kinds))), F.lit(0))
    rows = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("name"), loss_ratio(F.col(f"n{i}"), total, 1).alias("share")) for i, name in enumerate(kinds)]
    return counts.select(F.inline(F.array(*rows)))


def medical_annual(values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Medical revenue, absolute claims (in billions) and loss ratio per year,
    over all operators; a year with lines but no medical account gives zeros."""
    acct = F.col("account")
    zero = F.lit(0).cast(rules.amount_type)
    totals = values.groupBy("year").agg(
        F.sum(F.when(acct.isin(*rules.medical_revenue_accounts), F.col("value")).otherwise(zero)).alias("r"),
        F.abs(F.sum(F.when(acct.isin(*rules.medical_claims_accounts), F.col("value")).otherwise(zero))).alias("c"),
    )
    return totals.select(
        F.col("year").cast("string").alias("year"),
        to_billions("r", rules.medical_billions_places).alias("revenue"),
        to_billions("c", rules.medical_billions_places).alias("claims"),
        loss_ratio("c", "r", rules.loss_ratio_places).alias("loss_ratio"),
    )


def medical_annual_by_operator(values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per year and operator with a medical line: revenue and absolute claims."""
    per_op = _per_operator(values, rules.medical_revenue_accounts, rules.medical_claims_accounts, rules)
    return per_op.where(F.col("has_line")).select(
        "year",
        "operator_id",
        F.col("revenue").cast(rules.amount_type).alias("revenue"),
        F.abs(F.col("claims")).cast(rules.amount_type).alias("claims"),
    )


def annual_indicators(dental: DataFrame, medical: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dental and medical yearly rows in one result, tagged by segment."""
    return dental.select(
        F.lit(rules.dental_segment).alias("segment"),
        "year",
        "revenue",
        "claims",
        F.lit(None).cast("double").alias("loss_ratio"),
    ).unionByName(
        medical.select(F.lit(rules.medical_segment).alias("segment"), "year", "revenue", "claims", "loss_ratio")
    )


def with_year_status(measures: DataFrame, failures: DataFrame) -> DataFrame:
    """Yearly rows with a status: 'ok' rows carry their measures, a year
    whose archive could not be read is one 'failed' row with null measures
    and the error. `failures` holds (year string, error string)."""
    failed_years = failures.select("year").distinct()
    ok = measures.join(failed_years, "year", "left_anti").select(
        "year",
        F.lit("ok").alias("status"),
        *[F.col(c) for c in measures.columns if c != "year"],
        F.lit(None).cast("string").alias("error"),
    )
    failed = failures.groupBy("year").agg(F.concat_ws("; ", F.collect_set("error")).alias("error")).select(
        "year",
        F.lit("failed").alias("status"),
        *[F.lit(None).cast(measures.schema[c].dataType).alias(c) for c in measures.columns if c != "year"],
        "error",
    )
    return ok.unionByName(failed)


# Expected results as DuckDB SQL over the input tables ----------------------------

_R = DEFAULT_RULES
_T = _R.amount_type


def _values_cte(years: Sequence[int] | None) -> str:
    if years is None:
        where = "regexp_full_match(source_file, '([0-9]{4})/4T[0-9]{4}\\.zip') AND substr(source_file, 1, 4) = substr(source_file, 8, 4)"
    else:
        where = f"source_file IN ({_q(annual_file_name(y) for y in years)})"
    return (
        f"vals AS (SELECT CAST(substr(source_file, 1, 4) AS INTEGER) AS year, {_t('operator_id')} AS operator_id, "
        f"{_t('account')} AS account, {_lenient('closing', _T)} AS value FROM ledger_lines WHERE {where})"
    )


_DENTAL_CTE = (
    f"dental AS (SELECT DISTINCT {_t('operator_id')} AS operator_id FROM operators "
    f"WHERE modality IN ({_q(_R.dental_modalities)}))"
)

DENTAL_OPERATOR_SET_SQL = f"WITH {_DENTAL_CTE} SELECT operator_id FROM dental"

DENTAL_AUDIT_SQL = (
    f"WITH {_values_cte(_R.dental_years)}, {_DENTAL_CTE}, per_op AS (SELECT year, operator_id, "
    f"sum(CASE WHEN account IN ({_q(_R.dental_revenue_accounts)}) THEN value ELSE 0 END) AS revenue, "
    f"sum(CASE WHEN account IN ({_q(_R.dental_claims_accounts)}) THEN value ELSE 0 END) AS claims, "
    f"bool_or(account IN ({_q(_R.dental_revenue_accounts)})) AS has_rev FROM vals "
    f"WHERE operator_id IN (SELECT operator_id FROM dental) GROUP BY year, operator_id) "
    f"SELECT year, operator_id, CAST(revenue AS {_T}) AS revenue, CAST(abs(claims) AS {_T}) AS claims "
    f"FROM per_op WHERE has_rev"
)


def _dental_annual_sql(years: Sequence[int] | None) -> str:
    places = _R.dental_billions_places
    return (
        f"WITH {_values_cte(years)}, {_DENTAL_CTE} SELECT CAST(year AS VARCHAR) AS year, "
        f"CAST(round(CAST(coalesce(sum(CASE WHEN account IN ({_q(_R.dental_revenue_accounts)}) AND d.operator_id IS NOT NULL "
        f"THEN value ELSE 0 END), 0) AS DECIMAL(38,2)) / 1000000000, {places}) AS DOUBLE) AS revenue, "
        f"CAST(round(CAST(coalesce(sum(CASE WHEN account IN ({_q(_R.dental_claims_accounts)}) AND d.operator_id IS NOT NULL "
        f"THEN value ELSE 0 END), 0) AS DECIMAL(38,2)) / 1000000000, {places}) AS DOUBLE) AS claims "
        f"FROM vals v LEFT JOIN dental d ON v.operator_id = d.operator_id GROUP BY year"
    )


DENTAL_ANNUAL_SQL = _dental_annual_sql(_R.dental_years)
DENTAL_ANNUAL_ALL_YEARS_SQL = _dental_annual_sql(None)


_SUM = "sum(CASE WHEN account IN ({codes}) AND d.operator_id IS NOT NULL THEN value ELSE 0 END)"
_RATIO = "CASE WHEN r > 0 THEN CAST(round(CAST({part} AS DECIMAL(38,6)) * 100 / r, 1) AS DOUBLE) ELSE 0.0 END"
_KINDS = _q(kind for _, kind in _R.contract_shares)
DENTAL_OVERVIEW_SQL = (
    f"WITH {_values_cte(_R.dental_overview_years)}, {_DENTAL_CTE}, t AS (SELECT CAST(year AS VARCHAR) AS nome, "
    f"CAST({_SUM.format(codes=_q(_R.dental_revenue_accounts))} AS DECIMAL(38,2)) AS r, "
    f"CAST(abs({_SUM.format(codes=_q(_R.dental_claims_accounts))}) AS DECIMAL(38,2)) AS c, "
    f"CAST(abs({_SUM.format(codes=_q(_R.dental_overhead_accounts))}) AS DECIMAL(38,2)) AS e "
    "FROM vals v LEFT JOIN dental d ON v.operator_id = d.operator_id GROUP BY year), "
    f"m AS (SELECT contract_type, count(*) AS n FROM member_records WHERE coverage = '{_R.dental_coverage}' "
    f"AND contract_type IN ({_KINDS}) GROUP BY 1), "
    f"k(name, kind) AS (VALUES {', '.join(f"('{n}', '{k}')" for n, k in _R.contract_shares)}) "
    "SELECT 'evoluçãoGeral' AS list, nome, CAST(round(r / 1000000000, 2) AS DOUBLE) AS receita, "
    f"CAST(round(c / 1000000000, 2) AS DOUBLE) AS \"despesaAssistencial\", {_RATIO.format(part='c')} AS sinistralidade, "
    f"{_RATIO.format(part='(c + e)')} AS combinado, CAST(NULL AS DOUBLE) AS share FROM t UNION ALL "
    "SELECT 'dadosSegmentacaoOdonto', name, NULL, NULL, NULL, NULL, coalesce(CAST(round(CAST(n AS DECIMAL(38,6)) * 100 / "
    "(SELECT sum(n) FROM m), 1) AS DOUBLE), 0.0) FROM k LEFT JOIN m ON kind = contract_type"
)


def _medical_annual_sql(years: Sequence[int] | None) -> str:
    places = _R.medical_billions_places
    return (
        f"WITH {_values_cte(years)}, t AS (SELECT year, "
        f"CAST(sum(CASE WHEN account IN ({_q(_R.medical_revenue_accounts)}) THEN value ELSE 0 END) AS DECIMAL(38,2)) AS r, "
        f"CAST(abs(sum(CASE WHEN account IN ({_q(_R.medical_claims_accounts)}) THEN value ELSE 0 END)) AS DECIMAL(38,2)) AS c "
        f"FROM vals GROUP BY year) SELECT CAST(year AS VARCHAR) AS year, "
        f"CAST(round(r / 1000000000, {places}) AS DOUBLE) AS revenue, CAST(round(c / 1000000000, {places}) AS DOUBLE) AS claims, "
        f"CASE WHEN r > 0 THEN CAST(round(CAST(c AS DECIMAL(38,6)) * 100 / r, {_R.loss_ratio_places}) AS DOUBLE) ELSE 0.0 END AS loss_ratio FROM t"
    )


MEDICAL_ANNUAL_SQL = _medical_annual_sql(_R.medical_years)
MEDICAL_ANNUAL_ALL_YEARS_SQL = _medical_annual_sql(None)

MEDICAL_ANNUAL_BY_OPERATOR_SQL = (
    f"WITH {_values_cte(_R.medical_years)} SELECT year, operator_id, "
    f"CAST(sum(CASE WHEN account IN ({_q(_R.medical_revenue_accounts)}) THEN value ELSE 0 END) AS {_T}) AS revenue, "
    f"CAST(abs(sum(CASE WHEN account IN ({_q(_R.medical_claims_accounts)}) THEN value ELSE 0 END)) AS {_T}) AS claims "
    f"FROM vals WHERE account IN ({_q(_R.medical_revenue_accounts + _R.medical_claims_accounts)}) GROUP BY year, operator_id"
)

ANNUAL_INDICATORS_SQL = (
    f"SELECT '{_R.dental_segment}' AS segment, year, revenue, claims, CAST(NULL AS DOUBLE) AS loss_ratio "
    f"FROM ({DENTAL_ANNUAL_SQL}) UNION ALL SELECT '{_R.medical_segment}' AS segment, year, revenue, claims, loss_ratio "
    f"FROM ({MEDICAL_ANNUAL_SQL})"
)
