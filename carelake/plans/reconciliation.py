"""Checks between sources that should agree: two editions of the registry, a
year's quarterly movements and its closing balance, and the months of the member
history."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import clean_key, parse_amount_strict
from carelake.functions.keys import WHITE_SPACE
from carelake.plans.annual import ANNUAL_FILE
from carelake.plans.history import MEMBER_HISTORY_SQL
from carelake.plans.quarterly import ledger_year
from carelake.plans.sql_text import strict_amount, trimmed
from carelake.rules import DEFAULT_RULES, Rules
from carelake.session import ship_package


def registry_changes(current: DataFrame, earlier: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Operators that are new, gone or of other modalities since the earlier edition
    of the registry, with their latest cancellation date."""

    def modalities(edition: DataFrame, name: str) -> DataFrame:
        return edition.groupBy(clean_key("operator_id").alias("operator_id")).agg(F.sort_array(F.collect_set("modality")).alias(name))

    before, now = F.col("earlier_modalities"), F.col("current_modalities")
    change = F.when(before.isNull(), "new").when(now.isNull(), "cancelled").when(before != now, "modality changed")
    dates = cancelled.groupBy(clean_key("operator_id").alias("operator_id")).agg(F.max("cancelled_on").alias("cancelled_on"))
    none = F.array().cast("array<string>")
    return (
        modalities(earlier, "earlier_modalities")
        .join(modalities(current, "current_modalities"), "operator_id", "full")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(dates, "operator_id", "left")
        .select(
            "operator_id",
            "change",
            F.coalesce(before, none).alias("earlier_modalities"),
            F.coalesce(now, none).alias("current_modalities"),
            "cancelled_on",
        )
    )


def quarterly_annual_reconciliation(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Operators' income and expense accounts whose movements over a year's files
    don't add up to the balance in its fourth-quarter file.

    Only years with such a file count. A malformed amount on any of their lines
    fails the query, so all accounts are read before some are chosen.
    """
    years = ledger.where(F.col("source_file").rlike(ANNUAL_FILE)).groupBy(ledger_year().alias("_annual")).agg(F.count(F.lit(1)).alias("_lines"))
    # The amounts depend on a joined column, which keeps Spark from parsing those
    # of other years before the join.
    of_years = ledger.withColumn("_year", ledger_year()).join(F.broadcast(years), F.col("_year") == F.col("_annual"))
    opening, closing = (F.when(F.col("_lines") > 0, parse_amount_strict(c, rules, c)) for c in ("opening", "closing"))
    lines = of_years.select(
        F.col("_annual").cast("int").alias("year"),
        clean_key("operator_id").alias("operator_id"),
        clean_key("account").alias("account"),
        "source_file",
        opening.alias("_opening"),
        closing.alias("_closing"),
        F.col("opening").isNull().alias("_no_opening"),
    ).where(F.when(F.col("_opening").isNotNull() & F.col("_closing").isNotNull(), F.col("account").rlike("^[34]")))
    is_annual = F.col("source_file").rlike(ANNUAL_FILE)
    is_first = F.col("source_file") == F.concat(F.col("year"), F.lit("/1T"), F.col("year"), F.lit(".zip"))
    # Per file first: its lines are then counted once however many there are.
    per_file = lines.groupBy("year", "operator_id", "account", "source_file").agg(
        F.sum(F.col("_closing") - F.col("_opening")).alias("moved"),
        F.sum("_closing").alias("closed"),
        F.count_if("_no_opening").alias("no_opening"),
    )
    sums = per_file.groupBy("year", "operator_id", "account").agg(
        F.sum("moved").cast(rules.amount_type).alias("movement"),
        F.sum(F.when(is_annual, F.col("closed")).otherwise(0)).cast(rules.amount_type).alias("year_end"),
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(is_first, 0).otherwise(F.col("no_opening"))).cast("long").alias("null_openings"),
    )
    gap = (F.col("movement") - F.col("year_end")).cast(rules.amount_type)
    return sums.withColumn("gap", gap).where("gap != 0").select(
        "year", "operator_id", "account", "movement", "year_end", "gap", "files", "null_openings"
    )


def folded_labels(labels: pd.Series) -> pd.Series:
    """Labels without accents, case and surrounding white space."""

    def fold(label: str | None) -> str | None:
        if label is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFD", label) if not unicodedata.category(c).startswith("M"))
        return plain.lower().strip(WHITE_SPACE)

    return labels.map(fold)


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def history_series_breaks(history: DataFrame) -> DataFrame:
    """Series of the member history that a month holds twice under different
    spellings, or that it lacks although the month before has them."""
    ship_package(history.sparkSession)
    labels = ["segment", "modality", "size_band"]
    folded = F.pandas_udf(folded_labels, "string")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    series = (
        history.where(F.col("month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"))
        .select(number.alias("number"), *(folded(c).alias(c) for c in labels), "members")
        .groupBy("number", *labels)
        .agg(F.sum("members").alias("members"), F.count(F.lit(1)).alias("rows"))
    )
    # Every series counts for its own month and as the previous one of the next.
    null = F.lit(None).cast("long")
    own = F.struct(F.col("number"), F.col("members"), F.col("rows"), null.alias("previous"))
    following = F.struct((F.col("number") + 1).alias("number"), null.alias("members"), null.alias("rows"), F.col("members").alias("previous"))
    months = series.select(*labels, F.explode(F.array(own, following)).alias("of")).groupBy("of.number", *labels).agg(
        *(F.max(f"of.{c}").alias(c) for c in ("members", "rows", "previous"))
    )
    stored_month = F.count("rows").over(Window.partitionBy("number")) > 0
    problem = F.when(F.col("rows") > 1, "doubled").when(F.col("rows").isNull() & F.col("_stored"), "missing")
    return (
        months.withColumn("_stored", stored_month)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(_month_text(F.col("number")).alias("month"), *labels, "problem", "members", "previous")
    )


# Expected results as DuckDB SQL over the input tables ----------------------------

_AMOUNT = DEFAULT_RULES.amount_type

REGISTRY_CHANGES_SQL = f"""
WITH now AS (
  SELECT {trimmed('operator_id')} AS operator_id, coalesce(list_sort(list(DISTINCT modality) FILTER (modality IS NOT NULL)), []) AS m FROM operators GROUP BY 1
), before AS (
  SELECT {trimmed('operator_id')} AS operator_id, coalesce(list_sort(list(DISTINCT modality) FILTER (modality IS NOT NULL)), []) AS m FROM operators_earlier GROUP BY 1
), dates AS (
  SELECT {trimmed('operator_id')} AS operator_id, max(cancelled_on) AS cancelled_on FROM operators_cancelled GROUP BY 1
)
SELECT operator_id, CASE WHEN before.m IS NULL THEN 'new' WHEN now.m IS NULL THEN 'cancelled' ELSE 'modality changed' END AS change,
  coalesce(before.m, []) AS earlier_modalities, coalesce(now.m, []) AS current_modalities, cancelled_on
FROM before FULL JOIN now USING (operator_id) LEFT JOIN dates USING (operator_id)
WHERE before.m IS DISTINCT FROM now.m
"""

QUARTERLY_ANNUAL_RECONCILIATION_SQL = f"""
WITH lines AS (
  SELECT substr(source_file, 1, 4) AS y, source_file, {trimmed('operator_id')} AS operator_id, {trimmed('account')} AS account,
    {strict_amount('opening', _AMOUNT)} AS o, {strict_amount('closing', _AMOUNT)} AS c, opening
  FROM ledger_lines
  WHERE substr(source_file, 1, 4) IN (SELECT substr(source_file, 1, 4) FROM ledger_lines
    WHERE source_file = substr(source_file, 1, 4) || '/4T' || substr(source_file, 1, 4) || '.zip')
)
SELECT CAST(y AS INTEGER) AS year, operator_id, account, CAST(sum(c - o) AS {_AMOUNT}) AS movement,
  CAST(sum(CASE WHEN source_file LIKE '%/4T%' THEN c ELSE 0 END) AS {_AMOUNT}) AS year_end,
  CAST(sum(c - o) - sum(CASE WHEN source_file LIKE '%/4T%' THEN c ELSE 0 END) AS {_AMOUNT}) AS gap,
  count(DISTINCT source_file) AS files, count(*) FILTER (opening IS NULL AND source_file NOT LIKE '%/1T%') AS null_openings
FROM lines WHERE account[1] IN ('3', '4') GROUP BY ALL HAVING gap <> 0
"""

HISTORY_SERIES_BREAKS_SQL = f"""
WITH series AS (
  SELECT CAST(month || '-01' AS DATE) AS m, lower(strip_accents(trim(segment))) AS segment, lower(strip_accents(trim(modality))) AS modality,
    lower(strip_accents(trim(size_band))) AS size_band, CAST(sum(members) AS BIGINT) AS members, count(*) AS n
  FROM ({MEMBER_HISTORY_SQL}) WHERE regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY ALL
), before AS (SELECT m + INTERVAL 1 MONTH AS m, segment, modality, size_band, members AS previous FROM series)
SELECT strftime(m, '%Y-%m') AS month, segment, modality, size_band, CASE WHEN n > 1 THEN 'doubled' ELSE 'missing' END AS problem, members, previous
FROM series FULL JOIN before USING (m, segment, modality, size_band)
WHERE n > 1 OR (n IS NULL AND m IN (SELECT m FROM series))
"""
