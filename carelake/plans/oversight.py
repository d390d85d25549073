"""Checks around the published dashboard: what of the ledger reaches it, what a new
registry edition alone changes, and which operators it lacks or should warn about.

Every report first sums the ledger to one row per operator and period or quarter; the
windows and joins after that see those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import classify_segment, clean_key
from carelake.plans.market import quarter_start
from carelake.plans.quarterly import active_registry, dashboard, revenue_and_claims
from carelake.rules import DEFAULT_RULES, Rules

AMOUNTS = ("revenue", "claims")
DASHBOARD_KEYS = ("period", "segment", "modality", "size_band")


def dashboard_reconciliation(movement_rows: DataFrame, operators: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per period, the ledger's revenue and claims by what becomes of them: `published`
    on the dashboard, of an `other modality`, of an `excluded` registry row or
    `unregistered`. `repeated` is what the dashboard counts once more for each further
    registry row of an operator."""
    active = F.col("modality").isNotNull() & (F.col("modality") != rules.excluded_modality)
    listed = operators.groupBy(clean_key("operator_id").alias("operator_id")).agg(
        F.count_if(active).alias("_active"), F.count_if(active & (classify_segment("modality", rules) != rules.other_segment)).alias("_shown")
    )
    sums = revenue_and_claims(movement_rows, ["period", "operator_id"], rules).join(listed, "operator_id", "left")
    outcome = F.when(F.col("_shown") > 0, "published").when(F.col("_active") > 0, "other modality").when(F.col("_active") == 0, "excluded").otherwise("unregistered")
    repeats = sums.where("_shown > 1").select("period", "operator_id", F.lit("repeated").alias("outcome"), *((F.col(a) * (F.col("_shown") - 1)).alias(a) for a in AMOUNTS))
    every = sums.select("period", "operator_id", outcome.alias("outcome"), *AMOUNTS).unionByName(repeats)
    return every.groupBy("period", "outcome").agg(F.count("operator_id").alias("operators"), *(F.sum(a).cast(rules.amount_type).alias(a) for a in AMOUNTS))


def registry_edition_impact(
    movement_rows: DataFrame, operators: DataFrame, operators_earlier: DataFrame, sizes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The dashboard's groups whose figures differ between two editions of the registry
    over the same ledger and members; null where an edition lacks the group."""
    current, earlier = (dashboard(movement_rows, active_registry(edition, rules), sizes, rules) for edition in (operators, operators_earlier))
    earlier = earlier.withColumnsRenamed({a: f"earlier_{a}" for a in AMOUNTS})
    both = current.join(earlier, list(DASHBOARD_KEYS), "full")
    same = F.col("revenue").eqNullSafe(F.col("earlier_revenue")) & F.col("claims").eqNullSafe(F.col("earlier_claims"))
    return both.where(~same).select(*DASHBOARD_KEYS, "earlier_revenue", "earlier_claims", "revenue", "claims")


def filing_gaps(every_movement: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every quarter that a registered operator did not file although it had filed an
    earlier one and others filed it, with the figures of its last filing before and
    whether it `resumed` later. `every_movement` covers all ledger files."""
    acct, zero = F.col("account"), F.lit(0).cast(rules.amount_type)
    accounts = {"revenue": rules.revenue_accounts, "claims": rules.claims_accounts}
    filed = every_movement.groupBy("operator_id", quarter_start(F.col("period")).alias("last_filed")).agg(
        *(F.sum(F.when(acct.isin(*codes), F.col("movement")).otherwise(zero)).cast(rules.amount_type).alias(a) for a, codes in accounts.items())
    )
    quarters = filed.agg(F.collect_set("last_filed").alias("_quarters"))  # one row, four dates a year
    following = F.lead("last_filed").over(Window.partitionBy("operator_id").orderBy("last_filed"))
    registered = filed.join(registry.select("operator_id").distinct(), "operator_id", "left_semi").withColumn("_next", following)
    missed = F.filter("_quarters", lambda q: (q > F.col("last_filed")) & (F.col("_next").isNull() | (q < F.col("_next"))))
    return registered.join(F.broadcast(quarters)).select(
        "operator_id", F.explode(missed).alias("quarter"), "last_filed", "revenue", "claims", F.col("_next").isNotNull().alias("resumed")
    )


def loss_streaks(financials: DataFrame, least_quarters: int = 2, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of at least `least_quarters` calendar quarters in which an operator's claims
    exceeded its revenue; `ongoing` if the run reaches the latest quarter of the input."""
    quarters = financials.groupBy("operator_id", quarter_start(F.col("period")).alias("_quarter")).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    latest = quarters.agg(F.max("_quarter").alias("_latest"))
    number = F.year("_quarter") * 4 + F.quarter("_quarter")
    # Within a run the quarter's number and its place among the losses grow alike.
    run = number - F.row_number().over(Window.partitionBy("operator_id").orderBy("_quarter"))
    runs = quarters.where("claims > revenue").withColumn("_run", run).groupBy("operator_id", "_run").agg(
        F.min("_quarter").alias("first_quarter"),
        F.max("_quarter").alias("last_quarter"),
        F.count(F.lit(1)).alias("quarters"),
        *(F.sum(a).cast(rules.amount_type).alias(a) for a in AMOUNTS),
    )
    long_enough = runs.where(F.col("quarters") >= least_quarters).join(F.broadcast(latest))
    return long_enough.select("operator_id", "first_quarter", "last_quarter", "quarters", *AMOUNTS, (F.col("last_quarter") == F.col("_latest")).alias("ongoing"))
