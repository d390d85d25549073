"""Market analysis: each operator beside its peers, loss ratios over a year and
how concentrated the states' markets are.

Facts are summed per operator or quarter first, so the windows below see a group
of operators or the quarters of one segment, never single members or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import classify_segment, clean_key, loss_ratio
from carelake.plans.quarterly import (
    ACTIVE_REGISTRY_SQL,
    DASHBOARD_HISTORY_SQL,
    OPERATOR_FINANCIALS_SQL,
    OPERATOR_SIZE_SQL,
    revenue_and_claims,
)
from carelake.plans.sql_text import quoted, trimmed
from carelake.rules import DEFAULT_RULES, Rules

LARGEST = 4


def operator_peer_comparison(
    financials: DataFrame, sizes: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each operator's revenue and claims per member and loss ratio, with the exact
    medians over the operators of its period, segment and size band."""
    segments = (
        registry.select("operator_id", classify_segment("modality", rules).alias("segment"))
        .where(F.col("segment") != rules.other_segment)
        .distinct()
    )
    revenue, claims = F.col("revenue").cast("double"), F.col("claims").cast("double")
    measured = financials.join(sizes, "operator_id").join(segments, "operator_id").select(
        "period",
        "operator_id",
        "segment",
        "size_band",
        "members",
        (revenue / F.col("members")).alias("revenue_per_member"),
        (claims / F.col("members")).alias("claims_per_member"),
        F.when(revenue > 0, 100 * claims / revenue).alias("loss_ratio"),
    )
    peers = Window.partitionBy("period", "segment", "size_band")
    return measured.select(
        "*",
        F.count(F.lit(1)).over(peers).alias("peers"),
        *(F.median(c).over(peers).alias(f"median_{c}") for c in ("revenue_per_member", "claims_per_member", "loss_ratio")),
    )


def quarter_start(period: Column) -> Column:
    """First day of the quarter of a 'DD/MM/YYYY' or 'YYYY-MM-DD' text; any other
    text fails the query."""
    day = F.when(period.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(period, "yyyy-MM-dd")).when(
        period.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(period, "dd/MM/yyyy")
    )
    malformed = F.raise_error(F.concat(F.lit("malformed period: "), F.coalesce(period, F.lit("null")))).cast("date")
    return F.trunc(F.coalesce(day, malformed), "quarter")


def trailing_year_loss_ratio(dashboard_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue, claims and loss ratio per segment over the four quarters up to each
    quarter; only quarters whose three predecessors are all there."""
    quarters = dashboard_rows.groupBy(quarter_start(F.col("period")).alias("quarter"), "segment").agg(
        F.sum("revenue").alias("revenue"), F.sum("claims").alias("claims")
    )
    in_order = Window.partitionBy("segment").orderBy("quarter")
    year = in_order.rowsBetween(-3, 0)
    sums = quarters.select(
        "quarter",
        "segment",
        F.sum("revenue").over(year).cast(rules.amount_type).alias("revenue"),
        F.sum("claims").over(year).cast(rules.amount_type).alias("claims"),
        F.lag("quarter", 3).over(in_order).alias("_first"),
    )
    return sums.where(F.col("_first") == F.add_months("quarter", -9)).select(
        "quarter", "segment", "revenue", "claims", loss_ratio("claims", "revenue", rules.loss_ratio_places).alias("loss_ratio")
    )


def market_concentration(members: DataFrame) -> DataFrame:
    """Per state and coverage: members, operators, the leading operator with its
    share, the share of the four largest, and the Herfindahl index (to 10,000)."""
    known = members.where(F.col("state").isNotNull() & F.col("coverage").isNotNull() & F.col("operator_id").isNotNull())
    counted = known.groupBy("state", "coverage", clean_key("operator_id").alias("operator_id")).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("state", "coverage").orderBy(F.desc("n"), "operator_id"))
    exact = F.col("n").cast("decimal(18,0)")
    total = F.sum("n").cast("double")
    return (
        counted.withColumn("place", place)
        .groupBy("state", "coverage")
        .agg(
            F.sum("n").alias("members"),
            F.count(F.lit(1)).alias("operators"),
            F.max(F.when(F.col("place") == 1, F.col("operator_id"))).alias("leader"),
            (100 * F.max("n") / total).alias("leader_share"),
            (100 * F.sum(F.when(F.col("place") <= LARGEST, F.col("n"))) / total).alias("top4_share"),
            (10000 * F.sum(exact * exact).cast("double") / (total * total)).alias("hhi"),
        )
    )


def state_financials(
    movement_rows: DataFrame, registry: DataFrame, members: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Revenue, claims and loss ratio per period, segment and state: each operator's
    dashboard figures spread over the states by its member rows. Members without a
    state, and operators without members, count under the null state."""
    segment = classify_segment("modality", rules)
    shown = registry.where(segment != rules.other_segment).select("operator_id", segment.alias("segment"))
    figures = revenue_and_claims(movement_rows, ["period", "operator_id"], rules).join(shown, "operator_id")
    counts = members.groupBy(clean_key("operator_id").alias("operator_id"), "state").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("operator_id").agg(F.sum("_n").alias("_all"))
    shares = counts.join(totals, "operator_id").select("operator_id", "state", (F.col("_n") / F.col("_all")).alias("_share"))
    share = F.coalesce("_share", F.lit(1.0))
    sums = figures.join(shares, "operator_id", "left").groupBy("period", "segment", "state").agg(
        *(F.sum(F.col(a).cast("double") * share).alias(a) for a in ("revenue", "claims"))
    )
    return sums.withColumn("loss_ratio", F.when(F.col("revenue") > 0, 100 * F.col("claims") / F.col("revenue")))


PROFILE = ("state", "coverage", "contract_type", "age_band", "sex")


def member_profile_cube(members: DataFrame) -> DataFrame:
    """Members and distinct operators for every combination of the profile columns and
    all subtotals; `grouped` names the columns that a row is grouped by.

    Members are counted once per full profile and operator. An operator's counts then lie
    in one task, which adds the subtotals over one column after another: each step adds up
    what the one before left, and an operator has no more rows than there are profiles.
    """
    counts = members.groupBy(*PROFILE, clean_key("operator_id").alias("operator_id")).agg(F.count(F.lit(1)).alias("_n"))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = counts.repartition(tasks, "operator_id").withColumn("_added_up", F.lit(0))
    for place, column in enumerate(PROFILE):
        kept = F.struct("_added_up", F.col(column))
        total = F.struct((F.col("_added_up") + (1 << place)).alias("_added_up"), F.lit(None).cast("string").alias(column))
        others = [c for c in PROFILE if c != column]
        both = cells.select("operator_id", *others, "_n", F.inline(F.array(kept, total)))
        cells = both.groupBy("operator_id", "_added_up", *PROFILE).agg(F.sum("_n").alias("_n"))
    sums = cells.groupBy("_added_up", *PROFILE).agg(F.sum("_n").alias("members"), F.count("operator_id").alias("operators"))
    grouped = F.concat_ws(",", *(F.when(F.col("_added_up").bitwiseAND(1 << place) == 0, c) for place, c in enumerate(PROFILE)))
    return sums.select(grouped.alias("grouped"), *PROFILE, "members", "operators")


# Expected results as DuckDB SQL over the input tables ----------------------------

_R = DEFAULT_RULES

OPERATOR_PEER_COMPARISON_SQL = f"""
WITH segments AS (
  SELECT DISTINCT operator_id, CASE WHEN modality IN ({quoted(_R.medical_modalities)}) THEN '{_R.medical_segment}'
    ELSE '{_R.dental_segment}' END AS segment
  FROM ({ACTIVE_REGISTRY_SQL}) WHERE modality IN ({quoted(_R.medical_modalities + _R.dental_modalities)})
), measured AS (
  SELECT period, operator_id, segment, size_band, members,
    CAST(revenue AS DOUBLE) / members AS revenue_per_member, CAST(claims AS DOUBLE) / members AS claims_per_member,
    CASE WHEN revenue > 0 THEN 100 * CAST(claims AS DOUBLE) / CAST(revenue AS DOUBLE) END AS loss_ratio
  FROM ({OPERATOR_FINANCIALS_SQL}) JOIN ({OPERATOR_SIZE_SQL}) USING (operator_id) JOIN segments USING (operator_id)
), medians AS (
  SELECT period, segment, size_band, count(*) AS peers, median(revenue_per_member) AS median_revenue_per_member,
    median(claims_per_member) AS median_claims_per_member, median(loss_ratio) AS median_loss_ratio
  FROM measured GROUP BY ALL
)
SELECT measured.*, peers, median_revenue_per_member, median_claims_per_member, median_loss_ratio
FROM measured JOIN medians USING (period, segment, size_band)
"""

TRAILING_YEAR_LOSS_RATIO_SQL = f"""
WITH quarters AS (
  SELECT CAST(date_trunc('quarter', CASE WHEN period LIKE '%/%' THEN strptime(period, '%d/%m/%Y') ELSE strptime(period, '%Y-%m-%d') END) AS DATE) AS quarter,
    segment, sum(revenue) AS revenue, sum(claims) AS claims
  FROM ({DASHBOARD_HISTORY_SQL}) GROUP BY ALL
), years AS (
  SELECT a.quarter, a.segment, sum(b.revenue) AS r, sum(b.claims) AS c
  FROM quarters a JOIN quarters b ON a.segment = b.segment AND b.quarter BETWEEN a.quarter - INTERVAL 9 MONTH AND a.quarter
  GROUP BY ALL HAVING count(*) = 4
)
SELECT quarter, segment, CAST(r AS DECIMAL(20,2)) AS revenue, CAST(c AS DECIMAL(20,2)) AS claims,
  CASE WHEN r > 0 THEN round(100 * CAST(c AS DOUBLE) / CAST(r AS DOUBLE), 1) ELSE 0 END AS loss_ratio
FROM years
"""

MARKET_CONCENTRATION_SQL = f"""
WITH counted AS (
  SELECT state, coverage, {trimmed('operator_id')} AS operator_id, count(*) AS n
  FROM member_records WHERE state IS NOT NULL AND coverage IS NOT NULL AND operator_id IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY state, coverage) AS share,
    row_number() OVER (PARTITION BY state, coverage ORDER BY n DESC, operator_id) AS place
  FROM counted
)
SELECT state, coverage, CAST(sum(n) AS BIGINT) AS members, count(*) AS operators,
  max(operator_id) FILTER (place = 1) AS leader, CAST(max(share) AS DOUBLE) AS leader_share,
  CAST(sum(share) FILTER (place <= 4) AS DOUBLE) AS top4_share, CAST(sum(share * share) AS DOUBLE) AS hhi
FROM shares GROUP BY state, coverage
"""

MEMBER_PROFILE_CUBE_SQL = (
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in PROFILE) + f") AS grouped, {', '.join(PROFILE)}, "
    f"count(*) AS members, count(DISTINCT {trimmed('operator_id')}) AS operators FROM member_records GROUP BY CUBE ({', '.join(PROFILE)})"
)
