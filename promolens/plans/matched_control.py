"""What each campaign added, against households that spent alike before it.

For every campaign, a targeted household is compared with the untargeted ones
whose spend before the campaign is nearest to its own.  Households are first
summed up by campaign and spend; each amount then takes the nearest amounts of
the untargeted ones below and above it from sorted ranges, so no pair of
households is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import MONEY, cents
from promolens.operators.campaigns import CAMPAIGN_INTERVALS_SQL, campaign_intervals, target_pairs
from promolens.session import shared_dir

TOTAL = "decimal(38,2)"


def household_changes(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """``campaign, household_key, before, change`` of households with lines during a campaign or the equally long time before it."""
    length = F.col("hi") - F.col("lo") + 1
    calendar = intervals.select(
        "campaign", F.explode(F.sequence(F.col("lo") - length, F.col("hi"))).alias("day"), "lo"
    ).select("campaign", "day", (F.col("day") < F.col("lo")).alias("earlier"))
    daily = lines.groupBy("household_key", "day").agg(F.sum(cents("sales_value")).alias("spend"))
    spend = F.coalesce("spend", F.lit(0).cast(MONEY))
    before, during = (F.sum(F.when(F.col("earlier") == when, spend).otherwise(0)).cast(TOTAL) for when in (True, False))
    return (
        daily.join(calendar, "day").groupBy("campaign", "household_key").agg(before.alias("before"), during.alias("during"))
        .select("campaign", "household_key", "before", (F.col("during") - F.col("before")).cast(TOTAL).alias("change"))
    )


def _nearest(amounts: DataFrame, partitions: int) -> DataFrame:
    """``amounts`` with ``below`` and ``above``: the pool's nearest amounts on either side, the own one included in both.

    ``amounts`` has a row per campaign and amount.  Rows are sorted in ranges;
    where a range ends, the nearest amount comes from the edges of the others.
    """
    shared_dir(amounts.sparkSession)
    ranges = amounts.repartitionByRange(partitions, "campaign", "before").withColumn("range", F.spark_partition_id()).checkpoint()
    pool = F.when(F.col("pool") > 0, F.struct("before", "pool", "pool_change"))
    # Both windows end at the current row: one that starts there would be read anew for every row.
    here, upwards, downwards = Window.partitionBy("range", "campaign"), F.col("before").asc(), F.col("before").desc()
    so_far = lambda order: F.last(pool, True).over(here.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    # At most one row for each range and campaign.
    edges = ranges.groupBy("range", "campaign").agg(F.min(pool).alias("lowest"), F.max(pool).alias("highest"))
    by_range = Window.partitionBy("campaign").orderBy("range")
    edges = edges.select(
        "range", "campaign",
        F.last("highest", True).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("under"),
        F.first("lowest", True).over(by_range.rowsBetween(1, Window.unboundedFollowing)).alias("over"),
    )
    # Upwards last, so that rows leave in ascending order.
    found = ranges.withColumn("above", so_far(downwards)).withColumn("below", so_far(upwards)).join(F.broadcast(edges), ["range", "campaign"])
    return found.select(
        *amounts.columns, F.coalesce("below", "under").alias("below"), F.coalesce("above", "over").alias("above")
    )


def matched_control_lift(lines: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame, partitions: int = 64) -> DataFrame:
    """``campaign, targeted, targeted_change, control_change, lift`` for each campaign with both bounds.

    A change is a household's spend during the campaign less that in the
    equally long time before it.  All households with a line take part, those
    without spend in both times too: they are counted, not listed.  Where
    several untargeted households are equally near, their mean counts.
    ``campaign_desc`` must be cleaned (one row per campaign).
    """
    lines = lines.filter("household_key IS NOT NULL")
    intervals = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    households = lines.select("household_key").distinct()
    n_households = households.count()
    targets = (
        target_pairs(campaign_table).select("campaign", "household_key").join(intervals.select("campaign"), "campaign")
        .join(households, "household_key").withColumn("is_target", F.lit(True))
    )
    zero = F.lit(0).cast(TOTAL)
    compared = household_changes(lines, intervals).join(targets, ["campaign", "household_key"], "full").select(
        "campaign", F.coalesce("before", zero).alias("before"), F.coalesce("change", zero).alias("change"), F.col("is_target").isNotNull().alias("target")
    )
    of = lambda target, value: F.sum(F.when(F.col("target") == target, value).otherwise(0))
    amounts = compared.groupBy("campaign", "before").agg(
        of(True, F.lit(1)).alias("targeted"), of(True, F.col("change")).cast(TOTAL).alias("targeted_change"),
        of(False, F.lit(1)).alias("pool"), of(False, F.col("change")).cast(TOTAL).alias("pool_change"),
    ).checkpoint()
    # All other households spent nothing in either time.
    listed = amounts.groupBy("campaign").agg(F.sum(F.col("targeted") + F.col("pool")).alias("n"))
    idle = intervals.join(listed, "campaign", "left").select(
        "campaign", zero.alias("before"), F.lit(0).cast("long").alias("targeted"), zero.alias("targeted_change"),
        (n_households - F.coalesce("n", F.lit(0))).alias("pool"), zero.alias("pool_change"),
    )
    sums = [F.sum(c).cast(amounts.schema[c].dataType).alias(c) for c in ("targeted", "targeted_change", "pool", "pool_change")]
    amounts = amounts.unionByName(idle).groupBy("campaign", "before").agg(*sums)

    to_below, to_above = F.col("before") - F.col("below.before"), F.col("above.before") - F.col("before")
    use_below = F.col("below").isNotNull() & (to_above.isNull() | (to_below <= to_above))
    use_above = F.col("above").isNotNull() & (to_below.isNull() | (to_above < to_below) | ((to_above == to_below) & (to_above > 0)))
    both = lambda field: sum(
        F.when(use, F.col(side)[field]).otherwise(0) for use, side in ((use_below, "below"), (use_above, "above"))
    )
    control: Column = F.try_divide(both("pool_change").cast("double"), both("pool").cast("double"))
    result = _nearest(amounts, partitions).groupBy("campaign").agg(
        F.sum("targeted").alias("targeted"), F.sum("targeted_change").cast("double").alias("change"), F.sum(F.when(F.col("targeted") > 0, control * F.col("targeted"))).alias("control")
    )
    mean = lambda total: F.try_divide(F.col(total), F.col("targeted").cast("double"))
    return result.select("campaign", "targeted", mean("change").alias("targeted_change"), mean("control").alias("control_change")).withColumn(
        "lift", F.col("targeted_change") - F.col("control_change")
    )


# Check SQL (DuckDB dialect): every targeted household against every other.
MATCHED_CONTROL_LIFT_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
households AS (SELECT DISTINCT household_key FROM transaction_data WHERE day BETWEEN 1 AND 714 AND household_key IS NOT NULL),
daily AS (
  SELECT household_key, day, sum(CAST(sales_value AS DECIMAL(18,2))) AS spend FROM transaction_data
  WHERE day BETWEEN 1 AND 714 AND NOT isnan(sales_value) GROUP BY ALL),
spent AS (
  SELECT campaign, h.household_key,
    coalesce(sum(spend) FILTER (day < lo), 0) AS before, coalesce(sum(spend) FILTER (day >= lo), 0) AS during,
    EXISTS (SELECT 1 FROM campaign_table t WHERE t.campaign = iv.campaign AND t.household_key = h.household_key) AS target
  FROM iv CROSS JOIN households h LEFT JOIN daily d ON d.household_key = h.household_key AND day BETWEEN lo - (hi - lo + 1) AND hi
  GROUP BY ALL),
pool AS (SELECT campaign, before, sum(during - before) AS change, count(*) AS n FROM spent WHERE NOT target GROUP BY ALL),
near AS (
  SELECT s.campaign, s.household_key, s.during - s.before AS change, p.change AS pool_change, p.n,
    rank() OVER (PARTITION BY s.campaign, s.household_key ORDER BY abs(p.before - s.before)) AS nearness
  FROM spent s LEFT JOIN pool p ON p.campaign = s.campaign WHERE s.target),
controls AS (
  SELECT campaign, household_key, any_value(change) AS change, CAST(sum(pool_change) AS DOUBLE) / sum(n) AS control
  FROM near WHERE nearness = 1 GROUP BY ALL)
SELECT iv.campaign, count(household_key) AS targeted, CAST(sum(change) AS DOUBLE) / count(household_key) AS targeted_change,
  avg(control) AS control_change, targeted_change - control_change AS lift
FROM iv LEFT JOIN controls USING (campaign) GROUP BY iv.campaign
"""
