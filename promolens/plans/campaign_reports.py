"""Reports on campaign performance, reach, timing and overlap.

The campaign dimension is small: the planner broadcasts it from its file
statistics (re-checked by adaptive execution), and the interval self-join
broadcasts it only after a bounded row count.  The
target bridge and the fact are never multiplied together: each side is
aggregated to its own grain first and joined on the campaign afterwards.
Tests of a household against campaign intervals are done per household with
its distinct shopping days, so no household-by-day grid is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import MONEY, abs_money_sum, cents, money_sum, ratio, zero_money
from promolens.operators.campaigns import CAMPAIGN_INTERVALS_SQL, CLEAN_CAMPAIGN_DESC_SQL, campaign_intervals
from promolens.plans.coupon_reports import FACT_CTE
from promolens.session import shared_dir


def _targets(campaign_table: DataFrame) -> DataFrame:
    """Distinct (household_key, campaign) targets with both keys present."""
    return (
        campaign_table.where(F.col("household_key").isNotNull() & F.col("campaign").isNotNull())
        .select("household_key", "campaign")
        .distinct()
    )


def _attributed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("campaign").isNotNull())


def overlapping_campaign_pairs(campaign_desc: DataFrame) -> DataFrame:
    """Pairs a < b of cleaned campaigns whose intervals share a day, with the
    number of shared days: campaigns meet on each day they run, by an equi-join."""
    iv = campaign_intervals(campaign_desc)
    days = iv.select("campaign", F.explode(F.sequence("lo", "hi")).alias("day"))
    a, b = (days.withColumnRenamed("campaign", name) for name in ("campaign_a", "campaign_b"))
    shared = a.join(b, "day").where(F.col("campaign_a") < F.col("campaign_b"))
    return shared.groupBy("campaign_a", "campaign_b").agg(F.count(F.lit(1)).cast("int").alias("overlap_days"))


def campaign_overlap(campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Campaign pairs running on common days for common households.

    Each target row is paired only with the campaigns overlapping its own (a
    bounded set from the dimension) and the partner target is found by an
    equi-join on (household, partner campaign); households are never expanded
    into all pairs of their campaigns.
    """
    pairs = overlapping_campaign_pairs(campaign_desc)
    targets = _targets(campaign_table)
    left = targets.join(pairs, targets["campaign"] == pairs["campaign_a"]).select(
        "household_key", "campaign_a", "campaign_b", "overlap_days"
    )
    partner = targets.select("household_key", F.col("campaign").alias("campaign_b"))
    shared = left.join(partner, ["household_key", "campaign_b"])
    return shared.groupBy("campaign_a", "campaign_b", "overlap_days").agg(
        F.count(F.lit(1)).alias("shared_households")
    ).select("campaign_a", "campaign_b", "overlap_days", "shared_households")


def campaign_overlap_components(campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Clusters of campaigns linked by overlap pairs (connected components).

    Label propagation: every campaign starts with its own id and repeatedly
    takes the smallest label among itself and its neighbours, then its label's
    own label, until nothing changes, so each component ends labelled by its
    smallest id after a few rounds, however long its chains are.  Each round
    is checkpointed to the shared folder to keep the plan short.
    """
    shared_dir(campaign_desc.sparkSession)
    nodes = campaign_intervals(campaign_desc).select("campaign")
    edges = campaign_overlap(campaign_desc, campaign_table).select(
        F.col("campaign_a").alias("src"), F.col("campaign_b").alias("dst")
    )
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("campaign", F.col("campaign").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["campaign"]).select(
            F.col("dst").alias("campaign"), F.col("label").alias("offer")
        )
        best = offered.groupBy("campaign").agg(F.min("offer").alias("offer"))
        updated = (
            labels.join(best, "campaign", "left")
            .select(
                "campaign",
                F.when(F.col("offer").isNotNull() & (F.col("offer") < F.col("label")), F.col("offer"))
                .otherwise(F.col("label"))
                .alias("label"),
                (F.col("offer").isNotNull() & (F.col("offer") < F.col("label"))).alias("_changed"),
            )
            .checkpoint(eager=True)
        )
        changed = updated.where("_changed").limit(1).count()
        further = updated.select(F.col("campaign").alias("label"), F.col("label").alias("next"))
        labels = updated.join(further, "label").select("campaign", F.col("next").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return labels.join(sizes, "label").select(
        "campaign", F.col("label").alias("component"), "component_size"
    )


def campaign_performance(fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Per campaign: households targeted and redeeming, baskets, attributed
    sales and coupon discount; idle campaigns show zeros."""
    activity = (
        _attributed(fact)
        .groupBy("campaign")
        .agg(
            F.count_distinct("household_key").alias("redeeming_households"),
            F.count(F.lit(1)).alias("attributed_lines"),
            F.count_distinct("basket_id").alias("baskets"),
            money_sum("sales_value").alias("attributed_sales"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
        )
    )
    targeted = (
        campaign_table.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.count_distinct("household_key").alias("targeted_households"))
    )
    return (
        campaign_desc.select("campaign", "description", "start_day", "end_day")
        .join(targeted, "campaign", "left")
        .join(activity, "campaign", "left")
        .select(
            "campaign",
            "description",
            "start_day",
            "end_day",
            F.coalesce("targeted_households", F.lit(0)).cast("long").alias("targeted_households"),
            F.coalesce("redeeming_households", F.lit(0)).cast("long").alias("redeeming_households"),
            F.coalesce("attributed_lines", F.lit(0)).cast("long").alias("attributed_lines"),
            F.coalesce("baskets", F.lit(0)).cast("long").alias("baskets"),
            zero_money(F.col("attributed_sales")).cast(MONEY).alias("attributed_sales"),
            zero_money(F.col("coupon_discount")).cast(MONEY).alias("coupon_discount"),
        )
    )


def derived_redemptions(fact: DataFrame) -> DataFrame:
    """Redemptions rebuilt from attributed fact lines (coupon codes are not
    recoverable from purchases)."""
    return (
        _attributed(fact)
        .groupBy("household_key", "day", "campaign", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("quantity"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
        )
    )


def campaign_redemption_reconciliation(fact: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Attributed fact lines against reported redemptions per household and
    campaign, with which side has them."""
    lines = (
        _attributed(fact)
        .where(F.col("household_key").isNotNull())
        .groupBy("household_key", "campaign")
        .agg(F.count(F.lit(1)).alias("fact_lines"))
    )
    reported = (
        coupon_redempt.where(F.col("household_key").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("household_key", "campaign")
        .agg(F.count(F.lit(1)).alias("redemptions"))
    )
    both = lines.join(reported, ["household_key", "campaign"], "full")
    status = (
        F.when(F.col("fact_lines").isNotNull() & F.col("redemptions").isNotNull(), F.lit("both"))
        .when(F.col("fact_lines").isNotNull(), F.lit("fact_only"))
        .otherwise(F.lit("redempt_only"))
    )
    return both.select(
        "household_key",
        "campaign",
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
        F.coalesce("redemptions", F.lit(0)).cast("long").alias("redemptions"),
        status.alias("status"),
    )


def campaign_daily_activity(fact: DataFrame) -> DataFrame:
    """Per campaign and day: attributed lines, sales, baskets, households and
    the campaign's cumulative sales up to that day."""
    daily = (
        _attributed(fact)
        .groupBy("campaign", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("sales_value").alias("sales"),
            F.count_distinct("basket_id").alias("baskets"),
            F.count_distinct("household_key").alias("households"),
        )
    )
    # One row per campaign day: each window partition is bounded by the history.
    running = Window.partitionBy("campaign").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_sales", F.sum("sales").over(running).cast(MONEY))


def _household_days(fact: DataFrame) -> DataFrame:
    """Per household, the sorted distinct days it shopped (at most the history)."""
    return (
        fact.where(F.col("household_key").isNotNull() & F.col("day").isNotNull())
        .groupBy("household_key")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def campaign_targeting_reach(fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Per campaign: targeted households, those that shopped during it, those
    that redeemed, and the response rate."""
    iv = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    targets = _targets(campaign_table).join(iv, "campaign")
    active = (
        targets.join(_household_days(fact), "household_key")
        .where(F.exists("days", lambda d: (d >= F.col("lo")) & (d <= F.col("hi"))))
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    targeted = targets.groupBy("campaign").agg(F.count(F.lit(1)).alias("targeted"))
    redeeming = (
        _attributed(fact)
        .groupBy("campaign")
        .agg(F.count_distinct("household_key").alias("redeeming"))
    )
    return (
        iv.select("campaign")
        .join(targeted, "campaign", "left")
        .join(active, "campaign", "left")
        .join(redeeming, "campaign", "left")
        .select(
            "campaign",
            F.coalesce("targeted", F.lit(0)).cast("long").alias("targeted"),
            F.coalesce("active", F.lit(0)).cast("long").alias("active"),
            F.coalesce("redeeming", F.lit(0)).cast("long").alias("redeeming"),
        )
        .withColumn("response_rate", ratio(F.col("redeeming"), F.col("targeted")))
    )


def campaign_incremental_sales(fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Targeted households' spend during each campaign against the equally
    long period just before it, and the lift."""
    iv = campaign_intervals(campaign_desc).select(
        "campaign", "lo", "hi", (F.col("hi") - F.col("lo") + F.lit(1)).alias("span")
    )
    targets = _targets(campaign_table).join(iv, "campaign")
    daily = (
        fact.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "day")
        .agg(F.sum(cents("sales_value")).alias("sales"))
    )
    joined = targets.join(
        daily,
        (targets["household_key"] == daily["household_key"])
        & daily["day"].between(targets["lo"] - targets["span"], targets["hi"]),
    )
    per_campaign = joined.groupBy("campaign").agg(
        F.sum(F.when(F.col("day") >= F.col("lo"), F.col("sales"))).alias("_during"),
        F.sum(F.when(F.col("day") < F.col("lo"), F.col("sales"))).alias("_before"),
    )
    return (
        iv.select("campaign")
        .join(per_campaign, "campaign", "left")
        .select(
            "campaign",
            zero_money(F.col("_during")).cast(MONEY).alias("during_sales"),
            zero_money(F.col("_before")).cast(MONEY).alias("before_sales"),
        )
        .withColumn("lift", ratio(F.col("during_sales"), F.col("before_sales")) - F.lit(1.0))
    )


def campaign_type_summary(fact: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """Campaign types (descriptions as stored) by campaigns, attributed lines,
    sales, discount and redeeming households."""
    types = campaign_desc.select("campaign", "description")
    counts = campaign_desc.groupBy("description").agg(F.count(F.lit(1)).alias("campaigns"))
    activity = (
        _attributed(fact)
        .join(types, "campaign")
        .groupBy("description")
        .agg(
            F.count(F.lit(1)).alias("attributed_lines"),
            money_sum("sales_value").alias("attributed_sales"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
            F.count_distinct("household_key").alias("households"),
        )
    )
    return counts.join(activity, counts["description"].eqNullSafe(activity["description"]), "left").select(
        counts["description"],
        "campaigns",
        F.coalesce("attributed_lines", F.lit(0)).cast("long").alias("attributed_lines"),
        zero_money(F.col("attributed_sales")).cast(MONEY).alias("attributed_sales"),
        zero_money(F.col("coupon_discount")).cast(MONEY).alias("coupon_discount"),
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
    )


def campaign_redemption_timing(fact: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """Attributed lines by days since the campaign started, with each day's
    share of the campaign's lines."""
    iv = campaign_intervals(campaign_desc).select("campaign", "lo")
    per_day = (
        _attributed(fact)
        .join(iv, "campaign")
        .withColumn("days_since_start", (F.col("day") - F.col("lo")).cast("int"))
        .groupBy("campaign", "days_since_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("household_key").alias("households"))
    )
    # Bounded per campaign by the length of the history.
    total = F.sum("lines").over(Window.partitionBy("campaign"))
    return per_day.withColumn("share_of_campaign", ratio(F.col("lines"), total))


def household_campaign_exposure(
    fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame, first_day: int = 1, last_day: int = 714
) -> DataFrame:
    """Per targeted household: campaigns, days under any campaign inside the
    history, and attributed lines.

    Exposed days are the length of the union of the household's campaign
    intervals, found by merging sorted intervals per household (bounded by
    the number of campaigns) instead of expanding every day.
    """
    iv = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    targets = _targets(campaign_table).join(iv, "campaign")
    campaigns = targets.groupBy("household_key").agg(F.count(F.lit(1)).alias("campaigns"))
    clipped = targets.select(
        "household_key",
        F.greatest("lo", F.lit(first_day)).alias("lo"),
        F.least("hi", F.lit(last_day)).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    ordered = Window.partitionBy("household_key").orderBy("lo", "hi")
    reach = F.max("hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    segments = (
        clipped.withColumn("_starts", F.when(reach.isNull() | (F.col("lo") > reach), 1).otherwise(0))
        .withColumn("_seg", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("household_key", "_seg")
        .agg((F.max("hi") - F.min("lo") + F.lit(1)).alias("_days"))
    )
    exposed = segments.groupBy("household_key").agg(F.sum("_days").alias("exposed_days"))
    lines = (
        _attributed(fact)
        .where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(F.count(F.lit(1)).alias("attributed_lines"))
    )
    return (
        campaigns.join(exposed, "household_key", "left")
        .join(lines, "household_key", "left")
        .select(
            "household_key",
            F.col("campaigns").cast("long").alias("campaigns"),
            F.coalesce("exposed_days", F.lit(0)).cast("int").alias("exposed_days"),
            F.coalesce("attributed_lines", F.lit(0)).cast("long").alias("attributed_lines"),
        )
    )


def coupon_code_usage(coupon: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Per coupon code: redemptions, redeeming households, and the products
    and campaigns the code covers."""
    used = (
        coupon_redempt.where(F.col("coupon_upc").isNotNull())
        .groupBy("coupon_upc")
        .agg(F.count(F.lit(1)).alias("redemptions"), F.count_distinct("household_key").alias("households"))
    )
    covers = (
        coupon.where(F.col("coupon_upc").isNotNull())
        .groupBy("coupon_upc")
        .agg(F.count_distinct("product_id").alias("products"), F.count_distinct("campaign").alias("campaigns"))
    )
    return used.join(covers, "coupon_upc", "full").select(
        "coupon_upc",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["redemptions", "households", "products", "campaigns"]],
    )


def campaign_roi(fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """Per campaign with both bounds: attributed sales, the coupon and match
    discounts on attributed lines, the incremental spend of its targeted
    households (during minus the equally long period before), and that
    increment per dollar of discount (null when no discount was given)."""
    costs = (
        _attributed(fact)
        .groupBy("campaign")
        .agg(
            money_sum("sales_value").alias("attributed_sales"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
            abs_money_sum("coupon_match_disc").alias("match_discount"),
        )
    )
    increment = campaign_incremental_sales(fact, campaign_desc, campaign_table)
    out = increment.join(costs, "campaign", "left").select(
        "campaign",
        zero_money(F.col("attributed_sales")).cast(MONEY).alias("attributed_sales"),
        zero_money(F.col("coupon_discount")).cast(MONEY).alias("coupon_discount"),
        zero_money(F.col("match_discount")).cast(MONEY).alias("match_discount"),
        (F.col("during_sales") - F.col("before_sales")).cast(MONEY).alias("incremental_sales"),
    )
    cost = F.col("coupon_discount") + F.col("match_discount")
    return out.withColumn("roi", ratio(F.col("incremental_sales"), F.when(cost > 0, cost)))


def campaign_redemption_funnel(
    fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame, coupon: DataFrame
) -> DataFrame:
    """Per campaign with both bounds: targeted households, those that shopped
    during it, those that bought a product its coupons cover during it, and
    those with a line attributed to it, with the rate of each step."""
    iv = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    targets = _targets(campaign_table).join(iv, "campaign")
    shoppers = (
        targets.join(_household_days(fact), "household_key")
        .where(F.exists("days", lambda d: (d >= F.col("lo")) & (d <= F.col("hi"))))
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("shoppers"))
    )
    bought = (
        fact.where(F.col("household_key").isNotNull() & F.col("product_id").isNotNull())
        .select("household_key", "product_id", "day")
        .distinct()
    )
    offered = coupon.where(F.col("product_id").isNotNull() & F.col("campaign").isNotNull()).select(
        "product_id", "campaign"
    ).distinct()
    offer_buyers = (
        bought.join(offered, "product_id")
        .join(targets, ["household_key", "campaign"])
        .where(F.col("day").between(F.col("lo"), F.col("hi")))
        .select("campaign", "household_key")
        .distinct()
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("offer_buyers"))
    )
    redeemers = (
        _attributed(fact)
        .where(F.col("household_key").isNotNull())
        .groupBy("campaign")
        .agg(F.count_distinct("household_key").alias("redeemers"))
    )
    targeted = targets.groupBy("campaign").agg(F.count(F.lit(1)).alias("targeted"))
    counts = ["targeted", "shoppers", "offer_buyers", "redeemers"]
    out = (
        iv.select("campaign")
        .join(targeted, "campaign", "left")
        .join(shoppers, "campaign", "left")
        .join(offer_buyers, "campaign", "left")
        .join(redeemers, "campaign", "left")
        .select("campaign", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )
    return out.select(
        "*",
        ratio(F.col("shoppers"), F.col("targeted")).alias("shopper_rate"),
        ratio(F.col("offer_buyers"), F.col("shoppers")).alias("offer_rate"),
        ratio(F.col("redeemers"), F.col("offer_buyers")).alias("redemption_rate"),
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables.

CAMPAIGN_OVERLAP_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT household_key, campaign FROM campaign_table
      WHERE household_key IS NOT NULL AND campaign IS NOT NULL)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b,
       CAST(least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS INTEGER) AS overlap_days,
       (SELECT count(*) FROM t ta WHERE ta.campaign = a.campaign
          AND EXISTS (SELECT 1 FROM t tb WHERE tb.campaign = b.campaign AND tb.household_key = ta.household_key))
         AS shared_households
FROM iv a JOIN iv b ON a.campaign < b.campaign AND greatest(a.lo, b.lo) <= least(a.hi, b.hi)
WHERE EXISTS (SELECT 1 FROM t ta JOIN t tb ON ta.household_key = tb.household_key
              WHERE ta.campaign = a.campaign AND tb.campaign = b.campaign)
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {FACT_CTE}, d AS ({CLEAN_CAMPAIGN_DESC_SQL})
SELECT d.campaign, d.description, d.start_day, d.end_day,
  (SELECT count(DISTINCT t.household_key) FROM campaign_table t WHERE t.campaign = d.campaign) AS targeted_households,
  (SELECT count(DISTINCT f.household_key) FROM fact f WHERE f.campaign = d.campaign) AS redeeming_households,
  (SELECT count(*) FROM fact f WHERE f.campaign = d.campaign) AS attributed_lines,
  (SELECT count(DISTINCT f.basket_id) FROM fact f WHERE f.campaign = d.campaign) AS baskets,
  (SELECT CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))
     FROM fact f WHERE f.campaign = d.campaign) AS attributed_sales,
  (SELECT CAST(coalesce(sum(abs(CAST(f.coupon_disc AS DECIMAL(18,2)))), 0) AS DECIMAL(18,2))
     FROM fact f WHERE f.campaign = d.campaign) AS coupon_discount
FROM d
"""

DERIVED_REDEMPTIONS_SQL = f"""
WITH {FACT_CTE}
SELECT household_key, day, campaign, product_id, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
       CAST(sum(abs(CAST(coupon_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS coupon_discount
FROM fact WHERE campaign IS NOT NULL GROUP BY household_key, day, campaign, product_id
"""

CAMPAIGN_REDEMPTION_RECONCILIATION_SQL = f"""
WITH {FACT_CTE},
l AS (SELECT household_key, campaign, count(*) AS n FROM fact
      WHERE campaign IS NOT NULL AND household_key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT household_key, campaign, count(*) AS n FROM coupon_redempt
      WHERE campaign IS NOT NULL AND household_key IS NOT NULL GROUP BY 1, 2),
k AS (SELECT household_key, campaign FROM l UNION SELECT household_key, campaign FROM r)
SELECT k.household_key, k.campaign, coalesce(l.n, 0) AS fact_lines, coalesce(r.n, 0) AS redemptions,
       CASE WHEN l.n IS NOT NULL AND r.n IS NOT NULL THEN 'both' WHEN l.n IS NOT NULL THEN 'fact_only'
            ELSE 'redempt_only' END AS status
FROM k LEFT JOIN l USING (household_key, campaign) LEFT JOIN r USING (household_key, campaign)
"""

CAMPAIGN_DAILY_ACTIVITY_SQL = f"""
WITH {FACT_CTE},
d AS (SELECT campaign, day, count(*) AS lines,
             CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
             count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households
      FROM fact WHERE campaign IS NOT NULL GROUP BY campaign, day)
SELECT d.*, (SELECT CAST(sum(e.sales) AS DECIMAL(18,2)) FROM d e WHERE e.campaign = d.campaign AND e.day <= d.day)
            AS cumulative_sales
FROM d
"""

CAMPAIGN_TARGETING_REACH_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT household_key, campaign FROM campaign_table WHERE household_key IS NOT NULL),
c AS (SELECT iv.campaign,
        (SELECT count(*) FROM t WHERE t.campaign = iv.campaign) AS targeted,
        (SELECT count(*) FROM t WHERE t.campaign = iv.campaign AND EXISTS (
           SELECT 1 FROM fact f WHERE f.household_key = t.household_key AND f.day BETWEEN iv.lo AND iv.hi)) AS active,
        (SELECT count(DISTINCT f.household_key) FROM fact f WHERE f.campaign = iv.campaign) AS redeeming
      FROM iv)
SELECT campaign, targeted, active, redeeming,
       CASE WHEN targeted = 0 THEN NULL ELSE redeeming::DOUBLE / targeted END AS response_rate
FROM c
"""

CAMPAIGN_INCREMENTAL_SALES_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT household_key, campaign FROM campaign_table WHERE household_key IS NOT NULL),
s AS (SELECT iv.campaign,
        (SELECT CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) FROM fact f
          WHERE f.household_key IN (SELECT household_key FROM t WHERE t.campaign = iv.campaign)
            AND f.day BETWEEN iv.lo AND iv.hi) AS during_sales,
        (SELECT CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) FROM fact f
          WHERE f.household_key IN (SELECT household_key FROM t WHERE t.campaign = iv.campaign)
            AND f.day BETWEEN iv.lo - (iv.hi - iv.lo + 1) AND iv.lo - 1) AS before_sales
      FROM iv)
SELECT campaign, during_sales, before_sales,
       CASE WHEN before_sales = 0 THEN NULL ELSE during_sales::DOUBLE / before_sales::DOUBLE - 1 END AS lift
FROM s
"""

CAMPAIGN_TYPE_SUMMARY_SQL = f"""
WITH {FACT_CTE}, d AS ({CLEAN_CAMPAIGN_DESC_SQL}),
a AS (SELECT d.description, f.* FROM fact f JOIN d ON d.campaign = f.campaign)
SELECT ty.description, ty.campaigns,
  (SELECT count(*) FROM a WHERE a.description IS NOT DISTINCT FROM ty.description) AS attributed_lines,
  (SELECT CAST(coalesce(sum(CAST(sales_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) FROM a
    WHERE a.description IS NOT DISTINCT FROM ty.description) AS attributed_sales,
  (SELECT CAST(coalesce(sum(abs(CAST(coupon_disc AS DECIMAL(18,2)))), 0) AS DECIMAL(18,2)) FROM a
    WHERE a.description IS NOT DISTINCT FROM ty.description) AS coupon_discount,
  (SELECT count(DISTINCT household_key) FROM a WHERE a.description IS NOT DISTINCT FROM ty.description)
    AS households
FROM (SELECT description, count(*) AS campaigns FROM d GROUP BY description) ty
"""

CAMPAIGN_REDEMPTION_TIMING_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
x AS (SELECT f.campaign, CAST(f.day - iv.lo AS INTEGER) AS days_since_start, f.household_key
      FROM fact f JOIN iv ON iv.campaign = f.campaign)
SELECT campaign, days_since_start, count(*) AS lines, count(DISTINCT household_key) AS households,
       count(*)::DOUBLE / (SELECT count(*) FROM x y WHERE y.campaign = x.campaign) AS share_of_campaign
FROM x GROUP BY campaign, days_since_start
"""

HOUSEHOLD_CAMPAIGN_EXPOSURE_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT ct.household_key, ct.campaign, iv.lo, iv.hi FROM campaign_table ct
      JOIN iv ON iv.campaign = ct.campaign WHERE ct.household_key IS NOT NULL),
days AS (SELECT range AS day FROM range(1, 715))
SELECT h.household_key,
  (SELECT count(DISTINCT campaign) FROM t WHERE t.household_key = h.household_key) AS campaigns,
  CAST((SELECT count(*) FROM days WHERE EXISTS (
      SELECT 1 FROM t WHERE t.household_key = h.household_key AND days.day BETWEEN t.lo AND t.hi)) AS INTEGER)
    AS exposed_days,
  (SELECT count(*) FROM fact f WHERE f.household_key = h.household_key AND f.campaign IS NOT NULL)
    AS attributed_lines
FROM (SELECT DISTINCT household_key FROM t) h
"""

COUPON_CODE_USAGE_SQL = """
WITH codes AS (SELECT coupon_upc FROM coupon_redempt WHERE coupon_upc IS NOT NULL
               UNION SELECT coupon_upc FROM coupon WHERE coupon_upc IS NOT NULL)
SELECT codes.coupon_upc,
  (SELECT count(*) FROM coupon_redempt r WHERE r.coupon_upc = codes.coupon_upc) AS redemptions,
  (SELECT count(DISTINCT r.household_key) FROM coupon_redempt r WHERE r.coupon_upc = codes.coupon_upc)
    AS households,
  (SELECT count(DISTINCT k.product_id) FROM coupon k WHERE k.coupon_upc = codes.coupon_upc) AS products,
  (SELECT count(DISTINCT k.campaign) FROM coupon k WHERE k.coupon_upc = codes.coupon_upc) AS campaigns
FROM codes
"""

CAMPAIGN_ROI_SQL = f"""
WITH {FACT_CTE}, inc AS ({CAMPAIGN_INCREMENTAL_SALES_SQL}),
c AS (SELECT campaign,
        CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS attributed_sales,
        CAST(sum(abs(CAST(coupon_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS coupon_discount,
        CAST(sum(abs(CAST(coupon_match_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS match_discount
      FROM fact WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT inc.campaign, coalesce(c.attributed_sales, 0) AS attributed_sales,
       coalesce(c.coupon_discount, 0) AS coupon_discount, coalesce(c.match_discount, 0) AS match_discount,
       CAST(inc.during_sales - inc.before_sales AS DECIMAL(18,2)) AS incremental_sales,
       CASE WHEN coalesce(c.coupon_discount, 0) + coalesce(c.match_discount, 0) > 0 THEN
         CAST(inc.during_sales - inc.before_sales AS DOUBLE)
         / CAST(coalesce(c.coupon_discount, 0) + coalesce(c.match_discount, 0) AS DOUBLE) END AS roi
FROM inc LEFT JOIN c USING (campaign)
"""

CAMPAIGN_REDEMPTION_FUNNEL_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT household_key, campaign FROM campaign_table
      WHERE household_key IS NOT NULL AND campaign IS NOT NULL),
c AS (SELECT iv.campaign,
  (SELECT count(*) FROM t WHERE t.campaign = iv.campaign) AS targeted,
  (SELECT count(*) FROM t WHERE t.campaign = iv.campaign AND EXISTS (
     SELECT 1 FROM fact f WHERE f.household_key = t.household_key AND f.day BETWEEN iv.lo AND iv.hi)) AS shoppers,
  (SELECT count(*) FROM t WHERE t.campaign = iv.campaign AND EXISTS (
     SELECT 1 FROM fact f WHERE f.household_key = t.household_key AND f.day BETWEEN iv.lo AND iv.hi
       AND EXISTS (SELECT 1 FROM coupon k WHERE k.product_id = f.product_id AND k.campaign = iv.campaign)))
    AS offer_buyers,
  (SELECT count(DISTINCT f.household_key) FROM fact f WHERE f.campaign = iv.campaign) AS redeemers
  FROM iv)
SELECT campaign, targeted, shoppers, offer_buyers, redeemers,
  CASE WHEN targeted = 0 THEN NULL ELSE shoppers::DOUBLE / targeted END AS shopper_rate,
  CASE WHEN shoppers = 0 THEN NULL ELSE offer_buyers::DOUBLE / shoppers END AS offer_rate,
  CASE WHEN offer_buyers = 0 THEN NULL ELSE redeemers::DOUBLE / offer_buyers END AS redemption_rate
FROM c
"""
