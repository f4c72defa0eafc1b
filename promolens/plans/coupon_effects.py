"""What coupons change: trial and repeat purchases, sales of neighbouring
products, and how far the coupon system's reports lag behind the purchases.

Purchase lines are summed to their smallest useful grain before any join, so a
best-selling product meets the campaigns that cover it as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens import schemas
from promolens.functions.columns import MONEY, is_coupon_line, money_sum, ratio, week_of_day, zero_money
from promolens.operators.campaigns import (
    CAMPAIGN_INTERVALS_SQL,
    CLEAN_CAMPAIGN_DESC_SQL,
    COUPON_LINE_SQL,
    campaign_intervals,
    coupon_pairs,
)
from promolens.plans.coupon_reports import CLEAN_PRODUCT_SQL, FACT_CTE


def redemption_lag(fact: DataFrame, campaign_desc: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Per campaign, the days from a household's first attributed line to its
    first redemption in the coupon system (negative if that came first)."""
    pair = ["household_key", "campaign"]
    known = F.col("household_key").isNotNull() & F.col("campaign").isNotNull()
    bought = fact.where(known).groupBy(*pair).agg(F.min("day").alias("first_line"))
    reported = coupon_redempt.where(known & F.col("day").isNotNull()).groupBy(*pair).agg(F.min("day").alias("first_redemption"))
    lags = bought.join(reported, pair).select("campaign", (F.col("first_redemption") - F.col("first_line")).alias("lag"))
    per_campaign = lags.groupBy("campaign").agg(
        F.count("lag").alias("households"),
        F.count_if(F.col("lag") == 0).alias("same_day"),
        F.min("lag").alias("min_lag"),
        F.median("lag").alias("median_lag"),
        F.max("lag").alias("max_lag"),
    )
    return campaign_desc.select("campaign").join(per_campaign, "campaign", "left").fillna(0, ["households", "same_day"])


def _weekly(sales: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key`` with its sales of each week, as a short array."""
    weeks = sales.groupBy(key, "week").agg(F.sum("sales").cast(MONEY).alias("sales"))
    return weeks.groupBy(key).agg(F.collect_list(F.struct("week", "sales")).alias(name))


def _sum_between(weeks: str, first: Column, last: Column) -> Column:
    inside = F.filter(weeks, lambda w: w["week"].between(first, last))
    total = F.aggregate(inside, F.lit(0).cast(MONEY), lambda total, w: (total + zero_money(w["sales"])).cast(MONEY))
    return zero_money(total)


def coupon_cannibalisation(lines: DataFrame, campaign_desc: DataFrame, coupon: DataFrame, product: DataFrame) -> DataFrame:
    """Per campaign and product it covers, sales of the product and of its
    commodity's other products in the campaign's weeks and in as many weeks
    just before."""
    sales = lines.groupBy("product_id", week_of_day().alias("week")).agg(money_sum("sales_value").alias("sales"))
    known = product.where(F.col("commodity_desc").isNotNull()).select("product_id", "commodity_desc")
    by_product = _weekly(sales, "product_id", "own")
    by_commodity = _weekly(sales.join(known, "product_id"), "commodity_desc", "all")
    first_day = F.greatest("lo", F.lit(schemas.FIRST_DAY))
    last_day = F.least("hi", F.lit(schemas.LAST_DAY))
    weeks = (
        campaign_intervals(campaign_desc).where(first_day <= last_day)
        .select("campaign", week_of_day(first_day).alias("first"), week_of_day(last_day).alias("last"))
    )
    periods = {
        "before": (2 * F.col("first") - F.col("last") - 1, F.col("first") - 1),
        "during": (F.col("first"), F.col("last")),
    }
    own = {f"product_{name}": _sum_between("own", *period) for name, period in periods.items()}
    other = {
        f"other_{name}": (_sum_between("all", *period) - F.col(f"product_{name}")).cast(MONEY)
        for name, period in periods.items()
    }
    return (
        coupon_pairs(coupon).select("campaign", "product_id")
        .join(weeks, "campaign")
        .join(known, "product_id")
        .join(by_product, "product_id", "left")
        .join(by_commodity, "commodity_desc", "left")
        .withColumns(own)
        .withColumns(other)
        .select("campaign", "product_id", "commodity_desc", *own, *other)
        .withColumn("other_change", ratio(F.col("other_during"), F.col("other_before")) - 1)
    )


def coupon_trial_repeat(fact: DataFrame, campaign_desc: DataFrame, coupon: DataFrame) -> DataFrame:
    """Per campaign, how many households first bought a covered product with
    its coupon or without any, and how many of each bought it again without.

    A line's campaign depends only on its household, product and day, so a day
    on which a pair was bought has one campaign at most.
    """
    days = (
        fact.where(F.col("household_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("household_key", "product_id", "day")
        .agg(F.max("campaign").alias("used"), F.max(is_coupon_line()).alias("coupon"), F.min(is_coupon_line()).alias("only_coupon"))
    )
    trials = (
        days.groupBy("household_key", "product_id")
        .agg(
            F.min_by(F.struct("day", "used", "coupon"), "day").alias("trial"),
            F.max(F.when(~F.col("only_coupon"), F.col("day"))).alias("last_plain"),
        )
        .select("product_id", "trial.*", F.coalesce(F.col("last_plain") > F.col("trial.day"), F.lit(False)).alias("again"))
        .groupBy("product_id", "day", "used", "coupon", "again")
        .agg(F.count("*").alias("n"))
    )
    intervals = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    offers = coupon_pairs(coupon).select("campaign", "product_id").join(intervals, "campaign")
    with_coupon = F.coalesce(F.col("used") == F.col("campaign"), F.lit(False))
    kinds = {
        "coupon_trials": with_coupon,
        "coupon_repeats": with_coupon & F.col("again"),
        "plain_trials": ~F.col("coupon"),
        "plain_repeats": ~F.col("coupon") & F.col("again"),
    }
    counted = (
        trials.join(offers, "product_id").where(F.col("day").between(F.col("lo"), F.col("hi")))
        .groupBy("campaign").agg(*(F.sum(F.when(kind, F.col("n"))).alias(name) for name, kind in kinds.items()))
    )
    found = intervals.select("campaign").join(counted, "campaign", "left").fillna(0, list(kinds))
    return found.select(
        "campaign",
        "coupon_trials", "coupon_repeats", ratio(F.col("coupon_repeats"), F.col("coupon_trials")).alias("coupon_rate"),
        "plain_trials", "plain_repeats", ratio(F.col("plain_repeats"), F.col("plain_trials")).alias("plain_rate"),
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables.

REDEMPTION_LAG_SQL = f"""
WITH {FACT_CTE},
lag AS (
  SELECT f.campaign, f.household_key,
         (SELECT min(r.day) FROM coupon_redempt r WHERE r.household_key = f.household_key AND r.campaign = f.campaign)
           - min(f.day) AS lag
  FROM fact f WHERE f.campaign IS NOT NULL AND f.household_key IS NOT NULL GROUP BY f.campaign, f.household_key)
SELECT d.campaign, count(lag) AS households, count(*) FILTER (lag = 0) AS same_day, min(lag) AS min_lag,
       median(lag) AS median_lag, max(lag) AS max_lag
FROM ({CLEAN_CAMPAIGN_DESC_SQL}) d LEFT JOIN lag USING (campaign) GROUP BY d.campaign
"""

COUPON_CANNIBALISATION_SQL = f"""
WITH p AS ({CLEAN_PRODUCT_SQL}),
w AS (SELECT campaign, (greatest(lo, 1) - 1) // 7 + 1 AS a, (least(hi, 714) - 1) // 7 + 1 AS b
      FROM ({CAMPAIGN_INTERVALS_SQL}) WHERE greatest(lo, 1) <= least(hi, 714)),
o AS (SELECT DISTINCT k.campaign, k.product_id, p.commodity_desc, a, b FROM coupon k
      JOIN w USING (campaign) JOIN p USING (product_id) WHERE p.commodity_desc IS NOT NULL),
s AS (SELECT product_id, commodity_desc, (day - 1) // 7 + 1 AS week, sum(CAST(sales_value AS DECIMAL(18,2))) AS sales
      FROM transaction_data JOIN p USING (product_id) WHERE day BETWEEN 1 AND 714 GROUP BY ALL),
t AS (
  SELECT o.campaign, o.product_id, o.commodity_desc,
    coalesce(sum(sales) FILTER (s.product_id = o.product_id AND week BETWEEN 2 * a - b - 1 AND a - 1), 0) AS product_before,
    coalesce(sum(sales) FILTER (s.product_id = o.product_id AND week BETWEEN a AND b), 0) AS product_during,
    coalesce(sum(sales) FILTER (s.product_id <> o.product_id AND week BETWEEN 2 * a - b - 1 AND a - 1), 0) AS other_before,
    coalesce(sum(sales) FILTER (s.product_id <> o.product_id AND week BETWEEN a AND b), 0) AS other_during
  FROM o LEFT JOIN s ON s.commodity_desc = o.commodity_desc GROUP BY ALL)
SELECT *, CASE WHEN other_before <> 0 THEN other_during::DOUBLE / other_before::DOUBLE - 1 END AS other_change FROM t
"""

COUPON_TRIAL_REPEAT_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
f AS (SELECT household_key, product_id, day, campaign, coalesce({COUPON_LINE_SQL}, false) AS coupon FROM fact
      WHERE household_key IS NOT NULL AND product_id IS NOT NULL),
first AS (SELECT household_key, product_id, min(day) AS day FROM f GROUP BY ALL),
trial AS (
  SELECT t.*,
    EXISTS (SELECT 1 FROM f WHERE f.household_key = t.household_key AND f.product_id = t.product_id
            AND f.day = t.day AND f.coupon) AS coupon,
    EXISTS (SELECT 1 FROM f WHERE f.household_key = t.household_key AND f.product_id = t.product_id
            AND f.day > t.day AND NOT f.coupon) AS again
  FROM first t),
offered AS (
  SELECT iv.campaign, t.coupon, t.again,
    EXISTS (SELECT 1 FROM f WHERE f.household_key = t.household_key AND f.product_id = t.product_id
            AND f.day = t.day AND f.campaign = iv.campaign) AS own
  FROM trial t JOIN (SELECT DISTINCT product_id, campaign FROM coupon) k USING (product_id)
  JOIN iv ON iv.campaign = k.campaign AND t.day BETWEEN iv.lo AND iv.hi),
n AS (
  SELECT iv.campaign, count(*) FILTER (own) AS coupon_trials, count(*) FILTER (own AND again) AS coupon_repeats,
         count(*) FILTER (NOT coupon) AS plain_trials, count(*) FILTER (NOT coupon AND again) AS plain_repeats
  FROM iv LEFT JOIN offered USING (campaign) GROUP BY iv.campaign)
SELECT *, CASE WHEN coupon_trials > 0 THEN coupon_repeats / coupon_trials END AS coupon_rate,
       CASE WHEN plain_trials > 0 THEN plain_repeats / plain_trials END AS plain_rate
FROM n
"""
