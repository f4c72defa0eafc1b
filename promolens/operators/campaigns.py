"""Campaign calendar, eligibility and attribution of coupon lines.

A purchase line matches campaign ``c`` when it is a coupon line, its day lies
inside ``c``'s interval (both ends included, a reversed interval counting from
its smaller bound), its household is targeted by ``c`` and its product is
covered by a coupon of ``c``.  Null keys never match.

The plan starts from the coupon lines, never from the campaign grid: the
grid of days x households x coupons grows with the product of the data, while
the coupon lines are a few percent of the purchase lines.

1. The distinct (household, product, day) keys of coupon lines in the window.
2. Inner join with the target bridge on household; the interval test is a
   range condition against the campaign dimension carried on the bridge.
3. Inner join with the coupon bridge on (product, campaign).
4. Reduce per key according to the multiplicity.
5. Join the matches back to the coupon lines only; other lines get a null
   campaign without entering any join.

Both bridges are first reduced to distinct pairs with a row count, so a
repeated bridge row never multiplies the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import interval_high, interval_low, is_coupon_line

MULTIPLICITIES = ("single", "per_campaign", "all")

KEYS = ["household_key", "product_id", "day"]

# Blocks of households and products that one task of the eligibility grid takes.
BLOCKS_PER_TASK = 4


def check_window(lo: int, hi: int) -> None:
    if lo is None or hi is None:
        raise ValueError("day window bounds must not be null")
    if int(lo) > int(hi):
        raise ValueError(f"day window start {lo} is after its end {hi}")


def campaign_intervals(campaign_desc: DataFrame) -> DataFrame:
    """Campaigns with both bounds, as (campaign, description, lo, hi).

    ``campaign_desc`` should already be cleaned (one row per campaign).
    """
    return campaign_desc.where(
        F.col("campaign").isNotNull() & F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
    ).select(
        "campaign",
        "description",
        interval_low().alias("lo"),
        interval_high().alias("hi"),
    )


def campaign_calendar(campaign_desc: DataFrame, lo: int = 1, hi: int = 714) -> DataFrame:
    """One row per campaign and active day inside the window [lo, hi].

    The interval is clipped to the window before it is expanded, so no day
    outside the window is ever generated.
    """
    iv = campaign_intervals(campaign_desc)
    first = F.greatest(F.col("lo"), F.lit(lo))
    last = F.least(F.col("hi"), F.lit(hi))
    return (
        iv.where(first <= last)
        .select("campaign", "description", F.explode(F.sequence(first, last)).alias("day"))
        .select("campaign", F.col("day").cast("int").alias("day"), "description")
    )


def target_pairs(campaign_table: DataFrame) -> DataFrame:
    """Distinct (household_key, campaign) targets with their row count."""
    return (
        campaign_table.where(F.col("household_key").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("household_key", "campaign")
        .agg(F.count(F.lit(1)).alias("n_targets"))
    )


def coupon_pairs(coupon: DataFrame) -> DataFrame:
    """Distinct (product_id, campaign) coupon coverage with its row count."""
    return (
        coupon.where(F.col("product_id").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("product_id", "campaign")
        .agg(F.count(F.lit(1)).alias("n_coupons"))
    )


def campaign_eligibility(
    campaign_desc: DataFrame,
    campaign_table: DataFrame,
    coupon: DataFrame,
    lo: int = 1,
    hi: int = 714,
    side: int = 128,
) -> DataFrame:
    """Every (campaign, household, product, day) on which a targeted household
    could use a coupon of the campaign.

    The output is the full grid and grows as days x households x products per
    campaign, from small inputs.  Each campaign's grid of households and
    products is cut into blocks of about ``side`` by ``side``, and the blocks
    are dealt over as many tasks as the size of the grid calls for.  Days are
    spelled out last, so that the join handles each pair only once.
    """
    check_window(lo, hi)
    calendar = campaign_calendar(campaign_desc, lo, hi)
    targets = target_pairs(campaign_table).select("household_key", "campaign")
    products = coupon_pairs(coupon).select("product_id", "campaign")
    bands = F.ceil(F.count(F.lit(1)) / side).cast("int")
    # One row per campaign; its days have no gaps.
    grids = (
        calendar.groupBy("campaign").agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .join(targets.groupBy("campaign").agg(bands.alias("rows")), "campaign")
        .join(products.groupBy("campaign").agg(bands.alias("columns")), "campaign")
    )
    blocks = grids.agg(F.sum(F.col("rows").cast("long") * F.col("columns"))).first()[0] or 1
    tasks = -(-blocks // BLOCKS_PER_TASK)
    block = ["campaign", "row", "column"]

    def band(key: str, count: str) -> F.Column:
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def every(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    households = targets.join(F.broadcast(grids), "campaign").select(
        "campaign", "household_key", "first", "last", band("household_key", "rows").alias("row"), every("columns").alias("column")
    )
    covered = products.join(F.broadcast(grids), "campaign").select(
        "campaign", "product_id", band("product_id", "columns").alias("column"), every("rows").alias("row")
    )
    return (
        households.repartition(tasks, *block)
        .join(covered.repartition(tasks, *block), block)
        .select("campaign", "household_key", "product_id", F.explode(F.sequence("first", "last")).alias("day"))
    )


def window_lines(transaction_data: DataFrame, lo: int, hi: int) -> DataFrame:
    """Purchase lines with a non-null day inside [lo, hi]; pushed to the scan."""
    check_window(lo, hi)
    return transaction_data.where(F.col("day").isNotNull() & F.col("day").between(lo, hi))


def campaign_matches(
    coupon_lines: DataFrame,
    campaign_desc: DataFrame,
    campaign_table: DataFrame,
    coupon: DataFrame,
    multiplicity: str = "single",
) -> DataFrame:
    """Matches of coupon-line keys to campaigns.

    Returns (household_key, product_id, day, campaign[, n]) where, for
    ``single``, each key has the campaign with the latest start, ties to the
    lowest id as text; for ``per_campaign`` one row per matching campaign; and
    for ``all`` one row per matching campaign with ``n``, the number of
    (target row, coupon row) combinations the original join produced.
    """
    if multiplicity not in MULTIPLICITIES:
        raise ValueError(f"multiplicity must be one of {MULTIPLICITIES}")
    keys = coupon_lines.where(
        F.col("household_key").isNotNull() & F.col("product_id").isNotNull()
    ).select(*KEYS).distinct()
    # The campaign dimension is a small file: the planner broadcasts it from its
    # statistics, and adaptive execution re-checks the measured size.
    intervals = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    targets = target_pairs(campaign_table).join(intervals, "campaign")
    matched = (
        keys.join(
            targets,
            (keys["household_key"] == targets["household_key"])
            & keys["day"].between(targets["lo"], targets["hi"]),
        )
        .select(keys["household_key"], "product_id", "day", "campaign", "lo", "n_targets")
        .join(coupon_pairs(coupon), ["product_id", "campaign"])
    )
    if multiplicity == "all":
        return matched.select(
            *KEYS, "campaign", (F.col("n_targets") * F.col("n_coupons")).alias("n")
        )
    if multiplicity == "per_campaign":
        return matched.select(*KEYS, "campaign")
    # Latest start wins; ties go to the lowest campaign id as text.
    best = F.min(F.struct((-F.col("lo")).alias("neg_lo"), F.col("campaign").alias("campaign")))
    return matched.groupBy(*KEYS).agg(best.alias("_best")).select(*KEYS, F.col("_best.campaign").alias("campaign"))


def attribute_campaigns(
    transaction_data: DataFrame,
    campaign_desc: DataFrame,
    campaign_table: DataFrame,
    coupon: DataFrame,
    lo: int = 1,
    hi: int = 714,
    multiplicity: str = "single",
) -> DataFrame:
    """Purchase lines of the window with a ``campaign`` column.

    Coupon lines take their matching campaign(s) per ``multiplicity``; all
    other lines keep a null campaign and never enter a join.  With ``single``
    row count and summed sales equal the window's lines.  ``campaign_desc``
    is expected to be cleaned (one row per campaign).
    """
    lines = window_lines(transaction_data, lo, hi)
    line_cols = list(transaction_data.columns)
    coupon_mask = is_coupon_line("coupon_disc")
    coupon_lines = lines.where(coupon_mask)
    plain = lines.where(~coupon_mask).withColumn("campaign", F.lit(None).cast("string"))
    matches = campaign_matches(coupon_lines, campaign_desc, campaign_table, coupon, multiplicity)
    joined = coupon_lines.join(matches, KEYS, "left")
    if multiplicity == "all":
        joined = joined.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("n").cast("int"), F.lit(1))))
        ).drop("_copy", "n")
    attributed = joined.select(*line_cols, "campaign")
    return attributed.unionByName(plain.select(*line_cols, "campaign"))


# Check SQL (DuckDB dialect) over the raw tables, used to test the
# operators above with an independent formulation: correlated EXISTS and an
# ordered scalar subquery instead of joins.

# Predicate of a coupon line.
COUPON_LINE_SQL = "(coupon_disc IS NOT NULL AND NOT isnan(coupon_disc) AND coupon_disc <> 0)"

# campaign_desc after the key rules: null campaign removed, then the first row
# per campaign by the remaining columns, nulls last.
CLEAN_CAMPAIGN_DESC_SQL = """
SELECT description, campaign, start_day, end_day FROM (
  SELECT *, row_number() OVER (
    PARTITION BY campaign
    ORDER BY description ASC NULLS LAST, start_day ASC NULLS LAST, end_day ASC NULLS LAST) AS rn
  FROM campaign_desc WHERE campaign IS NOT NULL) WHERE rn = 1
"""

# Cleaned campaigns with both bounds, as ordered intervals.
CAMPAIGN_INTERVALS_SQL = f"""
SELECT campaign, description, least(start_day, end_day) AS lo, greatest(start_day, end_day) AS hi
FROM ({CLEAN_CAMPAIGN_DESC_SQL}) WHERE start_day IS NOT NULL AND end_day IS NOT NULL
"""

CAMPAIGN_CALENDAR_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
days AS (SELECT range AS day FROM range(1, 715))
SELECT iv.campaign, CAST(days.day AS INTEGER) AS day, iv.description
FROM iv JOIN days ON days.day BETWEEN iv.lo AND iv.hi
"""

CAMPAIGN_ELIGIBILITY_SQL = f"""
WITH cal AS ({CAMPAIGN_CALENDAR_SQL})
SELECT DISTINCT cal.campaign, t.household_key, k.product_id, cal.day
FROM cal
JOIN campaign_table t ON t.campaign = cal.campaign AND t.household_key IS NOT NULL
JOIN coupon k ON k.campaign = cal.campaign AND k.product_id IS NOT NULL
"""

# Campaign of each window line: latest start, then lowest id, among matches.
ATTRIBUTE_CAMPAIGNS_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
lines AS (SELECT * FROM transaction_data WHERE day BETWEEN 1 AND 714)
SELECT l.*, (
  SELECT iv.campaign FROM iv
  WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'l.coupon_disc')}
    AND l.day BETWEEN iv.lo AND iv.hi
    AND EXISTS (SELECT 1 FROM campaign_table t WHERE t.household_key = l.household_key AND t.campaign = iv.campaign)
    AND EXISTS (SELECT 1 FROM coupon k WHERE k.product_id = l.product_id AND k.campaign = iv.campaign)
  ORDER BY iv.lo DESC, iv.campaign ASC LIMIT 1) AS campaign
FROM lines l
"""

# One row per line and distinct matching campaign (or one null row).
ATTRIBUTE_CAMPAIGNS_PER_CAMPAIGN_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
lines AS (SELECT *, row_number() OVER () AS line_no FROM transaction_data WHERE day BETWEEN 1 AND 714),
m AS (
  SELECT l.line_no, iv.campaign FROM lines l JOIN iv ON l.day BETWEEN iv.lo AND iv.hi
  WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'l.coupon_disc')}
    AND EXISTS (SELECT 1 FROM campaign_table t WHERE t.household_key = l.household_key AND t.campaign = iv.campaign)
    AND EXISTS (SELECT 1 FROM coupon k WHERE k.product_id = l.product_id AND k.campaign = iv.campaign))
SELECT household_key, basket_id, day, product_id, quantity, sales_value, store_id, retail_disc,
       trans_time, week_no, coupon_disc, coupon_match_disc, m.campaign
FROM lines l LEFT JOIN m USING (line_no)
"""

# One row per line, matching campaign, target row and coupon row.
ATTRIBUTE_CAMPAIGNS_ALL_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
lines AS (SELECT *, row_number() OVER () AS line_no FROM transaction_data WHERE day BETWEEN 1 AND 714),
m AS (
  SELECT l.line_no, iv.campaign FROM lines l
  JOIN iv ON l.day BETWEEN iv.lo AND iv.hi
  JOIN campaign_table t ON t.household_key = l.household_key AND t.campaign = iv.campaign
  JOIN coupon k ON k.product_id = l.product_id AND k.campaign = iv.campaign
  WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'l.coupon_disc')})
SELECT household_key, basket_id, day, product_id, quantity, sales_value, store_id, retail_disc,
       trans_time, week_no, coupon_disc, coupon_match_disc, m.campaign
FROM lines l LEFT JOIN m USING (line_no)
"""
