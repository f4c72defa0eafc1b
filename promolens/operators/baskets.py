"""Basket flags and the published fact.

``basket_with_disc`` is true on every line of a basket that has a coupon
line; ``basket_with_camp`` on every line of a basket that has a line
attributed to a campaign.  Both are never null and a null basket gives false.

Flags come from the coupon lines alone: only baskets with a coupon line can
carry either flag, so the per-basket table is a few percent of the baskets.
It is aggregated map-side (a basket of any size collapses to one row per
task) and joined to the lines by ``basket_id``.  When a bounded count proves
it small the join broadcasts it and the purchase lines are never shuffled;
when it is not, adaptive execution splits skewed basket partitions of the
line side.  Lines without a basket never enter the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens import schemas
from promolens.functions.columns import is_coupon_line
from promolens.operators.campaigns import (
    ATTRIBUTE_CAMPAIGNS_SQL,
    COUPON_LINE_SQL,
    KEYS,
    campaign_matches,
    window_lines,
)
from promolens.session import shared_dir


def coupon_basket_flags(attributed: DataFrame) -> DataFrame:
    """(basket_id, basket_with_camp) for every basket with a coupon line."""
    return (
        attributed.where(is_coupon_line("coupon_disc") & F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(F.bool_or(F.col("campaign").isNotNull()).alias("basket_with_camp"))
    )


def basket_flags(attributed: DataFrame) -> DataFrame:
    """One row per distinct non-null basket with both flags."""
    return (
        attributed.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(
            F.bool_or(is_coupon_line("coupon_disc")).alias("basket_with_disc"),
            F.bool_or(F.col("campaign").isNotNull()).alias("basket_with_camp"),
        )
    )


def add_basket_flags(attributed: DataFrame) -> DataFrame:
    """Attributed lines with both basket flags appended, fact column order."""
    flags = coupon_basket_flags(attributed)
    return join_basket_flags(attributed, flags)


def join_basket_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Lines with the flags of their basket.  Lines without a basket have false
    flags; they enter the join under keys that match no basket, many of them,
    so that they don't all land in one task when the join shuffles."""
    spread = F.concat(F.lit("no basket "), F.xxhash64("household_key", "product_id", "day").cast("string"))
    known = flags.select(F.col("basket_id").alias("_basket"), "basket_with_camp", F.lit(True).alias("_has_coupon"))
    return lines.join(known, F.coalesce("basket_id", spread) == F.col("_basket"), "left").select(
        *lines.columns,
        F.coalesce("_has_coupon", F.lit(False)).alias("basket_with_disc"),
        F.coalesce("basket_with_camp", F.lit(False)).alias("basket_with_camp"),
    ).select(*schemas.FACT_COLUMNS)


# Lines that a task takes when the rows of a day are brought together; busier days are dealt to more tasks.
DAY_LINES = 4_000_000


def _flags_by_day(lines: DataFrame, attributed: DataFrame, flags: DataFrame) -> DataFrame:
    """``attributed`` with the flags of its baskets, the rows of a day together.

    The flags come as further rows, one for each day on which ``lines`` has the
    basket, and pass to the lines of the same basket and day: unlike a join,
    this needs the rows dealt by day only.
    """
    days = lines.where(F.col("basket_id").isNotNull()).groupBy("basket_id").agg(F.collect_set("day").alias("_days"))
    known = flags.join(days, "basket_id").select(
        "basket_id", F.explode("_days").alias("day"), F.col("basket_with_camp").alias("_camp"), F.lit(True).alias("_flags")
    )
    # Lines without a basket are no group: together they could be too many for memory.
    apart = F.when(F.col("basket_id").isNull(), F.xxhash64("household_key", "product_id", "trans_time"))
    busiest = lines.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("basket_id", "_apart"), F.lit(1 + busiest // DAY_LINES))
    basket = Window.partitionBy("day", "_part", "basket_id", "_apart")
    has_basket = F.col("basket_id").isNotNull()
    return (
        attributed.unionByName(known, allowMissingColumns=True)
        .withColumn("_apart", apart)
        .withColumn("_part", part)
        .repartition("day", "_part")
        .withColumn("basket_with_disc", has_basket & F.coalesce(F.max("_flags").over(basket), F.lit(False)))
        .withColumn("basket_with_camp", has_basket & F.coalesce(F.max("_camp").over(basket), F.lit(False)))
        .where(F.col("_flags").isNull())
        .select(*schemas.FACT_COLUMNS)
    )


def with_coupon_flag(lines: DataFrame) -> DataFrame:
    """``lines`` with ``basket_with_disc``, whether any line of the basket used a coupon."""
    unattributed = lines.withColumn("campaign", F.lit(None).cast("string"))
    flags = coupon_basket_flags(unattributed.where(is_coupon_line("coupon_disc")))
    return join_basket_flags(unattributed, flags).drop("campaign", "basket_with_camp")


def enriched_transactions(
    transaction_data: DataFrame,
    campaign_desc: DataFrame,
    campaign_table: DataFrame,
    coupon: DataFrame,
    lo: int = 1,
    hi: int = 714,
    by_day: bool = False,
) -> DataFrame:
    """The fifteen-column fact for days [lo, hi]: every line once, with its
    single attributed campaign and the flags of its basket.

    The purchase lines are scanned twice: once for the coupon lines (a few
    percent of all), once for the others.  Coupon lines are stored in the shared
    folder before and after they are attributed, since attribution, the output
    and the per-basket flags all read them.  The planner broadcasts the flags if their
    measured size allows it, so that the other purchase lines flow from the
    scan to the output without any shuffle.  ``campaign_desc`` must be the
    cleaned table (one row per campaign).

    With ``by_day`` the rows of a day are brought together, ready to be written
    to the day's folder; the lines are then shuffled once, by day, not by basket.
    """
    shared_dir(transaction_data.sparkSession)
    lines = window_lines(transaction_data, lo, hi)
    mask = is_coupon_line("coupon_disc")
    line_cols = list(transaction_data.columns)
    coupon_lines = lines.where(mask).checkpoint(eager=True)
    matches = campaign_matches(coupon_lines, campaign_desc, campaign_table, coupon, "single")
    attributed_coupon = (
        coupon_lines.join(matches, KEYS, "left").select(*line_cols, "campaign").checkpoint(eager=True)
    )
    flags = coupon_basket_flags(attributed_coupon)
    plain = lines.where(~mask).withColumn("campaign", F.lit(None).cast("string"))
    attributed = attributed_coupon.unionByName(plain.select(*line_cols, "campaign"))
    return _flags_by_day(lines, attributed, flags) if by_day else join_basket_flags(attributed, flags)


# Check SQL (DuckDB dialect): flags as correlated EXISTS over the
# attributed lines rather than a join to a per-basket table.
BASKET_FLAGS_SQL = f"""
WITH attr AS ({ATTRIBUTE_CAMPAIGNS_SQL})
SELECT basket_id,
       bool_or({COUPON_LINE_SQL}) AS basket_with_disc,
       bool_or(campaign IS NOT NULL) AS basket_with_camp
FROM attr WHERE basket_id IS NOT NULL GROUP BY basket_id
"""

ENRICHED_TRANSACTIONS_SQL = f"""
WITH attr AS ({ATTRIBUTE_CAMPAIGNS_SQL})
SELECT a.*,
  coalesce(a.basket_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM attr b WHERE b.basket_id = a.basket_id
      AND {COUPON_LINE_SQL.replace('coupon_disc', 'b.coupon_disc')}), false) AS basket_with_disc,
  coalesce(a.basket_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM attr b WHERE b.basket_id = a.basket_id AND b.campaign IS NOT NULL), false) AS basket_with_camp
FROM attr a
"""
