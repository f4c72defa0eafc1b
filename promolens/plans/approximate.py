"""Approximate and frequency analyses: distinct households, basket value
quantiles, heavy-hitter products, campaign reach and frequent product sets.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch, both merged map-side, so a hot key never reaches one task
as raw rows.  Heavy hitters are counted exactly: a grouped count with a
map-side combine is as cheap as a sketch here and needs no error bound.
Frequent sets use Spark ML's parallel FP-growth.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.plans.coupon_reports import per_basket
from promolens.session import default_parallelism, shared_dir

# Relative standard deviation of the distinct-count sketches; about three in
# a thousand estimates exceed three times this.
SKETCH_RSD = 0.01


def approx_weekly_households(lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct shopping households per non-null week."""
    return (
        lines.where(F.col("week_no").isNotNull())
        .groupBy("week_no")
        .agg(F.approx_count_distinct("household_key", rsd).cast("long").alias("households_est"))
    )


def approx_basket_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact basket counts and approximate median, 90th and 99th percentile
    of basket sales, per coupon flag; each value is a real basket's sales."""
    baskets = per_basket(fact).withColumn("sales", F.col("sales").cast("double"))
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return (
        baskets.groupBy("basket_with_disc")
        .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
        .select(
            "basket_with_disc",
            "baskets",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitter_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all purchase lines (lines
    with a null product count in the total but are never reported)."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # One scalar from the already aggregated counts.
    total = counts.agg(F.sum("n")).first()[0] or 0
    # share >= threshold, compared exactly in integers: n * den >= num * total.
    frac = Fraction(str(threshold))
    at_least = F.col("n") * F.lit(frac.denominator) >= F.lit(frac.numerator * total)
    return counts.where(F.col("product_id").isNotNull() & at_least).select(
        "product_id", (F.col("n") / F.lit(max(total, 1))).alias("share_est")
    )


def approx_campaign_reach(
    fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame, rsd: float = SKETCH_RSD
) -> DataFrame:
    """Estimated distinct targeted and redeeming households per campaign."""
    targeted = (
        campaign_table.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.approx_count_distinct("household_key", rsd).alias("targeted_est"))
    )
    redeeming = (
        fact.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.approx_count_distinct("household_key", rsd).alias("redeeming_est"))
    )
    return (
        campaign_desc.select("campaign")
        .join(targeted, "campaign", "left")
        .join(redeeming, "campaign", "left")
        .select(
            "campaign",
            F.coalesce("targeted_est", F.lit(0)).cast("long").alias("targeted_est"),
            F.coalesce("redeeming_est", F.lit(0)).cast("long").alias("redeeming_est"),
        )
    )


def frequent_product_sets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets contained in at least ceil(min_support * B) of the B
    baskets, with their basket count and support.

    Baskets are the distinct non-null basket ids, their items the distinct
    non-null products.  Parallel FP-growth partitions the conditional
    databases by item, so no basket list is gathered in one place.
    """
    shared_dir(lines.sparkSession)
    # Every basket with its item set (empty when it has no product), built
    # once and checkpointed: the basket count, the FP-growth input and its
    # size all read it.
    sets = (
        lines.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(F.collect_set("product_id").alias("items"))
        .checkpoint(eager=True)
    )
    n_baskets = sets.count()
    empty = lines.sparkSession.createDataFrame([], "items array<string>, size int, baskets bigint, support double")
    if n_baskets == 0:
        return empty
    baskets = sets.where(F.size("items") > 0)
    with_items = baskets.count()
    min_count = max(1, math.ceil(Fraction(str(min_support)) * n_baskets))
    if min_count > with_items:
        return empty
    # FP-growth keeps sets with count >= ceil(minSupport * rows); this support
    # makes that bound exactly min_count.  Mining parallelism follows the
    # cluster rather than the partitions of the basket table.
    parts = default_parallelism(baskets.sparkSession)
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / with_items, numPartitions=parts).fit(baskets)
    return (
        model.freqItemsets.where(F.col("freq") >= F.lit(min_count))
        .select(
            F.array_sort("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("long").alias("baskets"),
            (F.col("freq") / F.lit(n_baskets)).alias("support"),
        )
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect); heavy hitters are counted exactly.

HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM transaction_data GROUP BY product_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT product_id, n::DOUBLE / total AS share_est FROM c, t
WHERE product_id IS NOT NULL AND n >= 0.01 * total
"""

# Exact values the estimates are held against.
EXACT_WEEKLY_HOUSEHOLDS_SQL = """
SELECT week_no, count(DISTINCT household_key) AS households FROM transaction_data
WHERE week_no IS NOT NULL GROUP BY week_no
"""
