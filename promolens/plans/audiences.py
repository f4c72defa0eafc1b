"""How many households campaigns and days have in common, from stored sketches.

The households that a campaign targets, and those that shop on a day, are each
kept as one theta sketch.  Sketches can be joined and intersected, so questions
about any campaigns and days read a few small rows and never the purchases.

A sketch is exact up to ``2**entries`` households.  Beyond that, an estimate of
``n`` shared households has a standard error of at most
``sqrt(n * largest / 2**entries)``, where ``largest`` is the largest of the
audiences that meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.operators.campaigns import CAMPAIGN_INTERVALS_SQL, campaign_intervals

ENTRIES = 14


def audience_sketches(lines: DataFrame, campaign_table: DataFrame, entries: int = ENTRIES) -> DataFrame:
    """``campaign, day, households``: a sketch for each campaign's targets (no day) and each day's shoppers (no campaign).

    Tasks sketch their own rows first, so a campaign or day of any size moves
    as one small sketch per task.
    """

    def sketched(rows: DataFrame, campaign: Column, day: Column) -> DataFrame:
        keyed = rows.select(campaign.cast("string").alias("campaign"), day.cast("int").alias("day"), "household_key").filter("household_key IS NOT NULL")
        # Sketches skip empty text, which is a household like any other, so they take its hash.
        return keyed.groupBy("campaign", "day").agg(F.theta_sketch_agg(F.xxhash64("household_key"), entries).alias("households"))

    nothing = F.lit(None)
    targets = sketched(campaign_table.filter("campaign IS NOT NULL"), F.col("campaign"), nothing)
    return targets.union(sketched(lines.filter("day IS NOT NULL"), nothing, F.col("day")))


def shared_households(sketches: DataFrame, campaigns: Sequence[str], lo: int | None = None, hi: int | None = None) -> int:
    """Households that all ``campaigns`` target and, if days are given, that shopped on a day in [lo, hi]."""
    wanted = sorted(set(campaigns))
    # An intersection of no sketches is an error in Spark, so tasks without any must not start a group.
    met = sketches.filter(F.col("campaign").isin(wanted)).groupBy(F.col("campaign").isNotNull())
    both = met.agg(F.count("*").alias("n"), F.theta_intersection_agg("households").alias("households")).filter(F.col("n") == len(wanted))
    if lo is not None or hi is not None:
        day = F.col("day")
        wanted_days = day.isNotNull() & (F.lit(True) if lo is None else day >= lo) & (F.lit(True) if hi is None else day <= hi)
        shoppers = sketches.filter(wanted_days).agg(F.theta_union_agg("households", ENTRIES).alias("shoppers"))
        # Two single rows.
        both = both.join(F.broadcast(shoppers), F.lit(True)).select(F.theta_intersection("households", "shoppers").alias("households"))
    found = both.select(F.theta_sketch_estimate("households")).first()
    return found[0] if found else 0


def campaign_shopper_overlap(sketches: DataFrame, campaign_desc: DataFrame, entries: int = ENTRIES) -> DataFrame:
    """``campaign_a, campaign_b, overlap_days, shared_est, shoppers_est`` for campaigns that share days and households.

    ``shared_est`` estimates the households that both target, ``shoppers_est``
    those of them that shopped on a day on which both ran.  Reads only the
    sketches and the campaigns; ``campaign_desc`` must be cleaned.
    """
    running = campaign_intervals(campaign_desc).select("campaign", F.explode(F.sequence("lo", "hi")).alias("day"))
    a, b = (running.withColumnRenamed("campaign", name) for name in ("campaign_a", "campaign_b"))
    shoppers = sketches.filter("day IS NOT NULL").select("day", F.col("households").alias("shoppers"))
    pairs = (
        a.join(b, "day").filter("campaign_a < campaign_b").join(shoppers, "day", "left")
        .groupBy("campaign_a", "campaign_b")
        .agg(F.count("*").cast("int").alias("overlap_days"), F.theta_union_agg("shoppers", entries).alias("shoppers"))
    )
    targets = sketches.filter("campaign IS NOT NULL")
    of_a, of_b = (targets.select(F.col("campaign").alias(f"campaign_{x}"), F.col("households").alias(f"of_{x}")) for x in "ab")
    both = F.theta_intersection("of_a", "of_b")
    return (
        pairs.join(of_a, "campaign_a").join(of_b, "campaign_b").withColumn("both", both)
        .select(
            "campaign_a", "campaign_b", "overlap_days", F.theta_sketch_estimate("both").alias("shared_est"),
            F.theta_sketch_estimate(F.theta_intersection("both", "shoppers")).alias("shoppers_est"),
        )
        .filter("shared_est > 0")
    )


# Exact values (DuckDB dialect) that the estimates are held against.
SHOPPER_OVERLAP_SQL = f"""
WITH iv AS ({CAMPAIGN_INTERVALS_SQL}),
t AS (SELECT DISTINCT campaign, household_key FROM campaign_table WHERE campaign IS NOT NULL AND household_key IS NOT NULL),
p AS (SELECT a.campaign AS a, b.campaign AS b, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi FROM iv a JOIN iv b ON a.campaign < b.campaign)
SELECT p.a AS campaign_a, p.b AS campaign_b, CAST(p.hi - p.lo + 1 AS INTEGER) AS overlap_days, count(*) AS shared_est,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM transaction_data l WHERE l.household_key = ta.household_key AND l.day BETWEEN p.lo AND p.hi)) AS shoppers_est
FROM p JOIN t ta ON ta.campaign = p.a JOIN t tb ON tb.campaign = p.b AND tb.household_key = ta.household_key
WHERE p.lo <= p.hi GROUP BY ALL
"""
