"""Attributed sales shared among campaigns that reach a household together.

Each household and day is a path: the campaigns that target the household and
run that day, by their start, and then a sale or none.  All paths' steps make
up a Markov chain.  A campaign's removal effect is the share of sales that the
chain loses when every step to the campaign leads nowhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import MONEY, money_sum, zero_money
from promolens.operators.campaigns import campaign_intervals, target_pairs


def path_steps(fact: DataFrame, intervals: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """``origin, target, n``: how often paths step from one place to the next.

    Places are campaigns, with null for the start as origin, and as target
    ``sale`` tells where a path ends.  There are at most as many rows as pairs
    of campaigns.
    """
    days = fact.filter("household_key IS NOT NULL").groupBy("household_key", "day").agg(F.bool_or(F.col("campaign").isNotNull()).alias("sale"))
    reached = (
        target_pairs(campaign_table).join(intervals, "campaign").groupBy("household_key")
        .agg(F.sort_array(F.collect_list(F.struct("lo", "campaign", "hi"))).alias("campaigns"))
    )
    running = F.filter("campaigns", lambda c: F.col("day").between(c["lo"], c["hi"]))
    on_path = F.transform(running, lambda c: c["campaign"])
    nowhere = F.array(F.lit(None).cast("string"))
    steps = F.arrays_zip(F.concat(nowhere, "path").alias("origin"), F.concat("path", nowhere).alias("target"))
    return (
        days.join(reached, "household_key").select("sale", on_path.alias("path")).filter(F.size("path") > 0)
        .select("sale", F.explode(steps).alias("step"))
        .groupBy("step.origin", "step.target", F.when(F.col("step.target").isNull(), F.col("sale")).alias("sale")).agg(F.count("*").alias("n"))
    )


def removal_effects(campaigns: list[str], steps: list[tuple[str | None, str | None, bool | None, int]]) -> dict[str, float]:
    """The share of sales lost without each campaign; 0 if there are none."""
    place = {None: 0} | {campaign: i for i, campaign in enumerate(campaigns, 1)}
    onward, sale = np.zeros((len(place), len(place))), np.zeros(len(place))
    left = np.zeros(len(place))
    for origin, target, sold, n in steps:
        left[place[origin]] += n
        if target is not None:
            onward[place[origin], place[target]] += n
        elif sold:
            sale[place[origin]] += n
    left[left == 0] = 1
    onward, sale = onward / left[:, None], sale / left

    def reaches_sale(without: int | None = None) -> float:
        chain = onward.copy()
        if without is not None:
            chain[:, without] = 0
        return np.linalg.solve(np.eye(len(place)) - chain, sale)[0]

    whole = reaches_sale()
    return {c: round(float(1 - reaches_sale(place[c]) / whole), 12) if whole > 0 else 0.0 for c in campaigns}


def campaign_shared_credit(fact: DataFrame, campaign_desc: DataFrame, campaign_table: DataFrame) -> DataFrame:
    """``campaign, attributed_sales, removal_effect, credit`` for each campaign with both bounds.

    The credits are the campaigns' attributed sales together, shared by removal
    effect.  Steps are summed up by Spark; what reaches the driver is a row for
    each pair of campaigns at most.  ``campaign_desc`` must be cleaned.
    """
    intervals = campaign_intervals(campaign_desc).select("campaign", "lo", "hi")
    campaigns = sorted(row.campaign for row in intervals.select("campaign").collect())
    effects = removal_effects(campaigns, [tuple(row) for row in path_steps(fact, intervals, campaign_table).collect()])
    found = fact.sparkSession.createDataFrame(list(effects.items()), "campaign string, removal_effect double")
    sales = fact.filter("campaign IS NOT NULL").groupBy("campaign").agg(money_sum("sales_value").alias("sales"))
    rows = found.join(sales, "campaign", "left").withColumn("sales", zero_money(F.col("sales")))
    total = rows.agg(F.sum("sales").cast("double").alias("all_sales"), F.sum("removal_effect").alias("all_effects"))
    share = F.coalesce(F.try_divide("removal_effect", "all_effects"), F.lit(0.0))
    # The totals are one row.
    return rows.join(F.broadcast(total), F.lit(True)).select(
        "campaign", F.col("sales").cast(MONEY).alias("attributed_sales"), "removal_effect", (F.col("all_sales") * share).alias("credit")
    )
