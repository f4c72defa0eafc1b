"""Whether baskets with a coupon are worth more than others by more than chance."""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import cents, ratio
from promolens.plans.coupon_reports import with_product

# Households are dealt out to so many blocks, which are drawn as a whole.
BLOCKS = 1000
DRAWS = 400


def times_drawn(*key: str) -> Column:
    """How often a row of this ``key`` is drawn: Poisson with mean 1, the same in every run."""
    luck = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)
    below, steps = 0.0, []
    for k in range(10):
        below += exp(-1) / factorial(k)
        steps.append((luck >= below).cast("int"))
    return sum(steps[1:], steps[0])


def department_lift_intervals(fact: DataFrame, product: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Per department, how much more a basket with a coupon is worth there on
    average (``lift``), the bootstrap interval ``low`` to ``high`` around it,
    and whether this excludes zero (``beyond_chance``).

    A household's baskets resemble each other, so households are drawn, not
    baskets (a basket without a household stands for one).  They are summed
    into ``BLOCKS`` blocks in one pass over the purchases, and blocks are drawn
    ``DRAWS`` times: the cost of drawing doesn't grow with the data.  A
    department that lacks either kind of basket has no lift; lines without a
    basket don't count.
    """
    baskets = (
        with_product(fact.where(F.col("basket_id").isNotNull()), product, "department")
        .groupBy("department", "basket_id")
        .agg(
            F.bool_or("basket_with_disc").alias("coupon"),
            F.sum(cents("sales_value")).alias("sales"),
            F.min("household_key").alias("household"),
        )
    )
    block = F.pmod(F.xxhash64(F.coalesce("household", "basket_id")), F.lit(BLOCKS))

    def both(weight: Column) -> list[Column]:
        """Baskets and sales with a coupon and without."""
        return [
            F.sum(F.when(F.col("coupon") == flag, F.col(value) * weight)).alias(f"{name}_{value}")
            for flag, name in ((True, "coupon"), (False, "other")) for value in ("baskets", "sales")
        ]

    lift = ratio(F.col("coupon_sales"), F.col("coupon_baskets")) - ratio(F.col("other_sales"), F.col("other_baskets"))
    blocks = baskets.groupBy("department", "coupon", block.alias("block")).agg(
        F.count("*").alias("baskets"), F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales")
    )
    # Draw 0 takes every block once: it is the estimate itself.
    drawn = blocks.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS))))
    weight = F.when(F.col("draw") == 0, 1).otherwise(times_drawn("block", "draw"))
    lifts = drawn.groupBy("department", "draw").agg(*both(weight)).withColumn("lift", lift)
    tail = (1 - confidence) / 2
    redrawn = F.when(F.col("draw") > 0, F.col("lift"))
    own = [F.max(F.when(F.col("draw") == 0, F.col(c))).alias(c) for c in ("coupon_baskets", "other_baskets", "lift")]
    found = lifts.groupBy("department").agg(
        *own, F.percentile(redrawn, F.lit(tail)).alias("low"), F.percentile(redrawn, F.lit(1 - tail)).alias("high")
    )
    return found.select(
        "department",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("coupon_baskets", "other_baskets")),
        "lift",
        *(F.when(F.col("lift").isNotNull(), F.col(c)).alias(c) for c in ("low", "high")),
        (F.col("lift").isNotNull() & ((F.col("low") > 0) | (F.col("high") < 0))).alias("beyond_chance"),
    )
