"""What else households buy in the baskets that a campaign brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import MONEY, cents, ratio, zero_money
from promolens.plans.coupon_reports import FACT_CTE


def campaign_halo_sales(fact: DataFrame) -> DataFrame:
    """``campaign, baskets, attributed_sales, other_sales, other_per_basket``.

    ``baskets`` have a line attributed to the campaign; ``other_sales`` are
    those of all their other lines, also ones attributed to other campaigns.
    Sales are summed up by basket and campaign first, then by basket.  Over a
    fact stored by basket neither step shuffles.
    """
    sales = zero_money(F.sum(cents("sales_value"))).cast(MONEY)
    parts = fact.filter("basket_id IS NOT NULL").groupBy("basket_id", "campaign").agg(sales.alias("sales"))
    brought = F.when(F.col("campaign").isNotNull(), F.struct("campaign", "sales"))
    baskets = parts.groupBy("basket_id").agg(F.sum("sales").alias("basket_sales"), F.collect_list(brought).alias("brought"))
    return (
        baskets.select("basket_sales", F.inline("brought"))
        .groupBy("campaign")
        .agg(
            F.count("*").alias("baskets"), F.sum("sales").cast(MONEY).alias("attributed_sales"),
            F.sum(F.col("basket_sales") - F.col("sales")).cast(MONEY).alias("other_sales"),
        )
        .withColumn("other_per_basket", ratio(F.col("other_sales"), F.col("baskets")))
    )


CAMPAIGN_HALO_SALES_SQL = f"""
WITH {FACT_CTE},
c AS (SELECT DISTINCT campaign, basket_id FROM fact WHERE campaign IS NOT NULL AND basket_id IS NOT NULL),
m AS (SELECT c.campaign, count(DISTINCT c.basket_id) AS baskets,
        coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))) FILTER (WHERE f.campaign IS NOT DISTINCT FROM c.campaign), 0) AS own,
        coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))) FILTER (WHERE f.campaign IS DISTINCT FROM c.campaign), 0) AS other
      FROM c JOIN fact f ON f.basket_id = c.basket_id GROUP BY c.campaign)
SELECT campaign, baskets, CAST(own AS DECIMAL(18,2)) AS attributed_sales, CAST(other AS DECIMAL(18,2)) AS other_sales,
       CAST(other AS DOUBLE) / baskets AS other_per_basket
FROM m
"""
