"""Jobs that drive the streaming queries over the raw purchase lines.

The purchase-line table is read as a file stream and processed until all
available input is consumed; the state and results live in a fresh folder
under the session's shared checkpoint folder.  The result table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators.baskets import ENRICHED_TRANSACTIONS_SQL
from promolens.operators.campaigns import COUPON_LINE_SQL
from promolens.plans.context import Retail
from promolens.session import new_work_dir
from promolens.sources.tables import table_path
from promolens.streaming.incremental import (
    CampaignSalesStream,
    DailyCouponKpiStream,
    EnrichedFactStream,
    line_stream,
)


def _fact_stream(spark: SparkSession, root: str, work: str) -> EnrichedFactStream:
    r = Retail.load(spark, root)
    return EnrichedFactStream(spark, f"{work}/state", r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)


def streaming_enriched_fact(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-fact")
    stream = _fact_stream(spark, root, work)
    lines = line_stream(spark, table_path(root, "transaction_data"), max_files_per_trigger)
    stream.start(lines, f"{work}/checkpoint").awaitTermination()
    return stream.result()


def streaming_daily_coupon_kpis(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-kpis")
    stream = DailyCouponKpiStream(spark, f"{work}/state")
    lines = line_stream(spark, table_path(root, "transaction_data"), max_files_per_trigger)
    stream.start(lines, f"{work}/checkpoint").awaitTermination()
    return stream.result()


def streaming_campaign_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    work = new_work_dir(spark, "stream-campaigns")
    stream = CampaignSalesStream(spark, f"{work}/state", _fact_stream(spark, root, work))
    lines = line_stream(spark, table_path(root, "transaction_data"), max_files_per_trigger)
    stream.start(lines, f"{work}/checkpoint").awaitTermination()
    return stream.result()


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect): the batch results the streams must end at.

STREAMING_ENRICHED_FACT_SQL = ENRICHED_TRANSACTIONS_SQL

STREAMING_DAILY_COUPON_KPIS_SQL = f"""
SELECT day, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       count(*) FILTER (WHERE {COUPON_LINE_SQL}) AS coupon_lines,
       count(DISTINCT basket_id) FILTER (WHERE {COUPON_LINE_SQL}) AS coupon_baskets,
       CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(sum(CASE WHEN {COUPON_LINE_SQL} THEN abs(CAST(coupon_disc AS DECIMAL(18,2))) END), 0)
         AS DECIMAL(18,2)) AS coupon_discount
FROM transaction_data WHERE day IS NOT NULL GROUP BY day
"""

STREAMING_CAMPAIGN_SALES_SQL = f"""
WITH fact AS ({ENRICHED_TRANSACTIONS_SQL})
SELECT campaign, count(*) AS lines, count(DISTINCT household_key) AS households,
       CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       CAST(sum(abs(CAST(coupon_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS coupon_discount
FROM fact WHERE campaign IS NOT NULL GROUP BY campaign
"""
