"""Work that grows faster than its input, or is written by day, is spread over tasks and files evenly."""

from pyspark.sql import functions as F

from promolens.operators.campaigns import campaign_eligibility


def test_eligibility_of_one_campaign_is_spread_over_tasks(spark):
    desc = spark.createDataFrame([("TypeA", "1", 9, 10)], "description string, campaign string, start_day int, end_day int")
    keys = spark.range(600).select(F.col("id").cast("string").alias("key"), F.lit("1").alias("campaign"))
    targets, coupon = keys.withColumnRenamed("key", "household_key"), keys.withColumnRenamed("key", "product_id")
    grid = campaign_eligibility(desc, targets.union(targets), coupon)
    per_task = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == grid.distinct().count() == 600 * 600 * 2
    assert max(per_task) < sum(per_task) / 2
