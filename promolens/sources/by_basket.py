"""The fact stored by basket, for reports that put baskets together.

All lines of a basket are in one bucket, so grouping or joining by basket reads
them where they are instead of shuffling the fact once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens import schemas
from promolens.sources.catalog import create_zone, drop_table

BASKET_TABLE = "fact_by_basket"


def publish_by_basket(spark: SparkSession, fact: DataFrame, path: str, zone: str = "prod", buckets: int | None = None) -> DataFrame:
    """Write the fact's lines that have a basket to the new folder ``path`` as table ``fact_by_basket`` of ``zone``.

    There are as many buckets as the session has shuffle partitions, unless
    ``buckets`` is given.  An unusually large bucket is written by several tasks, as
    files of its own.  Lines without a basket stay out: together they would
    fill one bucket, and no report by basket counts them.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_zone(spark, zone)
    drop_table(spark, zone, BASKET_TABLE)
    name = f"`{zone}`.`{BASKET_TABLE}`"
    (
        fact.select(*schemas.FACT_COLUMNS).filter("basket_id IS NOT NULL").hint("rebalance", buckets, "basket_id")
        .write.bucketBy(buckets, "basket_id").sortBy("basket_id").option("path", path).saveAsTable(name, format="parquet")
    )
    return spark.table(name)
