"""Structured Streaming versions of the fact and its KPIs.

Purchase lines arrive as files.  Each micro-batch is handled in
``foreachBatch`` in two steps:

1. Everything the batch adds is written into stores partitioned by batch id
   (and by day where reads need it) with dynamic partition overwrite.  A
   batch replayed after a failure overwrites exactly its own partitions, so a
   stop and restart neither loses nor repeats lines: the stream's checkpoint
   decides which files form a batch, and the stores are idempotent per batch.
2. Only what the batch touched is recomputed exactly from the stores and
   replaces its partitions of the result (days of the fact, days of the KPI
   table, campaigns of the campaign table).  Late lines for earlier days are
   never dropped; they simply make those days be recomputed.

Recomputing touched partitions rather than keeping running aggregates in
state store makes distinct counts and basket flags exact, and keeps the
state on the shared file system where any executor can read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promolens import schemas
from promolens.functions.columns import MONEY, abs_money_sum, is_coupon_line, money_sum, zero_money
from promolens.operators.baskets import coupon_basket_flags, join_basket_flags
from promolens.operators.campaigns import KEYS, campaign_matches

BATCH = "batch_id"


def as_glob(path: str) -> str:
    """``path`` as a glob matching only itself, so a single file can feed the
    file stream source (which requires a folder or a pattern)."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines read as a stream of Parquet files, in file order."""
    reader = spark.readStream.schema(schemas.TRANSACTION_DATA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    The rows of a partition are brought together first: else each task writes a
    file into nearly every partition.  A batch's own partition takes them as they come.
    """
    keys = [c for c in partition_by if c != BATCH]
    (
        (df.hint("rebalance", *keys) if keys else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _values(df: DataFrame, column: str) -> list:
    """Distinct values of a bounded column (days, campaigns, buckets)."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A store read with its schema; empty when nothing was written yet.

    Any other failure is raised, so that the batch is replayed.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _stored(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What a batch has put into a store, so that no batch has to be held in memory."""
    rows = _read(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    return rows.where(F.col(BATCH) == batch_id).select(*schema.names)


COUPON_LINE_SCHEMA = T.StructType(schemas.TRANSACTION_DATA.fields + [T.StructField("campaign", T.StringType())])
COUPON_BASKET_SCHEMA = "basket_id string, basket_with_camp boolean"
BASKET_DAY_SCHEMA = "basket_id string, day int, bucket int"


class _Stores:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


class EnrichedFactStream:
    """Keeps the enriched fact for days [lo, hi] current as lines stream in.

    Stores under ``root``: ``lines`` (window lines by day and batch),
    ``coupon_lines`` (attributed coupon lines by day and batch),
    ``coupon_baskets`` (per-basket flags of each batch's coupon lines), ``basket_days``
    (distinct basket and day pairs by basket bucket and batch) and ``fact``
    (the result, by day).  Campaign tables are read whole; the campaign
    description must be cleaned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        campaign_desc: DataFrame,
        campaign_table: DataFrame,
        coupon: DataFrame,
        lo: int = 1,
        hi: int = 714,
        buckets: int = 64,
    ):
        self.spark = spark
        self.stores = _Stores(root)
        self.campaign_desc = campaign_desc
        self.campaign_table = campaign_table
        self.coupon = coupon
        self.lo, self.hi, self.buckets = lo, hi, buckets

    @property
    def fact_path(self) -> str:
        return self.stores.path("fact")

    def _bucket(self) -> F.Column:
        return (F.abs(F.xxhash64("basket_id")) % F.lit(self.buckets)).cast("int")

    def attribute(self, lines: DataFrame) -> DataFrame:
        """Coupon lines of ``lines`` with their single campaign."""
        coupon_lines = lines.where(is_coupon_line("coupon_disc"))
        matches = campaign_matches(coupon_lines, self.campaign_desc, self.campaign_table, self.coupon, "single")
        return coupon_lines.join(matches, KEYS, "left").select(*schemas.LINE_COLUMNS, "campaign")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        new = batch.where(F.col("day").isNotNull() & F.col("day").between(self.lo, self.hi))
        overwrite_partitions(new.withColumn(BATCH, F.lit(batch_id)), self.stores.path("lines"), ["day", BATCH])
        lines = _stored(spark, self.stores.path("lines"), schemas.TRANSACTION_DATA, batch_id)
        attributed = self.attribute(lines.where(is_coupon_line("coupon_disc")))
        overwrite_partitions(attributed.withColumn(BATCH, F.lit(batch_id)), self.stores.path("coupon_lines"), ["day", BATCH])
        coupon_lines = _stored(spark, self.stores.path("coupon_lines"), COUPON_LINE_SCHEMA, batch_id)
        # Compact per-basket flags of this batch's coupon lines; recomputes
        # read these instead of every stored coupon line.
        overwrite_partitions(
            coupon_basket_flags(coupon_lines).withColumn(BATCH, F.lit(batch_id)), self.stores.path("coupon_baskets"), [BATCH]
        )
        pairs = (
            lines.where(F.col("basket_id").isNotNull())
            .select("basket_id", "day")
            .distinct()
            .withColumn("bucket", self._bucket())
            .withColumn(BATCH, F.lit(batch_id))
        )
        overwrite_partitions(pairs, self.stores.path("basket_days"), ["bucket", BATCH])
        days = set(_values(lines, "day"))
        # A new coupon line changes the flags of its basket on every day
        # the basket has lines, including days outside this batch.
        new_coupon_baskets = (
            coupon_lines.where(F.col("basket_id").isNotNull()).select("basket_id").distinct().withColumn("bucket", self._bucket())
        )
        buckets = _values(new_coupon_baskets, "bucket")
        if buckets:
            index = _read(spark, self.stores.path("basket_days"), BASKET_DAY_SCHEMA).where(F.col("bucket").isin(buckets))
            days |= set(_values(index.join(new_coupon_baskets, ["basket_id", "bucket"], "left_semi"), "day"))
        if days:
            self._recompute(sorted(days))

    def _recompute(self, days: list[int]) -> None:
        spark = self.spark
        day_filter = F.col("day").isin(days)
        stored = _read(spark, self.stores.path("lines"), schemas.TRANSACTION_DATA).where(day_filter)
        coupon_days = (
            _read(spark, self.stores.path("coupon_lines"), COUPON_LINE_SCHEMA)
            .where(day_filter)
            .select(*schemas.LINE_COLUMNS, "campaign")
        )
        plain = stored.where(~is_coupon_line("coupon_disc")).withColumn("campaign", F.lit(None).cast("string"))
        baskets = stored.where(F.col("basket_id").isNotNull()).select("basket_id").distinct()
        flags = (
            _read(spark, self.stores.path("coupon_baskets"), COUPON_BASKET_SCHEMA)
            .join(baskets, "basket_id", "left_semi")
            .groupBy("basket_id")
            .agg(F.bool_or("basket_with_camp").alias("basket_with_camp"))
        )
        fact = join_basket_flags(coupon_days.unionByName(plain.select(*schemas.LINE_COLUMNS, "campaign")), flags)
        overwrite_partitions(fact, self.fact_path, ["day"])

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        return _read(self.spark, self.fact_path, schemas.FACT).select(*schemas.FACT_COLUMNS)


class DailyCouponKpiStream:
    """Per-day coupon KPIs kept current as lines stream in, late lines
    included: each batch's days are recomputed from the stored lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stores = _Stores(root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("day").isNotNull()).withColumn(BATCH, F.lit(batch_id))
        overwrite_partitions(lines, self.stores.path("lines"), ["day", BATCH])
        days = _values(_stored(self.spark, self.stores.path("lines"), schemas.TRANSACTION_DATA, batch_id), "day")
        if days:
            stored = _read(self.spark, self.stores.path("lines"), schemas.TRANSACTION_DATA)
            overwrite_partitions(daily_coupon_kpis(stored.where(F.col("day").isin(days))), self.stores.path("kpis"), ["day"])

    def start(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            lines.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        schema = (
            "lines bigint, baskets bigint, coupon_lines bigint, coupon_baskets bigint, "
            "sales decimal(18,2), coupon_discount decimal(18,2), day int"
        )
        return self.spark.read.schema(schema).parquet(self.stores.path("kpis")).select(*KPI_COLUMNS)


KPI_COLUMNS = ["day", "lines", "baskets", "coupon_lines", "coupon_baskets", "sales", "coupon_discount"]


def daily_coupon_kpis(lines: DataFrame) -> DataFrame:
    """Per non-null day: lines, baskets, coupon lines and baskets, sales and
    coupon discount (batch definition shared by the stream)."""
    coupon = is_coupon_line("coupon_disc")
    # By basket first, so that baskets are counted over few rows.
    per_basket = lines.where(F.col("day").isNotNull()).groupBy("day", "basket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(coupon).alias("coupon_lines"),
        money_sum("sales_value").alias("sales"),
        abs_money_sum(F.when(coupon, F.col("coupon_disc"))).alias("coupon_discount"),
    )
    known = F.col("basket_id").isNotNull()
    return (
        per_basket.groupBy("day")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_if(known).cast("long").alias("baskets"),
            F.sum("coupon_lines").cast("long").alias("coupon_lines"),
            F.count_if(known & (F.col("coupon_lines") > 0)).cast("long").alias("coupon_baskets"),
            F.sum("sales").cast(MONEY).alias("sales"),
            zero_money(F.sum("coupon_discount")).cast(MONEY).alias("coupon_discount"),
        )
        .select(*KPI_COLUMNS)
    )


CAMPAIGN_SALES_COLUMNS = ["campaign", "lines", "households", "sales", "coupon_discount"]


def campaign_sales(attributed: DataFrame) -> DataFrame:
    """Per campaign with attributed lines: lines, households, sales, discount."""
    return (
        attributed.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("household_key").alias("households"),
            money_sum("sales_value").alias("sales"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
        )
        .select(*CAMPAIGN_SALES_COLUMNS)
    )


class CampaignSalesStream:
    """Running attributed lines and sales per campaign: each batch's coupon
    lines are attributed and stored, and the campaigns they touch are
    recomputed from the store of attributed lines."""

    def __init__(self, spark: SparkSession, root: str, fact_stream: EnrichedFactStream):
        self.spark = spark
        self.stores = _Stores(root)
        self.attributor = fact_stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        f = self.attributor
        lines = batch.where(F.col("day").isNotNull() & F.col("day").between(f.lo, f.hi))
        attributed = f.attribute(lines).where(F.col("campaign").isNotNull()).persist()
        try:
            overwrite_partitions(attributed.withColumn(BATCH, F.lit(batch_id)), self.stores.path("attributed"), [BATCH])
            campaigns = _values(attributed, "campaign")
            if campaigns:
                stored = _read(self.spark, self.stores.path("attributed"), COUPON_LINE_SCHEMA).where(
                    F.col("campaign").isin(campaigns)
                )
                overwrite_partitions(campaign_sales(stored), self.stores.path("campaigns"), ["campaign"])
        finally:
            attributed.unpersist()

    def start(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            lines.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def result(self) -> DataFrame:
        schema = "campaign string, lines bigint, households bigint, sales decimal(18,2), coupon_discount decimal(18,2)"
        # Campaign ids are text: the schema stops partition values from
        # being read back as numbers.
        return _read(self.spark, self.stores.path("campaigns"), schema).select(*CAMPAIGN_SALES_COLUMNS)
