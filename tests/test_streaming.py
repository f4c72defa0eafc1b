"""Streaming queries: several files in several micro-batches, a stop and a
restart on the same checkpoint, and a replayed batch, against batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from promolens.jobs import streaming as sj
from promolens.plans.context import Retail
from promolens.sources.tables import read_table
from promolens.streaming.incremental import (
    CampaignSalesStream,
    DailyCouponKpiStream,
    EnrichedFactStream,
    line_stream,
)


@pytest.fixture(scope="module")
def split_source(spark, small_root):
    """The purchase lines split into five files, most rows in day order but the
    last file holding lines of early days that arrive late."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    lines = read_table(spark, small_root, "transaction_data")
    late = lines.where(F.col("day") % 17 == 3)
    on_time = lines.where(~(F.col("day") % 17 == 3) | F.col("day").isNull())
    parts = on_time.withColumn("_part", F.when(F.col("day").isNull(), 0).otherwise(F.floor(F.col("day") * 4 / 715)))
    for i in range(4):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/staging-{i}")
    late.coalesce(1).write.parquet(f"{folder}/staging-4")
    return folder


def _files(folder, upto):
    out = []
    for i in range(upto):
        d = f"{folder}/staging-{i}"
        out += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return out


def _feed(folder, files):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, os.path.basename(os.path.dirname(f)) + "-" + os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def test_fact_stream_restart_matches_batch(spark, small_root, split_source):
    work = tempfile.mkdtemp(prefix="stream-fact-")
    src = f"{work}/incoming"
    r = Retail.load(spark, small_root)
    stream = EnrichedFactStream(spark, f"{work}/state", r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)
    # First run sees three files, then stops.
    _feed(src, _files(split_source, 3))
    stream.start(line_stream(spark, src, 1), f"{work}/ck").awaitTermination()
    # Restart on the same checkpoint after the rest (late lines included) lands.
    _feed(src, _files(split_source, 5))
    stream.start(line_stream(spark, src, 1), f"{work}/ck").awaitTermination()
    # Replaying the last batch must not repeat its lines.
    last = max(int(n) for n in os.listdir(f"{work}/ck/commits") if n.isdigit())
    os.remove(f"{work}/ck/commits/{last}")
    if os.path.exists(f"{work}/ck/commits/.{last}.crc"):
        os.remove(f"{work}/ck/commits/.{last}.crc")
    stream.start(line_stream(spark, src, 1), f"{work}/ck").awaitTermination()
    oracle.assert_same_bag(stream.result(), oracle.duck(small_root), sj.STREAMING_ENRICHED_FACT_SQL)


def test_kpi_and_campaign_streams_match_batch(spark, small_root, split_source):
    work = tempfile.mkdtemp(prefix="stream-kpi-")
    src = f"{work}/incoming"
    _feed(src, _files(split_source, 5))
    kpis = DailyCouponKpiStream(spark, f"{work}/kpis")
    kpis.start(line_stream(spark, src, 2), f"{work}/ck1").awaitTermination()
    oracle.assert_same_bag(kpis.result(), oracle.duck(small_root), sj.STREAMING_DAILY_COUPON_KPIS_SQL)
    r = Retail.load(spark, small_root)
    fact = EnrichedFactStream(spark, f"{work}/unused", r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)
    sales = CampaignSalesStream(spark, f"{work}/campaigns", fact)
    sales.start(line_stream(spark, src, 2), f"{work}/ck2").awaitTermination()
    oracle.assert_same_bag(sales.result(), oracle.duck(small_root), sj.STREAMING_CAMPAIGN_SALES_SQL)


def test_fact_stream_batch_without_coupon_lines(spark, small_root):
    work = tempfile.mkdtemp(prefix="stream-plain-")
    r = Retail.load(spark, small_root)
    plain = r.raw.transaction_data.where("coupon_disc = 0 AND day < 100")
    plain.coalesce(1).write.parquet(f"{work}/in")
    stream = EnrichedFactStream(spark, f"{work}/state", r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)
    stream.start(line_stream(spark, f"{work}/in", 1), f"{work}/ck").awaitTermination()
    out = stream.result()
    assert out.count() == plain.count()
    assert out.where("basket_with_disc OR basket_with_camp OR campaign IS NOT NULL").count() == 0


def test_fact_stream_writes_one_small_file_per_day(spark, small_root):
    work = tempfile.mkdtemp(prefix="stream-files-")
    r = Retail.load(spark, small_root)
    lines = r.raw.transaction_data.where("day BETWEEN 500 AND 510")
    lines.repartition(6).write.parquet(f"{work}/in")
    stream = EnrichedFactStream(spark, f"{work}/state", r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)
    stream.start(line_stream(spark, f"{work}/in"), f"{work}/ck").awaitTermination()
    assert stream.result().count() == lines.count()
    for store in ("fact", "lines"):
        assert len(spark.read.parquet(f"{work}/state/{store}").inputFiles()) == lines.select("day").distinct().count()
