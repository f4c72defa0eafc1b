"""Jobs for the data checks on raw tables and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import checks
from promolens.plans.context import Retail
from promolens.session import new_work_dir
from promolens.sources.tables import read_table


def quarantine_invalid_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split the purchase lines, write valid lines onward and quarantined
    lines with their reason (Parquet, under ``out_dir``), and return the
    quarantined lines read back."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    valid, quarantined = checks.quarantine_invalid_lines(read_table(spark, root, "transaction_data"))
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid_lines")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines")
    return spark.read.parquet(f"{out_dir}/quarantined_lines")


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return checks.orphan_references(r.raw.as_dict(), r.cleaned.tables)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.repeated_line_report(read_table(spark, root, "transaction_data"))


def day_week_consistency(spark: SparkSession, root: str) -> DataFrame:
    return checks.day_week_consistency(read_table(spark, root, "transaction_data"))


def campaign_interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return checks.campaign_interval_anomalies(read_table(spark, root, "campaign_desc"))


def label_variants_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.label_variants_profile(read_table(spark, root, "hh_demographic"))


def basket_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.basket_consistency_check(read_table(spark, root, "transaction_data"))


def fact_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return checks.fact_invariant_check(r.fact, r.raw.transaction_data)


def discount_sign_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.discount_sign_profile(read_table(spark, root, "transaction_data"))
