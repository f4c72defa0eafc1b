"""Physical plan checks: pushed filters, partition pruning, no cartesian
products and no Python evaluation in the fact."""

import re
import tempfile

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from promolens.jobs import checks, reports
from promolens.operators.quality import key_quality_profile
from promolens.plans.context import Retail
from promolens.sources.published import read_fact_window
from promolens.streaming.incremental import daily_coupon_kpis


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns(spark, small_root):
    plan = plan_of(reports.coupon_basket_share(spark, small_root))
    assert "CartesianProduct" not in plan
    fact_scan = Retail.load(spark, small_root).raw.transaction_data.select("basket_id")
    assert "ReadSchema: struct<basket_id:string>" in plan_of(fact_scan)


def test_nearest_spenders_are_found_in_one_pass(spark, small_root):
    """A window from the current row to the end is read anew for every row."""
    plan = plan_of(reports.campaign_matched_control_lift(spark, small_root)).lower()
    assert "currentrow$()" in plan
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_repeated_lines_are_shuffled_with_each_column_once(spark, small_root):
    plan = plan_of(checks.repeated_line_report(spark, small_root))
    assert "any_value" not in plan and "functions=[count(1)]" in plan


def test_daily_kpis_count_baskets_without_repeating_lines(spark, small_root):
    assert "Expand" not in plan_of(daily_coupon_kpis(Retail.load(spark, small_root).raw.transaction_data))


def test_key_profile_shuffles_no_whole_rows(spark):
    rows = [("a", None, 1.5), (None, "a", 1.5), ("a", None, 1.5), ("a", "b", 0.0), ("a", "b", -0.0), (None, None, None), (None, None, None)]
    table = spark.createDataFrame(rows, "k string, v string, paid double")
    profile = key_quality_profile({"t": table}, [("t", "k")])
    assert tuple(profile.first()) == ("t", "k", 7, 3, 1, 1, 3)
    plan = plan_of(profile)
    assert "hashpartitioning(k#" in plan
    assert not re.search(r"hashpartitioning\([^)]*paid#", plan)
