"""Removal effects against a hand-worked chain, and credits that add up."""

import pytest

import oracle
from promolens import schemas
from promolens.jobs import reports
from promolens.plans.shared_credit import campaign_shared_credit


def test_hand_worked_example(spark):
    # Made-up days of households. Paths: start-1-2-sale, start-1-none, start-2-none, start-2-sale.
    lines = [("x", 2, "1", 30.0), ("x", 1, None, 9.0), ("y", 2, None, 5.0), ("y", 3, "2", 10.0), ("z", 2, None, 1.0), (None, 2, "1", 0.0)]
    fact = spark.createDataFrame(lines, "household_key string, day int, campaign string, sales_value double")
    desc = spark.createDataFrame([("A", "1", 1, 2), ("A", "2", 3, 2), ("A", "3", 9, 9), ("A", "4", None, 9)], schemas.RAW_TABLES["campaign_desc"])
    targets = spark.createDataFrame([("A", "x", "1"), ("A", "x", "2"), ("A", "x", "2"), ("A", "y", "2")], schemas.RAW_TABLES["campaign_table"])
    got = {r.campaign: r for r in campaign_shared_credit(fact, desc, targets).collect()}
    # From 1: half to 2, half to none; from 2: two of three to a sale. P = 1/2 * 1/2 * 2/3 + 1/2 * 2/3 = 1/2.
    assert set(got) == {"1", "2", "3"}
    assert got["1"].removal_effect == pytest.approx(1 - (1 / 3) / (1 / 2)) and got["2"].removal_effect == 1 and got["3"].removal_effect == 0
    assert [float(got[c].attributed_sales) for c in "123"] == [30, 10, 0]
    assert got["1"].credit == pytest.approx(10) and got["2"].credit == pytest.approx(30) and got["3"].credit == 0


def test_credits_add_up_to_attributed_sales(spark, odd_root):
    rows = reports.campaign_shared_credit(spark, odd_root).collect()
    campaigns = oracle.duck(odd_root).execute("SELECT count(DISTINCT campaign) FROM campaign_desc WHERE start_day + end_day IS NOT NULL").fetchone()[0]
    assert len(rows) == campaigns and all(0 <= r.removal_effect <= 1 for r in rows)
    assert sum(r.credit for r in rows) == pytest.approx(float(sum(r.attributed_sales for r in rows)))
