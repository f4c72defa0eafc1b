"""Hand-made cases for attribution, flags, cleaning, windows and round trips.

Ten purchase lines cover the first and last campaign day, overlapping
campaigns, a campaign with two coupons for one product, households that are
not targeted, lines before any campaign and a null discount.
"""

import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators import baskets, campaigns, quality
from promolens.plans import campaign_reports, coupon_reports
from promolens.sources import published

DESC = [("TypeA", "1", 10, 12), ("TypeB", "2", 12, 15), ("TypeC", "3", 20, 22)]
TARGETS = [("TypeA", "h1", "1"), ("TypeB", "h1", "2"), ("TypeA", "h2", "1")]
COUPONS = [("u1", "p1", "1"), ("u2", "p1", "2"), ("u3", "p2", "1"), ("u4", "p2", "1")]
PRODUCTS = [("p1", "m", "GROCERY", "National", "c", "s", "1 OZ"), ("p2", "m", "DELI", "Private", "c", "s", "1 OZ"),
            ("p3", "m", "GROCERY", "National", "c", "s", "1 OZ")]


def line(h, b, day, p, sales, disc):
    return (h, b, day, p, 1, sales, "s1", 0.0, 1200, (day - 1) // 7 + 1 if day else None, disc, 0.0)


LINES = [
    line("h1", "b1", 10, "p1", 5.0, -1.0),
    line("h1", "b1", 10, "p2", 3.0, 0.0),
    line("h1", "b2", 12, "p1", 4.0, -0.5),
    line("h2", "b3", 12, "p2", 6.0, -1.0),
    line("h2", "b3", 12, "p3", 2.0, 0.0),
    line("h2", "b4", 14, "p1", 7.0, 0.0),
    line("h3", "b5", 13, "p1", 8.0, -2.0),
    line("h1", "b6", 9, "p1", 1.0, -0.25),
    line("h1", "b7", 15, "p1", 9.0, -1.0),
    line("h2", "b8", 11, "p2", 10.0, None),
]
# Expected single campaign and both flags, by (basket, product).
EXPECTED = {
    ("b1", "p1"): ("1", True, True), ("b1", "p2"): (None, True, True), ("b2", "p1"): ("2", True, True),
    ("b3", "p2"): ("1", True, True), ("b3", "p3"): (None, True, True), ("b4", "p1"): (None, False, False),
    ("b5", "p1"): (None, True, False), ("b6", "p1"): (None, True, False), ("b7", "p1"): ("2", True, True),
    ("b8", "p2"): (None, False, False),
}


@pytest.fixture(scope="module")
def golden(spark):
    return {
        "lines": spark.createDataFrame(LINES, schemas.TRANSACTION_DATA),
        "desc": spark.createDataFrame(DESC, schemas.CAMPAIGN_DESC),
        "targets": spark.createDataFrame(TARGETS, schemas.CAMPAIGN_TABLE),
        "coupon": spark.createDataFrame(COUPONS, schemas.COUPON),
        "product": spark.createDataFrame(PRODUCTS, schemas.PRODUCT),
    }


def fact_of(g, lines=None, lo=1, hi=30):
    return baskets.enriched_transactions(lines or g["lines"], g["desc"], g["targets"], g["coupon"], lo, hi)


def test_single_attribution_and_flags(golden):
    rows = fact_of(golden).collect()
    assert len(rows) == 10 and math.isclose(sum(r.sales_value for r in rows), 55.0)
    got = {(r.basket_id, r.product_id): (r.campaign, r.basket_with_disc, r.basket_with_camp) for r in rows}
    assert got == EXPECTED
    assert fact_of(golden).columns == schemas.FACT_COLUMNS


@pytest.mark.parametrize("day_lines", [4_000_000, 2])
def test_fact_by_day_is_the_same_and_shuffles_lines_once(golden, monkeypatch, day_lines):
    monkeypatch.setattr(baskets, "DAY_LINES", day_lines)
    moved = golden["lines"].where("coupon_disc <> 0").withColumn("day", F.col("day") + 1).withColumn("coupon_disc", F.lit(0.0))
    no_basket = golden["lines"].withColumn("basket_id", F.lit(None).cast("string"))
    lines = golden["lines"].unionByName(moved).unionByName(no_basket)  # baskets of two days, and lines without one
    args = (lines, golden["desc"], golden["targets"], golden["coupon"], 1, 31)
    fact, by_day = baskets.enriched_transactions(*args), baskets.enriched_transactions(*args, by_day=True)
    assert sorted(map(str, by_day.collect())) == sorted(map(str, fact.collect()))
    assert by_day.columns == fact.columns
    plan = by_day._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(day" in plan and not re.search(r"hashpartitioning\(day#\d+, basket_id", plan)


@pytest.mark.parametrize("multiplicity,rows,sales", [("single", 10, 55.0), ("per_campaign", 11, 59.0), ("all", 12, 65.0)])
def test_multiplicities(golden, multiplicity, rows, sales):
    g = golden
    out = campaigns.attribute_campaigns(g["lines"], g["desc"], g["targets"], g["coupon"], 1, 30, multiplicity).collect()
    assert len(out) == rows and math.isclose(sum(r.sales_value for r in out), sales)


def test_reports_on_golden_fact(golden):
    fact = fact_of(golden)
    r1 = {r.basket_with_disc: (r.baskets, float(r.total_sales)) for r in coupon_reports.basket_value_by_coupon(fact).collect()}
    assert r1 == {True: (6, 38.0), False: (2, 17.0)}
    r2 = {
        r.department: (r.coupon_baskets, float(r.coupon_sales), r.other_baskets, float(r.other_sales))
        for r in coupon_reports.department_coupon_lift(fact, golden["product"]).collect()
    }
    assert r2 == {"DELI": (2, 9.0, 1, 10.0), "GROCERY": (6, 29.0, 1, 7.0)}
    r10 = {
        r.campaign: (float(r.attributed_sales), float(r.coupon_discount), r.redeeming_households)
        for r in campaign_reports.campaign_performance(fact, golden["desc"], golden["targets"]).collect()
    }
    assert r10 == {"1": (11.0, 2.0, 2), "2": (13.0, 1.5, 1), "3": (0.0, 0.0, 0)}


def test_reversed_null_and_outside_intervals(spark):
    desc = spark.createDataFrame(
        [("T", "r", 5, 3), ("T", "n", None, 9), ("T", "o", 40, 50)], schemas.CAMPAIGN_DESC
    )
    days = {(r.campaign, r.day) for r in campaigns.campaign_calendar(desc, 1, 30).collect()}
    assert days == {("r", 3), ("r", 4), ("r", 5)}


def test_odd_discounts_nulls_and_repeats(spark, golden):
    g = golden
    odd = spark.createDataFrame(
        [
            line("h1", "x1", 10, "p1", 1.0, float("nan")),
            line("h1", "x2", 10, "p1", 1.0, -0.0),
            line("h1", "x3", 10, "p1", 1.0, 1.0),
            line("h1", "x3", 10, "p1", 1.0, 1.0),
            line("h1", None, 10, "p1", 1.0, -1.0),
            line("h1", None, 10, "p2", 1.0, 0.0),
            line("h1", "x4", 10, "p3", 1.0, -1.0),
        ],
        schemas.TRANSACTION_DATA,
    )
    rows = fact_of(g, odd).collect()
    assert len(rows) == 7
    by = [(r.basket_id, r.coupon_disc, r.campaign, r.basket_with_disc, r.basket_with_camp) for r in rows]
    assert [b for b in by if b[0] == "x1"][0][2:] == (None, False, False)
    assert [b for b in by if b[0] == "x2"][0][2:] == (None, False, False)
    assert sorted(b[2:] for b in by if b[0] == "x3") == [("1", True, True)] * 2
    assert sorted(b[3:] for b in by if b[0] is None) == [(False, False)] * 2
    # A coupon line whose product has no coupon row gets no campaign.
    assert [b for b in by if b[0] == "x4"][0][2:] == (None, True, False)


def test_cleaning_reports_and_is_idempotent(spark):
    rows = [(k, "m", "D", "B", "c", "s", "1") for k in ["p1", "p1", "p2", None, None]]
    product = spark.createDataFrame(rows, schemas.PRODUCT)
    kept, report = quality.drop_null_keys(product, "product_id")
    assert report.first().removed_rows == 2
    once, repeated = quality.drop_duplicate_keys(kept, "product_id")
    assert sorted(r.product_id for r in once.collect()) == ["p1", "p2"]
    assert [r.product_id for r in repeated.collect()] == ["p1"]
    twice, _ = quality.drop_duplicate_keys(once, "product_id")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_adjacent_windows_equal_one_window(golden):
    whole = sorted(fact_of(golden, lo=1, hi=30).collect())
    parts = sorted(fact_of(golden, lo=1, hi=11).collect() + fact_of(golden, lo=12, hi=30).collect())
    assert whole == parts


def test_empty_and_reversed_windows(golden):
    empty = fact_of(golden, lo=100, hi=120)
    assert empty.count() == 0 and empty.columns == schemas.FACT_COLUMNS
    with pytest.raises(ValueError):
        fact_of(golden, lo=20, hi=10)


def test_refresh_keeps_replaces_and_removes_days(spark, golden):
    folder = tempfile.mkdtemp(prefix="golden-refresh-")
    path = f"{folder}/fact"
    three = spark.createDataFrame(
        [line("h9", f"d{d}", d, "p3", float(d), 0.0) for d in (1, 2, 3)], schemas.TRANSACTION_DATA
    )
    published.refresh_fact_window(spark, fact_of(golden, three, 1, 3), path, 1, 3, "golden_zone")
    only_two = spark.createDataFrame([line("h9", "new", 2, "p3", 20.0, 0.0)], schemas.TRANSACTION_DATA)
    published.refresh_fact_window(spark, fact_of(golden, only_two, 2, 3), path, 2, 3, "golden_zone")
    got = sorted((r.day, r.basket_id) for r in published.read_fact_window(spark, path, 1, 30).collect())
    assert got == [(1, "d1"), (2, "new")]
    # Rerunning a window changes nothing.
    published.refresh_fact_window(spark, fact_of(golden, only_two, 2, 3), path, 2, 3, "golden_zone")
    again = sorted((r.day, r.basket_id) for r in published.read_fact_window(spark, path, 1, 30).collect())
    assert again == got
    spark.sql("DROP TABLE IF EXISTS golden_zone.transaction_data")
    spark.sql("DROP DATABASE IF EXISTS golden_zone")


def test_overlap_components_match_brute_force(spark, small_root):
    from promolens.jobs import reports

    pairs = [(r.campaign_a, r.campaign_b) for r in reports.campaign_overlap(spark, small_root).collect()]
    comps = {r.campaign: (r.component, r.component_size) for r in reports.campaign_overlap_components(spark, small_root).collect()}
    parent = {c: c for c in comps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in comps:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert comps == expected


def test_redemption_funnel_narrows(spark, odd_root):
    from promolens.jobs import reports

    for r in reports.campaign_redemption_funnel(spark, odd_root).collect():
        assert r.targeted >= r.shoppers >= r.offer_buyers >= r.redeemers >= 0


def test_a_long_chain_of_campaigns_is_one_component(spark):
    from promolens.plans.campaign_reports import campaign_overlap_components

    n = 120  # each campaign overlaps only the next one and shares a household with it
    spans = spark.createDataFrame([("A", str(1000 + i), 10 * i, 10 * i + 12) for i in range(n)],
                                  "description string, campaign string, start_day int, end_day int")
    targets = spark.createDataFrame([("A", f"h{h}", str(1000 + i)) for i in range(n) for h in (i, i + 1)],
                                    "description string, household_key string, campaign string")
    got = campaign_overlap_components(spans, targets).collect()
    assert {(r.component, r.component_size) for r in got} == {("1000", n)} and len(got) == n
