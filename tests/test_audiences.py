"""Sketched audiences: exact while small, within the stated error when large."""

import math

import oracle
from promolens import schemas
from promolens.plans import audiences


def test_questions_about_any_campaigns_and_days(spark):
    # Made-up households; one has an empty key.
    targets = spark.createDataFrame([("A", h, c) for c, hs in {"1": ["x", "y", ""], "2": ["y", "", None], "3": ["z"]}.items() for h in hs], schemas.CAMPAIGN_TABLE)
    lines = spark.createDataFrame([("x", 1), ("y", 2), ("", 5), ("y", 9), (None, 5), ("z", None)], "household_key string, day int")
    sketches = audiences.audience_sketches(lines, targets).cache()
    ask = audiences.shared_households
    assert [ask(sketches, ["1"]), ask(sketches, ["1", "2"]), ask(sketches, ["1", "2", "3"]), ask(sketches, ["1", "none"]), ask(sketches, [])] == [3, 2, 0, 0, 0]
    assert [ask(sketches, ["1", "2"], 1, 4), ask(sketches, ["1", "2"], 3), ask(sketches, ["1"], hi=1), ask(sketches, ["1"], 20, 30)] == [1, 2, 1, 0]
    assert ask(audiences.audience_sketches(lines.limit(0), targets.limit(0)), ["1"], 1, 2) == 0


def test_large_audiences_stay_within_the_stated_error(spark):
    entries, size, shared = 12, 200_000, 60_000
    households = spark.range(2 * size - shared).selectExpr("CAST(id AS STRING) AS household_key", "CAST(id AS INT) AS n")
    first, second = households.filter(f"n < {size}"), households.filter(f"n >= {size - shared}")
    targets = first.selectExpr("household_key", "'1' AS campaign").union(second.selectExpr("household_key", "'2' AS campaign"))
    lines = households.filter("n % 2 = 0").selectExpr("household_key", "3 AS day")
    desc = spark.createDataFrame([("A", "1", 1, 3), ("A", "2", 3, 4)], schemas.CAMPAIGN_DESC)
    got = audiences.campaign_shopper_overlap(audiences.audience_sketches(lines, targets, entries), desc, entries).collect()
    assert [(r.campaign_a, r.campaign_b, r.overlap_days) for r in got] == [("1", "2", 1)]
    for found, right in [(got[0].shared_est, shared), (got[0].shoppers_est, shared // 2)]:
        assert abs(found - right) <= 4 * math.sqrt(right * size / 2**entries)
