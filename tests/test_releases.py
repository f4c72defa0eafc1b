"""Releases switch as a whole; only changed days are restated."""

import os
import tempfile

import pytest

from promolens import schemas
from promolens.sources import releases

# Made-up purchases: a repeated line, nulls and NaN.
LINE = ("h", "b", 1, "p", 1, 2.5, "01", 0.0, 900, 1, float("nan"), None, None, False, False)


def fact(spark, *days, **changed):
    rows = [dict(zip(schemas.FACT_COLUMNS, LINE)) | {"day": day} for day in days]
    if rows:
        rows[-1] |= changed
    return spark.createDataFrame([tuple(r[c] for c in schemas.FACT_COLUMNS) for r in rows], schemas.FACT)


def product(spark, *names):
    return spark.createDataFrame([(n, "m", "D\n2", "B", "c", "s", "") for n in names], schemas.RAW_TABLES["product"])


def days_of(release, spark, **window):
    return sorted(r.day for r in release.read(spark, "transaction_data", **window).collect())


def test_readers_find_whole_releases(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    assert releases.current_release(spark, root) is None
    releases.publish_release(spark, fact(spark, 1, 1, 2, 5), {"product": product(spark, "a")}, root, 1, 5)
    first = releases.current_release(spark, root)
    under_way = first.read(spark, "transaction_data")
    broken = product(spark, "b").withColumn("brand", releases.F.raise_error(releases.F.lit("no brand")).cast("string"))
    with pytest.raises(Exception, match="no brand"):
        releases.publish_release(spark, fact(spark, 2, 3), {"product": broken}, root, 2, 5)
    assert releases.current_release(spark, root) == first

    for _ in range(2):  # publishing again changes nothing that readers find
        releases.publish_release(spark, fact(spark, 2, 3), {"product": product(spark, "b", "c")}, root, 2, 5)
        now = releases.current_release(spark, root)
        assert days_of(now, spark) == [1, 1, 2, 3] and now.row_count("transaction_data") == 4
        assert days_of(now, spark, lo=2, hi=2) == [2] and days_of(now, spark, lo=7) == []
        assert sorted((r.product_id, r.department) for r in now.read(spark, "product").collect()) == [("b", "D\n2"), ("c", "D\n2")]
    assert under_way.count() == 4 and first.read(spark, "product").count() == 1


def test_only_days_with_other_rows_are_restated(spark):
    root = tempfile.mkdtemp(prefix="restated-")
    with pytest.raises(ValueError):
        releases.restate_changed_days(spark, fact(spark, 1), root, 1, 9)
    releases.publish_release(spark, fact(spark, 1, 2, 3, 3, 4), {"product": product(spark, "a")}, root, 1, 9)
    # Day 2 moves a value to another column, day 3 loses a repeated line, day 4 all lines, and day 5 is new.
    now = fact(spark, 5, 1, 3).union(fact(spark, 2, coupon_disc=None, coupon_match_disc=float("nan"))).union(fact(spark, 8, campaign="7"))
    changes = releases.restate_changed_days(spark, now, root, 1, 9).collect()
    assert sorted(map(tuple, changes)) == [(2, 1, 1, 0, 0), (3, 2, 1, 0, 0), (4, 1, 0, 0, 0), (5, 0, 1, 0, 0), (8, 0, 1, 0, 1)]
    after = releases.current_release(spark, root)
    assert days_of(after, spark) == [1, 2, 3, 5, 8] and after.row_count("product") == 1
    assert len(os.listdir(f"{root}/transaction_data")) == 2
    assert releases.restate_changed_days(spark, now, root, 1, 9).count() == 0
    assert releases.current_release(spark, root) == after
