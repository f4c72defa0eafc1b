"""Intervals of the coupon lift, on baskets simulated with a known lift."""

import numpy as np
import pandas as pd
from promolens.jobs import reports
from promolens.plans.lift_intervals import department_lift_intervals

FACT = "household_key string, basket_id string, product_id string, sales_value double, basket_with_disc boolean"


def test_intervals_hold_the_true_lift_as_often_as_stated(spark):
    draw = np.random.default_rng(5)
    parts = []
    for d in range(120):  # each department is a simulation of its own
        household = np.repeat(np.arange(100), 4)
        coupon = draw.random(400) < 0.3
        sales = 20 + draw.normal(0, 4, 100)[household] + draw.exponential(10, 400) + 3 * coupon
        parts.append(pd.DataFrame({
            "household_key": [f"{d}-{h}" for h in household], "basket_id": [f"{d}-{i}" for i in range(400)],
            "product_id": str(d), "sales_value": sales, "basket_with_disc": coupon,
        }))
    fact = spark.createDataFrame(pd.concat(parts), FACT)
    product = spark.createDataFrame([(str(d), f"d{d}") for d in range(120)], "product_id string, department string")
    got = department_lift_intervals(fact, product).collect()
    assert len(got) == 120 and all(r.low < r.lift < r.high for r in got)
    assert 0.88 <= np.mean([r.low <= 3 <= r.high for r in got]) <= 0.995
    assert all(r.beyond_chance == (r.low > 0 or r.high < 0) for r in got)


def test_lift_is_that_of_the_plain_report(spark, odd_root):
    plain = {r.department: r for r in reports.department_coupon_lift(spark, odd_root).collect()}
    got = reports.department_lift_intervals(spark, odd_root).collect()
    assert {r.department for r in got} == set(plain)
    for r in got:
        p = plain[r.department]
        assert (r.coupon_baskets, r.other_baskets) == (p.coupon_baskets, p.other_baskets)
        if p.avg_coupon is None or p.avg_other is None:
            assert (r.lift, r.low, r.high, r.beyond_chance) == (None, None, None, False)
        else:
            assert abs(r.lift - (p.avg_coupon - p.avg_other)) < 1e-6
