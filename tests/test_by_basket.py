"""The fact stored by basket: right reports without a shuffle by basket."""

import tempfile

import oracle
from promolens.plans import coupon_reports, halo_sales
from promolens.plans.context import Retail
from promolens.sources.by_basket import publish_by_basket


def test_reports_by_basket_do_not_shuffle_baskets(spark, small_root):
    fact = Retail.load(spark, small_root).fact
    stored = publish_by_basket(spark, fact, f"{tempfile.mkdtemp(prefix='by-basket-')}/fact", "basket_zone", buckets=5)
    assert stored.count() == fact.filter("basket_id IS NOT NULL").count()
    for report in (coupon_reports.coupon_basket_share, halo_sales.campaign_halo_sales):
        got = report(stored)
        assert "hashpartitioning(basket_id" not in got._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(basket_id" in report(fact)._jdf.queryExecution().executedPlan().toString()
        assert sorted(got.collect()) == sorted(report(fact).collect())
