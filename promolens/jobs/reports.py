"""Jobs for the coupon, campaign and sales reports over the enriched fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.plans import campaign_reports as kr
from promolens.plans import coupon_effects as ce
from promolens.plans import coupon_reports as cr
from promolens.plans import lift_intervals, matched_control, shared_credit
from promolens.plans import sales_reports as sr
from promolens.plans.context import Retail


def basket_value_by_coupon(spark: SparkSession, root: str) -> DataFrame:
    return cr.basket_value_by_coupon(Retail.load(spark, root).coupon_flagged)


def coupon_basket_share(spark: SparkSession, root: str) -> DataFrame:
    return cr.coupon_basket_share(Retail.load(spark, root).coupon_flagged)


def department_coupon_lift(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.department_coupon_lift(r.coupon_flagged, r.clean("product"))


def department_lift_intervals(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return lift_intervals.department_lift_intervals(r.coupon_flagged, r.clean("product"))


def department_sales_share(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.department_sales_share(r.lines, r.clean("product"))


def redemption_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.redemption_coverage(r.raw.transaction_data, r.raw.coupon_redempt)


def unattributed_coupons(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.unattributed_coupons(r.fact, r.clean("campaign_desc"))


def coupon_kpis_weekly(spark: SparkSession, root: str) -> DataFrame:
    return cr.coupon_kpis_weekly(Retail.load(spark, root).coupon_flagged)


def household_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    return cr.household_coupon_usage(Retail.load(spark, root).fact)


def product_coupon_performance(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.product_coupon_performance(r.fact, r.raw.coupon)


def demographic_coupon_response(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.demographic_coupon_response(r.fact, r.clean("hh_demographic"))


def brand_coupon_mix(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return cr.brand_coupon_mix(r.fact, r.clean("product"))


# Campaign reports.

def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_overlap(r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_overlap_components(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_overlap_components(r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_performance(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"))


def derived_redemptions(spark: SparkSession, root: str) -> DataFrame:
    return kr.derived_redemptions(Retail.load(spark, root).fact)


def campaign_redemption_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_redemption_reconciliation(r.fact, r.raw.coupon_redempt)


def campaign_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return kr.campaign_daily_activity(Retail.load(spark, root).fact)


def campaign_targeting_reach(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_targeting_reach(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_incremental_sales(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_incremental_sales(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_type_summary(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_type_summary(r.fact, r.clean("campaign_desc"))


def campaign_redemption_timing(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_redemption_timing(r.fact, r.clean("campaign_desc"))


def household_campaign_exposure(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.household_campaign_exposure(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_roi(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"))


def campaign_redemption_funnel(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.campaign_redemption_funnel(r.fact, r.clean("campaign_desc"), r.clean("campaign_table"), r.raw.coupon)


def coupon_code_usage(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return kr.coupon_code_usage(r.raw.coupon, r.raw.coupon_redempt)


# What coupons change.

def redemption_lag(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return ce.redemption_lag(r.fact, r.clean("campaign_desc"), r.raw.coupon_redempt)


def coupon_cannibalisation(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return ce.coupon_cannibalisation(r.lines, r.clean("campaign_desc"), r.raw.coupon, r.clean("product"))


def coupon_trial_repeat(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return ce.coupon_trial_repeat(r.fact, r.clean("campaign_desc"), r.raw.coupon)


# Sales reports.

def sales_rollup_by_department(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return sr.sales_rollup_by_department(r.lines, r.clean("product"))


def store_weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sr.store_weekly_kpis(Retail.load(spark, root).coupon_flagged)


def top_products_by_department(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return sr.top_products_by_department(r.lines, r.clean("product"))


def household_rfm(spark: SparkSession, root: str) -> DataFrame:
    return sr.household_rfm(Retail.load(spark, root).lines)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sr.basket_size_distribution(Retail.load(spark, root).coupon_flagged)


def shopping_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return sr.shopping_time_profile(Retail.load(spark, root).lines)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return sr.retention_cohorts(Retail.load(spark, root).lines)


def household_churn_flags(spark: SparkSession, root: str) -> DataFrame:
    return sr.household_churn_flags(Retail.load(spark, root).lines)


def week_over_week_sales(spark: SparkSession, root: str) -> DataFrame:
    return sr.week_over_week_sales(Retail.load(spark, root).lines)


def department_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return sr.department_pair_affinity(r.lines, r.clean("product"))


def store_brand_pivot(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return sr.store_brand_pivot(r.lines, r.clean("product"))


def campaign_matched_control_lift(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return matched_control.matched_control_lift(r.lines, r.clean("campaign_desc"), r.raw.campaign_table)


def campaign_shared_credit(spark: SparkSession, root: str) -> DataFrame:
    r = Retail.load(spark, root)
    return shared_credit.campaign_shared_credit(r.fact, r.clean("campaign_desc"), r.raw.campaign_table)
