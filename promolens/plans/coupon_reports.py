"""Reports on how coupons move basket value, departments and households.

Each report is a function of the enriched fact (and a cleaned dimension where
it needs one).  Money is summed as decimal, exact to the cent; ratios are
doubles and null when the divisor is zero.  Where a report works per basket,
lines are first reduced to one row per basket with a map-side combine, so the
shuffle carries baskets, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.columns import (
    MONEY,
    abs_money_sum,
    cents,
    is_coupon_line,
    money_sum,
    normalise_label,
    normalise_label_sql,
    ratio,
    zero_money,
)
from promolens.operators.baskets import ENRICHED_TRANSACTIONS_SQL
from promolens.operators.campaigns import CAMPAIGN_INTERVALS_SQL, COUPON_LINE_SQL


def per_basket(fact: DataFrame) -> DataFrame:
    """One row per non-null basket: coupon flag, line count and summed sales."""
    return (
        fact.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(
            F.bool_or("basket_with_disc").alias("basket_with_disc"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(cents("sales_value")).alias("sales"),
        )
    )


def product_sales(fact: DataFrame, *keys: str) -> DataFrame:
    """Sales and lines by product (and ``keys``): summed up before the catalogue is joined, so that few rows meet it."""
    return fact.groupBy(*keys, "product_id").agg(money_sum("sales_value").alias("sales"), F.count(F.lit(1)).alias("lines"))


def with_product(fact: DataFrame, product: DataFrame, *cols: str, how: str = "left") -> DataFrame:
    """Fact lines with columns of their cleaned product (null when missing).

    The catalogue grows with the data, so no broadcast is forced: the planner
    broadcasts it when its statistics are under the threshold and otherwise
    shuffles, with adaptive execution splitting the hot product's partition.
    """
    dim = product.select("product_id", *cols)
    return fact.join(dim, "product_id", how)


def basket_value_by_coupon(fact: DataFrame) -> DataFrame:
    """Average basket sales for baskets with and without a coupon."""
    return (
        per_basket(fact)
        .groupBy("basket_with_disc")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.sum("sales").cast(MONEY).alias("total_sales"),
        )
        .select(
            "basket_with_disc",
            "baskets",
            "total_sales",
            ratio(F.col("total_sales"), F.col("baskets")).alias("avg_basket_sales"),
        )
    )


def coupon_basket_share(fact: DataFrame) -> DataFrame:
    """Share of baskets that contain at least one coupon line."""
    return (
        per_basket(fact)
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.count_if("basket_with_disc").cast("long").alias("coupon_baskets"),
        )
        .select("baskets", "coupon_baskets", ratio(F.col("coupon_baskets"), F.col("baskets")).alias("share"))
    )


def department_coupon_lift(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per department, mean spend per basket that shopped it, coupon baskets
    against others, and whether coupon baskets spend more."""
    per_dept_basket = (
        with_product(fact.where(F.col("basket_id").isNotNull()), product, "department")
        .groupBy("department", "basket_id")
        .agg(F.bool_or("basket_with_disc").alias("flag"), F.sum(cents("sales_value")).alias("sales"))
    )
    agg = per_dept_basket.groupBy("department").agg(
        F.count_if("flag").cast("long").alias("coupon_baskets"),
        zero_money(F.sum(F.when(F.col("flag"), F.col("sales")))).cast(MONEY).alias("coupon_sales"),
        F.count_if(~F.col("flag")).cast("long").alias("other_baskets"),
        zero_money(F.sum(F.when(~F.col("flag"), F.col("sales")))).cast(MONEY).alias("other_sales"),
    )
    avg_c = ratio(F.col("coupon_sales"), F.col("coupon_baskets"))
    avg_o = ratio(F.col("other_sales"), F.col("other_baskets"))
    return agg.select(
        "department",
        "coupon_baskets",
        "coupon_sales",
        avg_c.alias("avg_coupon"),
        "other_baskets",
        "other_sales",
        avg_o.alias("avg_other"),
        (avg_c > avg_o).alias("coupon_higher"),
    )


def department_sales_share(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Each department's sales, lines and share of total sales."""
    per_dept = (
        with_product(product_sales(fact), product, "department")
        .groupBy("department")
        .agg(F.sum("sales").cast(MONEY).alias("sales"), F.sum("lines").alias("lines"))
    )
    # The aggregate has one row per department, a bounded dimension.
    total = F.sum("sales").over(Window.partitionBy())
    return per_dept.select("department", "sales", "lines", ratio(F.col("sales"), total).alias("share"))


def redemption_coverage(transaction_data: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Households seen using coupons against households in the redemption table."""
    users = (
        transaction_data.where(is_coupon_line("coupon_disc") & F.col("household_key").isNotNull())
        .select("household_key")
        .distinct()
        .withColumn("_user", F.lit(True))
    )
    redeemers = (
        coupon_redempt.where(F.col("household_key").isNotNull())
        .select("household_key")
        .distinct()
        .withColumn("_redeemer", F.lit(True))
    )
    both = users.join(redeemers, "household_key", "full")
    return both.agg(
        F.count_if(F.col("_user").isNotNull()).cast("long").alias("coupon_households"),
        F.count_if(F.col("_redeemer").isNotNull()).cast("long").alias("redeeming_households"),
        F.count_if(F.col("_user").isNotNull() & F.col("_redeemer").isNotNull()).cast("long").alias("covered"),
    ).select(
        "coupon_households",
        "redeeming_households",
        "covered",
        (F.col("coupon_households") - F.col("covered")).alias("missing"),
        ratio(F.col("covered"), F.col("coupon_households")).alias("coverage"),
    )


def first_campaign_day(campaign_desc: DataFrame) -> int | None:
    """Smallest lower bound over cleaned campaigns with both bounds (a scalar
    from the small campaign dimension)."""
    row = (
        campaign_desc.where(F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
        .agg(F.min(F.least("start_day", "end_day")).alias("first_day"))
        .collect()[0]
    )
    return row["first_day"]


def unattributed_coupons(fact: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """Coupon lines without a campaign, before and from the first campaign day."""
    first_day = first_campaign_day(campaign_desc)
    spark = fact.sparkSession
    periods = spark.createDataFrame(
        [("before_first_campaign",), ("from_first_campaign",)], "period string"
    )
    if first_day is None:
        period = F.lit("before_first_campaign")
    else:
        period = F.when(F.col("day") < F.lit(first_day), F.lit("before_first_campaign")).otherwise(
            F.lit("from_first_campaign")
        )
    counts = (
        fact.where(is_coupon_line("coupon_disc"))
        .withColumn("period", period)
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("coupon_lines"),
            F.count_if(F.col("campaign").isNull()).cast("long").alias("unattributed_lines"),
            F.sum(F.when(F.col("campaign").isNull(), F.abs(cents("coupon_disc")))).alias("_disc"),
        )
    )
    return periods.join(counts, "period", "left").select(
        "period",
        F.coalesce("coupon_lines", F.lit(0)).cast("long").alias("coupon_lines"),
        F.coalesce("unattributed_lines", F.lit(0)).cast("long").alias("unattributed_lines"),
        zero_money(F.col("_disc")).cast(MONEY).alias("unattributed_discount"),
    )


def coupon_kpis_weekly(fact: DataFrame) -> DataFrame:
    """Weekly sales, units, baskets, households and discounts by coupon flag."""
    coupon_disc = F.when(F.isnan("coupon_disc"), F.lit(0.0)).otherwise(F.col("coupon_disc"))
    return fact.groupBy("week_no", "basket_with_disc").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("sales_value").alias("sales"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("household_key").alias("households"),
        abs_money_sum(coupon_disc).alias("coupon_discount"),
        abs_money_sum("retail_disc").alias("retail_discount"),
    )


def household_coupon_usage(fact: DataFrame) -> DataFrame:
    """Per household: baskets, coupon baskets and lines, attributed lines,
    savings, first coupon day and campaigns used."""
    coupon = is_coupon_line("coupon_disc")
    return (
        fact.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(
            F.count_distinct("basket_id").alias("baskets"),
            F.count_distinct(F.when(F.col("basket_with_disc"), F.col("basket_id"))).alias("coupon_baskets"),
            F.count_if(coupon).cast("long").alias("coupon_lines"),
            F.count_if(F.col("campaign").isNotNull()).cast("long").alias("attributed_lines"),
            zero_money(F.sum(F.when(coupon, F.abs(cents("coupon_disc"))))).cast(MONEY).alias("coupon_savings"),
            F.min(F.when(coupon, F.col("day"))).alias("first_coupon_day"),
            F.count_distinct("campaign").alias("campaigns_used"),
        )
    )


def product_coupon_performance(fact: DataFrame, coupon: DataFrame) -> DataFrame:
    """Per product bought with a coupon: coupon and attributed lines, coupon
    sales and discount, and the campaigns offering it."""
    lines = (
        fact.where(is_coupon_line("coupon_disc") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("coupon_lines"),
            F.count_if(F.col("campaign").isNotNull()).cast("long").alias("attributed_lines"),
            money_sum("sales_value").alias("coupon_sales"),
            abs_money_sum("coupon_disc").alias("coupon_discount"),
        )
    )
    offering = (
        coupon.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("campaign").alias("campaigns_offering"))
    )
    return lines.join(offering, "product_id", "left").select(
        "product_id",
        "coupon_lines",
        "attributed_lines",
        "coupon_sales",
        "coupon_discount",
        F.coalesce("campaigns_offering", F.lit(0)).cast("long").alias("campaigns_offering"),
    )


def demographic_coupon_response(fact: DataFrame, hh_demographic: DataFrame) -> DataFrame:
    """Coupon use and basket value by normalised age band of the household."""
    profiles = hh_demographic.select("household_key", normalise_label("age_desc").alias("segment"))
    lines = fact.join(profiles, "household_key", "left")
    return (
        lines.groupBy("segment")
        .agg(
            F.count_distinct("household_key").alias("households"),
            F.count_distinct("basket_id").alias("baskets"),
            F.count_distinct(F.when(F.col("basket_with_disc"), F.col("basket_id"))).alias("coupon_baskets"),
            F.sum(cents("sales_value")).alias("_sales"),
        )
        .select(
            "segment",
            "households",
            "baskets",
            "coupon_baskets",
            ratio(F.col("coupon_baskets"), F.col("baskets")).alias("coupon_basket_share"),
            ratio(F.col("_sales"), F.col("baskets")).alias("avg_basket_sales"),
        )
    )


def brand_coupon_mix(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Private and national brands by sales, coupon lines and attributed lines."""
    counts = ["lines", "coupon_lines", "attributed_lines"]
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("sales_value").alias("sales"),
        F.count_if(is_coupon_line("coupon_disc")).alias("coupon_lines"),
        F.count_if(F.col("campaign").isNotNull()).alias("attributed_lines"),
    )
    return (
        with_product(per_product, product, "brand")
        .groupBy("brand")
        .agg(F.sum("sales").cast(MONEY).alias("sales"), *(F.sum(c).alias(c) for c in counts))
        .select(
            "brand",
            "lines",
            "sales",
            "coupon_lines",
            "attributed_lines",
            ratio(F.col("coupon_lines"), F.col("lines")).alias("coupon_line_share"),
        )
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables, one per report above.

FACT_CTE = f"fact AS ({ENRICHED_TRANSACTIONS_SQL})"

CLEAN_PRODUCT_SQL = """
SELECT product_id, manufacturer, department, brand, commodity_desc, sub_commodity_desc, curr_size_of_product
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        manufacturer NULLS LAST, department NULLS LAST, brand NULLS LAST, commodity_desc NULLS LAST,
        sub_commodity_desc NULLS LAST, curr_size_of_product NULLS LAST) AS rn
      FROM product WHERE product_id IS NOT NULL) WHERE rn = 1
"""

CLEAN_HH_DEMOGRAPHIC_SQL = """
SELECT age_desc, marital_status_code, income_desc, homeowner_desc, hh_comp_desc, household_size_desc,
       kid_category_desc, household_key
FROM (SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY
        age_desc NULLS LAST, marital_status_code NULLS LAST, income_desc NULLS LAST, homeowner_desc NULLS LAST,
        hh_comp_desc NULLS LAST, household_size_desc NULLS LAST, kid_category_desc NULLS LAST) AS rn
      FROM hh_demographic WHERE household_key IS NOT NULL) WHERE rn = 1
"""

BASKET_VALUE_BY_COUPON_SQL = f"""
WITH {FACT_CTE},
b AS (SELECT basket_id, bool_or(basket_with_disc) AS flag, sum(CAST(sales_value AS DECIMAL(18,2))) AS s
      FROM fact WHERE basket_id IS NOT NULL GROUP BY basket_id)
SELECT flag AS basket_with_disc, count(*) AS baskets, CAST(sum(s) AS DECIMAL(18,2)) AS total_sales,
       CAST(sum(s) AS DOUBLE) / count(*) AS avg_basket_sales
FROM b GROUP BY flag
"""

COUPON_BASKET_SHARE_SQL = f"""
WITH {FACT_CTE}
SELECT count(DISTINCT basket_id) AS baskets,
       count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) AS coupon_baskets,
       CASE WHEN count(DISTINCT basket_id) = 0 THEN NULL ELSE
         count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) / count(DISTINCT basket_id) END AS share
FROM fact
"""

DEPARTMENT_COUPON_LIFT_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL}),
db AS (SELECT p.department, f.basket_id, bool_or(f.basket_with_disc) AS flag,
              sum(CAST(f.sales_value AS DECIMAL(18,2))) AS s
       FROM fact f LEFT JOIN p ON p.product_id = f.product_id
       WHERE f.basket_id IS NOT NULL GROUP BY p.department, f.basket_id),
d AS (SELECT department,
        count(*) FILTER (WHERE flag) AS coupon_baskets,
        CAST(coalesce(sum(s) FILTER (WHERE flag), 0) AS DECIMAL(18,2)) AS coupon_sales,
        count(*) FILTER (WHERE NOT flag) AS other_baskets,
        CAST(coalesce(sum(s) FILTER (WHERE NOT flag), 0) AS DECIMAL(18,2)) AS other_sales
      FROM db GROUP BY department)
SELECT department, coupon_baskets, coupon_sales,
  CASE WHEN coupon_baskets = 0 THEN NULL ELSE CAST(coupon_sales AS DOUBLE) / coupon_baskets END AS avg_coupon,
  other_baskets, other_sales,
  CASE WHEN other_baskets = 0 THEN NULL ELSE CAST(other_sales AS DOUBLE) / other_baskets END AS avg_other,
  (CASE WHEN coupon_baskets = 0 THEN NULL ELSE CAST(coupon_sales AS DOUBLE) / coupon_baskets END) >
  (CASE WHEN other_baskets = 0 THEN NULL ELSE CAST(other_sales AS DOUBLE) / other_baskets END) AS coupon_higher
FROM d
"""

DEPARTMENT_SALES_SHARE_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL}),
d AS (SELECT p.department, CAST(sum(CAST(f.sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
             count(*) AS lines
      FROM fact f LEFT JOIN p ON p.product_id = f.product_id GROUP BY p.department),
t AS (SELECT sum(sales) AS total FROM d)
SELECT department, sales, lines,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(sales AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM d, t
"""

REDEMPTION_COVERAGE_SQL = f"""
WITH users AS (SELECT DISTINCT household_key FROM transaction_data
               WHERE household_key IS NOT NULL AND {COUPON_LINE_SQL}),
red AS (SELECT DISTINCT household_key FROM coupon_redempt WHERE household_key IS NOT NULL)
SELECT (SELECT count(*) FROM users) AS coupon_households,
       (SELECT count(*) FROM red) AS redeeming_households,
       (SELECT count(*) FROM users WHERE household_key IN (SELECT household_key FROM red)) AS covered,
       (SELECT count(*) FROM users WHERE household_key NOT IN (SELECT household_key FROM red)) AS missing,
       CASE WHEN (SELECT count(*) FROM users) = 0 THEN NULL ELSE
         (SELECT count(*) FROM users WHERE household_key IN (SELECT household_key FROM red))::DOUBLE
         / (SELECT count(*) FROM users) END AS coverage
"""

UNATTRIBUTED_COUPONS_SQL = f"""
WITH {FACT_CTE}, iv AS ({CAMPAIGN_INTERVALS_SQL}),
fd AS (SELECT min(lo) AS first_day FROM iv),
periods AS (SELECT 'before_first_campaign' AS period UNION ALL SELECT 'from_first_campaign'),
c AS (SELECT CASE WHEN f.day < fd.first_day THEN 'before_first_campaign' ELSE 'from_first_campaign' END AS period,
             f.campaign, f.coupon_disc
      FROM fact f, fd WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'f.coupon_disc')})
SELECT periods.period,
       count(c.period) AS coupon_lines,
       count(c.period) FILTER (WHERE c.campaign IS NULL) AS unattributed_lines,
       CAST(coalesce(sum(abs(CAST(c.coupon_disc AS DECIMAL(18,2)))) FILTER (WHERE c.campaign IS NULL), 0)
            AS DECIMAL(18,2)) AS unattributed_discount
FROM periods LEFT JOIN c ON c.period = periods.period GROUP BY periods.period
"""

COUPON_KPIS_WEEKLY_SQL = f"""
WITH {FACT_CTE}
SELECT week_no, basket_with_disc, count(*) AS lines,
       CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       sum(quantity)::BIGINT AS units,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households,
       CAST(sum(abs(CAST(CASE WHEN isnan(coupon_disc) THEN 0 ELSE coupon_disc END AS DECIMAL(18,2))))
            AS DECIMAL(18,2)) AS coupon_discount,
       CAST(sum(abs(CAST(retail_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS retail_discount
FROM fact GROUP BY week_no, basket_with_disc
"""

HOUSEHOLD_COUPON_USAGE_SQL = f"""
WITH {FACT_CTE}
SELECT household_key,
  count(DISTINCT basket_id) AS baskets,
  count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) AS coupon_baskets,
  count(*) FILTER (WHERE {COUPON_LINE_SQL}) AS coupon_lines,
  count(*) FILTER (WHERE campaign IS NOT NULL) AS attributed_lines,
  CAST(coalesce(sum(CASE WHEN {COUPON_LINE_SQL} THEN abs(CAST(coupon_disc AS DECIMAL(18,2))) END), 0)
       AS DECIMAL(18,2)) AS coupon_savings,
  min(day) FILTER (WHERE {COUPON_LINE_SQL}) AS first_coupon_day,
  count(DISTINCT campaign) AS campaigns_used
FROM fact WHERE household_key IS NOT NULL GROUP BY household_key
"""

PRODUCT_COUPON_PERFORMANCE_SQL = f"""
WITH {FACT_CTE},
l AS (SELECT product_id, count(*) AS coupon_lines, count(campaign) AS attributed_lines,
             CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS coupon_sales,
             CAST(sum(abs(CAST(coupon_disc AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS coupon_discount
      FROM fact WHERE product_id IS NOT NULL AND {COUPON_LINE_SQL} GROUP BY product_id)
SELECT l.*, (SELECT count(DISTINCT k.campaign) FROM coupon k WHERE k.product_id = l.product_id)
            AS campaigns_offering
FROM l
"""

DEMOGRAPHIC_COUPON_RESPONSE_SQL = f"""
WITH {FACT_CTE}, h AS ({CLEAN_HH_DEMOGRAPHIC_SQL}),
seg AS (SELECT household_key, {normalise_label_sql('age_desc')}
            AS segment FROM h),
x AS (SELECT f.*, seg.segment FROM fact f LEFT JOIN seg ON seg.household_key = f.household_key)
SELECT segment, count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets,
       count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) AS coupon_baskets,
       CASE WHEN count(DISTINCT basket_id) = 0 THEN NULL ELSE
         count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) / count(DISTINCT basket_id) END
         AS coupon_basket_share,
       CASE WHEN count(DISTINCT basket_id) = 0 THEN NULL ELSE
         CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DOUBLE) / count(DISTINCT basket_id) END
         AS avg_basket_sales
FROM x GROUP BY segment
"""

BRAND_COUPON_MIX_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL})
SELECT p.brand, count(*) AS lines,
       CAST(sum(CAST(f.sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       count(*) FILTER (WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'f.coupon_disc')}) AS coupon_lines,
       count(f.campaign) AS attributed_lines,
       count(*) FILTER (WHERE {COUPON_LINE_SQL.replace('coupon_disc', 'f.coupon_disc')}) / count(*)
         AS coupon_line_share
FROM fact f LEFT JOIN p ON p.product_id = f.product_id GROUP BY p.brand
"""
