"""Sales reports over the fact: rollups, store and week KPIs, top products,
household scoring, basket shapes, retention and department affinity.

Aggregations are reduced to their grain before any window or rollup runs,
so windows only ever see bounded groups (weeks, departments, campaigns) and
ranking over households uses an exact distributed count instead of a global
sort into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.columns import MONEY, money_sum, ratio, zero_money
from promolens.functions.plan_helpers import count_strictly_below_by, top_k_per_group
from promolens.session import shared_dir
from promolens.plans.coupon_reports import CLEAN_PRODUCT_SQL, FACT_CTE, per_basket, product_sales, with_product


def sales_rollup_by_department(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales and lines by (department, commodity), department subtotals and a
    grand total, told apart by ``level`` rather than by nulls."""
    detail = (
        with_product(product_sales(fact), product, "department", "commodity_desc")
        .groupBy("department", "commodity_desc")
        .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    )
    rolled = detail.rollup("department", "commodity_desc").agg(
        F.sum("sales").alias("sales"),
        F.sum("lines").alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("commodity"))
        .when(F.col("_gid") == 1, F.lit("department"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"),
        "department",
        "commodity_desc",
        F.col("sales").cast(MONEY).alias("sales"),
        F.col("lines").cast("long").alias("lines"),
    )


def store_weekly_kpis(fact: DataFrame) -> DataFrame:
    """Per store and week: sales, lines, baskets, households, coupon baskets."""
    return fact.groupBy("store_id", "week_no").agg(
        money_sum("sales_value").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("household_key").alias("households"),
        F.count_distinct(F.when(F.col("basket_with_disc"), F.col("basket_id"))).alias("coupon_baskets"),
    )


def top_products_by_department(fact: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each department, ties by product id.

    Sales are summed per product first (one row per product), then cut to
    ``k`` per department in two salted passes so a large department never
    sorts in a single task.
    """
    per_product = with_product(product_sales(fact), product, "department", how="inner").where(F.col("department").isNotNull())
    top = top_k_per_group(
        per_product,
        ["department"],
        [F.col("sales").desc_nulls_last(), F.col("product_id").asc()],
        k,
        tie_cols=["product_id"],
    )
    return top.select("department", "rank", "product_id", "sales", "lines")


def household_rfm(fact: DataFrame, last_day: int = 714) -> DataFrame:
    """Recency, frequency and monetary value per household, each scored 1..5
    as ``1 + floor(5 * w / n)`` with ``w`` the households strictly worse."""
    measures = (
        fact.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(
            (F.lit(last_day) - F.max("day")).cast("int").alias("recency_days"),
            F.count_distinct("basket_id").alias("frequency"),
            money_sum("sales_value").alias("monetary"),
        )
    )
    shared_dir(fact.sparkSession)
    measures = measures.checkpoint(eager=True)
    n = measures.count()
    # The three rankings in one pass: "worse" is a smaller value of -recency,
    # frequency and monetary alike.
    long = measures.select(
        "household_key",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("measure"), (-F.col("recency_days")).cast("decimal(38,2)").alias("value")),
                F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("decimal(38,2)").alias("value")),
                F.struct(F.lit("m").alias("measure"), F.col("monetary").cast("decimal(38,2)").alias("value")),
            )
        ).alias("_m"),
    ).select("household_key", "_m.measure", "_m.value")
    worse = count_strictly_below_by(long, "measure", "value", "w").groupBy("household_key").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("w"))).alias(f"_w{m}") for m in ("r", "f", "m")]
    )
    ranked = measures.join(worse, "household_key", "left")

    def score(w: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(max(n, 1)))).cast("int")

    return ranked.select(
        "household_key",
        "recency_days",
        "frequency",
        "monetary",
        score("_wr").alias("r_score"),
        score("_wf").alias("f_score"),
        score("_wm").alias("m_score"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Baskets by number of lines, with mean basket sales and coupon baskets."""
    return (
        per_basket(fact)
        .groupBy(F.col("lines").alias("lines_per_basket"))
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.avg(F.col("sales").cast("double")).alias("avg_sales"),
            F.count_if("basket_with_disc").cast("long").alias("coupon_baskets"),
        )
    )


def shopping_time_profile(fact: DataFrame) -> DataFrame:
    """Baskets, lines and sales by weekday ((day - 1) mod 7) and hour."""
    return (
        fact.withColumn("weekday", F.pmod(F.col("day") - F.lit(1), F.lit(7)).cast("int"))
        .withColumn("hour", F.floor(F.col("trans_time") / F.lit(100)).cast("int"))
        .groupBy("weekday", "hour")
        .agg(
            F.count_distinct("basket_id").alias("baskets"),
            F.count(F.lit(1)).alias("lines"),
            money_sum("sales_value").alias("sales"),
        )
    )


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Share of each first-week cohort of households active N weeks later."""
    active = (
        fact.where(F.col("household_key").isNotNull() & F.col("week_no").isNotNull())
        .select("household_key", "week_no")
        .distinct()
    )
    cohorts = active.groupBy("household_key").agg(F.min("week_no").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("_size"))
    return (
        active.join(cohorts, "household_key")
        .withColumn("weeks_since", (F.col("week_no") - F.col("cohort_week")).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("households"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "weeks_since", "households", ratio(F.col("households"), F.col("_size")).alias("retention"))
    )


def household_churn_flags(
    fact: DataFrame, recent: tuple[int, int] = (659, 714), prior: tuple[int, int] = (603, 658)
) -> DataFrame:
    """Households that shopped in the prior eight weeks but not the last eight."""
    in_recent = F.col("day").between(*recent)
    in_prior = F.col("day").between(*prior)
    return (
        fact.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct(F.when(in_recent, F.col("basket_id"))).alias("recent_baskets"),
            F.count_distinct(F.when(in_prior, F.col("basket_id"))).alias("prior_baskets"),
        )
        .withColumn("churned", (F.col("prior_baskets") > 0) & (F.col("recent_baskets") == 0))
    )


def week_over_week_sales(fact: DataFrame) -> DataFrame:
    """Weekly sales with the previous week's sales and the relative change."""
    weekly = (
        fact.where(F.col("week_no").isNotNull())
        .groupBy("week_no")
        .agg(money_sum("sales_value").alias("sales"))
    )
    prev = weekly.select((F.col("week_no") + F.lit(1)).alias("week_no"), F.col("sales").alias("prev_sales"))
    return weekly.join(prev, "week_no", "left").select(
        "week_no",
        "sales",
        "prev_sales",
        (ratio(F.col("sales"), F.col("prev_sales")) - F.lit(1.0)).alias("change"),
    )


def department_pair_affinity(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Department pairs bought together: baskets with both, support and lift.

    Baskets are first reduced to their sorted set of departments and counted
    per distinct set; pairs are then generated once per distinct set (at
    most departments^2 / 2 each) and weighted by its basket count, instead of
    once per basket.
    """
    sets = (
        with_product(fact.where(F.col("basket_id").isNotNull()), product, "department", how="inner")
        .where(F.col("department").isNotNull())
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("department")).alias("depts"))
        .groupBy("depts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Number of baskets: one scalar from the already aggregated sets.
    baskets = sets.agg(F.sum("n")).first()[0] or 0
    singles = (
        sets.select(F.explode("depts").alias("department"), "n")
        .groupBy("department")
        .agg(F.sum("n").alias("nd"))
    )
    pairs = (
        sets.where(F.size("depts") >= 2)
        .select(
            "n",
            F.explode(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), F.size("depts") - F.lit(1)),
                        lambda i: F.transform(
                            F.sequence(i + F.lit(1), F.size("depts")),
                            lambda j: F.struct(
                                F.element_at("depts", i).alias("a"), F.element_at("depts", j).alias("b")
                            ),
                        ),
                    )
                )
            ).alias("p"),
        )
        .groupBy(F.col("p.a").alias("department_a"), F.col("p.b").alias("department_b"))
        .agg(F.sum("n").alias("baskets_both"))
    )
    sa = singles.select(F.col("department").alias("department_a"), F.col("nd").alias("na"))
    sb = singles.select(F.col("department").alias("department_b"), F.col("nd").alias("nb"))
    joined = pairs.join(sa, "department_a").join(sb, "department_b").withColumn("B", F.lit(baskets))
    support = ratio(F.col("baskets_both"), F.col("B"))
    lift = F.try_divide(support, ratio(F.col("na"), F.col("B")) * ratio(F.col("nb"), F.col("B")))
    return joined.select(
        "department_a",
        "department_b",
        F.col("baskets_both").cast("long").alias("baskets_both"),
        support.alias("support"),
        lift.alias("lift"),
    )


def store_brand_pivot(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per store, private-label, national-brand and other sales side by side."""
    kind = (
        F.when(F.col("brand") == F.lit("Private"), F.lit("private_sales"))
        .when(F.col("brand") == F.lit("National"), F.lit("national_sales"))
        .otherwise(F.lit("other_sales"))
    )
    kinds = ["private_sales", "national_sales", "other_sales"]
    pivoted = (
        with_product(product_sales(fact, "store_id"), product, "brand")
        .withColumn("_kind", kind)
        .groupBy("store_id")
        .pivot("_kind", kinds)
        .agg(F.sum("sales"))
    )
    return pivoted.select("store_id", *[zero_money(F.col(k)).cast(MONEY).alias(k) for k in kinds])


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables.

SALES_ROLLUP_BY_DEPARTMENT_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL}),
x AS (SELECT p.department, p.commodity_desc, f.sales_value FROM fact f LEFT JOIN p ON p.product_id = f.product_id)
SELECT 'commodity' AS level, department, commodity_desc,
       CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales, count(*) AS lines
FROM x GROUP BY department, commodity_desc
UNION ALL
SELECT 'department', department, NULL, CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)), count(*)
FROM x GROUP BY department
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)), count(*) FROM x
"""

STORE_WEEKLY_KPIS_SQL = f"""
WITH {FACT_CTE}
SELECT store_id, week_no, CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       count(*) AS lines, count(DISTINCT basket_id) AS baskets, count(DISTINCT household_key) AS households,
       count(DISTINCT basket_id) FILTER (WHERE basket_with_disc) AS coupon_baskets
FROM fact GROUP BY store_id, week_no
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL}),
s AS (SELECT p.department, f.product_id, CAST(sum(CAST(f.sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
             count(*) AS lines
      FROM fact f JOIN p ON p.product_id = f.product_id WHERE p.department IS NOT NULL
      GROUP BY p.department, f.product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY sales DESC NULLS LAST, product_id)
                     AS INTEGER) AS rank FROM s)
SELECT department, rank, product_id, sales, lines FROM r WHERE rank <= 10
"""

HOUSEHOLD_RFM_SQL = f"""
WITH {FACT_CTE},
m AS (SELECT household_key, CAST(714 - max(day) AS INTEGER) AS recency_days,
             count(DISTINCT basket_id) AS frequency,
             CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS monetary
      FROM fact WHERE household_key IS NOT NULL GROUP BY household_key),
n AS (SELECT count(*) AS n FROM m)
SELECT m.*,
  CAST(1 + floor(5 * (SELECT count(*) FROM m w WHERE w.recency_days > m.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m w WHERE w.frequency < m.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m w WHERE w.monetary < m.monetary) / n.n) AS INTEGER) AS m_score
FROM m, n
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {FACT_CTE},
b AS (SELECT basket_id, count(*) AS n, sum(CAST(sales_value AS DECIMAL(18,2))) AS s, bool_or(basket_with_disc) AS flag
      FROM fact WHERE basket_id IS NOT NULL GROUP BY basket_id)
SELECT n AS lines_per_basket, count(*) AS baskets, avg(CAST(s AS DOUBLE)) AS avg_sales,
       count(*) FILTER (WHERE flag) AS coupon_baskets
FROM b GROUP BY n
"""

SHOPPING_TIME_PROFILE_SQL = f"""
WITH {FACT_CTE}
SELECT CAST(((day - 1) % 7 + 7) % 7 AS INTEGER) AS weekday, CAST(floor(trans_time / 100) AS INTEGER) AS hour,
       count(DISTINCT basket_id) AS baskets, count(*) AS lines,
       CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales
FROM fact GROUP BY 1, 2
"""

RETENTION_COHORTS_SQL = f"""
WITH {FACT_CTE},
a AS (SELECT DISTINCT household_key, week_no FROM fact WHERE household_key IS NOT NULL AND week_no IS NOT NULL),
c AS (SELECT household_key, min(week_no) AS cohort_week FROM a GROUP BY household_key),
z AS (SELECT cohort_week, count(*) AS size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(a.week_no - c.cohort_week AS INTEGER) AS weeks_since, count(*) AS households,
       count(*)::DOUBLE / any_value(z.size) AS retention
FROM a JOIN c USING (household_key) JOIN z USING (cohort_week)
GROUP BY c.cohort_week, a.week_no - c.cohort_week
"""

HOUSEHOLD_CHURN_FLAGS_SQL = f"""
WITH {FACT_CTE}
SELECT household_key, max(day) AS last_day,
       count(DISTINCT basket_id) FILTER (WHERE day BETWEEN 659 AND 714) AS recent_baskets,
       count(DISTINCT basket_id) FILTER (WHERE day BETWEEN 603 AND 658) AS prior_baskets,
       (count(DISTINCT basket_id) FILTER (WHERE day BETWEEN 603 AND 658) > 0
        AND count(DISTINCT basket_id) FILTER (WHERE day BETWEEN 659 AND 714) = 0) AS churned
FROM fact WHERE household_key IS NOT NULL GROUP BY household_key
"""

WEEK_OVER_WEEK_SALES_SQL = f"""
WITH {FACT_CTE},
w AS (SELECT week_no, CAST(sum(CAST(sales_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales
      FROM fact WHERE week_no IS NOT NULL GROUP BY week_no)
SELECT w.week_no, w.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL ELSE w.sales::DOUBLE / p.sales::DOUBLE - 1 END AS change
FROM w LEFT JOIN w p ON p.week_no = w.week_no - 1
"""

DEPARTMENT_PAIR_AFFINITY_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL}),
bd AS (SELECT DISTINCT f.basket_id, p.department FROM fact f JOIN p ON p.product_id = f.product_id
       WHERE f.basket_id IS NOT NULL AND p.department IS NOT NULL),
tot AS (SELECT count(DISTINCT basket_id) AS b FROM bd),
one AS (SELECT department, count(*) AS n FROM bd GROUP BY department)
SELECT x.department AS department_a, y.department AS department_b, count(*) AS baskets_both,
       count(*)::DOUBLE / any_value(tot.b) AS support,
       (count(*)::DOUBLE / any_value(tot.b))
         / ((any_value(oa.n)::DOUBLE / any_value(tot.b)) * (any_value(ob.n)::DOUBLE / any_value(tot.b))) AS lift
FROM bd x JOIN bd y ON x.basket_id = y.basket_id AND x.department < y.department
JOIN one oa ON oa.department = x.department JOIN one ob ON ob.department = y.department, tot
GROUP BY x.department, y.department
"""

STORE_BRAND_PIVOT_SQL = f"""
WITH {FACT_CTE}, p AS ({CLEAN_PRODUCT_SQL})
SELECT f.store_id,
  CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))) FILTER (WHERE p.brand = 'Private'), 0) AS DECIMAL(18,2))
    AS private_sales,
  CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))) FILTER (WHERE p.brand = 'National'), 0) AS DECIMAL(18,2))
    AS national_sales,
  CAST(coalesce(sum(CAST(f.sales_value AS DECIMAL(18,2))) FILTER (
    WHERE p.brand IS NULL OR p.brand NOT IN ('Private', 'National')), 0) AS DECIMAL(18,2)) AS other_sales
FROM fact f LEFT JOIN p ON p.product_id = f.product_id GROUP BY f.store_id
"""
