"""Data checks on the raw tables and the fact.

Each check is read-only and returns a small report.  They are grouped
aggregations, so every hot key collapses map-side before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolens import schemas
from promolens.functions.columns import is_coupon_line, normalise_label, normalise_label_sql, week_of_day
from promolens.operators.baskets import ENRICHED_TRANSACTIONS_SQL
from promolens.operators.campaigns import CLEAN_CAMPAIGN_DESC_SQL, COUPON_LINE_SQL

# Reasons a purchase line is set aside, in order of precedence.
INVALID_LINE_REASONS = [
    ("day", "null_day"),
    ("basket_id", "null_basket_id"),
    ("household_key", "null_household_key"),
    ("product_id", "null_product_id"),
]


def invalid_reason() -> F.Column:
    """The first reason that applies to a line, or null for a valid line."""
    expr = None
    for column, reason in INVALID_LINE_REASONS:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def quarantine_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchase lines into (valid, quarantined-with-reason).

    Together they equal the input as a bag; discounts never invalidate a line.
    """
    tagged = lines.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def repeated_line_report(lines: DataFrame) -> DataFrame:
    """Purchase lines occurring more than once, identical in every column
    (nulls equal, NaN equal, -0.0 distinct from 0.0), with their count."""
    doubles = [f.name for f in lines.schema.fields if isinstance(f.dataType, T.DoubleType)]
    # Grouping folds -0.0 into 0.0: one number beside the columns says which of them were -0.0.
    negative_zero = lambda c: F.coalesce(F.when(F.col(c) == 0, F.col(c).cast("string") == "-0.0"), F.lit(False))
    marks = sum((F.when(negative_zero(c), 1 << i).otherwise(0) for i, c in enumerate(doubles)), F.lit(0))
    grouped = lines.withColumn("_marks", marks).groupBy(*lines.columns, "_marks").agg(F.count(F.lit(1)).alias("occurrences"))
    restored = {c: F.when(F.col("_marks").bitwiseAND(1 << i) > 0, F.lit(-0.0)).otherwise(F.col(c)) for i, c in enumerate(doubles)}
    return grouped.where(F.col("occurrences") > 1).withColumns(restored).select(*lines.columns, "occurrences")


def day_week_consistency(lines: DataFrame, first_day: int = 1, last_day: int = 714) -> DataFrame:
    """Lines with null days, days outside the history, null weeks and weeks
    that disagree with their day."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("day").isNull()).cast("long").alias("null_day"),
        F.count_if(F.col("day").isNotNull() & ~F.col("day").between(first_day, last_day))
        .cast("long")
        .alias("day_out_of_range"),
        F.count_if(F.col("week_no").isNull()).cast("long").alias("null_week"),
        F.count_if(
            F.col("day").isNotNull() & F.col("week_no").isNotNull() & (F.col("week_no") != week_of_day("day"))
        )
        .cast("long")
        .alias("week_mismatch"),
    )


def campaign_interval_anomalies(campaign_desc: DataFrame) -> DataFrame:
    """Raw campaign rows with a null key, a repeated key, a missing bound or a
    reversed interval; one row per row and problem."""
    counts = (
        campaign_desc.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    tagged = campaign_desc.join(counts, "campaign", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("campaign").isNull(), F.lit("null_campaign")),
            F.when(F.col("_rows") > 1, F.lit("repeated_campaign")),
            F.when(F.col("start_day").isNull() | F.col("end_day").isNull(), F.lit("null_bound")),
            F.when(F.col("start_day") > F.col("end_day"), F.lit("reversed")),
        )
    )
    return tagged.select(
        "description", "campaign", "start_day", "end_day", F.explode(problems).alias("problem")
    )


LABEL_COLUMNS = [c for c in schemas.HH_DEMOGRAPHIC.fieldNames() if c != "household_key"]


def label_variants_profile(hh_demographic: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Profile labels spelled several ways that differ only in case or spacing."""
    melted = hh_demographic.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
        ).alias("_l")
    ).select("_l.column_name", "_l.raw")
    spelled = (
        melted.where(F.col("raw").isNotNull())
        .withColumn("normal_form", normalise_label("raw"))
        .where(F.col("normal_form").isNotNull())
        .groupBy("column_name", "normal_form", "raw")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        spelled.groupBy("column_name", "normal_form")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("long").alias("rows"))
        .where(F.col("spellings") > 1)
    )


def basket_consistency_check(lines: DataFrame) -> DataFrame:
    """Baskets whose lines disagree on household, day, store or time (a null
    counts as a value)."""

    def distinct_with_null(c: str) -> F.Column:
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("long")

    return (
        lines.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(
            distinct_with_null("household_key").alias("households"),
            distinct_with_null("day").alias("days"),
            distinct_with_null("store_id").alias("stores"),
            distinct_with_null("trans_time").alias("times"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where((F.col("households") > 1) | (F.col("days") > 1) | (F.col("stores") > 1) | (F.col("times") > 1))
    )


def fact_invariant_check(fact: DataFrame, lines: DataFrame, lo: int = 1, hi: int = 714) -> DataFrame:
    """Violation counts of the fact's invariants; all zero for a correct fact,
    and ``rows`` equal to ``source_rows``."""
    per_basket = (
        fact.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(
            (F.count_distinct("basket_with_disc") > 1).alias("_mixed_disc"),
            (F.count_distinct("basket_with_camp") > 1).alias("_mixed_camp"),
        )
        .agg(
            F.count_if("_mixed_disc").cast("long").alias("mixed_disc_baskets"),
            F.count_if("_mixed_camp").cast("long").alias("mixed_camp_baskets"),
        )
    )
    line_checks = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("basket_with_camp") & ~F.col("basket_with_disc")).cast("long").alias("camp_without_disc"),
        F.count_if(F.col("campaign").isNotNull() & ~is_coupon_line("coupon_disc"))
        .cast("long")
        .alias("campaign_on_plain_line"),
        F.count_if(F.col("basket_with_disc").isNull() | F.col("basket_with_camp").isNull())
        .cast("long")
        .alias("null_flags"),
        F.lit(1).alias("_k"),
    )
    source = lines.where(F.col("day").between(lo, hi)).agg(
        F.count(F.lit(1)).alias("source_rows"), F.lit(1).alias("_k")
    )
    return (
        line_checks.join(source, "_k")
        .join(per_basket.withColumn("_k", F.lit(1)), "_k")
        .select(
            "rows",
            "source_rows",
            "mixed_disc_baskets",
            "mixed_camp_baskets",
            "camp_without_disc",
            "campaign_on_plain_line",
            "null_flags",
        )
    )


DISCOUNT_COLUMNS = ["retail_disc", "coupon_disc", "coupon_match_disc"]


def discount_sign_profile(lines: DataFrame, columns: list[str] = DISCOUNT_COLUMNS) -> DataFrame:
    """Lines per discount column by sign, zero (either sign), null and NaN.

    One pass over the lines computes every count; the single result row is
    then turned into one row per column.
    """
    measures = []
    for c in columns:
        v = F.col(c)
        real = v.isNotNull() & ~F.isnan(v)
        measures += [
            F.count_if(real & (v < 0)).cast("long").alias(f"{c}__negative"),
            F.count_if(real & (v == 0)).cast("long").alias(f"{c}__zero"),
            F.count_if(real & (v > 0)).cast("long").alias(f"{c}__positive"),
            F.count_if(v.isNull()).cast("long").alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & F.isnan(v)).cast("long").alias(f"{c}__nans"),
        ]
    kinds = ["negative", "zero", "positive", "nulls", "nans"]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in kinds])
            for c in columns
        ]
    )
    return lines.agg(*measures).select(F.inline(rows))


# (check name, referencing table, its column, referenced table, its key)
ORPHAN_CHECKS = [
    ("line_product", "transaction_data", "product_id", "product", "product_id"),
    ("line_household_profile", "transaction_data", "household_key", "hh_demographic", "household_key"),
    ("target_campaign", "campaign_table", "campaign", "campaign_desc", "campaign"),
    ("coupon_campaign", "coupon", "campaign", "campaign_desc", "campaign"),
    ("redemption_campaign", "coupon_redempt", "campaign", "campaign_desc", "campaign"),
    ("redemption_code", "coupon_redempt", "coupon_upc", "coupon", "coupon_upc"),
]


def orphan_references(raw: dict[str, DataFrame], clean: dict[str, DataFrame], checks=ORPHAN_CHECKS) -> DataFrame:
    """References that point at nothing in the cleaned dimension.

    Referencing rows are first reduced to (value, rows) so the anti-join
    carries distinct values, not rows; null references are not checked.
    """
    parts = []
    for name, table, column, dim, key in checks:
        refs = (
            raw[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        known = clean[dim].where(F.col(key).isNotNull()).select(F.col(key).alias("_v")).distinct()
        flagged = refs.join(known.withColumn("_known", F.lit(True)), "_v", "left")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
                .cast("long")
                .alias("orphan_rows"),
                F.count_if(F.col("_known").isNull()).cast("long").alias("orphan_keys"),
            ).select(F.lit(name).alias("check_name"), "rows_checked", "orphan_rows", "orphan_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables.

LINE_COLUMNS_SQL = ", ".join(schemas.LINE_COLUMNS)

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT {LINE_COLUMNS_SQL},
  CASE WHEN day IS NULL THEN 'null_day' WHEN basket_id IS NULL THEN 'null_basket_id'
       WHEN household_key IS NULL THEN 'null_household_key' ELSE 'null_product_id' END AS reason
FROM transaction_data
WHERE day IS NULL OR basket_id IS NULL OR household_key IS NULL OR product_id IS NULL
"""

REPEATED_LINE_REPORT_SQL = f"""
SELECT {LINE_COLUMNS_SQL}, count(*) AS occurrences FROM (
  SELECT *, CAST(sales_value AS VARCHAR) AS s1, CAST(retail_disc AS VARCHAR) AS s2, CAST(coupon_disc AS VARCHAR) AS s3,
         CAST(coupon_match_disc AS VARCHAR) AS s4
  FROM transaction_data)
GROUP BY household_key, basket_id, day, product_id, quantity, store_id, trans_time, week_no,
         s1, s2, s3, s4, sales_value, retail_disc, coupon_disc, coupon_match_disc
HAVING count(*) > 1
"""

DAY_WEEK_CONSISTENCY_SQL = """
SELECT count(*) AS lines, count(*) FILTER (WHERE day IS NULL) AS null_day,
       count(*) FILTER (WHERE day IS NOT NULL AND day NOT BETWEEN 1 AND 714) AS day_out_of_range,
       count(*) FILTER (WHERE week_no IS NULL) AS null_week,
       count(*) FILTER (WHERE day IS NOT NULL AND week_no IS NOT NULL
                        AND week_no <> CAST(floor((day - 1) / 7) + 1 AS INTEGER)) AS week_mismatch
FROM transaction_data
"""

CAMPAIGN_INTERVAL_ANOMALIES_SQL = """
SELECT description, campaign, start_day, end_day, 'null_campaign' AS problem FROM campaign_desc WHERE campaign IS NULL
UNION ALL
SELECT description, campaign, start_day, end_day, 'repeated_campaign' FROM campaign_desc c
WHERE (SELECT count(*) FROM campaign_desc d WHERE d.campaign = c.campaign) > 1
UNION ALL
SELECT description, campaign, start_day, end_day, 'null_bound' FROM campaign_desc
WHERE start_day IS NULL OR end_day IS NULL
UNION ALL
SELECT description, campaign, start_day, end_day, 'reversed' FROM campaign_desc WHERE start_day > end_day
"""

LABEL_VARIANTS_PROFILE_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw FROM hh_demographic" for c in LABEL_COLUMNS)
    + f"), n AS (SELECT column_name, raw, {normalise_label_sql('raw')} AS normal_form FROM m WHERE raw IS NOT NULL)"
    + """
SELECT column_name, normal_form, count(DISTINCT raw) AS spellings, count(*) AS rows
FROM n WHERE normal_form IS NOT NULL GROUP BY column_name, normal_form HAVING count(DISTINCT raw) > 1
"""
)

BASKET_CONSISTENCY_CHECK_SQL = """
WITH b AS (
  SELECT basket_id,
    count(DISTINCT household_key) + max(CASE WHEN household_key IS NULL THEN 1 ELSE 0 END) AS households,
    count(DISTINCT day) + max(CASE WHEN day IS NULL THEN 1 ELSE 0 END) AS days,
    count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS stores,
    count(DISTINCT trans_time) + max(CASE WHEN trans_time IS NULL THEN 1 ELSE 0 END) AS times,
    count(*) AS lines
  FROM transaction_data WHERE basket_id IS NOT NULL GROUP BY basket_id)
SELECT * FROM b WHERE households > 1 OR days > 1 OR stores > 1 OR times > 1
"""

FACT_INVARIANT_CHECK_SQL = f"""
WITH fact AS ({ENRICHED_TRANSACTIONS_SQL}),
b AS (SELECT basket_id, count(DISTINCT basket_with_disc) > 1 AS md, count(DISTINCT basket_with_camp) > 1 AS mc
      FROM fact WHERE basket_id IS NOT NULL GROUP BY basket_id)
SELECT (SELECT count(*) FROM fact) AS rows,
       (SELECT count(*) FROM transaction_data WHERE day BETWEEN 1 AND 714) AS source_rows,
       (SELECT count(*) FROM b WHERE md) AS mixed_disc_baskets,
       (SELECT count(*) FROM b WHERE mc) AS mixed_camp_baskets,
       (SELECT count(*) FROM fact WHERE basket_with_camp AND NOT basket_with_disc) AS camp_without_disc,
       (SELECT count(*) FROM fact WHERE campaign IS NOT NULL AND NOT coalesce({COUPON_LINE_SQL}, false))
         AS campaign_on_plain_line,
       (SELECT count(*) FROM fact WHERE basket_with_disc IS NULL OR basket_with_camp IS NULL) AS null_flags
"""

DISCOUNT_SIGN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} < 0) AS negative,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} = 0) AS zero,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} > 0) AS positive,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({c})) AS nans
FROM transaction_data"""
    for c in DISCOUNT_COLUMNS
)

ORPHAN_REFERENCES_SQL = f"""
WITH d AS ({CLEAN_CAMPAIGN_DESC_SQL})
SELECT 'line_product' AS check_name, count(*) AS rows_checked,
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL))
    AS orphan_keys
FROM transaction_data WHERE product_id IS NOT NULL
UNION ALL
SELECT 'line_household_profile', count(*),
  count(*) FILTER (WHERE household_key NOT IN (SELECT household_key FROM hh_demographic WHERE household_key IS NOT NULL)),
  count(DISTINCT household_key) FILTER (WHERE household_key NOT IN (
    SELECT household_key FROM hh_demographic WHERE household_key IS NOT NULL))
FROM transaction_data WHERE household_key IS NOT NULL
UNION ALL
SELECT 'target_campaign', count(*), count(*) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d)),
  count(DISTINCT campaign) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d))
FROM campaign_table WHERE campaign IS NOT NULL
UNION ALL
SELECT 'coupon_campaign', count(*), count(*) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d)),
  count(DISTINCT campaign) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d))
FROM coupon WHERE campaign IS NOT NULL
UNION ALL
SELECT 'redemption_campaign', count(*), count(*) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d)),
  count(DISTINCT campaign) FILTER (WHERE campaign NOT IN (SELECT campaign FROM d))
FROM coupon_redempt WHERE campaign IS NOT NULL
UNION ALL
SELECT 'redemption_code', count(*),
  count(*) FILTER (WHERE coupon_upc NOT IN (SELECT coupon_upc FROM coupon WHERE coupon_upc IS NOT NULL)),
  count(DISTINCT coupon_upc) FILTER (WHERE coupon_upc NOT IN (SELECT coupon_upc FROM coupon WHERE coupon_upc IS NOT NULL))
FROM coupon_redempt WHERE coupon_upc IS NOT NULL
"""
