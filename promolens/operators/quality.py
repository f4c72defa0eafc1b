"""Key cleaning: drop null keys, keep one row per key, audit what changed.

Cleaning is lazy: the cleaned tables are plans, and the audit is a separate
small DataFrame of counts, so nothing is collected to decide whether to clean.
Nulls are removed before duplicates.  The surviving row of a repeated key is
the first when its rows are sorted by the remaining columns in file order,
ascending by code point with nulls last, so reruns keep the same row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens import schemas
from promolens.functions.plan_helpers import first_per_key


def drop_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is not null, and a one-row report ``removed_rows``.

    Empty or blank keys are not null and stay; repeated rows stay.
    """
    kept = df.where(F.col(key).isNotNull())
    report = df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("removed_rows"))
    return kept, report


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys seen on more than one row, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def drop_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row per ``key`` and the keys that were repeated.

    Keys compare as exact text.  Applied to its own output it changes nothing.
    """
    order_cols = [c for c in df.columns if c != key]
    return first_per_key(df, key, order_cols), repeated_keys(df, key)


def clean_table(df: DataFrame, key: str, unique: bool) -> DataFrame:
    """One table under its key rule: null keys removed, then (with
    ``unique``) one row per key."""
    no_nulls = df.where(F.col(key).isNotNull())
    return first_per_key(no_nulls, key, [c for c in df.columns if c != key]) if unique else no_nulls


@dataclass(frozen=True)
class CleanTables:
    """Cleaned tables and the audit of the rules that produced them."""

    tables: dict[str, DataFrame]
    audit: DataFrame


def apply_quality_rules(raw: dict[str, DataFrame], rules=schemas.QUALITY_RULES) -> CleanTables:
    """Apply the per-table key rules and return cleaned tables plus an audit.

    ``rules`` lists (table, key column, uniqueness required).  Tables without a
    rule pass through unchanged.  The audit has one row per rule: table_name,
    key_column, rows_in, null_rows, repeated_keys, rows_out.
    """
    cleaned = dict(raw)
    audits = []
    for table, key, unique in rules:
        if table not in raw:
            continue
        df = raw[table]
        out = clean_table(df, key, unique)
        # One grouped pass gives every count: rows per key value, null included.
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias("_repeated"),
            F.count_if(F.col(key).isNotNull()).cast("long").alias("_distinct"),
        )
        if unique:
            row = stats.select(
                "rows_in", "null_rows", F.col("_repeated").alias("repeated_keys"), F.col("_distinct").alias("rows_out")
            )
        else:
            row = stats.select(
                "rows_in",
                "null_rows",
                F.lit(0).cast("long").alias("repeated_keys"),
                (F.col("rows_in") - F.col("null_rows")).alias("rows_out"),
            )
        audits.append(
            row.select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                "rows_in",
                "null_rows",
                "repeated_keys",
                "rows_out",
            )
        )
        cleaned[table] = out
    audit = audits[0]
    for a in audits[1:]:
        audit = audit.unionByName(a)
    return CleanTables(cleaned, audit)


# Key profiled for each raw table by :func:`key_quality_profile`.
PROFILED_KEYS: list[tuple[str, str]] = [
    ("transaction_data", "basket_id"),
    ("campaign_desc", "campaign"),
    ("campaign_table", "household_key"),
    ("coupon", "coupon_upc"),
    ("coupon_redempt", "household_key"),
    ("hh_demographic", "household_key"),
    ("product", "product_id"),
]


def _row_digest(df: DataFrame) -> list[Column]:
    """128 bits that tell rows apart, nulls equal to nulls."""
    # A hash passes over nulls, so where they stand is hashed as well.
    fields = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*fields).alias("_digest"), F.xxhash64(F.lit(1), *fields).alias("_digest2")]


def key_quality_profile(raw: dict[str, DataFrame], keys=PROFILED_KEYS) -> DataFrame:
    """Null, distinct, repeated keys and identical rows per raw table.

    Read-only: nothing is cleaned.  ``identical_rows`` is rows minus distinct
    rows, with nulls equal to nulls.  Each table is reduced by two grouped
    aggregations, one per key and one per whole row.  Both start from the table
    itself, where a key's rows often stand together and are combined before
    they are shuffled; whole rows are told apart by a digest of 128 bits, so
    that no row is shuffled whole.
    """
    parts = []
    for table, key in keys:
        df = raw[table]
        different = df.select(*_row_digest(df)).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        row = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
            F.count_if(F.col(key).isNotNull()).cast("long").alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("long").alias("repeated_keys"),
        ).crossJoin(different).select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            "rows",
            "null_keys",
            "distinct_keys",
            "repeated_keys",
            (F.col("rows") - F.col("_distinct")).cast("long").alias("identical_rows"),
        )
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the raw tables.

DROP_NULL_KEYS_SQL = "SELECT * FROM product WHERE product_id IS NOT NULL"

# First row per product id by the remaining columns, nulls last.
DROP_DUPLICATE_KEYS_SQL = """
SELECT product_id, manufacturer, department, brand, commodity_desc, sub_commodity_desc, curr_size_of_product
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        manufacturer NULLS LAST, department NULLS LAST, brand NULLS LAST, commodity_desc NULLS LAST,
        sub_commodity_desc NULLS LAST, curr_size_of_product NULLS LAST) AS rn
      FROM product WHERE product_id IS NOT NULL) WHERE rn = 1
"""


def _audit_sql(table: str, key: str, unique: bool) -> str:
    repeated = (
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1))"
        if unique
        else "0"
    )
    rows_out = f"count(DISTINCT {key})" if unique else f"count({key})"
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows_in, "
        f"count(*) FILTER (WHERE {key} IS NULL) AS null_rows, {repeated} AS repeated_keys, "
        f"{rows_out} AS rows_out FROM {table}"
    )


APPLY_QUALITY_RULES_SQL = "\nUNION ALL\n".join(_audit_sql(t, k, u) for t, k, u in schemas.QUALITY_RULES)


def _profile_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows, "
        f"count(*) FILTER (WHERE {key} IS NULL) AS null_keys, count(DISTINCT {key}) AS distinct_keys, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
        f"HAVING count(*) > 1)) AS repeated_keys, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS identical_rows FROM {table}"
    )


KEY_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, k) for t, k in PROFILED_KEYS)
