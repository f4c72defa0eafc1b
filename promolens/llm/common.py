"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.session import new_work_dir

# A key is hot when it holds more than one in this many of all rows, so there
# are never more hot keys than this, whatever the size of the data.
HOT_KEYS = 1000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage where a result is used more than once: a lost executor
    costs a reread, not a recomputation, and the planner learns the real size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` packed and stored, each ``row`` with a number ``_row`` of its own, also where rows are alike."""
    return stored(df.select(packed(df), F.monotonically_increasing_id().alias("_row")), purpose)


def packed(df: DataFrame) -> Column:
    """All columns as one struct ``row``, where their names can't clash with those an operator needs."""
    return F.struct(*df.columns).alias("row")


def unpacked(df: DataFrame, **new: Column) -> DataFrame:
    """The fields of ``row`` with ``new`` columns, each in the place of a field of its name or else at the end."""
    fields = df.schema["row"].dataType.names
    added = (column.alias(name) for name, column in new.items() if name not in fields)
    return df.select(*(new.get(c, F.col("row")[c]).alias(c) for c in fields), *added)


def lookup(rows: DataFrame, facts: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with ``facts`` (one row per ``key``) that a hot key cannot slow down.

    ``count`` is the column of ``facts`` with the number of rows that hold the
    key.  Facts of the at most ``HOT_KEYS`` keys above a fixed share of all
    rows are broadcast; their rows are then dealt out by ``spread`` instead of
    by the key.  All other keys meet in an ordinary join.  ``facts`` is read
    three times, so pass a stored table; keys must not be null.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    values = [c for c in facts.columns if c not in (key, count)]
    is_hot = F.col(count) > total / HOT_KEYS
    hot = facts.filter(is_hot).select(key, F.lit(True).alias("_hot"), *(F.col(c).alias(f"_hot_{c}") for c in values))
    # Always 0, but not a constant: the planner would take that out of the join's keys, and hot rows would meet by key again.
    cold = facts.filter(~is_hot).select(key, (F.col(count) < 0).cast("int").alias("_slot"), *values)
    slot = F.when(F.col("_hot"), 1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20)).cast("int")).otherwise(0)
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_slot", slot).join(cold, [key, "_slot"], "left")
    return joined.select(
        *(joined[c] for c in rows.columns),
        *(F.when(F.col("_hot"), F.col(f"_hot_{c}")).otherwise(F.col(c)).alias(c) for c in values),
    )
