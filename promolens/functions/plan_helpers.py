"""Plan fragments reused across operators: skew-safe top-k, keep-one-row-per-key, and an exact distributed rank count.

Each one is written so that no single task or the driver ever holds an
unbounded group: hot keys are pre-aggregated map-side or spread with a salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import shared_dir


def first_per_key(df: DataFrame, key: str | Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the first when sorted by ``order_cols`` ascending,
    nulls last, by code point for text.

    Uses ``min`` over a struct, a partial aggregate: a key that holds a third
    of the rows collapses map-side to one candidate per task before the
    shuffle, unlike a window that would sort the whole key in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts: list[Column] = []
    for i, c in enumerate(order_cols):
        parts.append(F.col(c).isNull().alias(f"_n{i}"))
        parts.append(F.col(c).alias(f"_v{i}"))
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*parts, F.struct(*[F.col(c) for c in payload]).alias("_row"))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(*df.columns)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_cols: Sequence[str],
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Two passes: rows are first cut to ``k`` per (group, salt), with the salt
    a hash of ``tie_cols``, so a huge group is spread over many tasks; the
    survivors (at most ``k * salt_buckets`` per group) are ranked again.
    ``order`` must be a total order for the result to be deterministic.
    """
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in tie_cols])) % F.lit(salt_buckets)).alias("_salt")
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def count_strictly_below(df: DataFrame, value_col: str, out_col: str, partitions: int = 64) -> DataFrame:
    """Adds ``out_col``: the number of rows of ``df`` whose ``value_col`` is
    strictly smaller than this row's (nulls are never counted nor counted
    against).

    Exact and distributed: a histogram of distinct values is range
    partitioned, checkpointed to the shared folder (so both uses below see the
    same partitioning), prefix-summed inside each partition, and offset by the
    totals of earlier partitions, of which there are only ``partitions``.
    """
    shared_dir(df.sparkSession)
    hist = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = hist.repartitionByRange(partitions, value_col).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("_cnt").alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    local = Window.partitionBy("_pid").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        ranged.withColumn("_below_local", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
        .join(F.broadcast(offsets), "_pid")
        .select(value_col, (F.col("_below_local") + F.col("_off")).cast("long").alias(out_col))
    )
    return df.join(below, value_col, "left")


def count_strictly_below_by(
    df: DataFrame, group_col: str, value_col: str, out_col: str, partitions: int = 64
) -> DataFrame:
    """Like :func:`count_strictly_below`, but counting only rows of the same
    ``group_col`` (several rankings in one pass)."""
    shared_dir(df.sparkSession)
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranged = hist.repartitionByRange(partitions, group_col, value_col).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid", group_col).agg(F.sum("_cnt").alias("_tot"))
    # At most partitions x groups rows.
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).select(
        "_pid", group_col, "_off"
    )
    local = Window.partitionBy("_pid", group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        ranged.withColumn("_below_local", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
        .join(F.broadcast(offsets), ["_pid", group_col])
        .select(group_col, value_col, (F.col("_below_local") + F.col("_off")).cast("long").alias(out_col))
    )
    return df.join(below, [group_col, value_col], "left")
