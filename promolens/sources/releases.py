"""Releases: the fact and its side tables, published in one step.

Tables are written to new folders and never changed afterwards.  A release is
a small manifest that names the folders its tables consist of, one for each day
of the fact.  It is written last, as a single file, so a reader finds either
the whole release or the one before, also when a write fails, and a query under
way goes on reading the files it began with.  Days outside a release's window
keep their folders; nothing is copied.

The manifest also holds a digest of each day's rows that doesn't depend on
their order.  Comparing it with the digests of a new fact tells which days are
out of date without reading the published one.

One job publishes at a time.  Folders of releases that no one reads any more
can be deleted by the rules of the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators.campaigns import check_window
from promolens.sources.published import FACT_TABLE

_MANIFEST = "table_name string, day int, path string, rows long, attributed long, digest decimal(38,0)"


@dataclass(frozen=True)
class Release:
    """What readers find: ``parts`` are the rows of the manifest."""

    root: str
    number: int
    parts: tuple[Row, ...]

    def row_count(self, table: str) -> int:
        return sum(part.rows for part in self.parts if part.table_name == table)

    def read(self, spark: SparkSession, table: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """One table of the release; of the fact, the days from ``lo`` to ``hi`` if given."""
        schema = schemas.FACT if table == FACT_TABLE else schemas.RAW_TABLES[table]
        folders = [
            f"{self.root}/{part.path}" for part in self.parts
            if part.table_name == table and (lo is None or part.day >= lo) and (hi is None or part.day <= hi)
        ]
        if not folders:
            return spark.createDataFrame([], schema)
        found = spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
        return found.select(*schema.fieldNames())


def current_release(spark: SparkSession, root: str) -> Release | None:
    """The release that readers find under ``root``, None before the first."""
    root = root.rstrip("/")
    try:
        manifests = spark.read.schema(f"{_MANIFEST}, release int").parquet(f"{root}/releases")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    number = manifests.agg(F.max("release")).first()[0]
    if number is None:
        return None
    return Release(root, number, tuple(manifests.filter(F.col("release") == number).drop("release").collect()))


def day_digests(fact: DataFrame) -> DataFrame:
    """``day, rows, attributed, digest`` of a fact.

    Days with the same rows have the same digest, however these are ordered.
    Repeated rows count each time; nulls equal nulls, and NaN equals NaN.
    """
    # The hash passes over nulls, so which columns are null is hashed as well.
    columns = [F.col(c) for c in schemas.FACT_COLUMNS if c != "day"]
    row = F.xxhash64(*columns, F.array(*(c.isNull() for c in columns)))
    return fact.groupBy("day").agg(
        F.count("*").alias("rows"), F.count("campaign").alias("attributed"), F.sum(row.cast("decimal(38,0)")).alias("digest")
    )


def _write_fact(spark: SparkSession, fact: DataFrame, root: str, version: str, by_day: bool) -> list[Row]:
    """Write a folder for each day of ``fact`` and describe it by what was stored."""
    base = f"{root}/{FACT_TABLE}"
    rows = fact.select(*schemas.FACT_COLUMNS)
    (rows if by_day else rows.hint("rebalance", "day")).write.partitionBy("day").parquet(f"{base}/version={version}")
    written = spark.read.schema(schemas.FACT).parquet(f"{base}/version={version}")
    path = F.concat(F.lit(f"{FACT_TABLE}/version={version}/day="), "day")
    return day_digests(written).select(F.lit(FACT_TABLE).alias("table_name"), "day", path.alias("path"), "rows", "attributed", "digest").collect()


def _write_side_table(spark: SparkSession, name: str, rows: DataFrame, root: str, version: str) -> Row:
    path = f"{name}/version={version}"
    rows.write.parquet(f"{root}/{path}")
    count = spark.read.schema(rows.schema).parquet(f"{root}/{path}").count()
    return Row(table_name=name, day=None, path=path, rows=count, attributed=None, digest=None)


def _switch(spark: SparkSession, root: str, before: Release | None, parts: list[Row]) -> Release:
    """Make ``parts`` the release that readers find."""
    number = before.number + 1 if before else 1
    manifest = spark.createDataFrame([tuple(part) for part in parts], _MANIFEST)
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/releases/release={number}")
    return Release(root, number, tuple(parts))


def publish_release(
    spark: SparkSession, fact: DataFrame, side_tables: Mapping[str, DataFrame], root: str, lo: int, hi: int,
    by_day: bool = False,
) -> Release:
    """Publish ``fact`` for the days ``lo`` to ``hi`` and all ``side_tables`` together.

    Days of the window without rows disappear; days outside it stay.  If any
    write fails, the error is raised and readers keep finding the release before.
    ``by_day`` says that the rows of a day are together in ``fact`` already.
    """
    check_window(lo, hi)
    root, version = root.rstrip("/"), uuid.uuid4().hex
    before = current_release(spark, root)
    parts = _write_fact(spark, fact.where(F.col("day").between(lo, hi)), root, version, by_day)
    parts += [_write_side_table(spark, name, rows, root, version) for name, rows in side_tables.items()]
    kept = [p for p in before.parts if p.table_name == FACT_TABLE and not lo <= p.day <= hi] if before else []
    return _switch(spark, root, before, kept + parts)


def restate_changed_days(
    spark: SparkSession, fact: DataFrame, root: str, lo: int, hi: int, by_day: bool = False
) -> DataFrame:
    """Replace the published days from ``lo`` to ``hi`` that differ from ``fact``, and no others.

    Returns ``day, rows_before, rows_after, attributed_before, attributed_after``
    for each of them.  Nothing is written if all days are up to date.
    For ``by_day`` see :func:`publish_release`.
    """
    check_window(lo, hi)
    root = root.rstrip("/")
    before = current_release(spark, root)
    if before is None:
        raise ValueError(f"nothing is published under {root}")
    fact = fact.where(F.col("day").between(lo, hi))
    old = {p.day: p for p in before.parts if p.table_name == FACT_TABLE and lo <= p.day <= hi}
    new = {r.day: r for r in day_digests(fact).collect()}  # a row for each day
    facts = lambda r: (r.rows, r.attributed, r.digest) if r else (0, 0, None)
    stale = sorted(day for day in old.keys() | new.keys() if facts(old.get(day)) != facts(new.get(day)))
    if stale:
        parts = _write_fact(spark, fact.where(F.col("day").isin(stale)), root, uuid.uuid4().hex, by_day)
        _switch(spark, root, before, [p for p in before.parts if p.day not in stale] + parts)
    changes = [(day, *(facts(side.get(day))[i] for i in (0, 1) for side in (old, new))) for day in stale]
    return spark.createDataFrame(
        changes, "day int, rows_before long, rows_after long, attributed_before long, attributed_after long"
    )
