"""The published zone: a day-partitioned fact refreshed by window, and side
tables replaced whole.

The fact is Parquet (or delimited text) partitioned by ``day``.  A refresh writes the window's
rows with dynamic partition overwrite, so only the days present in the new
rows are replaced and all other days stay.  Window days that used to have
rows and now have none are overwritten through the catalog with an empty
partition, which makes Spark remove that day.  Rerunning a window rewrites
the same days with the same rows, so a run stopped part-way is repaired by
running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from promolens import schemas
from promolens.operators.campaigns import check_window
from promolens.sources.catalog import create_zone, register_csv_table, register_data_table
from promolens.sources.delimited import CSV_OPTIONS, CSV_READ_OPTIONS, ROWS_PER_FILE, typed_csv_scan, write_csv

FACT_TABLE = "transaction_data"
TEXT_FACT_OPTIONS = {**CSV_READ_OPTIONS, "enforceSchema": "false"}


def _existing_days(spark: SparkSession, table: str, lo: int, hi: int) -> set[int]:
    """Days in [lo, hi] that have a partition of ``table`` (catalog metadata)."""
    days = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        if value.lstrip("-").isdigit() and lo <= int(value) <= hi:
            days.add(int(value))
    return days


def refresh_fact_window(
    spark: SparkSession, fact: DataFrame, fact_path: str, lo: int, hi: int, zone: str = "prod", text: bool = False,
    by_day: bool = False,
) -> int:
    """Replace the published fact's days in [lo, hi] with the rows of ``fact``,
    as Parquet or, with ``text``, as compressed delimited text with headers.

    ``fact`` must hold only rows of the window.  Returns the number of rows
    written.  The days written are observed during the write itself, so the
    fact is computed once.  Rows are gathered by day before the write, so a
    day has few files; one too large for a task is still split.  ``by_day``
    says that the rows of a day are together already.
    """
    check_window(lo, hi)
    create_zone(spark, zone)
    table = f"`{zone}`.`{FACT_TABLE}`"
    observed = Observation("written")
    rows = fact.select(*schemas.FACT_COLUMNS).where(F.col("day").between(lo, hi))
    rows = rows.observe(observed, F.collect_set("day").alias("days"), F.count(F.lit(1)).alias("rows"))
    writer = (
        (rows if by_day else rows.hint("rebalance", "day")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
    )
    if text:
        writer.options(**CSV_OPTIONS, compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(fact_path)
        form = {"using": "csv", "options": TEXT_FACT_OPTIONS}
    else:
        writer.parquet(fact_path)
        form = {}
    metrics = observed.get
    register_data_table(spark, zone, FACT_TABLE, schemas.FACT, fact_path, ["day"], **form)
    written_days = set(metrics.get("days") or [])
    emptied = sorted(_existing_days(spark, table, lo, hi) - written_days)
    if emptied:
        data_cols = [f for f in schemas.FACT.fields if f.name != "day"]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString().upper()}) AS `{f.name}`" for f in data_cols)
        for day in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day={int(day)}) SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (day={d})" for d in emptied))
    return int(metrics.get("rows") or 0)


def read_fact_window(spark: SparkSession, fact_path: str, lo: int, hi: int) -> DataFrame:
    """Published fact rows with lo <= day <= hi, in fact column order.

    The day filter is a partition filter, so only those days' folders are
    listed and read.  ``lo > hi`` gives no rows.
    """
    return (
        spark.read.schema(schemas.FACT)
        .parquet(fact_path)
        .where(F.col("day").between(lo, hi))
        .select(*schemas.FACT_COLUMNS)
    )


def read_text_fact(spark: SparkSession, fact_path: str, lo: int, hi: int) -> DataFrame:
    """The same for a fact published as delimited text."""
    in_files = type(schemas.FACT)([f for f in schemas.FACT.fields if f.name != "day"])
    fact = spark.read.schema(in_files).options(**TEXT_FACT_OPTIONS).csv(fact_path)
    return fact.where(F.col("day").between(lo, hi)).select(*schemas.FACT_COLUMNS)


def publish_summary(spark: SparkSession, summary: DataFrame, name: str, prod_root: str, zone: str = "prod") -> DataFrame:
    """Write a summary table to ``<prod_root>/<name>``, register it and read it back."""
    path = f"{prod_root.rstrip('/')}/{name}"
    summary.write.mode("overwrite").parquet(path)
    create_zone(spark, zone)
    register_data_table(spark, zone, name, summary.schema, path)
    return spark.read.schema(summary.schema).parquet(path)


def preview_side_tables(spark: SparkSession, prod_root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each published side table, by key and then by
    the other columns: table_name, row_no and the row's ``fields`` as text."""
    keys = {table: key for table, key, _ in schemas.QUALITY_RULES}
    out = None
    for name in schemas.SIDE_TABLES:
        rows = typed_csv_scan(spark, f"{prod_root.rstrip('/')}/{name}", schemas.RAW_TABLES[name])
        order = [F.col(c).asc_nulls_last() for c in [keys[name], *(c for c in rows.columns if c != keys[name])]]
        # The window numbers only the n rows that the limit leaves.
        first = rows.orderBy(*order).limit(n).select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(*order)).alias("row_no"),
            F.array(*(F.col(c).cast("string") for c in rows.columns)).alias("fields"),
        )
        out = first if out is None else out.unionByName(first)
    return out


@dataclass(frozen=True)
class WriteStatus:
    table_name: str
    status: str
    row_count: int
    error: str | None = None


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], prod_root: str, zone: str | None = None
) -> list[WriteStatus]:
    """Write each table as delimited text with a header to
    ``<prod_root>/<name>``, replacing what was there.

    Every table is attempted even if another fails.  The row count is
    observed during the write.  With ``zone`` each written table is also
    registered in that namespace.
    """
    statuses = []
    for name, df in tables.items():
        path = f"{prod_root.rstrip('/')}/{name}"
        observed = Observation(f"publish_{name}")
        try:
            write_csv(df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
            count = int(observed.get.get("rows") or 0)
            if zone:
                create_zone(spark, zone)
                register_csv_table(spark, zone, name, df.schema, path)
            statuses.append(WriteStatus(name, "ok", count))
        except Exception as exc:
            statuses.append(WriteStatus(name, "failed", 0, str(exc)))
    return statuses


def status_frame(spark: SparkSession, statuses: list[WriteStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.table_name, s.status, s.row_count) for s in statuses],
        "table_name string, status string, row_count bigint",
    )


def raise_on_failure(statuses: list[WriteStatus]) -> None:
    failed = [s for s in statuses if s.status != "ok"]
    if failed:
        detail = "; ".join(f"{s.table_name}: {s.error}" for s in failed)
        raise RuntimeError(f"{len(failed)} write(s) failed: {detail}")


def register_prod_tables(spark: SparkSession, prod_root: str, zone: str = "prod") -> DataFrame:
    """Register the published fact (partitions discovered) and the four side
    tables.  Returns table_name, row_count (through the catalog) and
    partitions (distinct days of the fact; 0 for side tables)."""
    create_zone(spark, zone)
    root = prod_root.rstrip("/")
    register_data_table(spark, zone, FACT_TABLE, schemas.FACT, f"{root}/{FACT_TABLE}", ["day"])
    for name in schemas.SIDE_TABLES:
        register_csv_table(spark, zone, name, schemas.RAW_TABLES[name], f"{root}/{name}")
    fact = spark.table(f"`{zone}`.`{FACT_TABLE}`")
    parts = [
        fact.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("day").cast("int").alias("partitions")
        ).select(F.lit(FACT_TABLE).alias("table_name"), "row_count", "partitions")
    ]
    for name in schemas.SIDE_TABLES:
        parts.append(
            spark.table(f"`{zone}`.`{name}`")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(0).alias("partitions"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
