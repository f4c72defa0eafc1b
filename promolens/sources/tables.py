"""Reading the raw retail tables.

Every table is read with its declared schema, so a file whose columns drift
fails at the scan instead of flowing on with guessed types.  Parquet is the
default format; the CSV readers in :mod:`promolens.sources.delimited` cover
landed text files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promolens import schemas


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under ``root`` (``<root>/<name>.parquet``), declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class RetailTables:
    """The seven raw tables of one data set, as lazy DataFrames."""

    transaction_data: DataFrame
    campaign_desc: DataFrame
    campaign_table: DataFrame
    coupon: DataFrame
    coupon_redempt: DataFrame
    hh_demographic: DataFrame
    product: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.RAW_TABLES}


def load_tables(spark: SparkSession, root: str) -> RetailTables:
    """All seven raw tables under ``root``; nothing is read until an action."""
    return RetailTables(**{name: read_table(spark, root, name) for name in schemas.RAW_TABLES})
