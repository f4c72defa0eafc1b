"""Declared schemas of the raw retail tables and the published fact.

Column order is the landed file order.  Identifiers are text (they may carry
leading zeros), days and times are integers, money is double at rest and is
summed as decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION_DATA = _struct(
    [
        ("household_key", S),
        ("basket_id", S),
        ("day", I),
        ("product_id", S),
        ("quantity", I),
        ("sales_value", D),
        ("store_id", S),
        ("retail_disc", D),
        ("trans_time", I),
        ("week_no", I),
        ("coupon_disc", D),
        ("coupon_match_disc", D),
    ]
)

CAMPAIGN_DESC = _struct([("description", S), ("campaign", S), ("start_day", I), ("end_day", I)])

CAMPAIGN_TABLE = _struct([("description", S), ("household_key", S), ("campaign", S)])

COUPON = _struct([("coupon_upc", S), ("product_id", S), ("campaign", S)])

COUPON_REDEMPT = _struct([("household_key", S), ("day", I), ("coupon_upc", S), ("campaign", S)])

HH_DEMOGRAPHIC = _struct(
    [
        ("age_desc", S),
        ("marital_status_code", S),
        ("income_desc", S),
        ("homeowner_desc", S),
        ("hh_comp_desc", S),
        ("household_size_desc", S),
        ("kid_category_desc", S),
        ("household_key", S),
    ]
)

PRODUCT = _struct(
    [
        ("product_id", S),
        ("manufacturer", S),
        ("department", S),
        ("brand", S),
        ("commodity_desc", S),
        ("sub_commodity_desc", S),
        ("curr_size_of_product", S),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "transaction_data": TRANSACTION_DATA,
    "campaign_desc": CAMPAIGN_DESC,
    "campaign_table": CAMPAIGN_TABLE,
    "coupon": COUPON,
    "coupon_redempt": COUPON_REDEMPT,
    "hh_demographic": HH_DEMOGRAPHIC,
    "product": PRODUCT,
}

LINE_COLUMNS = [f.name for f in TRANSACTION_DATA.fields]

FACT = T.StructType(
    list(TRANSACTION_DATA.fields)
    + [
        T.StructField("campaign", S, True),
        T.StructField("basket_with_disc", B, False),
        T.StructField("basket_with_camp", B, False),
    ]
)

FACT_COLUMNS = [f.name for f in FACT.fields]

# The four side tables published next to the fact.
SIDE_TABLES = ["campaign_desc", "campaign_table", "hh_demographic", "product"]

# Key columns of the per-table cleaning rules: (table, key, uniqueness required).
QUALITY_RULES: list[tuple[str, str, bool]] = [
    ("campaign_desc", "campaign", True),
    ("campaign_table", "campaign", False),
    ("hh_demographic", "household_key", True),
    ("product", "product_id", True),
    ("transaction_data", "day", False),
]

# First and last day of the purchase history.
FIRST_DAY = 1
LAST_DAY = 714


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. ``a STRING, b INT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
