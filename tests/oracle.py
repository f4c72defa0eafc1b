"""Comparing a Spark result with a DuckDB check query as bags of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from promolens.schemas import RAW_TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else f"{x:+030.6f}") for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_bag(df, con, sql: str, columns: list[str] | None = None) -> int:
    """Spark DataFrame ``df`` equals the result of ``sql`` as a bag of rows.

    Columns are matched by name; numbers compare with a small tolerance.
    Returns the row count.
    """
    cols, expected = duck_rows(con, sql)
    names = columns or df.columns
    got = spark_rows(df.select(*names))
    idx = [cols.index(c) for c in names]
    expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n duck  {e}"
    return len(got)
