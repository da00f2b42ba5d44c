"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_category_translation",
    "raw_geolocation",
    "geolocation_extra",
)


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(got)
