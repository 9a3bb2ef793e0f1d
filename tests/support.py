"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "product_category", "product_subcategory", "catalog_product", "postal_address", "shopper",
    "shopper_address", "shopper_snapshot", "shop_order", "order_line", "status_log",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _normal(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    return value


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = [tuple(_normal(v) for v in row) for row in df.collect()]
    want = [tuple(_normal(v) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(missing)} rows missing, e.g. {list(missing)[:3]}; "
            f"{len(extra)} unexpected, e.g. {list(extra)[:3]}"
        )
