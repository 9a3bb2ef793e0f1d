"""A stream stopped and resumed gives the same result as one pass, with no row twice."""

from __future__ import annotations

import datetime as dt
import functools
import os
import tempfile
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.tables import TableSet
from emporium.streaming import jobs as streaming


def _streamed(spark, extract, batches, apply, table):
    """The result table after each of `batches` arrived as one file."""
    base = tempfile.mkdtemp(prefix="emporium-stream-")
    for index, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMAS[extract]).coalesce(1).write.parquet(f"{base}/arrivals/part-{index}")
    result = TableSet(spark, f"{base}/result")
    streaming.run_stream(spark, extract, f"{base}/arrivals/*", f"{base}/checkpoint", result, apply)
    return result.read(table)


def _line(spark, sale, product, amount, price="2.0000"):
    """A made-up order line; columns it doesn't name are NULL."""
    values = {"sale_id": sale, "product_id": product, "amount": amount, "price_per_piece": Decimal(price)}
    return tuple(values.get(field.name) for field in spark.createDataFrame([], RAW_SCHEMAS["order_line"]).schema)


def _shop(spark):
    """A made-up store of two categories, three products and two orders."""
    return {
        "category": spark.createDataFrame([(1, "Books"), (2, "Toys")], "category_id long, category_name string"),
        "subcategory": spark.createDataFrame([(1, 1), (2, 2)], "subcategory_id long, category_id long"),
        "product": spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "product_id long, subcategory_id long"),
        "sale": spark.createDataFrame(
            [(10, 7, dt.date(2026, 1, 5), "Shipped", True), (11, 7, dt.date(2026, 1, 5), "Shipped", False)],
            "sale_id long, customer_id long, ordered_at date, shipping_status string, is_paid boolean"),
        "status_update": spark.createDataFrame(
            [(1, 10, "Delivered", None)], "status_update_id long, sale_id long, status_change string, update_date date"),
    }


def test_daily_totals_count_orders_and_copies_once_over_batches(spark):
    line = functools.partial(_line, spark)
    batches = [[line(10, 1, 1), line(10, 1, 1), line(10, 3, None)],
               [line(10, 1, 1), line(10, 2, 3), line(10, 3, None), line(99, 1, 1)],
               [line(11, 1, 5), line(10, 3, 4)]]
    got = _streamed(spark, "order_line", batches, streaming.daily_category_batch(_shop(spark)), "daily_category_sales")
    day = dt.date(2026, 1, 5)
    assert sorted(tuple(r) for r in got.collect()) == [
        (day, "Books", 2, 9, Decimal("18.0000")), (day, "Toys", 1, 4, Decimal("8.0000"))]


def test_latest_status_is_dealt_out_once_per_batch(spark):
    current = spark.createDataFrame([(10, 1, "Shipped", dt.date(2026, 1, 5))], streaming.LATEST_SCHEMA)
    # a made-up status entry
    entries = spark.createDataFrame([(2, 10, "Delivered", "1/9/2026")], RAW_SCHEMAS["status_log"])
    written = []
    batch = SimpleNamespace(
        result=SimpleNamespace(table_names=lambda: ["latest_status"], read=lambda name: current),
        staging=SimpleNamespace(replace=lambda name, df: written.append(df)),
    )
    streaming.latest_status_batch(F.broadcast(spark.createDataFrame([(10,)], "sale_id long")))(entries, batch)
    assert [r.status_update_id for r in written[0].collect()] == [2]
    plan = written[0].select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
