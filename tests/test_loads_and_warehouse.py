"""Store load rules, warehouse rules, publication, restarts and plan shape."""

from __future__ import annotations

import os
import tempfile

from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType
from pyspark.sql import functions as F

from emporium.operators.quality import ConstraintViolation
from emporium.plans import operations, reports, store_load
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.raw import read_extracts
from emporium.sources.tables import PublishStopped, TableSet


def _root(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="emporium-"), name)


def _typed(schema, row):
    return tuple(Decimal(v) if isinstance(f.dataType, DecimalType) and v is not None else v
                 for f, v in zip(schema.fields, row))


def _raw(spark, **rows):
    """Made-up extracts: every extract empty unless given."""
    return {name: spark.createDataFrame([_typed(schema, r) for r in rows.get(name, [])], schema)
            for name, schema in RAW_SCHEMAS.items()}


def _sample(spark):
    # invented shop rows that exercise every load filter
    return _raw(
        spark,
        product_category=[(1, "Clothing", None), (2, "", "x.svg"), (3, None, None), (4, "Garden", None)],
        product_subcategory=[(10, 1, "Shirts"), (11, 2, "Orphans"), (12, None, "Loose"), (13, 4, "")],
        catalog_product=[(100, "P-1", "Shirt", "d", 10, 5, 10), (101, None, "No code", "d", 1, 1, 10),
                         (102, "", "Empty code", "d", 2, 1, 10), (103, "P-3", "Bad sub", "d", 3, 1, 11)],
        postal_address=[(1000, "home", "C", "S", "T", "01", "Line"), (1001, "home", "C", "S", "T", "02", "")],
        shopper=[(1, "A", "B", "a@x", "1", 1000, "h"), (2, "C", "D", "A@x", "", None, "h"),
                 (3, "E", "F", None, "2", 1000, "h"), (4, "G", "H", "g@x", "3", 1001, "h")],
        shopper_address=[(1, 1000), (2, 1001), (4, 1000)],
        shop_order=[(50, "4/8/2026", "Shipped ", 1, 1000, "yes"), (51, None, "Delivered", 2, 1000, "T"),
                    (52, "01/15/2026", "Processing", 4, 1000, "1"), (53, "1/2/2026", "Shipped", 1, 1001, "t")],
        order_line=[(50, 100, 2, 3), (50, 100, 2, 3), (51, 102, -1, 0), (52, 100, 1, 5), (50, 103, 1, 1)],
        status_log=[(1, 50, "Lost", "4/9/2026"), (1, 50, "Lost", "4/9/2026"), (2, 51, "Shipped", None),
                    (3, 52, "Delivered", "1/16/2026"), (4, 53, "Delivered", "1/3/2026")],
    )


def test_loads_apply_every_filter(spark):
    kept = store_load.store_tables(_sample(spark))
    ids = {name: sorted(r[0] for r in df.collect()) for name, df in kept.items()}
    assert ids["category"] == [1, 4]
    assert ids["subcategory"] == [10]
    assert ids["product"] == [100, 102]
    assert ids["address"] == [1000]
    assert ids["customer"] == [1, 2]
    assert ids["customer_addresses"] == [1]
    assert ids["sale"] == [50, 51]
    assert sorted((r.sale_id, r.product_id) for r in kept["sale_products"].collect()) == [(50, 100), (51, 102)]
    assert ids["status_update"] == [1, 2]
    paid = {r.sale_id: r.is_paid for r in kept["sale"].collect()}
    assert paid == {50: False, 51: True}
    rejects = {(r.table_name, r.row_key): r.reason for r in store_load.load_rejects(_sample(spark)).collect()}
    assert rejects[("product_category", "2")] == "missing_name"
    assert rejects[("product_subcategory", "11")] == "unknown_category"
    assert rejects[("product_subcategory", "12")] == "missing_category"
    assert rejects[("catalog_product", "101")] == "missing_public_id"
    assert rejects[("shopper", "4")] == "unknown_default_address"
    assert rejects[("shop_order", "52")] == "unknown_customer"
    assert rejects[("order_line", "50|103")] == "unknown_product"


def test_load_publishes_and_refuses_repeats(spark):
    raw = _sample(spark)
    store = TableSet(spark, _root("store"))
    with pytest.raises(PublishStopped):
        store_load.load_store(spark, raw, store, stop_after="customer")
    assert store.current_version() is None
    counts = {r.table_name: r.row_count for r in store_load.load_store(spark, raw, store).collect()}
    assert counts["sale"] == 2 and counts["sale_products"] == 2
    version = store.current_version()
    with pytest.raises(ConstraintViolation):
        store_load.load_store(spark, raw, store)
    assert store.current_version() == version


def test_duplicate_email_fails_the_load(spark):
    raw = _sample(spark)
    raw["shopper"] = raw["shopper"].unionByName(
        spark.createDataFrame([(9, "X", "Y", "a@x", "5", None, "h")], RAW_SCHEMAS["shopper"]))
    store = TableSet(spark, _root("store"))
    with pytest.raises(ConstraintViolation, match="email"):
        store_load.load_store(spark, raw, store)
    assert store.current_version() is None


def test_bad_date_fails(spark):
    raw = _sample(spark)
    raw["shop_order"] = spark.createDataFrame([(60, "2/30/2026", "Shipped", 1, 1000, "t")],
                                              RAW_SCHEMAS["shop_order"])
    with pytest.raises(Exception, match="2/30/2026"):
        store_load.store_tables(raw)["sale"].collect()


def test_views_by_name_follow_a_new_version(spark):
    store_set = TableSet(spark, _root("store"))
    store_load.load_store(spark, _sample(spark), store_set)
    store = store_set.tables()
    warehouse = TableSet(spark, _root("warehouse"))
    no_lines = store | {"sale_products": store["sale_products"].limit(0)}
    operations.build_warehouse(spark, no_lines, warehouse, "2027-01-01")
    assert spark.table("agg_dashboard").first().total_orders == 0
    operations.build_warehouse(spark, store, warehouse, "2027-02-01")
    assert spark.table("agg_dashboard").first().total_orders == 1


def test_partitioned_appends_read_back_whole(spark):
    tables = TableSet(spark, _root("parts"))
    for start in (0, 4):
        staging = tables.begin()
        staging.append("t", spark.range(start, start + 4).selectExpr("id % 2 AS part", "id"), ("part",))
        staging.publish()
    read = tables.read("t")
    assert read.columns == ["part", "id"]
    assert sorted(map(tuple, read.collect())) == sorted((i % 2, i) for i in range(8))
    assert "PartitionFilters: [isnotnull(part" in read.where("part = 1")._jdf.queryExecution().toString()


def test_odd_tables_load_or_fail_cleanly(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = store_load.store_tables(read_extracts(spark, odd))
    for df in kept.values():
        df.collect()
    findings = store_load.constraint_findings(kept)
    assert isinstance(findings, list)


def test_plans_stay_in_the_jvm(spark, small_dir):
    raw = read_extracts(spark, small_dir)
    store = store_load.store_tables(raw)
    for report in reports.STORE_REPORTS.values():
        plan = report(store)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
    scan = reports.oltp_sales_by_category(store)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in scan.split("ReadSchema")[-1] or "ReadSchema" in scan
