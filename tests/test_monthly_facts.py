"""Divided tables, the sales facts stored by month and what is counted from them, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid

import pytest

from emporium import jobs
from emporium.plans import (
    active_customers, operations, sales_cube, store_load,
)
from emporium.schemas import RAW_SCHEMAS
from emporium.session import work_path
from emporium.sources.tables import TableSet
from tests.test_loads_and_warehouse import _raw


def _tables(spark) -> TableSet:
    return TableSet(spark, work_path(spark, f"parts-{uuid.uuid4().hex}"))


def _months(df) -> set[str]:
    return {name.split("month=")[1][:6] for name in df.inputFiles()}


def test_runs_add_to_parts_and_rewrite_only_named_ones(spark):
    tables = _tables(spark)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "month int, id long")
    staging = tables.begin()
    assert staging.write_parts("t", rows((202601, 1), (202601, 2), (202602, 3)), "month") == 3
    staging.publish()
    staging = tables.begin()
    assert staging.write_parts("t", rows((202602, 4), (202603, 5)), "month") == 5
    assert staging.written_parts("t") == ["202602", "202603"]
    assert sorted(r.id for r in staging.read_segment("t").collect()) == [4, 5]
    staging.publish()
    assert tables.read("t").columns == ["id"]
    assert sorted(r.id for r in tables.read("t").collect()) == [1, 2, 3, 4, 5]
    february = tables.read("t", ["202602"])
    assert _months(february) == {"202602"} and sorted(r.id for r in february.collect()) == [3, 4]
    before = set(tables.read("t", ["202601", "202603"]).inputFiles())
    staging = tables.begin()
    assert staging.write_parts("t", rows((202602, 9)), "month", replaced=["202602"]) == 4
    staging.publish()
    assert set(tables.read("t", ["202601", "202603"]).inputFiles()) == before
    assert tables.part_rows("t") == {"202601": 2, "202602": 1, "202603": 1}
    assert tables.read("t", ["202512"]).collect() == []


def test_an_undivided_table_has_no_parts(spark):
    tables = _tables(spark)
    staging = tables.begin()
    staging.replace("t", spark.range(3))
    staging.publish()
    with pytest.raises(ValueError, match="divided"):
        tables.read("t", ["202601"])
    with pytest.raises(ValueError, match="undivided"):
        tables.begin().write_parts("t", spark.createDataFrame([(1, 2)], "month int, id long"), "month")


def _shop(spark, paid: str = "no", status: str = "Shipped", late: tuple = ()) -> dict:
    """Made-up store of three orders in two months; order 51 has the given paid flag and status."""
    orders = [(50, "4/8/2026", "Shipped", 1, 1000, "TRUE"), (51, "4/8/2026", status, 2, 1000, paid),
              (52, "5/1/2026", "Delivered", 2, 1000, "TRUE"), *late]
    return store_load.store_tables(_raw(
        spark,
        product_category=[(1, "Clothing", None), (2, "Books", None)],
        product_subcategory=[(10, 1, "Shirts"), (11, 2, "Novels")],
        catalog_product=[(100, "P-1", "Shirt", "d", 10, 5, 10), (101, "P-2", "Novel", "d", 3, 5, 11)],
        postal_address=[(1000, "home", "C", "S", "T", "01", "Line")],
        shopper=[(1, "A", "B", "a@x", "1", 1000, "h"), (2, "C", "D", "c@x", "", None, "h")],
        shop_order=orders,
        order_line=[(o[0], p, 2, 3) for o in orders for p in (100, 101)],
    ))


def _files(df) -> set[str]:
    return {name.split("/data/")[1] for name in df.inputFiles()}


def test_crossings_add_up_to_the_total(spark, small_dir):
    cube = jobs.sales_cube(spark, small_dir).toPandas()
    total = cube[cube[list(sales_cube.LEVELS)].isna().all(axis=1)].iloc[0]
    depths = cube[["category_group", "category_name"]].notna().sum(axis=1) * 4 + cube[["year", "quarter", "month"]].notna().sum(axis=1)
    assert depths.nunique() == 12
    for _, level in cube.groupby(depths):
        assert level.total_items_sold.sum() == total.total_items_sold and level.total_revenue.sum() == total.total_revenue
        assert level.total_orders.max() <= total.total_orders <= level.total_orders.sum()


def test_sales_keep_the_customer_version_of_their_load(spark):
    # made-up extracts: customer 1 moves, customer 2 is first seen in the second one
    day = lambda text: dt.date.fromisoformat(text)
    person = lambda date, i, town: (day(date), i, "A", "B", f"{i}@x", "1", town, "S", "C")
    snapshots = spark.createDataFrame(
        [person("2026-04-10", 1, "Old"), person("2026-05-10", 1, "New"), person("2026-05-10", 2, "T"), person("2026-05-10", 2, "T")],
        RAW_SCHEMAS["shopper_snapshot"],
    )
    warehouse = _tables(spark)
    store = _shop(spark, late=((53, "5/9/2026", "Shipped", 1, 1000, "no"), (54, "5/10/2026", "Shipped", 1, 1000, "no")))
    runs = operations.etl_per_customer_extract(spark, store, snapshots, warehouse).collect()
    assert [tuple(r) for r in runs] == [(day("2026-04-10"), 1, 0, 2, 0), (day("2026-05-10"), 1, 1, 6, 2)]
    towns = warehouse.read("fact_sales").join(warehouse.read("dim_customer"), "customer_key").select("sale_id", "city").distinct()
    assert sorted(map(tuple, towns.collect())) == [(50, "Old"), (51, "T"), (52, "T"), (53, "New")]
