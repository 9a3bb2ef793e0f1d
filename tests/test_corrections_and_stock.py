"""Late corrections of orders and the sharing out of stock, on small made-up shops."""

from __future__ import annotations

import random
import uuid

import pytest
from emporium.plans import corrections, stock
from emporium.session import work_path
from emporium.sources.tables import TableSet
from tests.test_loads_and_warehouse import _raw
from emporium.plans.store_load import store_tables

MEASURES = ["date_key", "category_key", "total_orders", "total_items_sold", "total_revenue", "average_order_value",
            "unique_customers", "paid_revenue"]


def _new(spark) -> TableSet:
    return TableSet(spark, work_path(spark, f"corrections-{uuid.uuid4().hex}"))


def _rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("slice_size", [3, 100_000])
def test_stock_is_shared_out_as_one_order_after_another_would(spark, slice_size):
    rng = random.Random(2)
    held = {1: 30, 2: 0, 3: -4, 4: 500, 5: 7}
    orders = {n: (rng.choice([None, "1/5/2026", "1/6/2026", "2/1/2026"]), rng.choice(["Not sent", "Processing", "Shipped"]))
              for n in range(1, 40)}
    lines = [(n, p, rng.choice([-1, 0, 1, 2, 5]), 1) for n in orders for p in rng.sample(sorted(held), rng.choice([1, 2, 4]))]
    store = store_tables(_raw(
        spark,
        product_category=[(1, "Books", None)], product_subcategory=[(1, 1, "Novels")],
        catalog_product=[(p, f"P-{p}", f"Novel {p}", "d", 1, n, 1) for p, n in held.items()],
        postal_address=[(1, "home", "C", "S", "T", "01", "Line")], shopper=[(1, "A", "B", "a@x", "1", 1, "h")],
        shop_order=[(n, day, status, 1, 1, "T") for n, (day, status) in orders.items()], order_line=lines,
    ))
    left, expected = {p: max(n, 0) for p, n in held.items()}, {}
    for n in sorted(orders, key=lambda n: (orders[n][0] is None, orders[n][0] or "", n)):
        for sale, product, amount, _ in lines:
            if sale == n and amount > 0 and orders[n][1] != "Shipped":
                got = min(amount, left[product])
                left[product] -= got
                expected[sale, product] = (amount, got, amount - got)
    short = {sale for (sale, _), (_, _, missing) in expected.items() if missing}
    found = stock.allocate_stock(spark, store, slice_size).collect()
    assert {(r.sale_id, r.product_id): (r.amount, r.allocated, r.missing) for r in found} == expected
    assert len(found) == len(expected) and all(r.order_complete == (r.sale_id not in short) for r in found)
