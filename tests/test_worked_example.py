"""All reports on nine made-up orders, against figures worked out by hand, row order included."""

from __future__ import annotations

import re
import uuid
from decimal import Decimal

import pytest

from emporium.plans import reports, sales_cube, store_load
from tests.test_loads_and_warehouse import _raw

CATEGORIES = ["Electronics", "Clothing", "Home & Kitchen", "Books", "Toys"]
# sale: date, customer, paid, status, {product: (amount, price)}
ORDERS = {
    1: ("1/15/2026", 1, "T", "Delivered", {3: (1, "29.99"), 4: (2, "29.99"), 9: (1, "29.99"), 10: (1, "79.99")}),
    2: ("3/10/2026", 2, "F", "Shipped", {5: (1, "49.99")}),
    3: ("11/17/2026", 5, "T", "Delivered", {3: (1, "209.99"), 7: (2, "39.99"), 8: (1, "49.99"), 6: (1, "89.99")}),
    4: ("4/8/2026", 4, "T", "Shipped", {1: (1, "59.99")}),
    5: ("1/19/2026", 3, "F", "Shipped", {9: (2, "99.99"), 6: (1, "59.99")}),
    6: ("9/29/2026", 6, "F", "Delivered", {5: (1, "19.99"), 8: (2, "109.99")}),
    7: ("7/13/2026", 7, "T", "Shipped", {1: (1, "29.99")}),
    8: ("10/1/2026", 9, "F", "Delivered", {2: (1, "49.99")}),
    9: ("12/16/2026", 8, "T", "Delivered", {3: (1, "89.99")}),
}
# sale: status entries as logged; the latest date decides, not the last entry
LOG = {
    1: [("Cancelled", "1/15/2026"), ("Processing", "3/10/2026"), ("Shipped", "11/17/2026"), ("Delivered", "4/8/2026")],
    2: [("Cancelled", "1/19/2026"), ("Processing", "9/29/2026"), ("Shipped", "7/13/2026")],
    3: [("Processing", "10/1/2026")],
    4: [("Cancelled", "12/16/2026"), ("Cancelled", "1/15/2026"), ("Shipped", "3/10/2026"), ("Delivered", "11/17/2026")],
    5: [("Processing", "4/8/2026")],
}
EXPECTED = {
    reports.oltp_sales_by_category: (["category_name", "order_count", "items_sold", "total_revenue", "avg_order_value"], [
        ("Clothing", 3, 5, "389.95", "129.98"), ("Books", 2, 5, "349.95", "174.98"), ("Toys", 2, 4, "309.96", "154.98"),
        ("Home & Kitchen", 4, 4, "219.96", "54.99"), ("Electronics", 3, 3, "139.97", "46.66"),
    ]),
    reports.oltp_orders_by_status: (
        ["shipping_status", "order_count", "total_revenue", "avg_order_value", "paid_percentage"],
        [("Delivered", 5, "1009.85", "201.97", "60.00"), ("Shipped", 4, "399.94", "99.99", "50.00")],
    ),
    reports.oltp_sales_by_weekday: (["day_number", "order_count", "items_sold", "total_revenue"], [
        (1, 2, 4, "289.96"), (2, 3, 9, "719.91"), (3, 2, 2, "149.98"), (4, 2, 6, "249.94"),
    ]),
    reports.oltp_top_products: (["product_name", "total_revenue"], [
        ("Product 3", "329.97"), ("Product 8", "269.97"), ("Product 9", "229.97"), ("Product 6", "149.98"),
        ("Product 1", "89.98"), ("Product 10", "79.99"), ("Product 7", "79.98"), ("Product 5", "69.98"),
        ("Product 4", "59.98"), ("Product 2", "49.99"),
    ]),
    reports.oltp_monthly_sales: (["month", "total_orders", "total_items_sold", "total_revenue"], [
        (12, 1, 1, "89.99"), (11, 1, 5, "429.95"), (10, 1, 1, "49.99"), (9, 1, 3, "239.97"), (7, 1, 1, "29.99"),
        (4, 1, 1, "59.99"), (3, 1, 1, "49.99"), (1, 2, 8, "459.92"),
    ]),
}

PRODUCTS = [
    ("Product 3", "Clothing", "329.97", 3, 3), ("Product 8", "Books", "269.97", 3, 2), ("Product 9", "Toys", "229.97", 3, 2),
    ("Product 6", "Home & Kitchen", "149.98", 2, 2), ("Product 1", "Electronics", "89.98", 2, 2),
    ("Product 10", "Toys", "79.99", 1, 1), ("Product 7", "Books", "79.98", 2, 1), ("Product 5", "Home & Kitchen", "69.98", 2, 2),
    ("Product 4", "Clothing", "59.98", 2, 1), ("Product 2", "Electronics", "49.99", 1, 1),
]
SPENDERS = [
    ("A B5", 1, "429.95", "107.49"), ("A B3", 1, "259.97", "129.99"), ("A B6", 1, "239.97", "119.99"),
    ("A B1", 1, "199.95", "49.99"), ("A B8", 1, "89.99", "89.99"), ("A B4", 1, "59.99", "59.99"),
    ("A B2", 1, "49.99", "49.99"), ("A B9", 1, "49.99", "49.99"), ("A B7", 1, "29.99", "29.99"),
]
WAREHOUSE_EXPECTED = {
    reports.olap_sales_by_category: (
        ["category_name", "category_group", "total_orders", "total_items_sold", "total_revenue", "paid_percentage"], [
            ("Clothing", "Fashion", 3, 5, "389.95", "100.00"), ("Books", "Media", 2, 5, "349.95", "37.14"),
            ("Toys", "Entertainment", 2, 4, "309.96", "35.48"), ("Home & Kitchen", "Home", 4, 4, "219.96", "40.91"),
            ("Electronics", "Technology", 3, 3, "139.97", "64.29"),
        ]),
    reports.agg_sales_by_category: (["category_name", "avg_order_value", "paid_revenue"], [
        ("Clothing", "114.99", "389.95"), ("Books", "142.49", "129.97"), ("Toys", "127.49", "109.98"),
        ("Home & Kitchen", "54.99", "89.99"), ("Electronics", "46.66", "89.98"),
    ]),
    reports.olap_monthly_sales: (["total_orders", "total_items_sold", "total_revenue", "avg_order_value", "paid_revenue"], [
        (1, 1, "89.99", "89.99", "89.99"), (3, 5, "429.95", "121.66", "429.95"), (1, 1, "49.99", "49.99", "0"),
        (2, 3, "239.97", "119.99", "0"), (1, 1, "29.99", "29.99", "29.99"), (1, 1, "59.99", "59.99", "59.99"),
        (1, 1, "49.99", "49.99", "0"), (4, 8, "459.92", "89.99", "199.95"),
    ]),
    reports.agg_sales_by_month: (["year", "month", "total_orders", "avg_order_value"], [
        (2026, 12, 1, "89.99"), (2026, 11, 3, "121.66"), (2026, 10, 1, "49.99"), (2026, 9, 2, "119.99"),
        (2026, 7, 1, "29.99"), (2026, 4, 1, "59.99"), (2026, 3, 1, "49.99"), (2026, 1, 4, "89.99"),
    ]),
    reports.olap_status_stats: (["status_code", "total_orders", "total_revenue", "avg_order_value", "paid_percentage"], [
        ("Processing", 3, "739.91", "105.70", "58.11"), ("Delivered", 3, "379.95", "94.99", "23.68"),
        ("Shipped", 2, "229.94", "45.99", "100.00"), ("Cancelled", 1, "59.99", "59.99", "100.00"),
    ]),
    reports.agg_status_statistics: (["status_code", "total_orders", "total_revenue", "avg_order_value"], [
        ("Delivered", 3, "379.95", "94.99"), ("Processing", 3, "739.91", "105.70"),
        ("Shipped", 2, "229.94", "45.99"), ("Cancelled", 1, "59.99", "59.99"),
    ]),
    reports.olap_quarterly_paid: (["year", "quarter", "total_revenue", "paid_revenue", "paid_percent"], [
        (2026, 4, "569.93", "519.94", "91.23"), (2026, 3, "269.96", "29.99", "11.11"),
        (2026, 2, "59.99", "59.99", "100.00"), (2026, 1, "509.91", "199.95", "39.21"),
    ]),
    reports.olap_top_products: (
        ["product_name", "category_name", "total_revenue", "total_items_sold", "number_of_orders"], PRODUCTS),
    reports.agg_top_products: (
        ["product_name", "category_name", "total_revenue", "total_items_sold", "number_of_orders"], PRODUCTS),
    reports.olap_top_customers: (["full_name", "total_orders", "total_spent", "avg_order_value"], SPENDERS),
    reports.agg_customer_statistics: (["full_name", "total_orders", "total_spent", "avg_order_value"], SPENDERS),
    reports.agg_dashboard: (
        ["total_orders", "total_items_sold", "total_revenue", "avg_order_value", "unique_customers", "products_sold",
         "paid_orders", "paid_percentage"], [(9, 21, "1409.79", "82.93", 9, 10, 5, "57.45")]),
}


@pytest.fixture(scope="module")
def store(spark):
    return store_load.store_tables(_raw(
        spark,
        product_category=[(n, name, None) for n, name in enumerate(CATEGORIES, 1)],
        product_subcategory=[(n, (n + 1) // 2, f"Kind {n}") for n in range(1, 11)],
        catalog_product=[(n, f"P-{n}", f"Product {n}", "d", 10, 5, n) for n in range(1, 11)],
        postal_address=[(1, "home", "C", "S", "T", "01", "Line")],
        shopper=[(n, "A", f"B{n}", f"{n}@x", "1", 1, "h") for n in range(1, 10)],
        shop_order=[(n, day, status, who, 1, paid) for n, (day, who, paid, status, _) in ORDERS.items()],
        order_line=[(n, product, amount, Decimal(price))
                    for n, order in ORDERS.items() for product, (amount, price) in order[4].items()],
        status_log=[(10 * n + i, n, *entry) for n, entries in LOG.items() for i, entry in enumerate(entries)],
    ))


def _exact(rows) -> list[tuple]:
    return [tuple(Decimal(v) if v[:1].isdigit() else v for v in map(str, row)) for row in rows]


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_store_reports(store, report):
    columns, expected = EXPECTED[report]
    assert _exact(report(store).select(*columns).collect()) == _exact(expected)


def _dealt_by(df):
    """The columns by which each shuffle of the plan deals out rows."""
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("report", ["oltp_sales_by_category", "oltp_top_products"])
def test_lines_travel_without_names(store, report):
    dealt = _dealt_by(reports.STORE_REPORTS[report](store))
    assert any("sale_id" in columns for columns in dealt)
    assert not [columns for columns in dealt if "sale_id" in columns and "_name" in columns]
