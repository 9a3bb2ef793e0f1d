"""Sales reports over the normalised store and the warehouse, and the warehouse views.

Store reports read the nine store tables; warehouse reports and views read
the nine warehouse tables.  Money sums stay DECIMAL(20,4); averages and
percentages are rounded half away from zero to two places from the exact
quotient.  Joins are inner, so groups without sales do not appear.  Ties in
rankings are broken by the grouping columns, ascending.

Definitions differ between reports on purpose, as the business defines them:
`avg_order_value` is per order in the store reports, per order line in the
warehouse status, customer and dashboard reports, and a plain mean of daily
averages in the monthly and category reports over the daily fact.  Sums of
daily distinct counts count an order (or customer) once per day and category.
Reports on current customer versions leave out sales of expired versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.dates import day_number, month_name_padded, weekday_name_padded
from emporium.functions.money import (
    MONEY,
    line_total,
    mean_rounded,
    percent_rounded,
    ratio_of_money_sql,
    ratio_sql,
)
from emporium.operators.relational import aggregate_with_distinct
from emporium.plans.store_load import STORE_CTES_SQL
from emporium.plans.warehouse import FULL_WAREHOUSE_CTES_SQL

Tables = Mapping[str, DataFrame]


def _line_value() -> F.Column:
    return line_total(F.col("amount"), F.col("price_per_piece"))


def _money_sum(column: str | F.Column) -> F.Column:
    return F.sum(column).cast(MONEY)


def _totals_by_name(lines: DataFrame, products: DataFrame, key: str, names: list[str],
                    measures: Mapping[str, F.Column], distinct: Mapping[str, str]) -> DataFrame:
    """`measures` and distinct counts of lines per group of products that share all `names`.

    The smallest product key of a group stands for its names until the end.  Every
    task gets these numbers, so that lines stay where they are and carry no texts.
    """
    group = F.min(key).over(Window.partitionBy(*names))
    groups = products.select(key, *names, group.alias("_group"))
    keyed = lines.join(F.broadcast(groups.select(key, "_group")), key)
    figures = aggregate_with_distinct(keyed, ["_group"], measures, distinct)
    return figures.join(groups.where(F.col(key) == F.col("_group")).select("_group", *names), "_group").drop("_group")


def _products_with_names(store: Tables) -> DataFrame:
    """Store products with product, subcategory and category names.

    Every stored line references a stored sale (the load guarantees it), so
    reports by product name don't join the sale table: they need none of its columns.
    """
    names = store["subcategory"].join(
        F.broadcast(store["category"].select("category_id", "category_name")), "category_id"
    ).select("subcategory_id", "subcategory_name", "category_name")
    return store["product"].select("product_id", "product_name", "subcategory_id").join(
        F.broadcast(names), "subcategory_id"
    )


def _order_totals(store: Tables) -> DataFrame:
    """One row per order with lines: items and order total, then the sale's columns."""
    per_order = store["sale_products"].groupBy("sale_id").agg(
        F.sum("amount").cast("long").alias("items"),
        _money_sum(_line_value()).alias("order_total"),
    )
    return per_order.join(store["sale"], "sale_id")


# store reports ----------------------------------------------------------------

def oltp_sales_by_category(store: Tables) -> DataFrame:
    """Orders, items, revenue and average order value (revenue / orders) per category."""
    grouped = _totals_by_name(store["sale_products"], _products_with_names(store), "product_id", ["category_name"], {
        "items_sold": F.sum("amount").cast("long"),
        "total_revenue": _money_sum(_line_value()),
    }, {"order_count": "sale_id"})
    return grouped.select(
        "category_name", "order_count", "items_sold", "total_revenue",
        mean_rounded(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
    ).orderBy(F.desc("total_revenue"), F.asc("category_name"))


def oltp_orders_by_status(store: Tables) -> DataFrame:
    """Per header shipping status (exact text): orders, customers, items, revenue,
    average order total and the paid share of orders."""
    orders = _order_totals(store)
    grouped = orders.groupBy("shipping_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("items").cast("long").alias("total_items"),
        _money_sum("order_total").alias("total_revenue"),
        F.count_if(F.col("is_paid")).alias("paid_orders"),
    )
    return grouped.select(
        "shipping_status", "order_count", "unique_customers", "total_items", "total_revenue",
        mean_rounded(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
        "paid_orders",
        percent_rounded(F.col("paid_orders"), F.col("order_count")).alias("paid_percentage"),
    ).orderBy(F.desc("total_revenue"), F.asc("shipping_status"))


def oltp_sales_by_weekday(store: Tables) -> DataFrame:
    """Orders, items and revenue per weekday of the order date (Sunday = 0)."""
    orders = _order_totals(store)
    day = F.col("ordered_at")
    grouped = orders.groupBy(
        weekday_name_padded(day).alias("day_of_week"), day_number(day).alias("day_number")
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("items").cast("long").alias("items_sold"),
        _money_sum("order_total").alias("total_revenue"),
    )
    return grouped.orderBy(F.asc_nulls_last("day_number"))


def oltp_top_products(store: Tables, limit: int = 10) -> DataFrame:
    """The ten (product, category, subcategory) names with the highest revenue."""
    names = ["product_name", "category_name", "subcategory_name"]
    figures = ["total_items_sold", "total_revenue", "number_of_orders"]
    grouped = _totals_by_name(store["sale_products"], _products_with_names(store), "product_id", names, {
        "total_items_sold": F.sum("amount").cast("long"),
        "total_revenue": _money_sum(_line_value()),
    }, {"number_of_orders": "sale_id"})
    return grouped.select(*names, *figures).orderBy(F.desc("total_revenue"), *names).limit(limit)


def oltp_monthly_sales(store: Tables) -> DataFrame:
    """Orders, items and revenue per calendar month of the order date."""
    orders = _order_totals(store)
    day = F.col("ordered_at")
    grouped = orders.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"),
        month_name_padded(day).alias("month_name"),
    ).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("items").cast("long").alias("total_items_sold"),
        _money_sum("order_total").alias("total_revenue"),
    )
    return grouped.orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("month"))


# warehouse reports --------------------------------------------------------------

def _daily_by_category(warehouse: Tables) -> DataFrame:
    return warehouse["fact_daily_sales"].join(
        F.broadcast(warehouse["dim_category"]), "category_key"
    )


def _daily_by_day(warehouse: Tables) -> DataFrame:
    return warehouse["fact_daily_sales"].join(F.broadcast(warehouse["dim_time"]), "date_key")


def _category_totals(warehouse: Tables) -> DataFrame:
    return _daily_by_category(warehouse).groupBy("category_name", "category_group").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_items_sold").cast("long").alias("total_items_sold"),
        _money_sum("total_revenue").alias("total_revenue"),
        _money_sum("paid_revenue").alias("paid_revenue"),
        F.sum("unique_customers").cast("long").alias("unique_customers"),
        F.sum("average_order_value").alias("_aov_sum"),
        F.count("average_order_value").alias("_aov_days"),
    )


def olap_sales_by_category(warehouse: Tables) -> DataFrame:
    """Per category and group from the daily fact, with the paid share of revenue."""
    totals = _category_totals(warehouse)
    return totals.select(
        "category_name", "category_group", "total_orders", "total_items_sold", "total_revenue",
        percent_rounded(F.col("paid_revenue"), F.col("total_revenue")).alias("paid_percentage"),
        "unique_customers",
    ).orderBy(F.desc("total_revenue"), "category_name")


def _month_totals(warehouse: Tables) -> DataFrame:
    return _daily_by_day(warehouse).groupBy("year", "month", "month_name").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_items_sold").cast("long").alias("total_items_sold"),
        _money_sum("total_revenue").alias("total_revenue"),
        _money_sum("paid_revenue").alias("paid_revenue"),
        F.sum("unique_customers").cast("long").alias("unique_customers"),
        mean_rounded(F.sum("average_order_value"), F.count("average_order_value"))
        .alias("avg_order_value"),
    )


def olap_monthly_sales(warehouse: Tables) -> DataFrame:
    """Per calendar month from the daily fact; the month number orders rows but is not shown."""
    totals = _month_totals(warehouse).orderBy(F.desc("year"), F.desc("month"))
    return totals.select(
        "year", "month_name", "total_orders", "total_items_sold", "total_revenue",
        "avg_order_value", "paid_revenue",
    )


def _product_totals(warehouse: Tables) -> DataFrame:
    names = warehouse["dim_subcategory"].join(
        F.broadcast(warehouse["dim_category"].select("category_key", "category_name")),
        "category_key",
    ).select("subcategory_key", "category_name")
    products = warehouse["dim_product"].select("product_key", "product_name", "subcategory_key") \
        .join(F.broadcast(names), "subcategory_key")
    return _totals_by_name(warehouse["fact_sales"], products, "product_key", ["product_name", "category_name"], {
        "total_revenue": _money_sum("total_amount"),
        "total_items_sold": F.sum("amount").cast("long"),
    }, {"number_of_orders": "sale_id"})


def olap_top_products(warehouse: Tables, limit: int = 10) -> DataFrame:
    """The ten (product, category) names with the highest revenue in the sales fact."""
    return _product_totals(warehouse).orderBy(
        F.desc("total_revenue"), "product_name", "category_name"
    ).limit(limit).select(
        "product_name", "category_name", "total_revenue", "total_items_sold", "number_of_orders"
    )


def _status_totals(warehouse: Tables) -> DataFrame:
    totals = aggregate_with_distinct(warehouse["fact_sales"], ["status_key"], {
        "total_revenue": _money_sum("total_amount"),
        "avg_order_value": mean_rounded(F.sum("total_amount"), F.count("total_amount")),
        "_paid": _money_sum(F.when(F.col("is_paid"), F.col("total_amount"))),
    }, {"total_orders": "sale_id"})
    return totals.join(F.broadcast(warehouse["dim_status"]), "status_key")


def olap_status_stats(warehouse: Tables) -> DataFrame:
    """Per resolved status: orders, revenue, average line value and paid share of revenue."""
    return _status_totals(warehouse).select(
        "status_code", "status_group", "total_orders", "total_revenue", "avg_order_value",
        percent_rounded(F.coalesce(F.col("_paid"), F.lit(0)), F.col("total_revenue"))
        .alias("paid_percentage"),
    ).orderBy(F.desc("total_revenue"), "status_code")


def olap_top_customers(warehouse: Tables, limit: int = 15) -> DataFrame:
    """The fifteen biggest-spending (name, city, country) groups among current versions."""
    current = warehouse["dim_customer"].where(F.col("is_current")).select(
        "customer_key", "full_name", "city", "country"
    )
    lines = warehouse["fact_sales"].join(current, "customer_key").join(
        F.broadcast(warehouse["dim_time"].select("date_key", "full_date")), "date_key"
    )
    grouped = lines.groupBy("full_name", "city", "country").agg(
        F.count_distinct("sale_id").alias("total_orders"),
        _money_sum("total_amount").alias("total_spent"),
        mean_rounded(F.sum("total_amount"), F.count("total_amount")).alias("avg_order_value"),
        F.max("full_date").alias("last_purchase"),
    )
    return grouped.orderBy(F.desc("total_spent"), "full_name", "city", "country").limit(limit)


def olap_quarterly_paid(warehouse: Tables) -> DataFrame:
    """Revenue, paid revenue and paid percentage per calendar quarter."""
    grouped = _daily_by_day(warehouse).groupBy("year", "quarter").agg(
        _money_sum("total_revenue").alias("total_revenue"),
        _money_sum("paid_revenue").alias("paid_revenue"),
    )
    return grouped.select(
        "year", "quarter", "total_revenue", "paid_revenue",
        percent_rounded(F.col("paid_revenue"), F.col("total_revenue")).alias("paid_percent"),
    ).orderBy(F.desc("year"), F.desc("quarter"))


# warehouse views ------------------------------------------------------------------

def agg_sales_by_category(warehouse: Tables) -> DataFrame:
    """Category view: daily sums, mean of daily average line values and paid revenue."""
    totals = _category_totals(warehouse)
    return totals.select(
        "category_name", "category_group", "total_orders", "total_items_sold", "total_revenue",
        mean_rounded(F.col("_aov_sum"), F.col("_aov_days")).alias("avg_order_value"),
        "unique_customers", "paid_revenue",
    ).orderBy(F.desc("total_revenue"), "category_name")


def agg_sales_by_month(warehouse: Tables) -> DataFrame:
    """Monthly view with month number and name and summed daily customer counts."""
    return _month_totals(warehouse).select(
        "year", "month", "month_name", "total_orders", "total_items_sold", "total_revenue",
        "avg_order_value", "unique_customers",
    ).orderBy(F.desc("year"), F.desc("month"))


def agg_top_products(warehouse: Tables, limit: int = 10) -> DataFrame:
    """Top-ten products view: items, revenue and orders per product and category name."""
    return _product_totals(warehouse).orderBy(
        F.desc("total_revenue"), "product_name", "category_name"
    ).limit(limit).select(
        "product_name", "category_name", "total_items_sold", "total_revenue", "number_of_orders"
    )


def agg_status_statistics(warehouse: Tables) -> DataFrame:
    """Status view: orders, revenue and average line value per status, group and final flag."""
    return _status_totals(warehouse).select(
        "status_code", "status_group", "is_final", "total_orders", "total_revenue",
        "avg_order_value",
    ).orderBy(F.desc("total_orders"), "status_code")


def agg_customer_statistics(warehouse: Tables, limit: int = 20) -> DataFrame:
    """The twenty biggest spenders among current customer versions, with contact details."""
    current = warehouse["dim_customer"].where(F.col("is_current")).select(
        "customer_key", "customer_id", "full_name", "email", "phone", "city", "state"
    )
    lines = warehouse["fact_sales"].join(current, "customer_key")
    grouped = lines.groupBy("customer_id", "full_name", "email", "phone", "city", "state").agg(
        F.count_distinct("sale_id").alias("total_orders"),
        F.sum("amount").cast("long").alias("total_items_purchased"),
        _money_sum("total_amount").alias("total_spent"),
        mean_rounded(F.sum("total_amount"), F.count("total_amount")).alias("avg_order_value"),
    )
    return grouped.orderBy(F.desc("total_spent"), "customer_id").limit(limit)


def agg_dashboard(warehouse: Tables) -> DataFrame:
    """One-row dashboard over the sales fact (one row even when the fact is empty)."""
    paid = F.col("is_paid")
    fact = warehouse["fact_sales"].withColumn("_paid_sale", F.when(paid, F.col("sale_id")))
    totals = aggregate_with_distinct(fact, [], {
        "total_items_sold": F.sum("amount").cast("long"),
        "total_revenue": _money_sum("total_amount"),
        "_lines": F.count("total_amount"),
        "_paid": _money_sum(F.when(paid, F.col("total_amount"))),
    }, {"total_orders": "sale_id", "unique_customers": "customer_key", "products_sold": "product_key",
        "paid_orders": "_paid_sale"})
    return totals.select(
        "total_orders", "total_items_sold", "total_revenue",
        mean_rounded(F.col("total_revenue"), F.col("_lines")).alias("avg_order_value"),
        "unique_customers", "products_sold", "paid_orders",
        percent_rounded(F.coalesce(F.col("_paid"), F.lit(0)), F.col("total_revenue"))
        .alias("paid_percentage"),
    )


STORE_REPORTS = {
    "oltp_sales_by_category": oltp_sales_by_category,
    "oltp_orders_by_status": oltp_orders_by_status,
    "oltp_sales_by_weekday": oltp_sales_by_weekday,
    "oltp_top_products": oltp_top_products,
    "oltp_monthly_sales": oltp_monthly_sales,
}

WAREHOUSE_REPORTS = {
    "olap_sales_by_category": olap_sales_by_category,
    "olap_monthly_sales": olap_monthly_sales,
    "olap_top_products": olap_top_products,
    "olap_status_stats": olap_status_stats,
    "olap_top_customers": olap_top_customers,
    "olap_quarterly_paid": olap_quarterly_paid,
}

WAREHOUSE_VIEWS = {
    "agg_sales_by_category": agg_sales_by_category,
    "agg_sales_by_month": agg_sales_by_month,
    "agg_top_products": agg_top_products,
    "agg_status_statistics": agg_status_statistics,
    "agg_customer_statistics": agg_customer_statistics,
    "agg_dashboard": agg_dashboard,
}


def register_views(warehouse: Tables) -> list[str]:
    """Register the six warehouse views as temporary views under their names."""
    for name, view in WAREHOUSE_VIEWS.items():
        view(warehouse).createOrReplaceTempView(name)
    return list(WAREHOUSE_VIEWS)


# Reference SQL (DuckDB, over the raw extracts registered as views under their
# names), written independently of the DataFrame code above.
def _with_store(body: str) -> str:
    return f"WITH {STORE_CTES_SQL} {body}"


def _with_warehouse(body: str) -> str:
    return f"WITH {FULL_WAREHOUSE_CTES_SQL} {body}"


_STORE_LINE_NAMES = """
  FROM sale_products l JOIN sale s ON s.sale_id = l.sale_id
  JOIN product p ON p.product_id = l.product_id
  JOIN subcategory sc ON sc.subcategory_id = p.subcategory_id
  JOIN category c ON c.category_id = sc.category_id"""

_ORDER_TOTALS = """, order_totals AS (
  SELECT s.sale_id, s.ordered_at, s.shipping_status, s.customer_id, s.is_paid,
         sum(l.amount) AS items, sum(l.amount * l.price_per_piece) AS order_total
  FROM sale s JOIN sale_products l ON l.sale_id = s.sale_id
  GROUP BY s.sale_id, s.ordered_at, s.shipping_status, s.customer_id, s.is_paid)"""

OLTP_SALES_BY_CATEGORY_SQL = _with_store(f"""
SELECT c.category_name, count(DISTINCT l.sale_id) AS order_count,
       CAST(sum(l.amount) AS BIGINT) AS items_sold,
       CAST(sum(l.amount * l.price_per_piece) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(l.amount * l.price_per_piece)", "count(DISTINCT l.sale_id)")} AS avg_order_value
{_STORE_LINE_NAMES}
GROUP BY c.category_name""")

OLTP_ORDERS_BY_STATUS_SQL = _with_store(_ORDER_TOTALS + f"""
SELECT shipping_status, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(items) AS BIGINT) AS total_items,
       CAST(sum(order_total) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(order_total)", "count(*)")} AS avg_order_value,
       count(*) FILTER (WHERE is_paid) AS paid_orders,
       {ratio_sql("count(*) FILTER (WHERE is_paid)", "count(*)", 100)} AS paid_percentage
FROM order_totals GROUP BY shipping_status""")

OLTP_SALES_BY_WEEKDAY_SQL = _with_store(_ORDER_TOTALS + """
SELECT rpad(dayname(ordered_at), 9, ' ') AS day_of_week,
       CAST(dayofweek(ordered_at) AS INTEGER) AS day_number,
       count(*) AS order_count, CAST(sum(items) AS BIGINT) AS items_sold,
       CAST(sum(order_total) AS DECIMAL(20,4)) AS total_revenue
FROM order_totals GROUP BY 1, 2""")

OLTP_TOP_PRODUCTS_SQL = _with_store(f"""
SELECT p.product_name, c.category_name, sc.subcategory_name,
       CAST(sum(l.amount) AS BIGINT) AS total_items_sold,
       CAST(sum(l.amount * l.price_per_piece) AS DECIMAL(20,4)) AS total_revenue,
       count(DISTINCT l.sale_id) AS number_of_orders
{_STORE_LINE_NAMES}
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC, product_name, category_name, subcategory_name LIMIT 10""")

OLTP_MONTHLY_SALES_SQL = _with_store(_ORDER_TOTALS + """
SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       rpad(monthname(ordered_at), 9, ' ') AS month_name, count(*) AS total_orders,
       CAST(sum(items) AS BIGINT) AS total_items_sold,
       CAST(sum(order_total) AS DECIMAL(20,4)) AS total_revenue
FROM order_totals GROUP BY 1, 2, 3""")

_DAILY_CATEGORY = """
  FROM fact_daily_sales d JOIN dim_category c ON c.category_key = d.category_key
  GROUP BY c.category_name, c.category_group"""

OLAP_SALES_BY_CATEGORY_SQL = _with_warehouse(f"""
SELECT c.category_name, c.category_group, CAST(sum(d.total_orders) AS BIGINT) AS total_orders,
       CAST(sum(d.total_items_sold) AS BIGINT) AS total_items_sold,
       CAST(sum(d.total_revenue) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_of_money_sql("sum(d.paid_revenue)", "sum(d.total_revenue)")} AS paid_percentage,
       CAST(sum(d.unique_customers) AS BIGINT) AS unique_customers
{_DAILY_CATEGORY}""")

AGG_SALES_BY_CATEGORY_SQL = _with_warehouse(f"""
SELECT c.category_name, c.category_group, CAST(sum(d.total_orders) AS BIGINT) AS total_orders,
       CAST(sum(d.total_items_sold) AS BIGINT) AS total_items_sold,
       CAST(sum(d.total_revenue) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(d.average_order_value)", "count(d.average_order_value)")} AS avg_order_value,
       CAST(sum(d.unique_customers) AS BIGINT) AS unique_customers,
       CAST(sum(d.paid_revenue) AS DECIMAL(20,4)) AS paid_revenue
{_DAILY_CATEGORY}""")

_DAILY_MONTH = """
  FROM fact_daily_sales d JOIN dim_time t ON t.date_key = d.date_key
  GROUP BY t.year, t.month, t.month_name"""

OLAP_MONTHLY_SALES_SQL = _with_warehouse(f"""
SELECT t.year, t.month_name, CAST(sum(d.total_orders) AS BIGINT) AS total_orders,
       CAST(sum(d.total_items_sold) AS BIGINT) AS total_items_sold,
       CAST(sum(d.total_revenue) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(d.average_order_value)", "count(d.average_order_value)")} AS avg_order_value,
       CAST(sum(d.paid_revenue) AS DECIMAL(20,4)) AS paid_revenue
{_DAILY_MONTH}""")

AGG_SALES_BY_MONTH_SQL = _with_warehouse(f"""
SELECT t.year, t.month, t.month_name, CAST(sum(d.total_orders) AS BIGINT) AS total_orders,
       CAST(sum(d.total_items_sold) AS BIGINT) AS total_items_sold,
       CAST(sum(d.total_revenue) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(d.average_order_value)", "count(d.average_order_value)")} AS avg_order_value,
       CAST(sum(d.unique_customers) AS BIGINT) AS unique_customers
{_DAILY_MONTH}""")

OLAP_QUARTERLY_PAID_SQL = _with_warehouse(f"""
SELECT t.year, t.quarter, CAST(sum(d.total_revenue) AS DECIMAL(20,4)) AS total_revenue,
       CAST(sum(d.paid_revenue) AS DECIMAL(20,4)) AS paid_revenue,
       {ratio_of_money_sql("sum(d.paid_revenue)", "sum(d.total_revenue)")} AS paid_percent
FROM fact_daily_sales d JOIN dim_time t ON t.date_key = d.date_key
GROUP BY t.year, t.quarter""")

_FACT_NAMES = """
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_subcategory s ON s.subcategory_key = p.subcategory_key
  JOIN dim_category c ON c.category_key = s.category_key
  GROUP BY p.product_name, c.category_name"""

OLAP_TOP_PRODUCTS_SQL = _with_warehouse(f"""
SELECT p.product_name, c.category_name,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_revenue,
       CAST(sum(f.amount) AS BIGINT) AS total_items_sold,
       count(DISTINCT f.sale_id) AS number_of_orders
{_FACT_NAMES}
ORDER BY total_revenue DESC, product_name, category_name LIMIT 10""")

AGG_TOP_PRODUCTS_SQL = _with_warehouse(f"""
SELECT p.product_name, c.category_name, CAST(sum(f.amount) AS BIGINT) AS total_items_sold,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_revenue,
       count(DISTINCT f.sale_id) AS number_of_orders
{_FACT_NAMES}
ORDER BY total_revenue DESC, product_name, category_name LIMIT 10""")

OLAP_STATUS_STATS_SQL = _with_warehouse(f"""
SELECT s.status_code, s.status_group, count(DISTINCT f.sale_id) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(f.total_amount)", "count(f.total_amount)")} AS avg_order_value,
       {ratio_of_money_sql("coalesce(sum(f.total_amount) FILTER (WHERE f.is_paid), 0)",
                           "sum(f.total_amount)")} AS paid_percentage
FROM fact_sales f JOIN dim_status s ON s.status_key = f.status_key
GROUP BY s.status_code, s.status_group""")

AGG_STATUS_STATISTICS_SQL = _with_warehouse(f"""
SELECT s.status_code, s.status_group, s.is_final, count(DISTINCT f.sale_id) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(f.total_amount)", "count(f.total_amount)")} AS avg_order_value
FROM fact_sales f JOIN dim_status s ON s.status_key = f.status_key
GROUP BY s.status_code, s.status_group, s.is_final""")

OLAP_TOP_CUSTOMERS_SQL = _with_warehouse(f"""
SELECT c.full_name, c.city, c.country, count(DISTINCT f.sale_id) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_spent,
       {ratio_sql("sum(f.total_amount)", "count(f.total_amount)")} AS avg_order_value,
       max(t.full_date) AS last_purchase
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
JOIN dim_time t ON t.date_key = f.date_key
GROUP BY c.full_name, c.city, c.country
ORDER BY total_spent DESC, full_name, city, country LIMIT 15""")

AGG_CUSTOMER_STATISTICS_SQL = _with_warehouse(f"""
SELECT c.customer_id, c.full_name, c.email, c.phone, c.city, c.state,
       count(DISTINCT f.sale_id) AS total_orders,
       CAST(sum(f.amount) AS BIGINT) AS total_items_purchased,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_spent,
       {ratio_sql("sum(f.total_amount)", "count(f.total_amount)")} AS avg_order_value
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY total_spent DESC, customer_id LIMIT 20""")

AGG_DASHBOARD_SQL = _with_warehouse(f"""
SELECT count(DISTINCT sale_id) AS total_orders, CAST(sum(amount) AS BIGINT) AS total_items_sold,
       CAST(sum(total_amount) AS DECIMAL(20,4)) AS total_revenue,
       {ratio_sql("sum(total_amount)", "count(total_amount)")} AS avg_order_value,
       count(DISTINCT customer_key) AS unique_customers,
       count(DISTINCT product_key) AS products_sold,
       count(DISTINCT sale_id) FILTER (WHERE is_paid) AS paid_orders,
       {ratio_of_money_sql("coalesce(sum(total_amount) FILTER (WHERE is_paid), 0)",
                           "sum(total_amount)")} AS paid_percentage
FROM fact_sales""")
