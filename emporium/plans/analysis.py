"""Analyses across the store and the warehouse.

Order status histories, delivery times, reconciliation of revenue between the
layers, customer lifetimes, cohort splits, price deviations from the
catalogue, a rolling revenue series and attribution of sales to the customer
version valid on the order date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.money import MONEY, line_total
from emporium.functions.status import status_rows
from emporium.operators.keys import assign_dense_keys
from emporium.operators.relational import aggregate_with_distinct
from emporium.plans.store_load import STORE_CTES_SQL
from emporium.plans.warehouse import (
    FULL_WAREHOUSE_CTES_SQL,
    SCHEMAS,
    latest_status,
    resolved_status,
)

Tables = Mapping[str, DataFrame]


def _line_value():
    return line_total(F.col("amount"), F.col("price_per_piece"))


def order_totals(sale_products: DataFrame) -> DataFrame:
    """Per order: number of lines, items and revenue."""
    return sale_products.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast("long").alias("items"),
        F.sum(_line_value()).cast(MONEY).alias("revenue"),
    )


def order_latest_status(store: Tables) -> DataFrame:
    """The latest logged entry of each order with entries."""
    return latest_status(store["status_update"]).select(
        "sale_id", "status_update_id", "status_change", "update_date"
    )


def order_status_resolution(spark: SparkSession, store: Tables) -> DataFrame:
    """Per loaded sale: header status, latest logged status, resolved key and the deciding rule."""
    dim_status = spark.createDataFrame(status_rows(), SCHEMAS["dim_status"])
    return resolved_status(store["sale"], store["status_update"], dim_status)


def status_transition_counts(store: Tables) -> DataFrame:
    """How often one logged status directly follows another within an order.

    Entries are ordered by date (NULL dates last) and id; each order's
    history is short, so the per-order window stays small.
    """
    history = Window.partitionBy("sale_id").orderBy(
        F.col("update_date").asc_nulls_last(), F.col("status_update_id").asc()
    )
    pairs = store["status_update"].select(
        "sale_id",
        F.lag("status_change").over(history).alias("from_status"),
        F.col("status_change").alias("to_status"),
        F.lag("status_update_id").over(history).alias("_prev_id"),
    ).where(F.col("_prev_id").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("sale_id").alias("orders")
    )


def order_fulfilment_days(store: Tables) -> DataFrame:
    """Days from order date to the first dated 'Delivered' entry, per delivered order."""
    delivered = store["status_update"].where(
        (F.col("status_change") == "Delivered") & F.col("update_date").isNotNull()
    ).groupBy("sale_id").agg(F.min("update_date").alias("delivered_on"))
    sales = store["sale"].where(F.col("ordered_at").isNotNull()).select("sale_id", "ordered_at")
    return sales.join(delivered, "sale_id").select(
        "sale_id", "ordered_at", "delivered_on",
        F.datediff("delivered_on", "ordered_at").cast("int").alias("days_to_deliver"),
    )


def orders_to_unlinked_addresses(store: Tables) -> DataFrame:
    """Loaded sales shipped to an address that is not linked to their customer."""
    unlinked = store["sale"].select("sale_id", "customer_id", "address_id").join(
        store["customer_addresses"], ["customer_id", "address_id"], "left_anti"
    )
    defaults = store["customer"].select("customer_id", "default_address_id")
    return unlinked.join(defaults, "customer_id", "left").select(
        "sale_id", "customer_id", "address_id",
        F.coalesce(F.col("address_id") == F.col("default_address_id"), F.lit(False))
        .alias("is_default"),
    )


def customer_lifetime_summary(store: Tables) -> DataFrame:
    """Per customer id: first and last order date, orders, items, spend and products."""
    lines = store["sale_products"].join(
        store["sale"].select("sale_id", "customer_id", "ordered_at"), "sale_id"
    )
    return lines.groupBy("customer_id").agg(
        F.min("ordered_at").alias("first_order_date"),
        F.max("ordered_at").alias("last_order_date"),
        F.count_distinct("sale_id").alias("orders"),
        F.sum("amount").cast("long").alias("items"),
        F.sum(_line_value()).cast(MONEY).alias("spent"),
        F.count_distinct("product_id").alias("products"),
    )


def line_price_vs_catalogue(store: Tables) -> DataFrame:
    """Per product: lines charged below and above the catalogue price and the revenue gap."""
    per_price = store["sale_products"].groupBy("product_id", "price_per_piece").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("pieces"),
        F.sum(_line_value()).alias("charged"),
    )
    priced = per_price.join(
        store["product"].select("product_id", F.col("price").alias("catalogue_price")), "product_id"
    )
    below, above = F.col("price_per_piece") < F.col("catalogue_price"), F.col("price_per_piece") > F.col("catalogue_price")
    grouped = priced.groupBy("product_id", "catalogue_price").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(below, F.col("n")).otherwise(0)).alias("lines_below"),
        F.sum(F.when(above, F.col("n")).otherwise(0)).alias("lines_above"),
        F.sum("charged").cast(MONEY).alias("line_revenue"),
        F.sum(line_total(F.col("pieces"), F.col("catalogue_price"))).cast(MONEY)
        .alias("catalogue_revenue"),
    )
    return grouped.withColumn(
        "difference", (F.col("line_revenue") - F.col("catalogue_revenue")).cast(MONEY)
    )


def monthly_new_vs_returning(store: Tables) -> DataFrame:
    """Per order month: first-time and returning buyers and their revenue."""
    per_sale = order_totals(store["sale_products"]).join(
        store["sale"].where(F.col("ordered_at").isNotNull())
        .select("sale_id", "customer_id", "ordered_at"),
        "sale_id",
    ).select(
        "customer_id", "revenue",
        F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month"),
    ).groupBy("customer_id", "year", "month").agg(F.sum("revenue").alias("revenue")).withColumn(
        "_month", F.col("year") * 12 + F.col("month")
    )
    first = per_sale.groupBy("customer_id").agg(F.min("_month").alias("_first"))
    marked = per_sale.join(first, "customer_id").withColumn(
        "_new", F.col("_month") == F.col("_first")
    )
    return marked.groupBy("year", "month").agg(
        F.count_distinct(F.when(F.col("_new"), F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(~F.col("_new"), F.col("customer_id"))).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("revenue"))), F.lit(0)).cast(MONEY)
        .alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("revenue"))), F.lit(0)).cast(MONEY)
        .alias("returning_revenue"),
    )


def dense_order_line_keys(store: Tables, start: int = 0) -> DataFrame:
    """Every stored order line keyed start+1.. in (sale_id, product_id) order, without gaps."""
    lines = store["sale_products"].select("sale_id", "product_id")
    return assign_dense_keys(lines, ["sale_id", "product_id"], "line_key", start)


def orders_missing_from_fact(store: Tables, warehouse: Tables) -> DataFrame:
    """Loaded sales with lines but no sales-fact row, because of a missing or out-of-calendar date."""
    missing = order_totals(store["sale_products"]).join(
        warehouse["fact_sales"].select("sale_id"), "sale_id", "left_anti"
    )
    return missing.join(store["sale"].select("sale_id", "ordered_at"), "sale_id").select(
        "sale_id", "ordered_at",
        F.when(F.col("ordered_at").isNull(), F.lit("no_date"))
        .otherwise(F.lit("outside_calendar")).alias("reason"),
        "line_count", "revenue",
    )


def sales_by_country_month(warehouse: Tables) -> DataFrame:
    """Warehouse revenue, orders and buyers per customer country and order month."""
    lines = warehouse["fact_sales"].join(
        warehouse["dim_customer"].select("customer_key", "customer_id", "country"), "customer_key"
    ).join(F.broadcast(warehouse["dim_time"].select("date_key", "year", "month")), "date_key")
    measures = {
        "total_revenue": F.sum("total_amount").cast(MONEY),
        "paid_revenue": F.coalesce(F.sum(F.when(F.col("is_paid"), F.col("total_amount"))), F.lit(0)).cast(MONEY),
    }
    groups = ["country", "year", "month"]
    return aggregate_with_distinct(lines, groups, measures, {"total_orders": "sale_id", "buyers": "customer_id"}).select(
        *groups, "total_orders", "buyers", "total_revenue", "paid_revenue"
    )


def daily_revenue_rolling_7d(warehouse: Tables) -> DataFrame:
    """Revenue of every calendar day and its trailing seven-day total.

    The calendar is small and bounded (one row per day), so its running
    window is computed in one partition.
    """
    per_day = warehouse["fact_daily_sales"].groupBy("date_key").agg(
        F.sum("total_revenue").alias("_revenue")
    )
    days = warehouse["dim_time"].select("date_key", "full_date").join(per_day, "date_key", "left")
    trailing = Window.orderBy("full_date").rowsBetween(-6, 0)
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY)
    return days.select("full_date", revenue.alias("revenue")).select(
        "full_date", "revenue", F.sum("revenue").over(trailing).cast(MONEY).alias("revenue_7d")
    )


def revenue_reconciliation(store: Tables, warehouse: Tables) -> DataFrame:
    """Revenue and items per order month in store lines, bridge, sales fact and daily fact."""
    sale_month = store["sale"].select(
        "sale_id", F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month")
    )
    zero = F.lit(0).cast(MONEY)
    store_part = order_totals(store["sale_products"]).join(sale_month, "sale_id").select(
        "year", "month", F.col("revenue").alias("store_revenue"),
        F.col("items").alias("store_items"), zero.alias("bridge_revenue"),
        zero.alias("fact_revenue"), zero.alias("daily_revenue"),
    )
    bridge = warehouse["bridge_order_product"].groupBy("sale_id").agg(
        F.sum("total_amount").alias("_rev")
    ).join(sale_month, "sale_id").select(
        "year", "month", zero.alias("store_revenue"), F.lit(0).cast("long").alias("store_items"),
        F.col("_rev").cast(MONEY).alias("bridge_revenue"), zero.alias("fact_revenue"),
        zero.alias("daily_revenue"),
    )
    calendar = F.broadcast(warehouse["dim_time"].select("date_key", "year", "month"))
    fact = warehouse["fact_sales"].groupBy("date_key").agg(F.sum("total_amount").alias("_rev")) \
        .join(calendar, "date_key").select(
            "year", "month", zero.alias("store_revenue"), F.lit(0).cast("long").alias("store_items"),
            zero.alias("bridge_revenue"), F.col("_rev").cast(MONEY).alias("fact_revenue"),
            zero.alias("daily_revenue"),
        )
    daily = warehouse["fact_daily_sales"].groupBy("date_key").agg(
        F.sum("total_revenue").alias("_rev")
    ).join(calendar, "date_key").select(
        "year", "month", zero.alias("store_revenue"), F.lit(0).cast("long").alias("store_items"),
        zero.alias("bridge_revenue"), zero.alias("fact_revenue"),
        F.col("_rev").cast(MONEY).alias("daily_revenue"),
    )
    flagged = [
        store_part.withColumn("_from_store", F.lit(1)),
        *[part.withColumn("_from_store", F.lit(0)) for part in (bridge, fact, daily)],
    ]
    combined = flagged[0].unionByName(flagged[1]).unionByName(flagged[2]).unionByName(flagged[3])
    totals = combined.groupBy("year", "month").agg(
        F.sum("store_revenue").cast(MONEY).alias("store_revenue"),
        F.sum("store_items").cast("long").alias("store_items"),
        F.sum("bridge_revenue").cast(MONEY).alias("bridge_revenue"),
        F.sum("fact_revenue").cast(MONEY).alias("fact_revenue"),
        F.sum("daily_revenue").cast(MONEY).alias("daily_revenue"),
        F.max("_from_store").alias("_from_store"),
    )
    return totals.where(F.col("_from_store") == 1).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "store_revenue", "store_items",
        "bridge_revenue", "fact_revenue", "daily_revenue",
    )


def sales_by_customer_version(store: Tables, versions: DataFrame) -> DataFrame:
    """Each sale with lines attributed to the customer version valid on its order date.

    A sale's customer has only a handful of versions, so the range condition
    is checked after an equi-join on customer_id.
    """
    sales = order_totals(store["sale_products"]).join(
        store["sale"].select("sale_id", "customer_id", "ordered_at"), "sale_id"
    )
    spans = versions.select(
        F.col("customer_id").alias("_cid"), "customer_key", "city", "country",
        "start_date", "end_date",
    )
    matched = sales.join(
        spans,
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("start_date") <= F.col("ordered_at"))
        & (F.col("ordered_at") < F.col("end_date")),
        "left",
    )
    return matched.select(
        "sale_id", "customer_id", "ordered_at", "customer_key", "city", "country", "revenue"
    )


# Reference SQL (DuckDB, over the raw extracts registered as views under their
# names), written independently of the DataFrame code above.
_LATEST = """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id
    ORDER BY update_date DESC NULLS FIRST, status_update_id DESC) AS rn
  FROM status_update)"""

_SALE_REVENUE = """, sale_revenue AS (
  SELECT sale_id, count(*) AS line_count, sum(amount) AS items,
         sum(amount * price_per_piece) AS revenue
  FROM sale_products GROUP BY sale_id)"""

ORDER_LATEST_STATUS_SQL = f"""WITH {STORE_CTES_SQL} {_LATEST}
SELECT sale_id, status_update_id, status_change, update_date FROM ranked WHERE rn = 1"""

ORDER_STATUS_RESOLUTION_SQL = f"""WITH {STORE_CTES_SQL} {_LATEST},
codes AS (SELECT * FROM (VALUES (1, 'Not sent'), (2, 'Processing'), (3, 'Shipped'),
  (4, 'Delivered'), (5, 'Cancelled')) AS t(status_key, status_code))
SELECT s.sale_id, s.shipping_status AS header_status, r.status_change AS latest_status,
       CAST(coalesce(lc.status_key, hc.status_key, 1) AS BIGINT) AS status_key,
       CASE WHEN lc.status_key IS NOT NULL THEN 'log'
            WHEN hc.status_key IS NOT NULL THEN 'header' ELSE 'default' END AS rule
FROM sale s LEFT JOIN ranked r ON r.sale_id = s.sale_id AND r.rn = 1
LEFT JOIN codes lc ON lc.status_code = r.status_change
LEFT JOIN codes hc ON hc.status_code = s.shipping_status"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH {STORE_CTES_SQL}, ordered AS (
  SELECT sale_id, status_change,
         lag(status_change) OVER w AS from_status, lag(status_update_id) OVER w AS prev_id
  FROM status_update
  WINDOW w AS (PARTITION BY sale_id ORDER BY update_date ASC NULLS LAST, status_update_id ASC))
SELECT from_status, status_change AS to_status, count(*) AS transitions,
       count(DISTINCT sale_id) AS orders
FROM ordered WHERE prev_id IS NOT NULL GROUP BY 1, 2"""

ORDER_FULFILMENT_DAYS_SQL = f"""WITH {STORE_CTES_SQL}
SELECT s.sale_id, s.ordered_at, min(u.update_date) AS delivered_on,
       CAST(datediff('day', s.ordered_at, min(u.update_date)) AS INTEGER) AS days_to_deliver
FROM sale s JOIN status_update u ON u.sale_id = s.sale_id
WHERE s.ordered_at IS NOT NULL AND u.status_change = 'Delivered' AND u.update_date IS NOT NULL
GROUP BY s.sale_id, s.ordered_at"""

ORDERS_TO_UNLINKED_ADDRESSES_SQL = f"""WITH {STORE_CTES_SQL}
SELECT s.sale_id, s.customer_id, s.address_id,
       coalesce(s.address_id = c.default_address_id, false) AS is_default
FROM sale s LEFT JOIN customer c ON c.customer_id = s.customer_id
WHERE NOT EXISTS (SELECT 1 FROM customer_addresses l
                  WHERE l.customer_id = s.customer_id AND l.address_id = s.address_id)"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {STORE_CTES_SQL}
SELECT s.customer_id, min(s.ordered_at) AS first_order_date, max(s.ordered_at) AS last_order_date,
       count(DISTINCT s.sale_id) AS orders, CAST(sum(l.amount) AS BIGINT) AS items,
       CAST(sum(l.amount * l.price_per_piece) AS DECIMAL(20,4)) AS spent,
       count(DISTINCT l.product_id) AS products
FROM sale s JOIN sale_products l ON l.sale_id = s.sale_id GROUP BY s.customer_id"""

LINE_PRICE_VS_CATALOGUE_SQL = f"""WITH {STORE_CTES_SQL}
SELECT p.product_id, p.price AS catalogue_price, count(*) AS lines,
       count(*) FILTER (WHERE l.price_per_piece < p.price) AS lines_below,
       count(*) FILTER (WHERE l.price_per_piece > p.price) AS lines_above,
       CAST(sum(l.amount * l.price_per_piece) AS DECIMAL(20,4)) AS line_revenue,
       CAST(sum(l.amount * p.price) AS DECIMAL(20,4)) AS catalogue_revenue,
       CAST(sum(l.amount * l.price_per_piece) - sum(l.amount * p.price) AS DECIMAL(20,4)) AS difference
FROM sale_products l JOIN product p ON p.product_id = l.product_id
GROUP BY p.product_id, p.price"""

MONTHLY_NEW_VS_RETURNING_SQL = f"""WITH {STORE_CTES_SQL} {_SALE_REVENUE},
orders AS (
  SELECT s.customer_id, year(s.ordered_at) * 12 + month(s.ordered_at) AS m,
         CAST(year(s.ordered_at) AS INTEGER) AS year, CAST(month(s.ordered_at) AS INTEGER) AS month,
         r.revenue
  FROM sale s JOIN sale_revenue r ON r.sale_id = s.sale_id WHERE s.ordered_at IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS first_m FROM orders GROUP BY customer_id)
SELECT year, month,
       count(DISTINCT o.customer_id) FILTER (WHERE m = first_m) AS new_customers,
       count(DISTINCT o.customer_id) FILTER (WHERE m <> first_m) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE m = first_m), 0) AS DECIMAL(20,4)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE m <> first_m), 0) AS DECIMAL(20,4)) AS returning_revenue
FROM orders o JOIN firsts f ON f.customer_id = o.customer_id GROUP BY year, month"""

DENSE_ORDER_LINE_KEYS_SQL = f"""WITH {STORE_CTES_SQL}
SELECT row_number() OVER (ORDER BY sale_id, product_id) AS line_key, sale_id, product_id
FROM sale_products"""

ORDERS_MISSING_FROM_FACT_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL} {_SALE_REVENUE}
SELECT s.sale_id, s.ordered_at,
       CASE WHEN s.ordered_at IS NULL THEN 'no_date' ELSE 'outside_calendar' END AS reason,
       r.line_count, CAST(r.revenue AS DECIMAL(20,4)) AS revenue
FROM sale s JOIN sale_revenue r ON r.sale_id = s.sale_id
WHERE s.sale_id NOT IN (SELECT sale_id FROM fact_sales)"""

SALES_BY_COUNTRY_MONTH_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL}
SELECT c.country, t.year, t.month, count(DISTINCT f.sale_id) AS total_orders,
       count(DISTINCT c.customer_id) AS buyers,
       CAST(sum(f.total_amount) AS DECIMAL(20,4)) AS total_revenue,
       CAST(coalesce(sum(f.total_amount) FILTER (WHERE f.is_paid), 0) AS DECIMAL(20,4)) AS paid_revenue
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_time t ON t.date_key = f.date_key GROUP BY 1, 2, 3"""

DAILY_REVENUE_ROLLING_7D_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL}, per_day AS (
  SELECT t.full_date, CAST(coalesce(sum(d.total_revenue), 0) AS DECIMAL(20,4)) AS revenue
  FROM dim_time t LEFT JOIN fact_daily_sales d ON d.date_key = t.date_key GROUP BY t.full_date)
SELECT full_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,4)) AS revenue_7d
FROM per_day"""

REVENUE_RECONCILIATION_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL} {_SALE_REVENUE},
months AS (
  SELECT CAST(year(s.ordered_at) AS INTEGER) AS year, CAST(month(s.ordered_at) AS INTEGER) AS month,
         sum(r.revenue) AS store_revenue, sum(r.items) AS store_items
  FROM sale s JOIN sale_revenue r ON r.sale_id = s.sale_id GROUP BY 1, 2),
bridge AS (
  SELECT CAST(year(s.ordered_at) AS INTEGER) AS year, CAST(month(s.ordered_at) AS INTEGER) AS month,
         sum(b.total_amount) AS revenue
  FROM bridge_order_product b JOIN sale s ON s.sale_id = b.sale_id GROUP BY 1, 2),
fact AS (SELECT t.year, t.month, sum(f.total_amount) AS revenue
         FROM fact_sales f JOIN dim_time t ON t.date_key = f.date_key GROUP BY 1, 2),
daily AS (SELECT t.year, t.month, sum(d.total_revenue) AS revenue
          FROM fact_daily_sales d JOIN dim_time t ON t.date_key = d.date_key GROUP BY 1, 2)
SELECT m.year, m.month, CAST(m.store_revenue AS DECIMAL(20,4)) AS store_revenue,
       CAST(m.store_items AS BIGINT) AS store_items,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(20,4)) AS bridge_revenue,
       CAST(coalesce(f.revenue, 0) AS DECIMAL(20,4)) AS fact_revenue,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(20,4)) AS daily_revenue
FROM months m
LEFT JOIN bridge b ON b.year IS NOT DISTINCT FROM m.year AND b.month IS NOT DISTINCT FROM m.month
LEFT JOIN fact f ON f.year = m.year AND f.month = m.month
LEFT JOIN daily d ON d.year = m.year AND d.month = m.month"""
