"""Approximate aggregates for very large facts.

Distinct counts use HyperLogLog++ sketches (`approx_count_distinct`) and
quantiles the Greenwald-Khanna sketch behind `percentile_approx`; both merge
partial sketches map-side, so no group ever needs its raw rows in one task.
Sums stay exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import MONEY, mean_rounded, percent_rounded
from emporium.plans.analysis import order_totals

Tables = Mapping[str, DataFrame]

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_dashboard(warehouse: Tables) -> DataFrame:
    """The one-row dashboard with sketched distinct counts and exact money."""
    fact = warehouse["fact_sales"]
    paid = F.col("is_paid")
    totals = fact.agg(
        F.approx_count_distinct("sale_id", DISTINCT_RSD).alias("total_orders"),
        F.sum("amount").cast("long").alias("total_items_sold"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.count("total_amount").alias("_lines"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("unique_customers"),
        F.approx_count_distinct("product_key", DISTINCT_RSD).alias("products_sold"),
        F.approx_count_distinct(F.when(paid, F.col("sale_id")), DISTINCT_RSD).alias("paid_orders"),
        F.sum(F.when(paid, F.col("total_amount"))).cast(MONEY).alias("_paid"),
    )
    return totals.select(
        F.col("total_orders").cast("long"), "total_items_sold", "total_revenue",
        mean_rounded(F.col("total_revenue"), F.col("_lines")).alias("avg_order_value"),
        F.col("unique_customers").cast("long"), F.col("products_sold").cast("long"),
        F.col("paid_orders").cast("long"),
        percent_rounded(F.coalesce(F.col("_paid"), F.lit(0)), F.col("total_revenue"))
        .alias("paid_percentage"),
    )


def approx_monthly_unique_customers(warehouse: Tables) -> DataFrame:
    """Sketched distinct buyers and orders per order month, with exact revenue."""
    lines = warehouse["fact_sales"].join(
        F.broadcast(warehouse["dim_time"].select("date_key", "year", "month")), "date_key"
    )
    return lines.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("long").alias("buyers"),
        F.approx_count_distinct("sale_id", DISTINCT_RSD).cast("long").alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
    )


def approx_order_value_quantiles(store: Tables) -> DataFrame:
    """Sketched median and 90th percentile of order totals per order month."""
    orders = order_totals(store["sale_products"]).join(
        store["sale"].where(F.col("ordered_at").isNotNull()).select("sale_id", "ordered_at"),
        "sale_id",
    )
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    grouped = orders.groupBy(
        F.year("ordered_at").alias("year"), F.month("ordered_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), quantiles.alias("_q"))
    return grouped.select(
        "year", "month", "orders",
        F.col("_q")[0].alias("median_total"), F.col("_q")[1].alias("p90_total"),
    )


def approx_top_products(warehouse: Tables, limit: int = 10) -> DataFrame:
    """The ten products with the most items sold.

    Items per product are summed with map-side partial aggregation, so the
    ranking only ever sees one row per product and per task; the totals are
    therefore exact, which is within any error bound asked of an estimate.
    """
    items = warehouse["fact_sales"].groupBy("product_key").agg(
        F.sum("amount").cast("long").alias("est_items")
    )
    named = items.join(warehouse["dim_product"].select("product_key", "product_name"),
                       "product_key")
    return named.orderBy(F.desc("est_items"), "product_key").limit(limit).select(
        "product_key", "product_name", "est_items"
    )
