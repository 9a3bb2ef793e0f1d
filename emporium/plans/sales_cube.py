"""Warehouse sales at every crossing of product level and time level.

Sums add up from one level to the next, distinct counts don't.  Each figure is
therefore counted from the smallest table that still tells it:

* sums, from one row per category and month;
* orders and customers, from their first row in every group: rows are dealt out
  by order or customer and compared there, and only counts travel on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import MONEY
from emporium.plans.warehouse import FULL_WAREHOUSE_CTES_SQL, with_category_key

PRODUCT_LEVELS = ("category_group", "category_name")
TIME_LEVELS = ("year", "quarter", "month")
LEVELS = (*PRODUCT_LEVELS, *TIME_LEVELS)


def _rolled_up(df: DataFrame, columns: tuple[str, ...], depth: str) -> DataFrame:
    """Each row once per level: with all of the columns, without the last one, and so on to none.

    `depth` becomes the number of columns left, which tells a level apart from NULLs in the data.
    """
    def kept(n: int) -> Column:
        return F.struct(F.lit(n).alias(depth), *(
            (F.col(c) if i < n else F.lit(None)).cast(df.schema[c].dataType).alias(c) for i, c in enumerate(columns)
        ))

    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.explode(F.array(*map(kept, range(len(columns) + 1)))).alias("level")).select(*rest, "level.*")


def _different(df: DataFrame, column: str, name: str) -> DataFrame:
    """How many values `column` has in every group at the twelve crossings, as `name`.

    The rows of one value lie in one task, in the order of their time.  A row that
    shares its first n time columns with the row before it is the value's first one
    at finer time levels only, so no row is repeated for the time levels.
    """
    rows = _rolled_up(df.select(column, *LEVELS).repartition(column), PRODUCT_LEVELS, "product_depth")
    before = F.lag(F.struct(*TIME_LEVELS)).over(
        Window.partitionBy(column, "product_depth", *PRODUCT_LEVELS).orderBy(*TIME_LEVELS))
    opens = F.when(F.col("before").isNull(), 0)
    for n, level in enumerate(TIME_LEVELS, 1):
        opens = opens.when(F.col(f"before.{level}") != F.col(level), n)
    firsts = (
        rows.withColumn("before", before).withColumn("opens", opens).where("opens IS NOT NULL")
        .groupBy("product_depth", *LEVELS, "opens").agg(F.count("*").alias(name))
    )
    return _rolled_up(firsts, TIME_LEVELS, "time_depth").where("opens <= time_depth").drop("opens")


def sales_cube(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, customers, items, revenue and paid revenue of every group at the twelve crossings.

    Columns finer than a row's level are NULL.
    """
    customers = warehouse["dim_customer"].select("customer_key", "customer_id")
    # One row per order and category feeds all three counts.
    orders = (
        with_category_key(warehouse["fact_sales"], warehouse["dim_product"], warehouse["dim_subcategory"])
        .groupBy("sale_id", "customer_key", "date_key", "category_key")
        .agg(
            F.sum("amount").alias("items"), F.sum("total_amount").alias("revenue"),
            F.sum(F.when(F.col("is_paid"), F.col("total_amount"))).alias("paid"),
        )
        .join(F.broadcast(warehouse["dim_category"].select("category_key", *PRODUCT_LEVELS)), "category_key")
        .join(F.broadcast(warehouse["dim_time"].select("date_key", *TIME_LEVELS)), "date_key")
        .join(customers, "customer_key")
        .select("sale_id", "customer_id", *LEVELS, "items", "revenue", "paid")
        .checkpoint()
    )
    depths = ["product_depth", "time_depth"]
    every = lambda df: _rolled_up(_rolled_up(df, PRODUCT_LEVELS, depths[0]), TIME_LEVELS, depths[1])
    sums = every(orders.groupBy(*LEVELS).agg(*(F.sum(c).alias(c) for c in ("items", "revenue", "paid"))))
    counted = _different(orders, "sale_id", "n_orders")
    buyers = _different(orders.select("customer_id", *LEVELS).distinct(), "customer_id", "n_customers")
    figures = sums.unionByName(counted, allowMissingColumns=True).unionByName(buyers, allowMissingColumns=True)
    return figures.groupBy(*depths, *LEVELS).agg(
        F.sum("n_orders").alias("total_orders"), F.sum("n_customers").alias("unique_customers"),
        F.sum("items").cast("long").alias("total_items_sold"), F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid_revenue"),
    ).where("total_orders > 0").drop(*depths)


# Reference SQL (DuckDB, over the raw extracts): all groups counted from the lines.
SALES_CUBE_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL}
SELECT category_group, category_name, year, quarter, month, count(DISTINCT sale_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers, CAST(sum(amount) AS BIGINT) AS total_items_sold,
  CAST(sum(total_amount) AS DECIMAL(20,4)) AS total_revenue,
  CAST(coalesce(sum(total_amount) FILTER (WHERE is_paid), 0) AS DECIMAL(20,4)) AS paid_revenue
FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_subcategory USING (subcategory_key)
JOIN dim_category USING (category_key) JOIN dim_time USING (date_key) JOIN dim_customer USING (customer_key)
GROUP BY GROUPING SETS (
  (), (category_group), (category_group, category_name), (year), (year, category_group), (year, category_group, category_name),
  (year, quarter), (year, quarter, category_group), (year, quarter, category_group, category_name), (year, quarter, month),
  (year, quarter, month, category_group), (year, quarter, month, category_group, category_name))"""
