"""Different customers active on a day and in the days before it.

Distinct counts of days don't add up, so the warehouse keeps what they are made
of: one row per day, category and customer, stored by month.  A run adds the
rows that its new lines bring and never reads earlier lines.

Any window is counted from these rows without repeating them per day: a
customer's activity keeps them active for the window's length, or until they
are active again, so each row opens one interval, and the running sum of
openings and closings is the number of active customers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.plans.warehouse import FULL_WAREHOUSE_CTES_SQL, in_months, month_parts, with_category_key
from emporium.sources.tables import TableSet

SUMMARY = "customer_days"
DAY = ["date_key", "category_key", "customer_id"]
WINDOWS = (1, 7, 30)


def add_customer_days(lines: DataFrame, warehouse: Mapping[str, DataFrame], summaries: TableSet) -> int:
    """Add the customers of new fact rows to the stored days; returns the rows stored in all.

    Only the stored days of months that `lines` has sales in are read.
    """
    days = warehouse["dim_time"]
    fresh = (
        with_category_key(lines, warehouse["dim_product"], warehouse["dim_subcategory"])
        .join(warehouse["dim_customer"].select("customer_key", "customer_id"), "customer_key")
        .select(*DAY).distinct()
    )
    if SUMMARY in summaries.table_names():
        touched = lines.select("date_key").distinct().join(F.broadcast(month_parts(days)), "date_key")
        months = [str(row.sales_month) for row in touched.select("sales_month").distinct().collect()]
        fresh = fresh.join(summaries.read(SUMMARY, months), DAY, "left_anti")
    staging = summaries.begin()
    rows = staging.write_parts(SUMMARY, in_months(fresh, days), "sales_month")
    staging.publish()
    return rows


def active_customers(customer_days: DataFrame, warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct customers per calendar day and category on that day and over the last 7 and 30 days.

    Rows with a NULL category count all categories together.  Days on which
    nobody was active in 30 days are left out.
    """
    days = warehouse["dim_time"].select("date_key", "full_date")
    active = customer_days.join(F.broadcast(days), "date_key").select("full_date", "category_key", "customer_id")
    active = active.union(active.select("full_date", F.lit(None).cast("long"), "customer_id").distinct())
    # A customer has at most one row per calendar day here.
    following = F.lead("full_date").over(Window.partitionBy("category_key", "customer_id").orderBy("full_date"))
    spans = active.withColumn("next", following)
    changes = F.array(F.struct(F.col("full_date").alias("day"), *(F.lit(1).alias(f"d{w}") for w in WINDOWS)), *(
        F.struct(
            F.least(F.date_add("full_date", w), F.col("next")).alias("day"),
            *(F.lit(-1 if w == v else 0).alias(f"d{v}") for v in WINDOWS),
        ) for w in WINDOWS
    ))
    daily = spans.select("category_key", F.explode(changes).alias("c")).groupBy("category_key", "c.day").agg(
        *(F.sum(f"c.d{w}").alias(f"d{w}") for w in WINDOWS)
    )
    # From here on there is at most one row per calendar day and category.
    first, last = days.agg(F.min("full_date"), F.max("full_date")).first()
    every = daily.select("category_key").distinct().select(
        "category_key", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), *(F.lit(0).alias(f"d{w}") for w in WINDOWS)
    )
    so_far = Window.partitionBy("category_key").orderBy("day")
    counted = daily.where(F.col("day") <= F.lit(last)).unionByName(every).groupBy("category_key", "day").agg(
        *(F.sum(f"d{w}").alias(f"d{w}") for w in WINDOWS)
    ).select("category_key", F.col("day").alias("full_date"), *(F.sum(f"d{w}").over(so_far).alias(f"active_{w}d") for w in WINDOWS))
    names = warehouse["dim_category"].select("category_key", "category_name")
    return counted.where("active_30d > 0").join(F.broadcast(names), "category_key", "left").select(
        "full_date", "category_name", *(f"active_{w}d" for w in WINDOWS)
    )


# Reference SQL (DuckDB, over the raw extracts): every window counted by itself.
ACTIVE_CUSTOMERS_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL},
seen AS (
  SELECT DISTINCT full_date AS day, category_name, customer_id
  FROM fact_sales JOIN dim_time USING (date_key) JOIN dim_customer USING (customer_key)
  JOIN dim_product USING (product_key) JOIN dim_subcategory USING (subcategory_key) JOIN dim_category USING (category_key)),
either AS (SELECT * FROM seen UNION ALL SELECT DISTINCT day, NULL, customer_id FROM seen)
SELECT t.full_date, e.category_name, count(DISTINCT customer_id) FILTER (WHERE e.day = t.full_date) AS active_1d,
  count(DISTINCT customer_id) FILTER (WHERE e.day > t.full_date - 7) AS active_7d, count(DISTINCT customer_id) AS active_30d
FROM dim_time t JOIN either e ON e.day <= t.full_date AND e.day > t.full_date - 30
GROUP BY t.full_date, e.category_name"""
