"""The sales facts by month: what is stored where, single months, and late changes to orders.

Orders change after their lines are loaded: they are paid, shipped or
cancelled.  `refresh_order_state` brings those changes into the stored facts and
rewrites only the months that hold a changed line.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import MONEY
from emporium.operators.quality import union_all
from emporium.operators.relational import change_rows, few_keys
from emporium.plans.warehouse import (
    FULL_WAREHOUSE_CTES_SQL, LINE_KEY, daily_table, in_months, month_parts, resolved_status,
)
from emporium.sources.tables import TableSet

MONTHLY_FACTS = {"fact_sales": "total_amount", "fact_daily_sales": "total_revenue"}


def tables_of_months(warehouse: TableSet, months: Collection[str]) -> dict[str, DataFrame]:
    """All warehouse tables, the facts with the given months (such as '202612') only.

    Any warehouse report over these tables opens no file of another month.
    """
    return warehouse.tables() | {name: warehouse.read(name, months) for name in MONTHLY_FACTS}


def stored_months(warehouse: TableSet) -> DataFrame:
    """Rows and revenue of both facts in every month that has rows, as stored."""
    days = warehouse.read("dim_time")
    return union_all([
        in_months(warehouse.read(name), days)
        .groupBy("sales_month")
        .agg(F.count("*").alias("row_count"), F.sum(revenue).cast(MONEY).alias("total_revenue"))
        .select(
            F.lit(name).alias("table_name"), F.expr("sales_month div 100").cast("int").alias("year"),
            (F.col("sales_month") % 100).alias("month"), "row_count", "total_revenue",
        )
        for name, revenue in MONTHLY_FACTS.items()
    ])


def months_of(lines: DataFrame, dim_time: DataFrame) -> list[str]:
    """Months, such as '202612', that hold a line with its date_key; at most one row per month is collected."""
    months = lines.join(F.broadcast(month_parts(dim_time)), "date_key").select("sales_month").distinct()
    return sorted(str(row.sales_month) for row in months.collect())


def changed_lines(store: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys of the fact rows whose order has another status or paid flag now, with both."""
    status = resolved_status(store["sale"], store["status_update"], tables["dim_status"])
    now = status.select("sale_id", F.col("status_key").alias("new_status")).join(
        store["sale"].select("sale_id", F.col("is_paid").alias("new_paid")), "sale_id"
    )
    repaid = ~F.col("is_paid").eqNullSafe(F.col("new_paid"))
    return (
        tables["fact_sales"].select(*LINE_KEY, "date_key", "status_key", "is_paid")
        .join(now, "sale_id")
        .where((F.col("status_key") != F.col("new_status")) | repaid)
        .select(*LINE_KEY, "date_key", "new_status", "new_paid", repaid.alias("repaid"))
    )


def refresh_order_state(store: Mapping[str, DataFrame], warehouse: TableSet, as_of: str) -> list[str]:
    """Update status and paid flag of the stored sales to what the store says; the months rewritten.

    Rows that change get `as_of` as their last update; all others, and all
    keys, stay as they are.  Days whose paid flags changed are computed anew.
    Both facts are published together; without a change nothing is.
    """
    tables = warehouse.tables()
    changed = changed_lines(store, tables).checkpoint()
    months = months_of(changed, tables["dim_time"])
    if not months:
        return []
    fact = warehouse.read("fact_sales", months)
    is_new = F.col("new_status").isNotNull()
    fresh = {
        "status_key": F.coalesce("new_status", "status_key"),
        "is_paid": F.when(is_new, F.col("new_paid")).otherwise(F.col("is_paid")),
        "last_updated": F.when(is_new, F.lit(as_of).cast("date")).otherwise(F.col("last_updated")),
    }
    news = changed.select(*LINE_KEY, "new_status", "new_paid")
    updated = change_rows(
        fact, few_keys(changed, "sale_id"), "sale_id",
        lambda lines: lines.join(news, LINE_KEY, "left").withColumns(fresh).select(*fact.columns))
    staging = warehouse.begin()
    staging.write_parts("fact_sales", in_months(updated, tables["dim_time"]), "sales_month", replaced=months)
    repaid = changed.where("repaid")
    paid_months = months_of(repaid, tables["dim_time"])
    if paid_months:
        daily = daily_table(
            staging.read("fact_sales", paid_months), repaid, tables["dim_product"], tables["dim_subcategory"],
            warehouse.read("fact_daily_sales", paid_months), as_of, warehouse.keys_used()["fact_daily_sales"],
        )
        staging.write_parts("fact_daily_sales", in_months(daily, tables["dim_time"]), "sales_month", replaced=paid_months)
    staging.publish()
    return months


# Reference SQL (DuckDB, over the raw extracts).
STORED_MONTHS_SQL = f"""WITH {FULL_WAREHOUSE_CTES_SQL}
SELECT 'fact_sales' AS table_name, year, month, count(*) AS row_count, CAST(sum(total_amount) AS DECIMAL(20,4)) AS total_revenue
FROM fact_sales JOIN dim_time USING (date_key) GROUP BY year, month
UNION ALL
SELECT 'fact_daily_sales', year, month, count(*), CAST(sum(total_revenue) AS DECIMAL(20,4))
FROM fact_daily_sales JOIN dim_time USING (date_key) GROUP BY year, month"""
