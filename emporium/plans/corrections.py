"""Corrected and deleted orders, carried from the store through to the sales facts.

The warehouse build only adds lines.  When orders are deleted or their amounts
corrected afterwards, `correct_orders` changes the stored lines in every place
that holds them.  Store and warehouse have to be published as one, so both
layers live in one table set here; `join_layers` makes such a set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import line_total
from emporium.operators.relational import change_rows, few_keys, rows_of
from emporium.plans.monthly_facts import months_of
from emporium.plans.warehouse import LINE_KEY, daily_table, in_months
from emporium.sources.tables import TableSet

STORE_KEY = ["sale_id", "product_id"]


def join_layers(store: TableSet, warehouse: TableSet, shop: TableSet) -> None:
    """Publish the tables of both layers as one new version of `shop`; no file is copied."""
    staging = shop.begin()
    staging.adopt(store)
    staging.adopt(warehouse)
    staging.publish()


def _corrected(lines: DataFrame, changes: DataFrame, key: list[str], **also: Column) -> DataFrame:
    """`lines` without the deleted ones, and with the new amounts and what follows from them."""
    joined = lines.join(changes.select(*key, "new_amount", "deleted"), key, "left").where("deleted IS NOT TRUE")
    amended = F.col("new_amount").isNotNull()
    fresh = {"amount": F.col("new_amount"), **also}
    if "total_amount" in lines.columns:
        fresh["total_amount"] = line_total(F.col("new_amount"), F.col("price_per_piece"))
    return joined.withColumns(
        {name: F.when(amended, value).otherwise(F.col(name)) for name, value in fresh.items()}
    ).select(*lines.columns)


def line_changes(lines: DataFrame, deleted: DataFrame, amended: DataFrame) -> DataFrame:
    """(sale_id, product_id, new_amount, deleted) of the stored lines that the corrections change."""
    gone = deleted.select("sale_id", F.lit(True).alias("deleted")).distinct()
    amounts = amended.groupBy(*STORE_KEY).agg(F.max("amount").cast("int").alias("new_amount"))
    return (
        lines.join(gone, "sale_id", "left").join(amounts, STORE_KEY, "left")
        .where("deleted OR new_amount != amount")
        .select(*STORE_KEY, F.expr("CASE WHEN deleted IS NULL THEN new_amount END").alias("new_amount"),
                F.coalesce("deleted", F.lit(False)).alias("deleted"))
    )


def correct_orders(shop: TableSet, deleted: DataFrame, amended: DataFrame, as_of: str) -> list[str]:
    """Delete orders and correct the amounts of lines in both layers; the months rewritten.

    `deleted` names orders (sale_id) that go with their lines and status
    entries.  `amended` names lines (sale_id, product_id) with their new amount;
    of two amounts for one line the larger counts, a null or unknown line
    changes nothing, and deletion goes first.

    Rows that stay keep their keys, and later runs don't use the freed ones.
    Only months with a changed line are rewritten in the facts; days that
    changed get `as_of` as their last update, and those left without lines lose
    their row.  The bridge and the store's order tables have no months and are
    rewritten whole.  All tables are published together; without a change
    nothing is.
    """
    tables, rows = shop.tables(), shop.row_counts()
    named = few_keys(deleted.select("sale_id").union(amended.select("sale_id")), "sale_id")
    changes = line_changes(rows_of(tables["sale_products"], named, "sale_id"), deleted, amended).checkpoint()
    gone = few_keys(deleted, "sale_id")
    gone = deleted.select("sale_id") if gone is None else gone
    if changes.isEmpty() and tables["sale"].join(gone, "sale_id", "left_semi").isEmpty():
        return []
    staging = shop.begin()
    for name in ("sale", "status_update"):
        staging.replace(name, tables[name].join(gone, "sale_id", "left_anti").select(*tables[name].columns))
    # Lines of all other orders are copied without being compared with the changes.
    orders = few_keys(changes, "sale_id")
    staging.replace("sale_products", change_rows(
        tables["sale_products"], orders, "sale_id", lambda lines: _corrected(lines, changes, STORE_KEY)))

    keyed = changes.join(tables["dim_product"].select("product_id", "product_key"), "product_id")
    bridge = change_rows(
        tables["bridge_order_product"], orders, "sale_id", lambda lines: _corrected(lines, keyed, LINE_KEY))
    left = staging.replace("bridge_order_product", bridge)
    staging.retire_keys("bridge_order_product", rows["bridge_order_product"] - left)

    touched = rows_of(tables["fact_sales"].select(*LINE_KEY, "date_key"), orders, "sale_id").join(
        keyed, LINE_KEY, "left_semi").checkpoint()
    months = months_of(touched, tables["dim_time"])
    if months:
        fact = change_rows(
            shop.read("fact_sales", months), orders, "sale_id",
            lambda lines: _corrected(lines, keyed, LINE_KEY, last_updated=F.lit(as_of).cast("date")))
        left = staging.write_parts("fact_sales", in_months(fact, tables["dim_time"]), "sales_month", replaced=months)
        staging.retire_keys("fact_sales", rows["fact_sales"] - left)
        daily = daily_table(
            staging.read("fact_sales", months), touched, tables["dim_product"], tables["dim_subcategory"],
            shop.read("fact_daily_sales", months), as_of, shop.keys_used()["fact_daily_sales"],
        )
        left = staging.write_parts("fact_daily_sales", in_months(daily, tables["dim_time"]), "sales_month", replaced=months)
        staging.retire_keys("fact_daily_sales", rows["fact_daily_sales"] - left)
    staging.publish()
    return months
