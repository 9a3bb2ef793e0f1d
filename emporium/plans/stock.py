"""Stock shared out over the orders that still wait to be sent, oldest order first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.analysis import ORDER_STATUS_RESOLUTION_SQL, order_status_resolution
from emporium.plans.store_load import STORE_CTES_SQL

WAITING = (1, 2)  # status keys: not sent, processing
SLICE = 100_000
UNDATED = 2**31 - 1  # orders without a date come after every day


def _asked_before(totals: DataFrame, group: Sequence[str], by: str, name: str) -> DataFrame:
    """`totals` with the pieces that earlier values of `by` ask for in the same group."""
    earlier = Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(name, F.coalesce(F.sum("asked").over(earlier), F.lit(0)))


def allocate_stock(spark: SparkSession, store: Mapping[str, DataFrame], slice_size: int = SLICE) -> DataFrame:
    """What each line of a waiting order gets of its product's stock, and whether its order can go out.

    Lines are served by order date, undated ones last, then by sale_id; an order
    keeps what it got even if its other lines go short.  Negative stock counts as
    none, and lines without pieces ask for nothing and are left out.

    What is asked for before a line is added up from days, from slices of
    `slice_size` order ids within a day, and from the lines of one slice, so no task
    sorts all lines of a product, however well it sells.
    """
    waiting = order_status_resolution(spark, store).where(F.col("status_key").isin(*WAITING)).select("sale_id")
    dates = store["sale"].join(waiting, "sale_id", "left_semi").select(
        "sale_id", F.coalesce(F.unix_date("ordered_at"), F.lit(UNDATED)).alias("day")
    )
    lines = (
        store["sale_products"].where("amount > 0").select("sale_id", "product_id", "amount")
        .join(dates, "sale_id")
        .withColumn("slice", F.expr(f"sale_id div {int(slice_size)}"))
        .checkpoint()
    )
    slices = lines.groupBy("product_id", "day", "slice").agg(F.sum("amount").alias("asked"))
    days = _asked_before(slices.groupBy("product_id", "day").agg(F.sum("asked").alias("asked")),
                         ["product_id"], "day", "earlier_days").drop("asked")
    stock = store["product"].select("product_id", F.greatest("stock", F.lit(0)).alias("stock"))
    left = (
        _asked_before(slices, ["product_id", "day"], "slice", "earlier_slices")
        .join(days, ["product_id", "day"]).join(stock, "product_id")
        .select("product_id", "day", "slice", (F.col("stock") - F.col("earlier_days") - F.col("earlier_slices")).alias("left"))
    )
    served = _asked_before(lines.withColumn("asked", F.col("amount")), ["product_id", "day", "slice"], "sale_id", "earlier_lines")
    shared = served.join(left, ["product_id", "day", "slice"]).select(
        "sale_id", "product_id", "amount",
        F.greatest(F.lit(0), F.least("amount", F.col("left") - F.col("earlier_lines"))).cast("int").alias("allocated"),
    ).withColumn("missing", F.col("amount") - F.col("allocated")).checkpoint()
    orders = shared.groupBy("sale_id").agg((F.max("missing") == 0).alias("order_complete"))
    return shared.join(orders, "sale_id").select(
        "sale_id", "product_id", "amount", "allocated", "missing", "order_complete"
    )


# Reference SQL (DuckDB, over the raw extracts).
ALLOCATE_STOCK_SQL = f"""WITH {STORE_CTES_SQL},
asked AS (
  SELECT sale_id, product_id, amount, greatest(stock, 0) AS stock, sum(amount) OVER (
    PARTITION BY product_id ORDER BY ordered_at ASC NULLS LAST, sale_id) AS so_far
  FROM sale_products JOIN sale USING (sale_id) JOIN product USING (product_id)
  WHERE amount > 0 AND sale_id IN (SELECT sale_id FROM ({ORDER_STATUS_RESOLUTION_SQL}) WHERE status_key IN (1, 2))),
shared AS (SELECT *, CAST(greatest(0, least(amount, stock - so_far + amount)) AS INTEGER) AS allocated FROM asked)
SELECT sale_id, product_id, amount, allocated, amount - allocated AS missing,
  bool_and(amount = allocated) OVER (PARTITION BY sale_id) AS order_complete
FROM shared"""
