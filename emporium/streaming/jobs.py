"""Structured Streaming jobs over extracts that arrive as files.

Each job reads its extract folder with `readStream` (declared schema, one
file per micro-batch by default), keeps its progress in a checkpoint folder,
and applies every micro-batch in `foreachBatch` to result tables published as
a versioned table set.  The set records the last batch it applied, so a batch
replayed after a restart is recognised and skipped: every row counts exactly
once however the stream is stopped and resumed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.money import MONEY, line_total
from emporium.functions.status import STATUS_CODES
from emporium.operators.keys import max_key, number_sorted
from emporium.operators.relational import distinct_rows, keep_referenced
from emporium.operators.scd2 import (
    DIMENSION_COLUMNS,
    merge_versions,
    snapshot_attributes,
)
from emporium.plans import warehouse as wh
from emporium.plans.store_load import strict_date
from emporium.schemas import RAW_SCHEMAS
from emporium.session import checkpoint_root
from emporium.sources.tables import TableSet

Tables = Mapping[str, DataFrame]
BatchFunction = Callable[[DataFrame, int], None]


def _table_or(result: TableSet, name: str, empty: DataFrame) -> DataFrame:
    return result.read(name) if name in result.table_names() else empty


def run_stream(
    spark: SparkSession,
    extract: str,
    source_dir: str,
    checkpoint_dir: str,
    result: TableSet,
    apply_batch: Callable[[DataFrame, "Batch"], None],
    files_per_batch: int = 1,
) -> None:
    """Process every file now in `source_dir` and stop (availableNow trigger).

    `apply_batch(batch_df, batch)` writes through `batch.staging`; the batch
    is published with its id, and a batch id already published is skipped.
    """
    stream = (
        spark.readStream.schema(RAW_SCHEMAS[extract])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if result.meta().get("last_batch", -1) >= batch_id:
            return
        batch = Batch(result, batch_id)
        apply_batch(batch_df, batch)
        batch.staging.publish({"last_batch": batch_id})

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class Batch:
    """One micro-batch's view of the result tables."""

    def __init__(self, result: TableSet, batch_id: int):
        self.result = result
        self.batch_id = batch_id
        self.staging = result.begin()


# latest status per order ----------------------------------------------------------------

LATEST_SCHEMA = "sale_id bigint, status_update_id bigint, status_change string, update_date date"


def latest_status_batch(sales: DataFrame) -> Callable[[DataFrame, Batch], None]:
    """Fold a batch of status entries into the latest entry per order.

    The latest entry so far competes with the batch's entries, so repeats change
    nothing and an older late entry never displaces a later-dated one.
    """
    def apply(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        entries = keep_referenced(batch_df, "sale_id", sales, "sale_id").select(
            "sale_id", "status_update_id", "status_change",
            strict_date(F.col("update_date"), "update_date").alias("update_date"),
        )
        current = _table_or(batch.result, "latest_status", spark.createDataFrame([], LATEST_SCHEMA))
        batch.staging.replace("latest_status", wh.latest_status(current.unionByName(entries)))

    return apply


# status quarantine ----------------------------------------------------------------------

QUARANTINE_SCHEMA = ("status_update_id bigint, sale_id bigint, status_change string, "
                     "update_date date, reason string")


def status_quarantine_batch(sales: DataFrame) -> Callable[[DataFrame, Batch], None]:
    """Route unusable status entries to the quarantine table with their first reason."""
    known = [code for code, _, _ in STATUS_CODES]

    def apply(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        sale_keys = sales.select(F.col("sale_id").alias("_sale")).distinct() \
            .withColumn("_known_sale", F.lit(True))
        rows = batch_df.distinct().join(sale_keys, F.col("sale_id") == F.col("_sale"), "left")
        reason = (
            F.when(F.col("_known_sale").isNull(), F.lit("unknown_sale"))
            .when(~F.col("status_change").isin(*known), F.lit("unknown_status"))
            .when(F.col("update_date").isNull(), F.lit("missing_date"))
        )
        flagged = rows.select(
            "status_update_id", "sale_id", "status_change",
            strict_date(F.col("update_date"), "update_date").alias("update_date"),
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())
        current = _table_or(batch.result, "status_quarantine",
                            spark.createDataFrame([], QUARANTINE_SCHEMA))
        fresh = flagged.join(current.select("status_update_id"), "status_update_id", "left_anti")
        batch.staging.append("status_quarantine", fresh)

    return apply


# daily category sales ---------------------------------------------------------------------

LINE = ["sale_id", "product_id", "amount", "price_per_piece"]
SEEN_LINES_SCHEMA = ("sale_id bigint, product_id bigint, amount int, price_per_piece decimal(20,4), "
                     "order_date date, category_name string, opens_order boolean")
DAILY_SCHEMA = ("order_date date, category_name string, total_orders bigint, "
                "total_items_sold bigint, total_revenue decimal(20,4)")


def daily_category_batch(store: Tables) -> Callable[[DataFrame, Batch], None]:
    """Keep per (order date, category) totals as order lines stream in.

    Accepted lines are remembered, so a copy arriving in a later batch is
    recognised.  A new line also notes whether it is the first of its order in
    its category (`opens_order`): an order has one date, so these lines add up
    to distinct orders, and a batch adds its own figures to the totals.
    """
    sales = store["sale"].where(F.col("ordered_at").isNotNull()).select(
        "sale_id", F.col("ordered_at").alias("order_date")
    )
    categories = store["product"].select("product_id", "subcategory_id").join(
        F.broadcast(store["subcategory"].select("subcategory_id", "category_id")), "subcategory_id"
    ).join(F.broadcast(store["category"].select("category_id", "category_name")), "category_id") \
        .select("product_id", "category_name")
    group = ["order_date", "category_name"]

    def apply(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        seen = _table_or(batch.result, "seen_lines", spark.createDataFrame([], SEEN_LINES_SCHEMA))
        totals = _table_or(batch.result, "daily_category_sales",
                           spark.createDataFrame([], DAILY_SCHEMA))
        # Old and new lines of an order meet in one task, which compares them there.
        lines = seen.select(*LINE, F.lit(False).alias("is_new")).unionByName(
            batch_df.select(*LINE, F.lit(True).alias("is_new"))
        ).repartition("sale_id")

        def first(*columns: str) -> Column:
            return F.row_number().over(Window.partitionBy(*columns).orderBy("is_new")) == 1

        fresh = (
            lines.withColumn("_first", first(*LINE)).where("_first")
            .join(F.broadcast(categories), "product_id")
            .withColumn("opens_order", first("sale_id", "category_name"))
            .where("is_new").join(sales, "sale_id")
        )
        batch.staging.append("seen_lines", fresh.select(*seen.columns))
        added = batch.staging.read_segment("seen_lines").groupBy(*group).agg(
            F.count_if("opens_order").alias("total_orders"),
            F.sum("amount").alias("total_items_sold"),
            F.sum(line_total(F.col("amount"), F.col("price_per_piece"))).cast(MONEY).alias("total_revenue"),
        )
        batch.staging.replace("daily_category_sales", totals.unionByName(added).groupBy(*group).agg(
            F.sum("total_orders").alias("total_orders"), F.sum("total_items_sold").alias("total_items_sold"),
            F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        ))

    return apply


# sales fact appends ----------------------------------------------------------------------

def fact_append_batch(store: Tables, warehouse: Tables, as_of: str) -> Callable[[DataFrame, Batch], None]:
    """Append each arriving line that qualifies for the sales fact exactly once.

    What a line takes from its sale is the same in every batch, so it is worked out once.
    Lines are numbered densely, in no particular order.
    """
    checkpoint_root(store["sale"].sparkSession)
    sales = wh.described_sales(
        store["sale"], store["status_update"], warehouse["dim_customer"], warehouse["dim_time"], warehouse["dim_status"]
    ).where(F.col("date_key").isNotNull()).checkpoint()

    def apply(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        lines = keep_referenced(
            distinct_rows(batch_df.select(*LINE), ["sale_id"]), "product_id", F.broadcast(store["product"]), "product_id")
        candidates = wh.with_product_key(lines, warehouse["dim_product"]).join(sales, "sale_id")
        current = _table_or(batch.result, "fact_sales", wh.empty_table(spark, "fact_sales"))
        # Stored keys are small on disk and large in memory, so they aren't sent to every task.
        fresh = candidates.join(current.select(*wh.LINE_KEY).hint("merge"), wh.LINE_KEY, "left_anti").checkpoint()
        keyed = wh.with_total(number_sorted(fresh, "sales_key", batch.result.keys_used().get("fact_sales", 0)))
        batch.staging.append("fact_sales", keyed.withColumn("last_updated", F.lit(as_of).cast("date"))
                             .select(*current.columns))

    return apply


# versioned customers ------------------------------------------------------------------------

def customer_versions_batch() -> Callable[[DataFrame, Batch], None]:
    """Apply each extract date in the batch, oldest first, to the versioned dimension."""
    def apply(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        dimension = _table_or(batch.result, "dim_customer", wh.empty_table(spark, "dim_customer"))
        rows = snapshot_attributes(batch_df).persist()
        # A batch holds one extract date, or a few when files are grouped: a short list.
        dates = [r.snapshot_date for r in rows.select("snapshot_date").distinct()
                 .orderBy("snapshot_date").collect()]
        for day in dates:
            source = rows.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
            dimension = merge_versions(dimension, source, day.isoformat(),
                                       max_key(dimension, "customer_key"))
            dimension = dimension.select(*DIMENSION_COLUMNS).checkpoint(eager=True)
        rows.unpersist()
        batch.staging.replace("dim_customer", dimension)

    return apply
