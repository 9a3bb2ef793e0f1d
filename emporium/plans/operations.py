"""The nightly refresh: load the store, build the warehouse, register views, publish reports.

Each step publishes before the next one starts, and a failing step stops the
run: later steps never start and earlier published layers stay as they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import scd2
from emporium.operators.quality import union_all
from emporium.plans import reports, store_load, warehouse as wh
from emporium.schemas import STORE_TABLES, WAREHOUSE_TABLES
from emporium.sources.tables import TableSet

Tables = Mapping[str, DataFrame]

# The seventeen reports and views that the refresh publishes, in publishing order.
PUBLISHED_REPORTS = {
    **reports.STORE_REPORTS,
    **reports.WAREHOUSE_REPORTS,
    **reports.WAREHOUSE_VIEWS,
}


def publish_reports(store: Tables, warehouse: Tables, outputs: TableSet) -> DataFrame:
    """Compute every report and write each under its own name, replacing earlier outputs.

    All seventeen become visible together as one new version of `outputs`.
    Returns (report_name, row_count).
    """
    staging = outputs.begin()
    counts = []
    for name, report in PUBLISHED_REPORTS.items():
        source = store if name in reports.STORE_REPORTS else warehouse
        counts.append((name, staging.replace(name, report(source))))
    staging.publish()
    return outputs.spark.createDataFrame(counts, "report_name string, row_count bigint")


def build_warehouse(
    spark: SparkSession,
    store: Tables,
    warehouse: TableSet,
    as_of: str,
    calendar: tuple[str, str] = wh.DEFAULT_CALENDAR,
) -> DataFrame:
    """Build or extend the warehouse and point the six views by name at the new version."""
    counts = wh.run_etl(spark, store, warehouse, as_of, calendar)
    reports.register_views(warehouse.tables())
    return counts


def register_warehouse_views(spark: SparkSession, warehouse: Tables) -> DataFrame:
    """Register the six views by name over the given warehouse; (view_name, row_count).

    A view reads the version it was registered over; `build_warehouse` registers
    all of them again whenever it publishes a new one.
    """
    names = reports.register_views(warehouse)
    return union_all([
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.col("row_count").cast("long")
        )
        for name in names
    ])


def layer_table_counts(spark: SparkSession, store: TableSet, warehouse: TableSet) -> DataFrame:
    """Base tables published in the store and the warehouse layers (views are not tables)."""
    return spark.createDataFrame(
        [("store", len(store.table_names())), ("warehouse", len(warehouse.table_names()))],
        "layer string, table_count bigint",
    )


def nightly_refresh(
    spark: SparkSession,
    raw: Tables,
    store: TableSet,
    warehouse: TableSet,
    outputs: TableSet,
    as_of: str,
    calendar: tuple[str, str] = wh.DEFAULT_CALENDAR,
) -> DataFrame:
    """Load, build, register and publish in order; (kind, object_name, row_count) per object."""
    rows: list[tuple[str, str, int]] = []
    store_counts = store_load.load_store(spark, raw, store)
    rows += [("store", r.table_name, r.row_count) for r in store_counts.collect()]
    warehouse_counts = build_warehouse(spark, store.tables(), warehouse, as_of, calendar)
    rows += [("warehouse", r.table_name, r.row_count) for r in warehouse_counts.collect()]
    view_counts = register_warehouse_views(spark, warehouse.tables())
    rows += [("view", r.view_name, r.row_count) for r in view_counts.collect()]
    report_counts = publish_reports(store.tables(), warehouse.tables(), outputs)
    rows += [("report", r.report_name, r.row_count) for r in report_counts.collect()]
    assert len(rows) == len(STORE_TABLES) + len(WAREHOUSE_TABLES) + 6 + len(PUBLISHED_REPORTS)
    return spark.createDataFrame(rows, "kind string, object_name string, row_count bigint")


def etl_per_customer_extract(
    spark: SparkSession,
    store: Tables,
    snapshots: DataFrame,
    warehouse: TableSet,
    calendar: tuple[str, str] = wh.DEFAULT_CALENDAR,
) -> DataFrame:
    """One warehouse run per dated customer extract, over the orders placed before it.

    Each run first versions the customers of its extract, then adds the lines
    whose customer has a version; a line keeps the version that was current
    then.  Returns per run the customers added and changed, the lines added,
    and how many of all lines lie on past versions.
    """
    attributes = scd2.snapshot_attributes(snapshots)
    dates = [row.snapshot_date for row in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    runs = []
    for day in dates:
        sales = store["sale"].where(F.col("ordered_at") < F.lit(day))
        known = {**store, "sale": sales,
                 "sale_products": store["sale_products"].join(sales.select("sale_id"), "sale_id", "left_semi")}
        before = warehouse.row_counts().get("fact_sales", 0)
        extract = attributes.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        wh.run_etl(spark, known, warehouse, day.isoformat(), calendar, customers=extract)
        past = warehouse.read("dim_customer").where(~F.col("is_current")).select("customer_key")
        changed = warehouse.meta()
        runs.append((
            day, changed["customers_added"], changed["customers_changed"], warehouse.row_counts()["fact_sales"] - before,
            warehouse.read("fact_sales").join(past, "customer_key", "left_semi").count(),
        ))
    return spark.createDataFrame(
        runs, "as_of date, customers_added bigint, customers_updated bigint, lines_added bigint, lines_on_past_versions bigint"
    )
