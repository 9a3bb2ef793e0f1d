"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

The store and the warehouse are published once per input folder and session
under the session's checkpoint folder, then shared by every report that
reads them, the way a nightly load is shared by the day's reports.  Jobs that
must start from an empty store or warehouse (the load and build jobs
themselves) always publish into a fresh folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import scd2
from emporium.operators.quality import ConstraintViolation, unique_violations
from emporium.plans import (
    active_customers as activity, analysis, approximate, baskets, monthly_facts, operations, raw_checks, reports,
    sales_cube as cube, stock, store_load, warehouse as wh,
)
from emporium.schemas import STORE_SPECS
from emporium.session import work_path
from emporium.sources import fs
from emporium.sources.raw import extract_path, read_extract, read_extracts
from emporium.sources.tables import PublishStopped, TableSet

# Run date and calendar of the standard nightly build.
AS_OF = "2027-01-01"
CALENDAR = wh.DEFAULT_CALENDAR


def _fingerprint(spark: SparkSession, data_dir: str, *extra: str) -> str:
    """Identifies an input folder's contents: every file's path, length and modification time."""
    parts = [data_dir, *extra]
    for name in ("product_category", "product_subcategory", "catalog_product", "postal_address",
                 "shopper", "shopper_address", "shop_order", "order_line", "status_log"):
        parts += [name, *fs.file_stamps(spark, extract_path(data_dir, name))]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def fresh_root(spark: SparkSession, kind: str) -> str:
    return work_path(spark, f"{kind}-{uuid.uuid4().hex[:12]}")


def published_store(spark: SparkSession, data_dir: str) -> TableSet:
    """The store loaded from `data_dir`, loading and publishing it on first use."""
    store = TableSet(spark, work_path(spark, f"store-{_fingerprint(spark, data_dir)}"))
    if store.current_version() is None:
        store_load.load_store(spark, read_extracts(spark, data_dir), store)
    return store


def published_warehouse(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, calendar: tuple[str, str] = CALENDAR
) -> TableSet:
    """The warehouse built from `data_dir`'s store on `as_of`, built on first use."""
    store = published_store(spark, data_dir)
    key = _fingerprint(spark, data_dir, as_of, *calendar)
    warehouse = TableSet(spark, work_path(spark, f"warehouse-{key}"))
    if warehouse.current_version() is None:
        operations.build_warehouse(spark, store.tables(), warehouse, as_of, calendar)
    return warehouse


def store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return published_store(spark, data_dir).tables()


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return published_warehouse(spark, data_dir).tables()


# loads --------------------------------------------------------------------------

def _lazy_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return store_load.store_tables(read_extracts(spark, data_dir))


def _checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the store; fails if two of its rows share a declared key."""
    table = _lazy_store(spark, data_dir)[name]
    spec = STORE_SPECS[name]
    for key in (spec.primary_key, *spec.unique):
        repeated = unique_violations(table, name, key).count() if key else 0
        if repeated:
            raise ConstraintViolation(f"{name}: key ({','.join(key)}) has {repeated} repeated values")
    return table


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "category")


def load_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "subcategory")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "product")


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lazy_store(spark, data_dir)["address"]


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "customer")


def load_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lazy_store(spark, data_dir)["customer_addresses"]


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lazy_store(spark, data_dir)["sale"]


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "sale_products")


def load_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lazy_store(spark, data_dir)["status_update"]


def load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine extracts into a new store and report accepted rows per table."""
    store = TableSet(spark, fresh_root(spark, "store"))
    return store_load.load_store(spark, read_extracts(spark, data_dir), store)


def load_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the load drops, with its reason, written to a quarantine table."""
    quarantine = TableSet(spark, fresh_root(spark, "quarantine"))
    staging = quarantine.begin()
    staging.replace("load_rejects", store_load.load_rejects(read_extracts(spark, data_dir)))
    staging.publish()
    return quarantine.read("load_rejects")


# warehouse ------------------------------------------------------------------------

def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the published store and report its row counts."""
    store = published_store(spark, data_dir)
    warehouse = TableSet(spark, fresh_root(spark, "warehouse"))
    return operations.build_warehouse(spark, store.tables(), warehouse, AS_OF, CALENDAR)


def _warehouse_table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return warehouse_tables(spark, data_dir)[name]
    job.__name__ = name
    job.__doc__ = f"The published {name} table of the standard build."
    return job


dim_category = _warehouse_table("dim_category")
dim_subcategory = _warehouse_table("dim_subcategory")
dim_product = _warehouse_table("dim_product")
dim_customer = _warehouse_table("dim_customer")
bridge_order_product = _warehouse_table("bridge_order_product")
fact_sales = _warehouse_table("fact_sales")
fact_daily_sales = _warehouse_table("fact_daily_sales")


# reports --------------------------------------------------------------------------

def _store_report(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(store_tables(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def _warehouse_report(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(warehouse_tables(spark, data_dir))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


oltp_sales_by_category = _store_report(reports.oltp_sales_by_category)
oltp_orders_by_status = _store_report(reports.oltp_orders_by_status)
oltp_sales_by_weekday = _store_report(reports.oltp_sales_by_weekday)
oltp_top_products = _store_report(reports.oltp_top_products)
oltp_monthly_sales = _store_report(reports.oltp_monthly_sales)

olap_sales_by_category = _warehouse_report(reports.olap_sales_by_category)
olap_monthly_sales = _warehouse_report(reports.olap_monthly_sales)
olap_top_products = _warehouse_report(reports.olap_top_products)
olap_status_stats = _warehouse_report(reports.olap_status_stats)
olap_top_customers = _warehouse_report(reports.olap_top_customers)
olap_quarterly_paid = _warehouse_report(reports.olap_quarterly_paid)

agg_sales_by_category = _warehouse_report(reports.agg_sales_by_category)
agg_sales_by_month = _warehouse_report(reports.agg_sales_by_month)
agg_top_products = _warehouse_report(reports.agg_top_products)
agg_status_statistics = _warehouse_report(reports.agg_status_statistics)
agg_customer_statistics = _warehouse_report(reports.agg_customer_statistics)
agg_dashboard = _warehouse_report(reports.agg_dashboard)




# checks of the raw extracts ---------------------------------------------------------

def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.check_unique_keys(read_extracts(spark, data_dir))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.check_not_null_columns(read_extracts(spark, data_dir))


def check_varchar_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.check_varchar_lengths(read_extracts(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.check_foreign_keys(read_extracts(spark, data_dir))


# Tables audited by the row-count job: the ten raw extracts and an archive
# table that a deployment may or may not have.
AUDITED_TABLES = (
    "product_category", "product_subcategory", "catalog_product", "postal_address", "shopper",
    "shopper_address", "shopper_snapshot", "shop_order", "order_line", "status_log",
    "sale_archive",
)


def raw_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw extracts; a table missing from the folder gets NULL."""
    def resolve(name: str) -> DataFrame | None:
        path = extract_path(data_dir, name)
        if not fs.exists(spark, path):
            return None
        return spark.read.parquet(path)

    return raw_checks.raw_table_row_counts(spark, AUDITED_TABLES, resolve)


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_checks.email_case_collisions(store_tables(spark, data_dir)["customer"])


def unknown_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_tables(spark, data_dir)
    return raw_checks.unknown_status_codes(store["sale"], store["status_update"])


# analyses ------------------------------------------------------------------------

def order_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.order_latest_status(store_tables(spark, data_dir))


def order_status_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.order_status_resolution(spark, store_tables(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.status_transition_counts(store_tables(spark, data_dir))


def order_fulfilment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.order_fulfilment_days(store_tables(spark, data_dir))


def orders_to_unlinked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.orders_to_unlinked_addresses(store_tables(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.customer_lifetime_summary(store_tables(spark, data_dir))


def line_price_vs_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.line_price_vs_catalogue(store_tables(spark, data_dir))


def monthly_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.monthly_new_vs_returning(store_tables(spark, data_dir))


def dense_order_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.dense_order_line_keys(store_tables(spark, data_dir), start=0)


def orders_missing_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.orders_missing_from_fact(
        store_tables(spark, data_dir), warehouse_tables(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_reconciliation(
        store_tables(spark, data_dir), warehouse_tables(spark, data_dir)
    )


def sales_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.sales_by_country_month(warehouse_tables(spark, data_dir))


def daily_revenue_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.daily_revenue_rolling_7d(warehouse_tables(spark, data_dir))


# customer history ------------------------------------------------------------------

def scd2_snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer version from replaying the dated customer extracts."""
    return scd2.replay_snapshots(read_extract(spark, data_dir, "shopper_snapshot"))


def scd2_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.replay_change_counts(read_extract(spark, data_dir, "shopper_snapshot"))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.integrity_problems(scd2_snapshot_replay(spark, data_dir))


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.sales_by_customer_version(
        store_tables(spark, data_dir), scd2_snapshot_replay(spark, data_dir)
    )


# operations --------------------------------------------------------------------------

def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seventeen reports of the standard build as named outputs."""
    outputs = TableSet(spark, fresh_root(spark, "reports"))
    return operations.publish_reports(
        store_tables(spark, data_dir), warehouse_tables(spark, data_dir), outputs
    )


def register_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.register_warehouse_views(spark, warehouse_tables(spark, data_dir))


def layer_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = published_store(spark, data_dir)
    warehouse = published_warehouse(spark, data_dir)
    operations.register_warehouse_views(spark, warehouse.tables())
    return operations.layer_table_counts(spark, store, warehouse)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly run into new, empty store, warehouse and report folders."""
    return operations.nightly_refresh(
        spark,
        read_extracts(spark, data_dir),
        TableSet(spark, fresh_root(spark, "store")),
        TableSet(spark, fresh_root(spark, "warehouse")),
        TableSet(spark, fresh_root(spark, "reports")),
        AS_OF,
        CALENDAR,
    )


def etl_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, build it again from the same store, and check nothing changed."""
    store = published_store(spark, data_dir).tables()
    warehouse = TableSet(spark, fresh_root(spark, "warehouse"))
    wh.run_etl(spark, store, warehouse, AS_OF, CALENDAR)
    before = warehouse.tables()
    first = {name: before[name] for name in before}
    counts = wh.run_etl(spark, store, warehouse, AS_OF, CALENDAR)
    after = warehouse.tables()
    for name, table in first.items():
        # With as many rows as before, a row too many means that another one is missing.
        if table.count() != after[name].count() or not table.exceptAll(after[name]).isEmpty():
            raise AssertionError(f"second run changed {name}")
    return counts


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build part way, show nothing became visible, then run it again to completion."""
    store = published_store(spark, data_dir).tables()
    warehouse = TableSet(spark, fresh_root(spark, "warehouse"))
    try:
        wh.run_etl(spark, store, warehouse, AS_OF, CALENDAR, stop_after="fact_sales")
    except PublishStopped:
        pass
    if warehouse.current_version() is not None:
        raise AssertionError("a stopped build published tables")
    return wh.run_etl(spark, store, warehouse, AS_OF, CALENDAR)


def load_store_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a store load part way, load again, then show a repeated load changes nothing."""
    raw = read_extracts(spark, data_dir)
    store = TableSet(spark, fresh_root(spark, "store"))
    try:
        store_load.load_store(spark, raw, store, stop_after="sale")
    except PublishStopped:
        pass
    if store.current_version() is not None:
        raise AssertionError("a stopped load published tables")
    counts = store_load.load_store(spark, raw, store)
    version = store.current_version()
    try:
        store_load.load_store(spark, raw, store)
    except ConstraintViolation:
        pass
    else:
        raise AssertionError("loading the same extracts twice was accepted")
    if store.current_version() != version:
        raise AssertionError("a failed load changed the published store")
    return counts


# approximate aggregates ----------------------------------------------------------------

def approx_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_dashboard(warehouse_tables(spark, data_dir))


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_monthly_unique_customers(warehouse_tables(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(store_tables(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(warehouse_tables(spark, data_dir))


# months, crossings and baskets ----------------------------------------------------

def warehouse_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of both sales facts in every month they are stored under."""
    return monthly_facts.stored_months(published_warehouse(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales at every crossing of product level and time level, subtotals and total included."""
    return cube.sales_cube(warehouse_tables(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(warehouse_tables(spark, data_dir))


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every line of a waiting order gets of its product's stock."""
    return stock.allocate_stock(spark, store_tables(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active per day, week and month, counted from stored daily summaries."""
    tables = warehouse_tables(spark, data_dir)
    summaries = TableSet(spark, fresh_root(spark, "summaries"))
    activity.add_customer_days(tables["fact_sales"], tables, summaries)
    return activity.active_customers(summaries.read(activity.SUMMARY), tables)


def etl_with_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warehouse run per customer extract, each sale tied to the customer version of its load."""
    return operations.etl_per_customer_extract(
        spark, store_tables(spark, data_dir), read_extract(spark, data_dir, "shopper_snapshot"),
        TableSet(spark, fresh_root(spark, "warehouse")), CALENDAR,
    )
