"""Checks of the raw extracts against the store's declared constraints.

They run before a load to show what the load would reject or fail on:
repeated keys, NULLs in NOT NULL columns, over-long texts and dangling
references, each counted on the raw rows (repeated rows count every time).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.status import STATUS_CODES
from emporium.plans.store_load import STORE_CTES_SQL
from emporium.operators.quality import (
    length_violations,
    null_counts,
    reference_violations,
    row_count_audit,
    union_all,
    unique_violations,
)

Raw = Mapping[str, DataFrame]

# Declared primary and unique keys of the raw extracts, in check order.
RAW_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("product_category", ("category_id",)),
    ("product_category", ("category_name",)),
    ("product_subcategory", ("subcategory_id",)),
    ("product_subcategory", ("subcategory_name",)),
    ("catalog_product", ("product_id",)),
    ("catalog_product", ("public_id",)),
    ("postal_address", ("address_id",)),
    ("shopper", ("customer_id",)),
    ("shopper", ("email",)),
    ("shopper_address", ("customer_id", "address_id")),
    ("shop_order", ("sale_id",)),
    ("order_line", ("sale_id", "product_id")),
    ("status_log", ("status_update_id",)),
)

# Raw columns the store declares NOT NULL.
RAW_NOT_NULL: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("product_category", ("category_name",)),
    ("product_subcategory", ("category_id", "subcategory_name")),
    ("catalog_product", ("product_name", "description", "price", "stock", "subcategory_id")),
    ("postal_address", ("address_type", "country", "state", "town", "zip", "address_line")),
    ("shopper", ("first_name", "last_name", "email", "telephone", "password_hash")),
    ("shop_order", ("shipping_status", "customer_id", "address_id")),
    ("order_line", ("amount", "price_per_piece")),
    ("status_log", ("sale_id", "status_change")),
)

# Character limits of raw text columns.
RAW_LENGTH_LIMITS: tuple[tuple[str, dict[str, int]], ...] = (
    ("product_category", {"category_name": 50, "logo": 50}),
    ("product_subcategory", {"subcategory_name": 50}),
    ("catalog_product", {"public_id": 12, "product_name": 100, "description": 5000}),
    ("postal_address", {"address_type": 50, "country": 50, "state": 50, "town": 50, "zip": 20,
                        "address_line": 100}),
    ("shopper", {"first_name": 50, "last_name": 50, "email": 320, "telephone": 30,
                 "password_hash": 50}),
    ("shop_order", {"shipping_status": 30}),
    ("status_log", {"status_change": 500}),
)

# References between raw extracts: (child, column, parent, parent column).
RAW_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("product_subcategory", "category_id", "product_category", "category_id"),
    ("catalog_product", "subcategory_id", "product_subcategory", "subcategory_id"),
    ("shopper", "default_address_id", "postal_address", "address_id"),
    ("shopper_address", "customer_id", "shopper", "customer_id"),
    ("shopper_address", "address_id", "postal_address", "address_id"),
    ("shop_order", "customer_id", "shopper", "customer_id"),
    ("shop_order", "address_id", "postal_address", "address_id"),
    ("order_line", "sale_id", "shop_order", "sale_id"),
    ("order_line", "product_id", "catalog_product", "product_id"),
    ("status_log", "sale_id", "shop_order", "sale_id"),
)


def check_unique_keys(raw: Raw, keys: Sequence[tuple[str, Sequence[str]]] = RAW_KEYS) -> DataFrame:
    """Every key value held by more than one raw row."""
    return union_all([unique_violations(raw[table], table, key) for table, key in keys])


def check_not_null_columns(raw: Raw) -> DataFrame:
    """NULL counts of every raw column declared NOT NULL, zeros included."""
    return union_all([null_counts(raw[table], table, cols) for table, cols in RAW_NOT_NULL])


def check_varchar_lengths(raw: Raw) -> DataFrame:
    """Values over their character limit after trailing blanks are removed, zeros included."""
    return union_all(
        [length_violations(raw[table], table, limits) for table, limits in RAW_LENGTH_LIMITS]
    )


def check_foreign_keys(raw: Raw) -> DataFrame:
    """Raw rows whose non-NULL reference matches no parent row, per reference."""
    return union_all([
        reference_violations(raw[child], child, column, raw[parent], parent, parent_column)
        for child, column, parent, parent_column in RAW_REFERENCES
    ])


def raw_table_row_counts(
    spark: SparkSession, names: Sequence[str], resolve: Callable[[str], DataFrame | None]
) -> DataFrame:
    """Row counts of the named tables; NULL for a table that does not exist."""
    return row_count_audit(spark, names, resolve)


def email_case_collisions(customers: DataFrame) -> DataFrame:
    """Loaded customers whose emails are equal once trimmed and lower-cased.

    The store compares emails exactly, so these are distinct customers there.
    """
    normalised = customers.select(
        F.lower(F.trim(F.col("email"))).alias("normalized_email"), "customer_id"
    )
    return normalised.groupBy("normalized_email").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
    ).where(F.col("customer_count") >= 2)


def unknown_status_codes(sales: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Status texts in order headers and the status log that are not one of the five codes."""
    known = [code for code, _, _ in STATUS_CODES]

    def unknown(df: DataFrame, source: str, column: str) -> DataFrame:
        odd = df.where(~F.col(column).isin(*known))
        return odd.groupBy(F.col(column).alias("status_text")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("sale_id").alias("order_count")
        ).select(F.lit(source).alias("source"), "status_text", "row_count", "order_count")

    return unknown(sales, "header", "shipping_status").unionByName(
        unknown(status_updates, "log", "status_change")
    )


# Reference SQL (DuckDB, over the raw extracts registered as views under their
# names), written independently of the DataFrame code above.
def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in key)
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    return (f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, {value} AS key_value, "
            f"count(*) AS occurrences FROM {table} WHERE {present} GROUP BY {', '.join(key)} "
            f"HAVING count(*) > 1")


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(_unique_sql(t, k) for t, k in RAW_KEYS)

CHECK_NOT_NULL_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in RAW_NOT_NULL for c in cols
)

CHECK_VARCHAR_LENGTHS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS violations FROM {t}"
    for t, limits in RAW_LENGTH_LIMITS for c, n in limits.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
    f"WHERE {pcol} IS NOT NULL)) AS violations FROM {child}"
    for child, col, parent, pcol in RAW_REFERENCES
)


def _email_sql() -> str:
    return f"""WITH {STORE_CTES_SQL}
SELECT lower(trim(email, ' ')) AS normalized_email, count(*) AS customer_count,
       list_sort(list(customer_id)) AS customer_ids
FROM customer GROUP BY 1 HAVING count(*) >= 2"""


def _unknown_sql() -> str:
    codes = "('Not sent', 'Processing', 'Shipped', 'Delivered', 'Cancelled')"
    return f"""WITH {STORE_CTES_SQL}
SELECT 'header' AS source, shipping_status AS status_text, count(*) AS row_count,
       count(DISTINCT sale_id) AS order_count
FROM sale WHERE shipping_status NOT IN {codes} GROUP BY shipping_status
UNION ALL
SELECT 'log', status_change, count(*), count(DISTINCT sale_id)
FROM status_update WHERE status_change NOT IN {codes} GROUP BY status_change"""


EMAIL_CASE_COLLISIONS_SQL = _email_sql()
UNKNOWN_STATUS_CODES_SQL = _unknown_sql()
