"""Declared schemas and constraints of the raw extracts and the store tables.

Every scan uses one of these schemas; nothing is ever inferred.  The store
constraints (keys, NOT NULL columns, text limits, references) are stated here
once and enforced by the table checks before a store is published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(20, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Raw extracts, as the loads receive them.
RAW_SCHEMAS: dict[str, StructType] = {
    "product_category": _schema(
        ("category_id", LongType()), ("category_name", StringType()), ("logo", StringType())
    ),
    "product_subcategory": _schema(
        ("subcategory_id", LongType()), ("category_id", LongType()),
        ("subcategory_name", StringType()),
    ),
    "catalog_product": _schema(
        ("product_id", LongType()), ("public_id", StringType()), ("product_name", StringType()),
        ("description", StringType()), ("price", MONEY), ("stock", IntegerType()),
        ("subcategory_id", LongType()),
    ),
    "postal_address": _schema(
        ("address_id", LongType()), ("address_type", StringType()), ("country", StringType()),
        ("state", StringType()), ("town", StringType()), ("zip", StringType()),
        ("address_line", StringType()),
    ),
    "shopper": _schema(
        ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("telephone", StringType()),
        ("default_address_id", LongType()), ("password_hash", StringType()),
    ),
    "shopper_address": _schema(("customer_id", LongType()), ("address_id", LongType())),
    "shopper_snapshot": _schema(
        ("snapshot_date", DateType()), ("customer_id", LongType()),
        ("first_name", StringType()), ("last_name", StringType()), ("email", StringType()),
        ("telephone", StringType()), ("town", StringType()), ("state", StringType()),
        ("country", StringType()),
    ),
    "shop_order": _schema(
        ("sale_id", LongType()), ("ordered_at", StringType()),
        ("shipping_status", StringType()), ("customer_id", LongType()),
        ("address_id", LongType()), ("is_paid", StringType()),
    ),
    "order_line": _schema(
        ("sale_id", LongType()), ("product_id", LongType()), ("amount", IntegerType()),
        ("price_per_piece", MONEY),
    ),
    "status_log": _schema(
        ("status_update_id", LongType()), ("sale_id", LongType()),
        ("status_change", StringType()), ("update_date", StringType()),
    ),
}

# The nine raw extracts that feed the store, in parent-before-child order.
STORE_EXTRACTS = (
    "product_category",
    "product_subcategory",
    "catalog_product",
    "postal_address",
    "shopper",
    "shopper_address",
    "shop_order",
    "order_line",
    "status_log",
)


@dataclass(frozen=True)
class TableSpec:
    """Columns and constraints of one table; `schema` is None where only new rows are checked."""

    name: str
    schema: StructType | None
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)


STORE_SPECS: dict[str, TableSpec] = {
    "category": TableSpec(
        "category",
        _schema(("category_id", LongType()), ("category_name", StringType()), ("logo", StringType())),
        ("category_id",),
        unique=(("category_name",),),
        not_null=("category_name",),
        max_length={"category_name": 50, "logo": 50},
    ),
    "subcategory": TableSpec(
        "subcategory",
        _schema(("subcategory_id", LongType()), ("category_id", LongType()),
                ("subcategory_name", StringType())),
        ("subcategory_id",),
        unique=(("subcategory_name",),),
        not_null=("category_id", "subcategory_name"),
        max_length={"subcategory_name": 50},
        references=(("category_id", "category", "category_id"),),
    ),
    "product": TableSpec(
        "product",
        _schema(("product_id", LongType()), ("public_id", StringType()),
                ("product_name", StringType()), ("description", StringType()),
                ("price", MONEY), ("stock", IntegerType()), ("subcategory_id", LongType())),
        ("product_id",),
        unique=(("public_id",),),
        not_null=("product_name", "description", "price", "stock", "subcategory_id"),
        max_length={"public_id": 12, "product_name": 100, "description": 5000},
        references=(("subcategory_id", "subcategory", "subcategory_id"),),
    ),
    "address": TableSpec(
        "address",
        _schema(("address_id", LongType()), ("type", StringType()), ("country", StringType()),
                ("state", StringType()), ("town", StringType()), ("zip", StringType()),
                ("address_line", StringType())),
        ("address_id",),
        not_null=("type", "country", "state", "town", "zip", "address_line"),
        max_length={"type": 50, "country": 50, "state": 50, "town": 50, "zip": 20,
                    "address_line": 100},
    ),
    "customer": TableSpec(
        "customer",
        _schema(("customer_id", LongType()), ("first_name", StringType()),
                ("last_name", StringType()), ("email", StringType()),
                ("telephone", StringType()), ("default_address_id", LongType()),
                ("password_hash", StringType())),
        ("customer_id",),
        unique=(("email",),),
        not_null=("first_name", "last_name", "email", "telephone", "password_hash"),
        max_length={"first_name": 50, "last_name": 50, "email": 320, "telephone": 30,
                    "password_hash": 50},
        references=(("default_address_id", "address", "address_id"),),
    ),
    "customer_addresses": TableSpec(
        "customer_addresses",
        _schema(("customer_id", LongType()), ("address_id", LongType())),
        ("customer_id", "address_id"),
        references=(("customer_id", "customer", "customer_id"),
                    ("address_id", "address", "address_id")),
    ),
    "sale": TableSpec(
        "sale",
        _schema(("sale_id", LongType()), ("ordered_at", DateType()),
                ("shipping_status", StringType()), ("customer_id", LongType()),
                ("address_id", LongType()), ("is_paid", BooleanType())),
        ("sale_id",),
        not_null=("shipping_status", "customer_id", "address_id", "is_paid"),
        max_length={"shipping_status": 30},
        references=(("customer_id", "customer", "customer_id"),
                    ("address_id", "address", "address_id")),
    ),
    "sale_products": TableSpec(
        "sale_products",
        _schema(("sale_id", LongType()), ("product_id", LongType()), ("amount", IntegerType()),
                ("price_per_piece", MONEY)),
        ("sale_id", "product_id"),
        not_null=("amount", "price_per_piece"),
        references=(("sale_id", "sale", "sale_id"), ("product_id", "product", "product_id")),
    ),
    "status_update": TableSpec(
        "status_update",
        _schema(("status_update_id", LongType()), ("sale_id", LongType()),
                ("status_change", StringType()), ("update_date", DateType())),
        ("status_update_id",),
        not_null=("sale_id", "status_change"),
        max_length={"status_change": 500},
        references=(("sale_id", "sale", "sale_id"),),
    ),
}

# Store tables in publishing order.
STORE_TABLES = tuple(STORE_SPECS)

# Warehouse tables in build order.
WAREHOUSE_TABLES = (
    "dim_category",
    "dim_subcategory",
    "dim_product",
    "dim_status",
    "dim_time",
    "dim_customer",
    "bridge_order_product",
    "fact_sales",
    "fact_daily_sales",
)

# What warehouse rows must satisfy: one row per natural key, text within its limits, and
# every dimension key present.
WAREHOUSE_SPECS: dict[str, TableSpec] = {
    "dim_category": TableSpec("dim_category", None, ("category_name",),
                              max_length={"category_name": 50, "category_group": 50}),
    "dim_subcategory": TableSpec("dim_subcategory", None, ("subcategory_name",),
                                 max_length={"subcategory_name": 50},
                                 references=(("category_key", "dim_category", "category_key"),)),
    "dim_product": TableSpec("dim_product", None, ("product_id",),
                             max_length={"product_name": 100},
                             references=(("subcategory_key", "dim_subcategory", "subcategory_key"),)),
    "dim_status": TableSpec("dim_status", None, ("status_code",),
                            max_length={"status_code": 30, "status_group": 50}),
    "dim_time": TableSpec("dim_time", None, ("full_date",), max_length={"month_name": 20, "day_name": 20}),
    "dim_customer": TableSpec("dim_customer", None, ("customer_id",),
                              max_length={"full_name": 100, "email": 320, "phone": 30, "city": 50,
                                          "state": 50, "country": 50}),
    "bridge_order_product": TableSpec("bridge_order_product", None, ("sale_id", "product_key"),
                                      references=(("product_key", "dim_product", "product_key"),
                                                  ("customer_key", "dim_customer", "customer_key"))),
    "fact_sales": TableSpec("fact_sales", None, ("sale_id", "product_key"),
                            references=(("product_key", "dim_product", "product_key"),
                                        ("customer_key", "dim_customer", "customer_key"),
                                        ("date_key", "dim_time", "date_key"),
                                        ("status_key", "dim_status", "status_key"))),
    "fact_daily_sales": TableSpec("fact_daily_sales", None, ("date_key", "category_key"),
                                  references=(("date_key", "dim_time", "date_key"),
                                              ("category_key", "dim_category", "category_key"))),
}
