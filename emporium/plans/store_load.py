"""Validated loads from the raw extracts into the normalised store.

Each `load_*` function takes the raw extract and the parent tables already
accepted and returns the rows the store accepts.  Rows that fail a filter
vanish silently (they are listed by `load_rejects`); accepted rows that break
a store constraint make `load_store` fail without publishing anything.
Parents are written before their children read their keys, so each child is
checked against the stored parent rather than a recomputed plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import parse_month_day_year, try_parse_month_day_year
from emporium.functions.flags import paid_flag
from emporium.operators.keys import count_repeats
from emporium.operators.quality import (
    ConstraintViolation,
    reference_violations,
    union_all,
    unique_violations,
)
from emporium.operators.relational import apply_defaults, distinct_rows, insert_new, keep_referenced
from emporium.schemas import STORE_SPECS, STORE_TABLES, TableSpec
from emporium.sources.tables import PublishStopped, TableSet


def _has_text(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def strict_date(text: Column, what: str) -> Column:
    """Parse date text, failing the job on text that is not a month-first date."""
    parsed = try_parse_month_day_year(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)),
    ).otherwise(parse_month_day_year(text))


def load_categories(category: DataFrame) -> DataFrame:
    """Categories with a non-NULL, non-empty name; names are kept exactly as given."""
    return category.where(_has_text("category_name")).select(
        "category_id", "category_name", "logo"
    )


def load_subcategories(subcategory: DataFrame, categories: DataFrame) -> DataFrame:
    """Named subcategories whose category was accepted."""
    named = subcategory.where(_has_text("subcategory_name") & F.col("category_id").isNotNull())
    return keep_referenced(named, "category_id", categories, "category_id").select(
        "subcategory_id", "category_id", "subcategory_name"
    )


def load_products(product: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Products with a public code (an empty code counts) and an accepted subcategory."""
    coded = product.where(F.col("public_id").isNotNull())
    return keep_referenced(coded, "subcategory_id", subcategories, "subcategory_id").select(
        "product_id", "public_id", "product_name", "description", "price", "stock",
        "subcategory_id",
    )


def load_addresses(address: DataFrame) -> DataFrame:
    """Addresses that carry an address line; identical addresses are all kept."""
    return address.where(_has_text("address_line")).select(
        "address_id", F.col("address_type").alias("type"), "country", "state", "town", "zip",
        "address_line",
    )


def load_customers(shopper: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers with an email whose default address is absent or accepted.

    Emails compare exactly, so addresses differing only in case are different
    customers.  The password hash is copied as an opaque value.
    """
    with_email = shopper.where(F.col("email").isNotNull())
    return keep_referenced(
        with_email, "default_address_id", addresses, "address_id", keep_null=True
    ).select(
        "customer_id", "first_name", "last_name", "email", "telephone", "default_address_id",
        "password_hash",
    )


def load_customer_addresses(
    links: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Customer-to-address links whose two ends were both accepted."""
    kept = keep_referenced(links, "customer_id", customers, "customer_id")
    return keep_referenced(kept, "address_id", addresses, "address_id").select(
        "customer_id", "address_id"
    )


SALE_COLUMNS = ("sale_id", "ordered_at", "shipping_status", "customer_id", "address_id", "is_paid")


def _sales_from(orders: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    kept = keep_referenced(orders, "customer_id", customers, "customer_id")
    return keep_referenced(kept, "address_id", addresses, "address_id")


def load_sales(orders: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders with an accepted customer and address (not necessarily the customer's own).

    The order date is parsed month first (NULL stays NULL, bad text fails the
    load); the paid flag is true only for 'true', 't' or '1' in any case.
    """
    kept = _sales_from(orders, customers, addresses)
    return kept.select(
        "sale_id",
        strict_date(F.col("ordered_at"), "ordered_at").alias("ordered_at"),
        "shipping_status",
        "customer_id",
        "address_id",
        paid_flag(F.col("is_paid")).alias("is_paid"),
    )


def sale_defaults(as_of: str) -> dict[str, Column]:
    """Store defaults of the sale table for columns an extract omits."""
    return {
        "ordered_at": F.lit(as_of).cast("date"),
        "shipping_status": F.lit("Not sent"),
        "is_paid": F.lit(False),
    }


def load_sales_with_defaults(
    orders: DataFrame, customers: DataFrame, addresses: DataFrame, as_of: str
) -> DataFrame:
    """Like `load_sales` for an extract that may omit optional columns.

    Only omitted columns take the store defaults; a present column keeps its
    NULLs.  Present text columns are parsed as in `load_sales`.
    """
    kept = _sales_from(orders, customers, addresses)
    parsed = {}
    if "ordered_at" in kept.columns:
        parsed["ordered_at"] = strict_date(F.col("ordered_at"), "ordered_at")
    if "is_paid" in kept.columns:
        parsed["is_paid"] = paid_flag(F.col("is_paid"))
    return apply_defaults(kept.withColumns(parsed), sale_defaults(as_of), SALE_COLUMNS)


def load_order_lines(lines: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of accepted orders and products; an identically repeated row counts once.

    Amounts and prices are not checked: zero, negative and zero-price lines stay.
    Lines are dealt out by order once, for the comparison with each other and with
    the orders; of the products, every task gets the ids.
    """
    unique_rows = distinct_rows(lines.select("sale_id", "product_id", "amount", "price_per_piece"), ["sale_id"])
    kept = keep_referenced(unique_rows, "sale_id", sales, "sale_id")
    return keep_referenced(kept, "product_id", F.broadcast(products), "product_id")


def load_status_updates(log: DataFrame, sales: DataFrame) -> DataFrame:
    """Status entries of accepted orders, repeats once; text passes unchecked."""
    unique_rows = distinct_rows(log.select("status_update_id", "sale_id", "status_change", "update_date"), ["sale_id"])
    kept = keep_referenced(unique_rows, "sale_id", sales, "sale_id")
    return kept.select(
        "status_update_id",
        "sale_id",
        "status_change",
        strict_date(F.col("update_date"), "update_date").alias("update_date"),
    )


def store_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine store tables as lazy plans over the raw extracts."""
    category = load_categories(raw["product_category"])
    subcategory = load_subcategories(raw["product_subcategory"], category)
    product = load_products(raw["catalog_product"], subcategory)
    address = load_addresses(raw["postal_address"])
    customer = load_customers(raw["shopper"], address)
    links = load_customer_addresses(raw["shopper_address"], customer, address)
    sale = load_sales(raw["shop_order"], customer, address)
    lines = load_order_lines(raw["order_line"], sale, product)
    status = load_status_updates(raw["status_log"], sale)
    return {
        "category": category,
        "subcategory": subcategory,
        "product": product,
        "address": address,
        "customer": customer,
        "customer_addresses": links,
        "sale": sale,
        "sale_products": lines,
        "status_update": status,
    }


# Natural keys by which a load skips rows the store already holds.
_SKIP_EXISTING = {
    "category": ("category_name",),
    "subcategory": ("subcategory_name",),
    "product": ("public_id",),
    "customer": ("email",),
    "customer_addresses": ("customer_id", "address_id"),
}


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], STORE_SPECS[name].schema)


def _constraint_counts(spec: TableSpec, df: DataFrame, unique: bool = False) -> DataFrame:
    """What a table's constraints need measured: (table_name, check, value) rows.

    For each key, the rows whose key parts are all present and the number of
    distinct keys among them (equal when the key is unique); for each NOT
    NULL column its NULL count; for each text limit its violations.  Distinct keys
    are counted from the key columns alone, and not at all for a primary key known
    to be `unique`.
    """
    measures: list[tuple[str, Column]] = []
    distinct: list[DataFrame] = []
    for key in (*(() if unique else (spec.primary_key,)), *spec.unique):
        label = ",".join(key)
        present = F.lit(True)
        for column in key:
            present = present & F.col(column).isNotNull()
        measures.append((f"key_rows:{label}", F.count_if(present)))
        keys = distinct_rows(df.select(*key).dropna(), key)
        distinct.append(keys.agg(F.count("*").alias("value")).select(
            F.lit(spec.name).alias("table_name"), F.lit(f"key_distinct:{label}").alias("check"), "value"))
    not_null = list(spec.not_null) + [c for c in spec.primary_key if c not in spec.not_null]
    for column in not_null:
        measures.append((f"nulls:{column}", F.count_if(F.col(column).isNull())))
    for column, limit in spec.max_length.items():
        measures.append(
            (f"too_long:{column}:{limit}", F.count_if(F.char_length(F.rtrim(F.col(column))) > limit))
        )
    counts = df.agg(*[expr.alias(f"m{i}") for i, (_, expr) in enumerate(measures)])
    rows = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(spec.name).alias("table_name"), F.lit(label).alias("check"),
                     F.col(f"m{i}").cast("long").alias("value"))
            for i, (label, _) in enumerate(measures)
        ])).alias("c")
    ).select("c.*")
    return union_all([rows, *distinct])


def dangling_references(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = STORE_SPECS) -> list[str]:
    """Findings for references of the given tables to rows that none of them has."""
    findings = []
    for name, df in tables.items():
        for column, parent, parent_column in specs[name].references:
            found = reference_violations(df, name, column, tables[parent], parent, parent_column).first()
            if found.violations:
                findings.append(f"{name}.{column} has {found.violations} dangling references")
    return findings


def constraint_findings(
    tables: Mapping[str, DataFrame], details: str | None = None, specs: Mapping[str, TableSpec] = STORE_SPECS,
    unique: Collection[str] = (),
) -> list[str]:
    """Human-readable violations of `specs` by the given tables; empty when clean.

    Every repeated key value is written to a table of its own below `details`,
    if given, and the finding names that table and the number of values.

    Keys, unique columns, NOT NULL columns and text limits of all tables are
    measured in one Spark job; repeated key values are
    looked up only for keys that turn out not to be unique.  Tables in `unique` are
    known to repeat no primary key.  References hold by construction (every child was
    filtered against the stored parent).
    """
    if not tables:
        return []
    counts = union_all([_constraint_counts(specs[name], df, name in unique) for name, df in tables.items()]).collect()
    measured = {(row.table_name, row.check): row.value for row in counts}
    findings: list[str] = []
    for (table, check), value in sorted(measured.items()):
        kind, _, detail = check.partition(":")
        if kind == "key_rows" and value != measured[(table, f"key_distinct:{detail}")]:
            repeated = unique_violations(tables[table], table, detail.split(","))
            finding = f"{table}: key ({detail})"
            if details is None:
                findings.append(f"{finding} has {repeated.count()} repeated values")
            else:
                path = f"{details}/{table}-{detail.replace(',', '-')}"
                repeated.write.parquet(path)
                count = repeated.sparkSession.read.parquet(path).count()
                findings.append(f"{finding} has {count} repeated values, listed in {path}")
        elif kind == "nulls" and value:
            findings.append(f"{table}.{detail} has {value} NULLs")
        elif kind == "too_long" and value:
            column, _, limit_text = detail.partition(":")
            findings.append(f"{table}.{column} has {value} values over {limit_text} characters")
    return findings


def load_store(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    store: TableSet,
    verify_references: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Load the nine extracts into the store and publish them together.

    Rows already in the store are skipped where the store has a natural key
    (category and subcategory names, public codes, emails, address links);
    everything else is inserted, so loading the same extracts twice repeats
    ids and fails.  References may point to rows of earlier loads.  Each
    table's new rows are written as a new segment and checked, together with
    the stored rows whose primary key they repeat; only then is a new version
    published.  Stored rows are otherwise not checked again.  Returns (table_name, row_count) of the published
    store.  `stop_after` names a table after whose write the run stops, as an
    interrupted run would.
    """
    existing = {
        name: (store.read(name) if name in store.table_names() else _empty(spark, name))
        for name in STORE_TABLES
    }
    stored_rows = store.row_counts()
    staging = store.begin()
    written: dict[str, DataFrame] = {}
    unique: list[str] = []

    def parent(name: str) -> DataFrame:
        return written[name]

    builders = {
        "category": lambda: load_categories(raw["product_category"]),
        "subcategory": lambda: load_subcategories(raw["product_subcategory"], parent("category")),
        "product": lambda: load_products(raw["catalog_product"], parent("subcategory")),
        "address": lambda: load_addresses(raw["postal_address"]),
        "customer": lambda: load_customers(raw["shopper"], parent("address")),
        "customer_addresses": lambda: load_customer_addresses(
            raw["shopper_address"], parent("customer"), parent("address")
        ),
        "sale": lambda: load_sales(raw["shop_order"], parent("customer"), parent("address")),
        "sale_products": lambda: load_order_lines(
            raw["order_line"], parent("sale"), parent("product")
        ),
        "status_update": lambda: load_status_updates(raw["status_log"], parent("sale")),
    }
    for name in STORE_TABLES:
        fresh = builders[name]()
        if name in _SKIP_EXISTING:
            fresh = insert_new(fresh, existing[name], _SKIP_EXISTING[name])
        # Lines lie together by order while they are written, which is the time to compare their keys.
        if name == "sale_products" and not stored_rows.get(name):
            fresh, seen = count_repeats(fresh, STORE_SPECS[name].primary_key)
            staging.append(name, fresh)
            unique += [] if seen.get.get("repeats") else [name]
        else:
            staging.append(name, fresh)
        written[name] = staging.read(name)
        if stop_after == name:
            raise PublishStopped(f"stopped after writing {name}")
    # Other unique columns are those by which new rows were skipped above.
    checked = {}
    for name in STORE_TABLES:
        checked[name] = staging.read_segment(name)
        if stored_rows.get(name):
            key = list(STORE_SPECS[name].primary_key)
            checked[name] = checked[name].unionByName(
                existing[name].join(checked[name].select(*key), key, "left_semi"))
    findings = constraint_findings(checked, details=f"{store.root}/findings-{uuid.uuid4().hex}", unique=unique)
    if verify_references:
        findings += dangling_references(written)
    if findings:
        raise ConstraintViolation("store not published: " + "; ".join(findings))
    manifest = staging.publish()
    return spark.createDataFrame(
        [(name, manifest["tables"][name]["rows"]) for name in STORE_TABLES],
        "table_name string, row_count bigint",
    )


REJECT_REASONS = (
    "missing_name",
    "missing_category",
    "unknown_category",
    "missing_public_id",
    "unknown_subcategory",
    "missing_email",
    "unknown_default_address",
    "unknown_customer",
    "unknown_address",
    "unknown_sale",
    "unknown_product",
)


def _flag_known(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(f"_{flag}_key")).distinct().withColumn(
        flag, F.lit(True)
    )
    joined = df.join(keys, df[column] == F.col(f"_{flag}_key"), "left")
    return joined.drop(f"_{flag}_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rejects(df: DataFrame, table: str, key: Column, tests: list[tuple[Column, str]]) -> DataFrame:
    reason = None
    for failed, label in tests:
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    labelled = df.select(key.alias("row_key"), reason.alias("reason"))
    return labelled.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "row_key", "reason"
    )


def load_rejects(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row the store load drops, with the first filter that rejects it.

    A parent rejected earlier counts as missing, so rejections cascade.
    Identical repeated rows appear once.  Columns: table_name, row_key, reason.
    """
    kept = store_tables(raw)

    def text(column: str) -> Column:
        return F.col(column).cast("string")

    cat = raw["product_category"].select("category_id", "category_name").distinct()
    out = [_rejects(cat, "product_category", text("category_id"),
                    [(~_has_text("category_name"), "missing_name")])]

    sub = _flag_known(raw["product_subcategory"].distinct(), "category_id", kept["category"],
                      "category_id", "_cat_ok")
    out.append(_rejects(sub, "product_subcategory", text("subcategory_id"), [
        (~_has_text("subcategory_name"), "missing_name"),
        (F.col("category_id").isNull(), "missing_category"),
        (~F.col("_cat_ok"), "unknown_category"),
    ]))

    prod = _flag_known(raw["catalog_product"].select("product_id", "public_id", "subcategory_id")
                       .distinct(), "subcategory_id", kept["subcategory"], "subcategory_id", "_sub_ok")
    out.append(_rejects(prod, "catalog_product", text("product_id"), [
        (F.col("public_id").isNull(), "missing_public_id"),
        (~F.col("_sub_ok"), "unknown_subcategory"),
    ]))

    addr = raw["postal_address"].select("address_id", "address_line").distinct()
    out.append(_rejects(addr, "postal_address", text("address_id"),
                        [(~_has_text("address_line"), "missing_name")]))

    cust = _flag_known(raw["shopper"].select("customer_id", "email", "default_address_id").distinct(),
                       "default_address_id", kept["address"], "address_id", "_addr_ok")
    out.append(_rejects(cust, "shopper", text("customer_id"), [
        (F.col("email").isNull(), "missing_email"),
        (F.col("default_address_id").isNotNull() & ~F.col("_addr_ok"), "unknown_default_address"),
    ]))

    link = _flag_known(raw["shopper_address"].distinct(), "customer_id", kept["customer"],
                       "customer_id", "_cust_ok")
    link = _flag_known(link, "address_id", kept["address"], "address_id", "_addr_ok")
    out.append(_rejects(link, "shopper_address",
                        F.concat_ws("|", text("customer_id"), text("address_id")), [
        (~F.col("_cust_ok"), "unknown_customer"),
        (~F.col("_addr_ok"), "unknown_address"),
    ]))

    order = _flag_known(raw["shop_order"].select("sale_id", "customer_id", "address_id").distinct(),
                        "customer_id", kept["customer"], "customer_id", "_cust_ok")
    order = _flag_known(order, "address_id", kept["address"], "address_id", "_addr_ok")
    out.append(_rejects(order, "shop_order", text("sale_id"), [
        (~F.col("_cust_ok"), "unknown_customer"),
        (~F.col("_addr_ok"), "unknown_address"),
    ]))

    line = _flag_known(raw["order_line"].distinct(), "sale_id", kept["sale"], "sale_id", "_sale_ok")
    line = _flag_known(line, "product_id", kept["product"], "product_id", "_prod_ok")
    out.append(_rejects(line, "order_line", F.concat_ws("|", text("sale_id"), text("product_id")), [
        (~F.col("_sale_ok"), "unknown_sale"),
        (~F.col("_prod_ok"), "unknown_product"),
    ]))

    log = _flag_known(raw["status_log"].select("status_update_id", "sale_id").distinct(),
                      "sale_id", kept["sale"], "sale_id", "_sale_ok")
    out.append(_rejects(log, "status_log", text("status_update_id"),
                        [(~F.col("_sale_ok"), "unknown_sale")]))
    return union_all(out)


# Reference SQL (DuckDB, over the raw extracts registered as views under their
# names): the rows each load accepts, written independently of the code above.
STORE_CTES_SQL = """
category AS (
  SELECT category_id, category_name, logo FROM product_category
  WHERE category_name IS NOT NULL AND category_name <> ''),
subcategory AS (
  SELECT subcategory_id, category_id, subcategory_name FROM product_subcategory
  WHERE subcategory_name IS NOT NULL AND subcategory_name <> ''
    AND category_id IN (SELECT category_id FROM category)),
product AS (
  SELECT product_id, public_id, product_name, description, price, stock, subcategory_id
  FROM catalog_product
  WHERE public_id IS NOT NULL AND subcategory_id IN (SELECT subcategory_id FROM subcategory)),
address AS (
  SELECT address_id, address_type AS type, country, state, town, zip, address_line
  FROM postal_address WHERE address_line IS NOT NULL AND address_line <> ''),
customer AS (
  SELECT customer_id, first_name, last_name, email, telephone, default_address_id, password_hash
  FROM shopper
  WHERE email IS NOT NULL
    AND (default_address_id IS NULL OR default_address_id IN (SELECT address_id FROM address))),
customer_addresses AS (
  SELECT customer_id, address_id FROM shopper_address
  WHERE customer_id IN (SELECT customer_id FROM customer)
    AND address_id IN (SELECT address_id FROM address)),
sale AS (
  SELECT sale_id, CAST(strptime(ordered_at, '%m/%d/%Y') AS DATE) AS ordered_at, shipping_status,
         customer_id, address_id, coalesce(lower(is_paid) IN ('true', 't', '1'), false) AS is_paid
  FROM shop_order
  WHERE customer_id IN (SELECT customer_id FROM customer)
    AND address_id IN (SELECT address_id FROM address)),
sale_products AS (
  SELECT DISTINCT sale_id, product_id, amount, price_per_piece FROM order_line
  WHERE sale_id IN (SELECT sale_id FROM sale) AND product_id IN (SELECT product_id FROM product)),
status_update AS (
  SELECT DISTINCT status_update_id, sale_id, status_change,
         CAST(strptime(update_date, '%m/%d/%Y') AS DATE) AS update_date
  FROM status_log WHERE sale_id IN (SELECT sale_id FROM sale))
"""

LOAD_CATEGORIES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM category"
LOAD_SUBCATEGORIES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM subcategory"
LOAD_PRODUCTS_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM product"
LOAD_ADDRESSES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM address"
LOAD_CUSTOMERS_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM customer"
LOAD_CUSTOMER_ADDRESSES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM customer_addresses"
LOAD_SALES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM sale"
LOAD_ORDER_LINES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM sale_products"
LOAD_STATUS_UPDATES_SQL = f"WITH {STORE_CTES_SQL} SELECT * FROM status_update"
LOAD_STORE_SQL = f"""WITH {STORE_CTES_SQL}
SELECT 'category' AS table_name, count(*) AS row_count FROM category
UNION ALL SELECT 'subcategory', count(*) FROM subcategory
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'customer', count(*) FROM customer
UNION ALL SELECT 'customer_addresses', count(*) FROM customer_addresses
UNION ALL SELECT 'sale', count(*) FROM sale
UNION ALL SELECT 'sale_products', count(*) FROM sale_products
UNION ALL SELECT 'status_update', count(*) FROM status_update"""
