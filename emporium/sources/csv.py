"""Typed CSV scans of operational exports.

Columns bind by position to a declared schema; the file's own header line is
skipped, whatever names it carries.  Quotes inside quoted fields are doubled,
a bare empty field is NULL and a quoted empty field is the empty string.  Any
field that cannot take its declared type fails the whole scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Orders as exported: ids typed, date and paid flag still text.
CSV_ORDER_SCHEMA = StructType([
    StructField("sale_id", LongType()),
    StructField("ordered_at", StringType()),
    StructField("shipping_status", StringType()),
    StructField("customer_id", LongType()),
    StructField("address_id", LongType()),
    StructField("is_paid", StringType()),
])


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a declared schema, failing on the first malformed row."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
