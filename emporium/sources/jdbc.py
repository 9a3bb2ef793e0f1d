"""Parallel, typed extracts from an operational database over JDBC.

The extract query runs in the database (so its joins run there), and Spark
splits the read into ranges of a numeric key so several tasks fetch at once.
Column types come from a declared schema, never from the driver's guesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The warehouse's customer source: each customer with the location of its default address.
CUSTOMER_SOURCE_QUERY = (
    "SELECT c.customer_id, c.first_name, c.last_name, c.email, c.telephone, "
    "a.town, a.state, a.country "
    "FROM customer c LEFT JOIN address a ON c.default_address_id = a.address_id"
)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    schema: StructType,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run `query` in the database, reading `num_partitions` key ranges in parallel.

    Bounds only shape the ranges: rows outside them are still read by the
    first and last partitions, so the result never depends on the split.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("customSchema", _ddl(schema))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    loaded = reader.load()
    return loaded.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
