"""Dense, repeatable surrogate keys.

A global `row_number()` sorts every row in one task, and
`monotonically_increasing_id()` leaves gaps between partitions.  Instead the
rows are range-partitioned and sorted on the key order, checkpointed so that
partition boundaries are fixed, and each row's key is its position inside its
partition plus the number of rows in all earlier partitions.  Only one row
per partition (its count) ever leaves the executors, and the result does not
depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def _sort_column(spec: str | Column) -> Column:
    return F.col(spec).asc_nulls_first() if isinstance(spec, str) else spec


def sort_for_keys(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """`df` in key order with its partitions fixed by a checkpoint, ready to be numbered.

    Several subsets of one sorted copy can be numbered, each with its own keys.
    """
    checkpoint_root(df.sparkSession)
    return df.orderBy(*[_sort_column(c) for c in order_by]).checkpoint(eager=True)


def number_sorted(ordered: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Add `key` = start + 1-based position of each row of a copy made by `sort_for_keys`.

    `ordered` may be that copy with rows filtered out; the rest is numbered densely.
    Any other checkpointed copy is numbered in the order it lies in.  The key becomes
    the first column.
    """
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this unpartitioned window is tiny.
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.lit(start).cast("long") + F.col("_offset") + position + F.lit(1)).alias(key),
        *[F.col(c) for c in ordered.columns],
    )


def count_repeats(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Observation]:
    """`rows`, and the number (`repeats`) of them whose key an earlier one has, known once they are written.

    Rows that are dealt out by a part of the key already are compared where they are.
    Where Spark computes the rows twice, as for sorting, each repeat may count twice;
    where it finds no rows to compute, nothing is counted.
    """
    seen = Observation()
    same = Window.partitionBy(*key).orderBy(*key)
    counted = rows.withColumn("_copy", F.row_number().over(same))
    return counted.observe(seen, F.count_if(F.col("_copy") > 1).alias("repeats")).select(*rows.columns), seen


def assign_dense_keys(
    df: DataFrame, order_by: Sequence[str | Column], key: str, start: int = 0
) -> DataFrame:
    """Add `key` = start + 1-based position of each row in `order_by` order.

    `order_by` must identify rows uniquely for the keys to be repeatable.
    The key becomes the first column.
    """
    return number_sorted(sort_for_keys(df, order_by), key, start)


def number_bounded(
    df: DataFrame, order_by: Sequence[str | Column], key: str, start: int = 0
) -> DataFrame:
    """Like `assign_dense_keys` for a table whose size has a fixed bound.

    Calendars, status lists and category lists hold at most a few thousand
    rows, so one ordered window numbers them without a checkpoint.
    """
    ordered = Window.orderBy(*[_sort_column(c) for c in order_by])
    return df.select(
        (F.lit(start).cast("long") + F.row_number().over(ordered)).alias(key), *df.columns
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest key already used in a table, 0 when it is empty."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
