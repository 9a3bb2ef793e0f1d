"""Table checks: keys, NOT NULL columns, text limits, references and row counts.

Each check returns its findings as a DataFrame, so a caller can report them,
store them, or refuse to publish when any are found.  Several checks over one
table run as one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class ConstraintViolation(RuntimeError):
    """A table breaks a declared constraint; nothing was published."""


def key_text(columns: Sequence[str]):
    """The key's values as text joined by '|' (integers in plain decimal)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def unique_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row; keys with a NULL part never collide.

    Columns: table_name, key_columns, key_value, occurrences.
    """
    present = df.dropna(subset=list(key))
    repeated = present.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )
    return repeated.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        key_text(key).alias("key_value"),
        F.col("occurrences"),
    )


def _unpivot_counts(
    counts: DataFrame, table: str, columns: Sequence[str], value_name: str
) -> DataFrame:
    """Turn one row of per-column counts into one row per column."""
    return counts.unpivot([], list(columns), "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name", F.col(value_name).cast("long")
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in each column (empty strings are not NULL), zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, table, columns, "null_count")


def length_violations(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """Values longer than their limit in characters, ignoring trailing blanks.

    Columns: table_name, column_name, max_length, violations.
    """
    names = list(limits)
    counts = df.agg(
        *[F.count_if(F.char_length(F.rtrim(F.col(c))) > limits[c]).alias(c) for c in names]
    )
    found = _unpivot_counts(counts, table, names, "violations")
    limit_rows = df.sparkSession.createDataFrame(
        [(c, limits[c]) for c in names], "column_name string, max_length int"
    )
    return found.join(F.broadcast(limit_rows), "column_name").select(
        "table_name", "column_name", "max_length", "violations"
    )


def reference_violations(
    child: DataFrame,
    child_table: str,
    column: str,
    parent: DataFrame,
    parent_table: str,
    parent_column: str,
) -> DataFrame:
    """Count of child rows whose non-NULL reference matches no parent row."""
    orphans = child.where(F.col(column).isNotNull()).join(
        parent.select(F.col(parent_column).alias("_parent_key")),
        F.col(column) == F.col("_parent_key"),
        "left_anti",
    )
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.col("violations").cast("long"),
    )


ROW_COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), True)]
)


def row_count_audit(
    spark: SparkSession, names: Iterable[str], resolve: Callable[[str], DataFrame | None]
) -> DataFrame:
    """One row per requested table with its row count; NULL for a table that does not exist.

    `resolve` returns a table's DataFrame or None when there is no such table.
    """
    parts = []
    for name in names:
        table = resolve(name)
        if table is None:
            parts.append(spark.createDataFrame([(name, None)], ROW_COUNT_SCHEMA))
        else:
            parts.append(
                table.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.col("row_count").cast("long")
                )
            )
    if not parts:
        return spark.createDataFrame([], ROW_COUNT_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
