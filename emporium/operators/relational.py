"""Relational building blocks of the loads and the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About so many ids may be given to every task at most.
FEW_KEYS = 4_000_000


def insert_new(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `batch` whose natural key is not yet in `target` (never updates)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def keep_referenced(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    keep_null: bool = False,
) -> DataFrame:
    """Child rows whose reference exists in the parent; orphans vanish silently.

    With `keep_null`, rows whose reference is NULL are kept as well (an
    optional reference); they stay out of the join, where they would all meet
    in one task.  A repeated parent key never multiplies child rows.
    """
    parent_keys = parent.select(F.col(parent_column).alias("_parent_key"))
    known = child.join(parent_keys, child[column] == F.col("_parent_key"), "left_semi")
    if not keep_null:
        return known
    return known.unionByName(child.where(F.col(column).isNull()))


def few_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """The different ids in column `key`, for every task to hold; None if they are too many for that."""
    if rows.agg(F.approx_count_distinct(key)).first()[0] > FEW_KEYS:
        return None
    return F.broadcast(rows.select(key).dropna().distinct())


def rows_of(df: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """Rows of `df` with one of the `few_keys`, found where they lie; all rows if `keys` is None."""
    return df if keys is None else df.join(keys, key, "left_semi").select(*df.columns)


def change_rows(df: DataFrame, keys: DataFrame | None, key: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`df` with `change` made to the rows that have one of the `few_keys`.

    `change` must leave other rows as they are.  Only rows that it gets are moved by
    its joins; if `keys` is None it gets them all.
    """
    if keys is None:
        return change(df)
    return df.join(keys, key, "left_anti").select(*df.columns).unionByName(change(rows_of(df, keys, key)))


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """Fill columns the input omits with their defaults; present columns stay as they are.

    An explicit NULL in a present column stays NULL.  Output columns follow `order`.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing).select(*order)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value_columns: Sequence[str]
) -> DataFrame:
    """The row with the greatest `order` per key, as one partial aggregation.

    Ranking by max(struct(order..., values...)) is combined map-side, so a key
    holding a large share of the rows never lands whole in one task.  A value that
    `order` names as a column is moved once, not twice.
    """
    ranked = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in value_columns if not any(isinstance(o, str) and o == c for o in order)],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_columns])


def distinct_rows(df: DataFrame, dealt_by: Sequence[str]) -> DataFrame:
    """Every different row once; rows are dealt out to tasks by `dealt_by` and sorted there.

    `distinct()` keeps all different rows in memory, first in the tasks that read
    them.  Where few rows repeat that is the whole table; sorting needs less, and
    a join on `dealt_by` finds the rows where it needs them.
    """
    same = Window.partitionBy(*dealt_by, *(c for c in df.columns if c not in dealt_by)).orderBy(*dealt_by)
    numbered = df.repartition(*dealt_by).withColumn("_copy", F.row_number().over(same))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def aggregate_with_distinct(
    df: DataFrame, groups: Sequence[str], measures: Mapping[str, Column], distinct: Mapping[str, str]
) -> DataFrame:
    """`measures` per group and, for every name in `distinct`, how many values its column has.

    Each column's values are compared on their own.  Several `count_distinct` in one
    aggregation would repeat every row for each of them and keep nearly all in memory.
    """
    figures = df.groupBy(*groups).agg(*(measure.alias(name) for name, measure in measures.items()))
    for name, column in distinct.items():
        values = distinct_rows(df.select(*groups, column), [*groups, column])
        figures = figures.unionByName(
            values.groupBy(*groups).agg(F.count(column).alias(name)), allowMissingColumns=True)
    # Each figure is known in one row per group and NULL in the others.
    return figures.groupBy(*groups).agg(*(F.max(name).alias(name) for name in (*measures, *distinct)))
