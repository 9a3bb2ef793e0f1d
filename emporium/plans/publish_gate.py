"""Row-by-row checks of a whole warehouse before anyone sees it.

A run writes its tables, `publish_checked` compares them with the declared keys,
references and text limits, lists every violation in a findings table of its
own, and publishes the warehouse only if there is none.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.quality import ConstraintViolation, key_text, union_all
from emporium.schemas import WAREHOUSE_SPECS, TableSpec
from emporium.sources.tables import Staging, TableSet

CURRENT_ONLY = ("dim_customer",)  # tables that may repeat a key among past versions


def _found(rows: DataFrame, table: str, column: str, key: tuple[str, ...], problem: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), key_text(key).alias("row_key"),
        F.lit(problem).alias("problem"),
    ).distinct()


def unknown_references(tables: Mapping[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Per (table, column) that refers to rows its parent lacks, the keys in question.

    Each key is looked up once, not once for every row that has it.
    """
    unknown = {}
    for spec in WAREHOUSE_SPECS.values():
        for column, parent, parent_column in spec.references:
            known = tables[parent].select(F.col(parent_column).alias(column))
            unknown[spec.name, column] = tables[spec.name].select(column).dropna().distinct().join(known, column, "left_anti")
    found = union_all([
        keys.limit(1).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
        for (table, column), keys in unknown.items()
    ])
    return {(row.table_name, row.column_name): unknown[row.table_name, row.column_name] for row in found.collect()}


def _table_violations(
    spec: TableSpec, tables: Mapping[str, DataFrame], unknown: Mapping[tuple[str, str], DataFrame]
) -> list[DataFrame]:
    df, key = tables[spec.name], spec.primary_key
    unique = df.where("is_current") if spec.name in CURRENT_ONLY else df
    repeated = unique.dropna(subset=list(key)).groupBy(*key).count().where("count > 1")
    found = [_found(repeated, spec.name, ",".join(key), key, "repeated_key")]
    for column, _, _ in spec.references:
        if (spec.name, column) in unknown:
            orphans = df.join(unknown[spec.name, column], column, "left_semi")
            found.append(_found(orphans, spec.name, column, key, "unknown_reference"))
    for column, limit in spec.max_length.items():
        long = df.where(F.char_length(F.rtrim(F.col(column))) > limit)
        found.append(_found(long, spec.name, column, key, "too_long"))
    return found


def warehouse_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row (table_name, column_name, row_key, problem) per broken rule; NULL breaks none.

    `row_key` is the row's natural key as text, parts joined by '|'.
    """
    unknown = unknown_references(tables)
    return union_all([found for spec in WAREHOUSE_SPECS.values() for found in _table_violations(spec, tables, unknown)])


def publish_checked(staging: Staging, findings: TableSet) -> None:
    """Publish what `staging` wrote if the whole warehouse, with it, breaks no rule.

    The violations found, none included, become the `violations` table of
    `findings`.  If there are any, `ConstraintViolation` is raised, and readers
    keep the version that was there.
    """
    audit = findings.begin()
    count = audit.replace("violations", warehouse_violations({name: staging.read(name) for name in WAREHOUSE_SPECS}))
    audit.publish()
    if count:
        raise ConstraintViolation(f"warehouse not published: {count} violations listed in {findings.root}")
    staging.publish()
