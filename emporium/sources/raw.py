"""Typed scans of the raw extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import RAW_SCHEMAS, STORE_EXTRACTS


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw extract read with its declared schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(extract_path(data_dir, name))


def read_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str] = STORE_EXTRACTS
) -> dict[str, DataFrame]:
    """The named raw extracts of a folder, keyed by extract name."""
    return {name: read_extract(spark, data_dir, name) for name in names}
