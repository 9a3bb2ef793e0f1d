"""Intermediate tables that cut lineage in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Plans made and run inside delete their shuffle files as soon as they end."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def settled(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder.

    Later plans read the kept rows, so expensive Python work never runs twice
    and a lost executor costs one re-read.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with shuffle_files_dropped(spark):
        return df.select("*").checkpoint()


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows whose keys hash lowest, at most `most` of them; reruns agree.

    Rows that can't be among them are dropped before sorting, so tasks send
    the driver little more than the sample, however many there are.
    """
    slots = 1 << 30
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    share = 1.5 * most / max(rows.count(), 1)
    near = rows.where(slot < int(share * slots)) if share < 1 else rows
    return near.orderBy(slot, key).limit(most)
