"""Versioned (type 2) customer dimension.

A version carries the tracked attributes full_name, email, phone, city, state
and country, a validity interval [start_date, end_date) and an is_current
flag; the open end is 9999-12-31.  Two values of a tracked attribute are the
same when they are equal or both NULL, except that a NULL phone also equals an
empty one.  Customers missing from a batch are left as they are.

`merge_versions` applies one batch to a stored dimension as a set-based join
(no row loop).  `replay_snapshots` applies a whole series of dated extracts at
once with windows over each customer's own rows, which never holds more rows
than there are extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.keys import assign_dense_keys, number_sorted, sort_for_keys

TRACKED = ("full_name", "email", "phone", "city", "state", "country")
OPEN_END = "9999-12-31"
UNKNOWN = "Unknown"

DIMENSION_COLUMNS = (
    "customer_key", "customer_id", *TRACKED, "start_date", "end_date", "is_current",
)


def customer_attributes(
    first_name: Column, last_name: Column, email: Column, telephone: Column,
    town: Column, state: Column, country: Column,
) -> list[Column]:
    """Tracked attributes from source columns; a missing location reads 'Unknown'."""
    return [
        F.concat(first_name, F.lit(" "), last_name).alias("full_name"),
        email.alias("email"),
        telephone.alias("phone"),
        F.coalesce(town, F.lit(UNKNOWN)).alias("city"),
        F.coalesce(state, F.lit(UNKNOWN)).alias("state"),
        F.coalesce(country, F.lit(UNKNOWN)).alias("country"),
    ]


def _comparable(name: str, column: Column) -> Column:
    return F.coalesce(column, F.lit("")) if name == "phone" else column


def attributes_differ(left: str, right: str) -> Column:
    """True when any tracked attribute differs between two column prefixes."""
    differ = F.lit(False)
    for name in TRACKED:
        a = _comparable(name, F.col(f"{left}{name}"))
        b = _comparable(name, F.col(f"{right}{name}"))
        differ = differ | ~a.eqNullSafe(b)
    return differ


def opened_versions(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """Source customers that need a new version, in key order: new customers, and those
    whose tracked attributes differ from their current version (`replaces` is true)."""
    current = dimension.where(F.col("is_current")).select(
        "customer_id", *[F.col(c).alias(f"cur_{c}") for c in TRACKED], F.lit(True).alias("_has")
    )
    compared = source.join(current, "customer_id", "left")
    known = F.col("_has").isNotNull()
    opened = compared.where(~known | attributes_differ("", "cur_"))
    return sort_for_keys(
        opened.select("customer_id", *TRACKED, known.alias("replaces")), ["customer_id"]
    )


def apply_versions(
    dimension: DataFrame, opened: DataFrame, as_of: str, start_key: int
) -> DataFrame:
    """The dimension with the versions of `opened_versions` opened on `as_of` and those
    they replace closed."""
    day = F.lit(as_of).cast("date")
    new_versions = number_sorted(opened, "customer_key", start_key).select(
        "customer_key", "customer_id", *TRACKED,
        day.alias("start_date"),
        F.lit(OPEN_END).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    closing = opened.where("replaces").select("customer_id", F.lit(True).alias("_close"))
    closes = F.col("_close").isNotNull() & F.col("is_current")
    kept = dimension.join(closing, "customer_id", "left").select(
        "customer_key", "customer_id", *TRACKED, "start_date",
        F.when(closes, day).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(new_versions)


def merge_versions(
    dimension: DataFrame, source: DataFrame, as_of: str, start_key: int
) -> DataFrame:
    """The dimension after applying one batch of source customers on `as_of`.

    `source` has customer_id and the tracked attributes, one row per customer.
    New customers get a first version from as_of; changed ones have their
    current version closed at as_of and a new one opened.  New versions are
    keyed after `start_key` in customer_id order.  Returns every version.
    """
    return apply_versions(dimension, opened_versions(dimension, source), as_of, start_key)


def snapshot_attributes(snapshots: DataFrame) -> DataFrame:
    """One row per (customer_id, snapshot_date) with the tracked attributes."""
    return snapshots.distinct().select(
        "snapshot_date", "customer_id",
        *customer_attributes(
            F.col("first_name"), F.col("last_name"), F.col("email"), F.col("telephone"),
            F.col("town"), F.col("state"), F.col("country"),
        ),
    )


def classify_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Each extract row flagged as the customer's first ('added') or a change ('updated').

    Rows that leave the current version as it is get change NULL.
    """
    rows = snapshot_attributes(snapshots)
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot_date")
    with_prev = rows.select(
        "*",
        *[F.lag(c).over(by_customer).alias(f"prev_{c}") for c in TRACKED],
        F.lag("snapshot_date").over(by_customer).alias("_prev_date"),
    )
    first = F.col("_prev_date").isNull()
    change = F.when(first, F.lit("added")).when(attributes_differ("", "prev_"), F.lit("updated"))
    return with_prev.select("snapshot_date", "customer_id", *TRACKED, change.alias("change"))


def replay_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every version produced by applying the dated extracts in date order.

    Comparing each row with the customer's previous extract row is the same
    as comparing it with the current version, because an unchanged row is by
    definition equal to that version.  Keys number versions by
    (start_date, customer_id).
    """
    starts = classify_snapshot_rows(snapshots).where(F.col("change").isNotNull())
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot_date")
    next_start = F.lead("snapshot_date").over(by_customer)
    versions = starts.select(
        "customer_id", *TRACKED,
        F.col("snapshot_date").alias("start_date"),
        F.coalesce(next_start, F.lit(OPEN_END).cast("date")).alias("end_date"),
        next_start.isNull().alias("is_current"),
    )
    return assign_dense_keys(versions, ["start_date", "customer_id"], "customer_key")


def replay_change_counts(snapshots: DataFrame) -> DataFrame:
    """Per extract date, customers added and customers whose version changed."""
    rows = classify_snapshot_rows(snapshots)
    return rows.groupBy("snapshot_date").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "updated").alias("updated"),
    )


def integrity_problems(versions: DataFrame) -> DataFrame:
    """Customers without exactly one current version, and overlapping, gapped or
    inconsistently open or closed versions.  Columns: customer_id, problem, detail.
    """
    open_end = F.lit(OPEN_END).cast("date")
    current_counts = versions.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("_current")
    ).where(F.col("_current") != 1).select(
        "customer_id", F.lit("current_count").alias("problem"), F.lit(None).cast("date").alias("detail")
    )
    by_customer = Window.partitionBy("customer_id").orderBy("start_date", "end_date")
    ordered = versions.select(
        "customer_id", "start_date", "end_date", "is_current",
        F.lag("end_date").over(by_customer).alias("_prev_end"),
    )
    overlap = ordered.where(F.col("start_date") < F.col("_prev_end")).select(
        "customer_id", F.lit("overlap").alias("problem"), F.col("start_date").alias("detail")
    )
    gap = ordered.where(F.col("start_date") > F.col("_prev_end")).select(
        "customer_id", F.lit("gap").alias("problem"), F.col("start_date").alias("detail")
    )
    open_closed = versions.where(
        (~F.col("is_current") & (F.col("end_date") == open_end))
        | (F.col("is_current") & (F.col("end_date") != open_end))
    ).select("customer_id", F.lit("open_closed").alias("problem"), F.lit(None).cast("date").alias("detail"))
    return current_counts.unionByName(overlap).unionByName(gap).unionByName(open_closed.distinct())
