"""Versioned customers: merges over several runs and replay of dated extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporium.operators.scd2 import replay_change_counts, replay_snapshots

SOURCE = "customer_id long, full_name string, email string, phone string, city string, state string, country string"
SNAPSHOT = ("snapshot_date date, customer_id long, first_name string, last_name string, email string, "
            "telephone string, town string, state string, country string")


def _source(spark, rows):
    # made-up customers for the test
    return spark.createDataFrame(rows, SOURCE)


def test_replay_matches_sequential_merges(spark):
    rows = [
        ("2025-04-01", 1, "A", "B", "a@x", None, "T", "S", "C"),
        ("2025-04-01", 2, "C", "D", "c@x", "1", None, None, None),
        ("2025-04-01", 2, "C", "D", "c@x", "1", None, None, None),
        ("2025-10-01", 1, "A", "B", "a@x", "", "T", "S", "C"),
        ("2025-10-01", 2, "C", "D", "c@x", "1", "T", "S", "C"),
        ("2026-04-01", 1, "A", "B", "A@x", "", "T", "S", "C"),
        ("2026-04-01", 3, "E", "F", "e@x", "5", "T", "S", "C"),
    ]
    snaps = spark.createDataFrame(rows, SNAPSHOT.replace("snapshot_date date", "snapshot_date string")) \
        .withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    versions = replay_snapshots(snaps)
    got = sorted((r.customer_id, str(r.start_date), str(r.end_date), r.is_current, r.city)
                 for r in versions.collect())
    assert got == [
        (1, "2025-04-01", "2026-04-01", False, "T"),
        (1, "2026-04-01", "9999-12-31", True, "T"),
        (2, "2025-04-01", "2025-10-01", False, "Unknown"),
        (2, "2025-10-01", "9999-12-31", True, "T"),
        (3, "2026-04-01", "9999-12-31", True, "T"),
    ]
    keys = sorted((r.start_date, r.customer_id, r.customer_key) for r in versions.collect())
    assert [k[2] for k in keys] == [1, 2, 3, 4, 5]
    counts = sorted((str(r.snapshot_date), r.added, r.updated) for r in replay_change_counts(snaps).collect())
    assert counts == [("2025-04-01", 2, 0), ("2025-10-01", 0, 1), ("2026-04-01", 1, 1)]
