"""Dense keys, latest row per key, checks and versioned publication."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium.operators.keys import assign_dense_keys, count_repeats, sort_for_keys
from emporium.operators.quality import length_violations, null_counts, unique_violations
from emporium.operators import relational
from emporium.operators.relational import (
    aggregate_with_distinct, change_rows, distinct_rows, few_keys, keep_referenced, latest_per_key,
)
from emporium.sources.tables import TableSet


def test_dense_keys_do_not_depend_on_split(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("a"), (F.col("id") % 3).alias("b"))
    results = []
    for parts in (1, 3, 17):
        keyed = assign_dense_keys(base.repartition(parts), ["a", "b"], "k", start=10)
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    keys = [r[0] for r in results[0]]
    assert keys == list(range(11, 5011))
    ordered = sorted(results[0], key=lambda r: (r[1], r[2]))
    assert [r[0] for r in ordered] == keys


def test_dense_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "a long")
    assert assign_dense_keys(empty, ["a"], "k").count() == 0


def test_repeated_keys_are_counted_where_the_rows_lie(spark, tmp_path, capsys):
    rows = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 2, 5), (2, 1, 5)], "sale long, product long, amount int")
    counted, seen = count_repeats(distinct_rows(rows, ["sale"]), ["sale", "product"])
    counted.explain()
    assert capsys.readouterr().out.count("Exchange") == 1  # the one that brings equal rows together
    counted.write.parquet(str(tmp_path / "rows"))
    assert seen.get["repeats"] == 1
    sorted_rows, seen = count_repeats(rows, ["sale", "product"])
    assert sort_for_keys(sorted_rows, ["sale", "product"]).count() == 4
    assert seen.get["repeats"] >= 1


def test_latest_per_key_orders_by_named_columns(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 20, "c")], "k long, id long, t string")
    got = latest_per_key(df, ["k"], ["id"], ["id", "t"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 11, "b"), (2, 20, "c")]


def test_latest_per_key_prefers_null_date_then_higher_id(spark):
    rows = [(1, 10, "2026-01-05"), (1, 11, "2026-01-05"), (1, 9, "2026-01-01"),
            (2, 20, None), (2, 21, "2027-01-01"), (3, 30, None), (3, 31, None)]
    df = spark.createDataFrame(rows, "k long, id long, d string").withColumn("d", F.col("d").cast("date"))
    got = latest_per_key(df, ["k"], [F.col("d").isNull(), F.col("d"), F.col("id")], ["id"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 11), (2, 20), (3, 31)]


def test_checks(spark):
    # made-up rows for the checks
    df = spark.createDataFrame(
        [(1, "a", "x  "), (1, "b", None), (2, None, "toolong"), (None, "c", "ok")],
        "id long, name string, t string")
    dupes = unique_violations(df, "t1", ["id"]).collect()
    assert [(r.key_value, r.occurrences) for r in dupes] == [("1", 2)]
    nulls = {r.column_name: r.null_count for r in null_counts(df, "t1", ["id", "name"]).collect()}
    assert nulls == {"id": 1, "name": 1}
    long = length_violations(df, "t1", {"t": 1}).collect()
    assert long[0].violations == 2  # 'toolong' and 'ok'; 'x  ' passes, its excess is blanks


def test_keep_referenced_with_optional_reference(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, ref long")
    parent = spark.createDataFrame([(10,), (10,)], "pid long")
    kept = keep_referenced(child, "ref", parent, "pid", keep_null=True)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert sorted(r.id for r in keep_referenced(child, "ref", parent, "pid").collect()) == [1]


def test_table_set_publishes_all_or_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="emporium-ts-"), "set")
    tables = TableSet(spark, root)
    first = tables.begin()
    first.replace("a", spark.range(3))
    first.append("b", spark.range(2))
    assert tables.current_version() is None
    first.publish()
    assert tables.row_counts() == {"a": 3, "b": 2}
    second = tables.begin()
    second.append("b", spark.range(5))
    assert tables.row_counts() == {"a": 3, "b": 2}
    second.publish()
    assert tables.row_counts() == {"a": 3, "b": 7}
    assert tables.read("b").count() == 7
    with pytest.raises(KeyError):
        tables.read("missing")


def test_distinct_rows_compares_whole_rows_nulls_included(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (None, "a"), (None, "a"), (2, "a")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    assert sorted(map(str, distinct_rows(df, ["k"]).collect())) == sorted(map(str, df.distinct().collect()))


def test_distinct_counts_hold_no_row_more_than_once(spark):
    rows = [("x", 1, 5), ("x", 1, 6), ("x", 2, None), ("y", None, None), (None, 3, 7), (None, 3, 7)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    counted = aggregate_with_distinct(df, ["g"], {"total": F.sum("b")}, {"n_a": "a", "n_b": "b"})
    plain = df.groupBy("g").agg(F.sum("b"), F.count_distinct("a"), F.count_distinct("b"))
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Expand" in plain._jdf.queryExecution().executedPlan().toString() and "Expand" not in plan


def test_rows_without_a_change_are_not_moved(spark, monkeypatch):
    df = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 30)], "id long, n long")
    news = spark.createDataFrame([(2, 7), (None, 8), (9, 9)], "id long, new long")
    change = lambda rows: rows.join(news, "id", "left").selectExpr("id", "coalesce(new, n) AS n")
    want = [(1, 10), (2, 7), (2, 7), (None, 30)]
    by_id = lambda rows: sorted(map(tuple, rows.collect()), key=str)
    assert by_id(change_rows(df, few_keys(news, "id"), "id", change)) == want
    kept = change_rows(df, few_keys(news, "id"), "id", lambda rows: rows)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in kept._jdf.queryExecution().sparkPlan().toString()
    monkeypatch.setattr(relational, "FEW_KEYS", 1)
    assert few_keys(news, "id") is None
    assert by_id(change_rows(df, None, "id", change)) == want
