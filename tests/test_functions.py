"""Exact rounding, date names, paid flag and category groups."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from emporium.functions import category_group, paid_flag
from emporium.functions.dates import day_number, month_name_padded, parse_month_day_year, weekday_name_padded
from emporium.functions.money import percent_rounded, round_ratio


def _expected(n: Decimal, d: int, scale: int = 1):
    if d == 0:
        return None
    return (n * scale / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_round_ratio_is_exact(spark):
    rng = random.Random(7)
    rows = [(Decimal("499.9999") * 100000, 100000), (Decimal("0.005"), 1), (Decimal("-0.005"), 1),
            (Decimal("10"), 0), (Decimal("1"), 3), (Decimal("-2"), 3), (Decimal("2"), -3)]
    rows += [(Decimal(rng.randint(-10**9, 10**9)) / 10000, rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(rows, "n decimal(30,4), d long")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        assert row.r == _expected(row.n, row.d), row


def test_percent_of_money(spark):
    df = spark.createDataFrame([(Decimal("129.97"), Decimal("349.95")), (Decimal("0"), Decimal("0"))],
                               "a decimal(20,4), b decimal(20,4)")
    got = [r[0] for r in df.select(percent_rounded(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("37.14"), None]


def test_dates_and_names(spark):
    df = spark.createDataFrame([("4/8/2026",), ("01/03/2027",), ("12/29/2025",), (None,)], "t string")
    rows = df.select(parse_month_day_year(F.col("t")).alias("d")).select(
        "d", weekday_name_padded(F.col("d")), day_number(F.col("d")), month_name_padded(F.col("d")),
        F.weekofyear("d")).collect()
    assert rows[0][0] == dt.date(2026, 4, 8) and rows[0][3] == "April    "
    assert rows[1][1:3] == ("Sunday   ", 0) and rows[1][4] == 53
    assert rows[2][1:3] == ("Monday   ", 1) and rows[2][4] == 1
    assert rows[3][0] is None


def test_paid_flag(spark):
    texts = ["TRUE", "true", "True", "t", "T", "1", "FALSE", "f", "0", "yes", "no", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(paid_flag(F.col("t"))).collect()]
    assert got == [True] * 6 + [False] * 6


def test_category_groups(spark):
    # 'Gaming' does not contain 'game'; 'Entertainment' contains 'men'
    names = ["Clothing", "Sports Equipment", "Entertainment", "Electronics", "Mobile Accessories",
             "Books", "Home & Kitchen", "Toys", "Gaming", "Garden", "Électroménager", "Beauty "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(category_group(F.col("n"))).collect()]
    assert got == ["Fashion", "Fashion", "Fashion", "Technology", "Technology", "Media", "Home",
                   "Entertainment", "Other", "Other", "Other", "Other"]
