"""Exact money arithmetic.

Money is DECIMAL(20,4).  A line's value is amount x price_per_piece, computed
exactly and stored back at (20,4).  Ratios (averages, percentages) are rounded
half away from zero to two places from the exact quotient: Spark's decimal
division first rounds the quotient to a handful of places, which can tip a
value that lies just below a half-cent boundary, so the rounding is done with
exact integral division instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(20, 4)
RATIO = DecimalType(20, 2)
_WIDE = DecimalType(38, 4)


def line_total(amount: Column, price_per_piece: Column) -> Column:
    """amount x price_per_piece as DECIMAL(20,4)."""
    return (amount * price_per_piece).cast(MONEY)


def round_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """round(numerator x scale / denominator, 2), half away from zero, exact.

    NULL when the denominator is 0 or NULL.  `scale` is 100 for percentages.
    """
    n = (numerator.cast(_WIDE) * F.lit(scale)).cast(_WIDE)
    d = denominator.cast(_WIDE)
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    hundredths = F.call_function(
        "div", abs_n * F.lit(200) + abs_d, F.nullif(abs_d * F.lit(2), F.lit(0))
    )
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return (signed.cast(DecimalType(20, 0)) / F.lit(100)).cast(RATIO)


def mean_rounded(total: Column, count: Column) -> Column:
    """Exact mean total / count rounded half away from zero to two places."""
    return round_ratio(total, count)


def percent_rounded(part: Column, whole: Column) -> Column:
    """part x 100 / whole rounded half away from zero to two places; NULL on 0."""
    return round_ratio(part, whole, scale=100)


def half_up_sql(numerator: str, denominator: str) -> str:
    """SQL text for round(numerator / denominator) half away from zero, on integers.

    Used by the reference SQL that the reports are tested against; both
    operands must be exact integers (HUGEINT in DuckDB).
    """
    n, d = f"({numerator})", f"({denominator})"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL "
        f"WHEN ({n} < 0) <> ({d} < 0) THEN -((2 * abs({n}) + abs({d})) // (2 * abs({d}))) "
        f"ELSE (2 * abs({n}) + abs({d})) // (2 * abs({d})) END)"
    )


def ratio_sql(money_numerator: str, denominator: str, scale: int = 1) -> str:
    """SQL text for round(scale x numerator / denominator, 2), half away from zero.

    `money_numerator` is a DECIMAL(.,4) amount or an integer, `denominator` a count.
    """
    n4 = f"CAST(({money_numerator}) * 10000 AS HUGEINT)"
    d4 = f"CAST(({denominator}) AS HUGEINT) * 10000"
    q = half_up_sql(f"{n4} * {100 * scale}", d4)
    return f"CAST(CAST({q} AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2))"


def ratio_of_money_sql(money_numerator: str, money_denominator: str, scale: int = 100) -> str:
    """SQL text for round(scale x a / b, 2) where both a and b are DECIMAL(.,4) amounts."""
    n4 = f"CAST(({money_numerator}) * 10000 AS HUGEINT)"
    d4 = f"CAST(({money_denominator}) * 10000 AS HUGEINT)"
    q = half_up_sql(f"{n4} * {100 * scale}", d4)
    return f"CAST(CAST({q} AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2))"
