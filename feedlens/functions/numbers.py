"""Integer arithmetic with the semantics of Java ints and longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_toward_zero(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero (``-7 / 2 = -3``); null on zero."""
    exact = F.try_divide(a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))
    return F.when(b != 0, exact.cast("bigint"))


def rem_toward_zero(a: Column, b: Column) -> Column:
    """Remainder with the dividend's sign (``-7 % 3 = -1``); null on zero."""
    return F.when(b != 0, a % b)


def floor_mod(a: Column, b: Column) -> Column:
    """Non-negative remainder for a positive divisor (``-1 mod 4 = 3``); null on zero."""
    return F.when(b != 0, F.pmod(a, b))


def pairwise_max(*cols: Column) -> Column:
    """Largest of the values, ignoring nulls."""
    return F.greatest(*cols)


def pairwise_min(*cols: Column) -> Column:
    """Smallest of the values, ignoring nulls."""
    return F.least(*cols)
