"""Exact money arithmetic.

Amounts land as doubles with two decimals.  Summing doubles depends on the
order rows arrive in, which differs between partitionings, so every money sum
casts to a two-decimal ``decimal`` first (an exact cent value), sums exactly
and converts back to double at the end.  Rounding is half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col: Column | str) -> Column:
    """A money column as an exact two-decimal value (half-up from the double)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def money(col: Column) -> Column:
    """Back from exact decimal to the double used at the boundary."""
    return col.cast("double")


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, as double; NULL when there are no values."""
    return money(F.sum(cents(col)))


def round_half_up(col: Column, places: int) -> Column:
    """Half-up rounding of a double through its decimal text."""
    return F.round(col, places)
