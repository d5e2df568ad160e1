"""Ratios and rounding that never raise on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int = 2) -> Column:
    return F.round(x, places)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half up; null on a zero denominator.

    Multiplied first: 23 of 160 is 14.375 exactly, while 0.14375 has no exact double.
    """
    return F.round(safe_ratio(F.lit(100.0) * num, den), places)


def pct_exact(num: Column, den: Column, places: int = 2) -> Column:
    """Percentage of two decimal amounts, computed in decimal arithmetic.

    Money ratios keep exact cents until the final half-up rounding, then the
    result is given as a double.  Null when the denominator is zero or null.
    """
    return F.round(F.try_divide(num * F.lit(100), den), places).cast("double")


def div_exact(num: Column, den: Column, places: int = 2) -> Column:
    """Decimal ``num / den`` rounded half up, as a double; null on a zero denominator."""
    return F.round(F.try_divide(num, den), places).cast("double")
