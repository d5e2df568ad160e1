"""Calendar arithmetic for ages and retention windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_years(birth: Column, end: Column) -> Column:
    """Whole years from ``birth`` to ``end``.

    Uses Spark's month difference: whole months when the days of month match
    or both dates are month ends, otherwise whole months plus the day
    difference over 31.  So a 29 February birthday ages on 28 February in a
    common year, and a future birth gives a negative age.
    """
    return F.floor(F.months_between(end, birth) / F.lit(12)).cast("int")


def minus_years(day: Column, years: int) -> Column:
    """The same month and day ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(day, -12 * years)
