"""Column-level helpers: parsing raw text, calendar arithmetic and rounding.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from carelake.functions.parsing import (
    digits_only,
    id_digest,
    parse_iso_date,
    parse_money,
    parse_utc_timestamp,
    utc_date,
    utc_hour,
)
from carelake.functions.calendar import age_years, minus_years
from carelake.functions.arithmetic import div_exact, pct, pct_exact, round_half_up, safe_ratio

__all__ = [
    "digits_only", "id_digest", "parse_iso_date", "parse_money", "parse_utc_timestamp", "utc_date", "utc_hour",
    "age_years", "minus_years", "div_exact", "pct", "pct_exact", "round_half_up", "safe_ratio",
]
