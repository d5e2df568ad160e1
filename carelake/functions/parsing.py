"""Typed values from the raw feeds' text.

Raw feeds arrive as CSV-style strings.  Times come as ISO text
(``2019-05-14T03:22:17Z``, sometimes without the ``Z``) or as
``2019-05-14 03:22:17``; all are UTC.  Anything else, including empty text,
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_ZONED = "yyyy-MM-dd'T'HH:mm:ssX"
_SPACE_ZONED = "yyyy-MM-dd HH:mm:ssX"


def parse_utc_timestamp(text: Column | str) -> Column:
    """Timestamp from ISO or space-separated UTC text; null when unparseable.

    The zone is always explicit in the pattern, so the result does not depend
    on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.try_to_timestamp(c, F.lit(_ISO_ZONED)),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(_ISO_ZONED)),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(_SPACE_ZONED)),
    )


def parse_iso_date(text: Column | str) -> Column:
    """Date from ``YYYY-MM-DD`` text only; other forms (``MM/DD/YYYY``) give null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_money(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal amount; null when unparseable or too large for the type."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast(f"decimal({precision},{scale})")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / F.lit(3600)), F.lit(24)).cast("int")


def id_digest(text: Column | str) -> Column:
    """16 bytes that stand for an id, of any form, where ids are only compared or counted; null stays null.

    The usual ids of 36 random characters hardly compress, so this more than
    halves what a shuffle moves of them.
    """
    return F.unhex(F.md5(text))


def digits_only(text: Column | str) -> Column:
    """Keep only the digits of a phone number; null stays null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"[^0-9]", "")
