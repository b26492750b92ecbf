"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def instant(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def minus_days(ts: Column, days: Column | int) -> Column:
    """``ts`` minus whole days of 24 hours (an instant, not a midnight)."""
    days_col = F.lit(days) if isinstance(days, int) else days
    return F.timestamp_micros(F.unix_micros(ts) - days_col.cast("long") * F.lit(MICROS_PER_DAY))


def bucket(ts: Column | str, seconds: int) -> Column:
    """A time bucket number that rises with ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(micros / F.lit(seconds * 1_000_000))
