"""Dashboard request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAYS = 30
MAX_DAYS = 365
# The periods the dashboard offers.
DASHBOARD_PERIODS = (7, 30, 90, 365)


def lookback_days(raw: Column) -> Column:
    """Read a leading integer after optional white space (``'7abc'`` is 7);
    anything missing, unreadable or outside 1..365 becomes 30."""
    digits = F.regexp_extract(F.coalesce(raw, F.lit("")), r"^\s*([+-]?[0-9]+)", 1)
    value = F.nullif(digits, F.lit("")).try_cast("long")
    return (
        F.when(value.between(1, MAX_DAYS), value).otherwise(F.lit(DEFAULT_DAYS)).cast("int")
    )


def checked_days(days: int | None) -> int:
    """The same rule for a days value passed by a caller."""
    if days is None or not 1 <= int(days) <= MAX_DAYS:
        return DEFAULT_DAYS
    return int(days)
