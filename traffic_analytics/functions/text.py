"""Small string helpers used across the request checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(col: Column | str) -> Column:
    """Request fields treat a missing value as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def trim_space(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs, line ends,
    Unicode spaces); Spark's ``trim`` only removes the space character."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def non_empty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))
