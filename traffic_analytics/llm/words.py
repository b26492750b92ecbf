"""Word and line splitting shared by the text operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is.

    ``lower`` does just that to a text of ASCII characters, and much faster.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_LOWER.upper(), ASCII_LOWER))


def split_words(text: Column) -> Column:
    """The runs of non-blank characters of a text; none for null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def strings(values: list[str]) -> pd.Series:
    """A column of Python strings, which Spark can take over from pandas of any version."""
    return pd.Series(values, dtype=object)
