"""Visitor cookies and new visitor ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.functions.text import blank

_HEX = "[0-9A-Fa-f]"


def _groups(sep: int) -> str:
    """8-4-4-4-12 hex groups whose separators all repeat group ``sep``."""
    ref = f"\\{sep}"
    return f"{_HEX}{{8}}(-?){_HEX}{{4}}{ref}{_HEX}{{4}}{ref}{_HEX}{{4}}{ref}{_HEX}{{12}}"


# 32 hex digits, hyphenated 8-4-4-4-12 or not at all, optionally in braces.
UUID_TEXT = f"^(?:\\{{{_groups(1)}\\}}|{_groups(2)})\\z"
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def cookie_visitor_id(cookie: Column) -> Column:
    """Lower-case hyphenated form of a valid cookie, else null."""
    digits = F.lower(F.regexp_replace(cookie, r"[{}\-]", ""))
    return F.when(
        cookie.rlike(UUID_TEXT),
        F.concat_ws(
            "-",
            F.substring(digits, 1, 8),
            F.substring(digits, 9, 4),
            F.substring(digits, 13, 4),
            F.substring(digits, 17, 4),
            F.substring(digits, 21, 12),
        ),
    )


def derived_uuid(seed: Column) -> Column:
    """A version-4 shaped UUID derived from a request's sequence number, so a
    rerun over the same requests issues the same ids."""
    h = F.md5(F.concat(F.lit("visitor:"), seed.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def with_visitor_id(df: DataFrame, cookie_col: str = "cookie_vid", seed_col: str = "hit_id") -> DataFrame:
    """Add ``visitor_id``, ``is_new`` and ``valid``: a valid cookie is kept in
    lower-case hyphenated form; an empty one gets a new id derived from the
    request; any other cookie is refused (``valid`` false, id null)."""
    staged = df.withColumn("_cookie", blank(F.col(cookie_col)))
    staged = staged.withColumn("_cookie_id", cookie_visitor_id(F.col("_cookie")))
    empty = F.col("_cookie") == F.lit("")
    return staged.withColumns(
        {
            "visitor_id": F.when(empty, derived_uuid(F.col(seed_col))).otherwise(F.col("_cookie_id")),
            "is_new": empty,
            "valid": empty | F.col("_cookie_id").isNotNull(),
        }
    ).drop("_cookie", "_cookie_id")
