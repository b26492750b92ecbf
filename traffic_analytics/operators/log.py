"""The visit log as every counter sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """One row per ``id``, with the named columns or else all.  Naming them
    keeps the others out of the scan and the shuffle.  Rows sharing an id are exact copies landed twice,
    so removing repeated rows keeps one per visit; as a plain ``distinct`` it
    is a hash aggregate with map-side combining, and its shuffle key spreads
    evenly even when one page or site is hot."""
    return (visits.select("id", *columns) if columns else visits).distinct()
