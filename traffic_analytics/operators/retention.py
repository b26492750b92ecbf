"""Log retention: remove visits to pages with fewer than ``min_visits``
all-time views (likely noise), and preview what that would remove.

Page view counts come from a partial (map-side combined) aggregate, so the
counts themselves never put a hot page on one task.  Removing rows is a
left anti join of the log against the low pages on (hostname, path); the
low pages are most pages (the long tail), so the join is left to the
planner rather than forced to broadcast.  The few busy pages hold most visits
and are never low, so a stored log is first split by them (``split_busy``),
and only the visits to other pages are moved for that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_analytics.operators.counters import PAGE_KEYS

DEFAULT_MIN_VISITS = 10
#: A page is busy if it has at least this fraction of all visits, so there are at most 100,000.
BUSY_SHARE = 1e-5


def page_views(log: DataFrame) -> DataFrame:
    return log.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("pv"))


def low_visit_pages(log: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> DataFrame:
    """Pages whose all-time PV is below ``min_visits`` (exactly
    ``min_visits`` survives); PV, not distinct addresses, decides."""
    return page_views(log).where(F.col("pv") < min_visits)


def cleanup_count(log: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> DataFrame:
    """Rows and pages a cleanup would delete; zeros when there are none."""
    return count_low(page_views(log), min_visits)


def count_low(views: DataFrame, min_visits: int) -> DataFrame:
    """``cleanup_count`` from every page's views."""
    return views.where(F.col("pv") < min_visits).agg(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("long").alias("deleted"),
        F.count(F.lit(1)).alias("pages"),
    )


def cleanup_preview_by_host(log: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> DataFrame:
    """Per site with at least one low page: its low pages, the rows on them,
    and the rows it keeps."""
    low = F.col("pv") < min_visits
    per_host = page_views(log).groupBy("hostname").agg(
        F.count(F.when(low, 1)).alias("pages"),
        F.coalesce(F.sum(F.when(low, F.col("pv"))), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~low, F.col("pv"))), F.lit(0)).cast("long").alias("kept"),
    )
    return per_host.where(F.col("pages") > 0)


def cleanup_visits(log: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> DataFrame:
    """The log without visits to low pages; values unchanged."""
    low = low_visit_pages(log, min_visits).select(*PAGE_KEYS)
    return log.join(low, PAGE_KEYS, "left_anti")


def split_busy(log: DataFrame, views: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> tuple[DataFrame, DataFrame]:
    """Visits to busy pages, which every cleanup keeps, and all others; ``views`` are the log's
    page views.  Neither part moves the log's rows between tasks."""
    total = views.agg(F.sum("pv")).first()[0] or 0
    pages = F.broadcast(views.where(F.col("pv") >= max(min_visits, total * BUSY_SHARE)).select(*PAGE_KEYS))
    return log.join(pages, PAGE_KEYS, "left_semi"), log.join(pages, PAGE_KEYS, "left_anti")


def site_stats_after_cleanup(log: DataFrame, min_visits: int = DEFAULT_MIN_VISITS) -> DataFrame:
    """Site PV and UV over the rows a cleanup keeps.

    Computed from one row per (host, path, address) instead of the raw log:
    a page's PV is the sum of its pairs' visits, and the kept pairs give the
    site's distinct addresses."""
    pairs = log.groupBy("hostname", "path", "ip").agg(F.count(F.lit(1)).alias("visits"))
    kept_pages = (
        pairs.groupBy(*PAGE_KEYS).agg(F.sum("visits").alias("pv")).where(F.col("pv") >= min_visits)
    )
    kept = pairs.join(kept_pages.select(*PAGE_KEYS), PAGE_KEYS, "left_semi")
    return kept.groupBy("hostname").agg(
        F.sum("visits").cast("long").alias("pv"), F.countDistinct("ip").alias("uv")
    )
