"""All-time page and site counters.

``pv`` is the number of visits and ``uv`` the exact number of distinct client
addresses (``ip``).  ``countDistinct`` plans a partial aggregate keyed by the
group and ``ip`` before the shuffle, so a hot page or site is spread over
tasks by address instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEYS = ["hostname", "path"]
SITE_KEYS = ["hostname"]
# Size (log2 of registers) of the HLL sketches estimating distinct
# addresses: 2^14 registers give about 0.8% relative error, well inside 5%.
SKETCH_LG_K = 14


def pv_uv(log: DataFrame, keys: list[str]) -> DataFrame:
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv")
    )


def page_stats(log: DataFrame) -> DataFrame:
    """PV and UV of every page, matched exactly (case, spaces, Unicode form)."""
    return pv_uv(log, PAGE_KEYS)


def site_stats(log: DataFrame) -> DataFrame:
    """PV and true UV of every site: an address on two pages counts once."""
    return pv_uv(log, SITE_KEYS)


def page_site_stats(log: DataFrame) -> DataFrame:
    """Page and site counters from one scan with grouping sets; site rows
    carry a null path."""
    grouped = log.groupingSets([["hostname", "path"], ["hostname"]], "hostname", "path")
    out = grouped.agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("pv"),
        F.countDistinct("ip").alias("uv"),
    )
    return out.select(
        F.when(F.col("_gid") == 0, F.lit("page")).otherwise(F.lit("site")).alias("scope"),
        "hostname",
        F.when(F.col("_gid") == 0, F.col("path")).alias("path"),
        "pv",
        "uv",
    )


def page_overview(log: DataFrame, recent_from: Column) -> DataFrame:
    """Every page's counters beside those of its site, and its counters over visits
    from ``recent_from`` on.  The log holds one row per id."""
    recent = F.count_if(F.col("created_at") >= recent_from)
    visitors = log.groupBy(*PAGE_KEYS, "ip").agg(F.count(F.lit(1)).alias("n"), recent.alias("n_recent"))
    pages = visitors.groupBy(*PAGE_KEYS).agg(
        F.sum("n").alias("page_pv"),
        F.count(F.lit(1)).alias("page_uv"),
        F.sum("n_recent").alias("recent_pv"),
        F.count_if(F.col("n_recent") > 0).alias("recent_uv"),
    )
    sites = site_stats(log).select(*SITE_KEYS, F.col("pv").alias("site_pv"), F.col("uv").alias("site_uv"))
    return pages.join(sites, SITE_KEYS).select(*PAGE_KEYS, "page_pv", "page_uv", "site_pv", "site_uv", "recent_pv", "recent_uv")


def approx_uv(log: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact PV with an estimated UV from an HLL sketch per group.  The
    sketch stays a small exact list for the long tail of small groups and
    only becomes a fixed register array for large ones, so partial
    aggregates stay small on a long tail of pages."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv"),
        F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k))).cast("long").alias("uv_estimate"),
    )


def approx_site_uv(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return approx_uv(log, SITE_KEYS, lg_k)


def approx_page_uv(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return approx_uv(log, PAGE_KEYS, lg_k)
