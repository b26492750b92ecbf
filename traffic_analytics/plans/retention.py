"""Cleanup preview and counters after cleanup (read-only jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics.operators import retention
from traffic_analytics.plans.defaults import MIN_VISITS
from traffic_analytics.plans.reports import visit_log


def low_visit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.low_visit_pages(visit_log(spark, tables_dir, "hostname", "path"), MIN_VISITS)


def cleanup_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cleanup_count(visit_log(spark, tables_dir, "hostname", "path"), MIN_VISITS)


def cleanup_preview_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cleanup_preview_by_host(visit_log(spark, tables_dir, "hostname", "path"), MIN_VISITS)


def site_stats_after_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.site_stats_after_cleanup(visit_log(spark, tables_dir, "hostname", "path", "ip"), MIN_VISITS)


LOW_VISIT_PAGES_SQL = """
SELECT hostname, path, count(*) AS pv
FROM (SELECT DISTINCT * FROM visits) v
GROUP BY hostname, path HAVING count(*) < 10
"""

CLEANUP_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(pv), 0) AS BIGINT) AS deleted, count(*) AS pages
FROM ({LOW_VISIT_PAGES_SQL}) low
"""

CLEANUP_PREVIEW_BY_HOST_SQL = """
WITH pages AS (
  SELECT hostname, path, count(*) AS pv FROM (SELECT DISTINCT * FROM visits) v GROUP BY hostname, path)
SELECT hostname,
       count(*) FILTER (WHERE pv < 10) AS pages,
       CAST(coalesce(sum(pv) FILTER (WHERE pv < 10), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(pv) FILTER (WHERE pv >= 10), 0) AS BIGINT) AS kept
FROM pages GROUP BY hostname HAVING count(*) FILTER (WHERE pv < 10) > 0
"""

CLEANUP_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
     low AS (SELECT hostname, path FROM v GROUP BY hostname, path HAVING count(*) < 10)
SELECT v.* FROM v ANTI JOIN low USING (hostname, path)
"""

SITE_STATS_AFTER_CLEANUP_SQL = f"""
SELECT hostname, count(*) AS pv, count(DISTINCT ip) AS uv
FROM ({CLEANUP_VISITS_SQL}) kept GROUP BY hostname
"""
