"""Counter and dashboard jobs over the stored visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics.operators import counters, dashboard
from traffic_analytics.operators.log import unique_visits
from traffic_analytics.plans.defaults import REPORT_AS_OF, REPORT_DAYS, SCOPE_HOSTNAME, SCOPE_PATH, TOP_K
from traffic_analytics.session import new_workspace
from traffic_analytics.sources.tables import read_visits

WINDOW_COLUMNS = ["id", "hostname", "path", "ip", "created_at"]
PAGE_VISITOR = ("hostname", "path", "ip")
SITE_VISITOR = ("hostname", "ip")


def visit_log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The visit log with one row per id: the named columns, by default those
    that counters use."""
    return unique_visits(read_visits(spark, tables_dir), *(columns or WINDOW_COLUMNS[1:]))


def whole_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit log with one row per id and all its columns."""
    return unique_visits(read_visits(spark, tables_dir))


def page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.page_stats(visit_log(spark, tables_dir, *PAGE_VISITOR))


def site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.site_stats(visit_log(spark, tables_dir, *SITE_VISITOR))


def page_site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.page_site_stats(visit_log(spark, tables_dir, *PAGE_VISITOR))


def approx_site_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.approx_site_uv(visit_log(spark, tables_dir, *SITE_VISITOR))


def approx_page_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.approx_page_uv(visit_log(spark, tables_dir, *PAGE_VISITOR))


def approx_daily_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_daily_uv(visit_log(spark, tables_dir)).drop("sketch")


def approx_dashboard_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_windows(visit_log(spark, tables_dir), REPORT_AS_OF)


def scope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = visit_log(spark, tables_dir)
    return dashboard.scope_filter(log, SCOPE_HOSTNAME, SCOPE_PATH).select(*WINDOW_COLUMNS)


def lookback_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = visit_log(spark, tables_dir)
    return dashboard.lookback(log, 7, REPORT_AS_OF).select(*WINDOW_COLUMNS)


def path_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.path_breakdown(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.daily_series(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


def daily_series_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.daily_series_all_time(visit_log(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_summary(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


def site_stats_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.site_stats_lookback(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


def dashboard_summary_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.summary_windows(visit_log(spark, tables_dir), REPORT_AS_OF)


def host_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.host_list(read_visits(spark, tables_dir))


def default_hostname(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.default_hostname(read_visits(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_pages(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


def top_pages_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_pages(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF, limit=TOP_K)


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.ordered_series(daily_series(spark, tables_dir))


def dashboard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's dashboard document, written as one JSON file per site."""
    documents = dashboard.dashboard_documents(visit_log(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)
    return dashboard.write_documents(documents, new_workspace(spark, "dashboard-documents"))


# Reference SQL (DuckDB dialect) of the jobs above, over a ``visits`` view.
# Copies of a visit are exact, so ``SELECT DISTINCT *`` keeps one per id.
PAGE_STATS_SQL = """
SELECT hostname, path, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
GROUP BY hostname, path
"""

SITE_STATS_SQL = """
SELECT hostname, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
GROUP BY hostname
"""

PAGE_SITE_STATS_SQL = """
SELECT 'page' AS scope, hostname, path, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v GROUP BY hostname, path
UNION ALL
SELECT 'site' AS scope, hostname, CAST(NULL AS VARCHAR) AS path, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v GROUP BY hostname
"""

SCOPE_FILTER_SQL = """
SELECT DISTINCT id, hostname, path, ip, created_at FROM visits
WHERE hostname = 'notes.larchwood.example' AND path = '/'
"""

LOOKBACK_VISITS_SQL = """
SELECT DISTINCT id, hostname, path, ip, created_at FROM visits
WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 7 DAY
"""

PATH_BREAKDOWN_SQL = """
SELECT hostname, path, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY hostname, path
"""

DAILY_SERIES_SQL = """
SELECT hostname, CAST(timezone('UTC', created_at) AS DATE) AS date,
       count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2
"""

DAILY_SERIES_ALL_TIME_SQL = """
SELECT hostname, CAST(timezone('UTC', created_at) AS DATE) AS date,
       count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
GROUP BY 1, 2
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH hosts AS (SELECT DISTINCT hostname FROM visits),
     paths AS ({PATH_BREAKDOWN_SQL})
SELECT h.hostname, CAST(coalesce(sum(p.pv), 0) AS BIGINT) AS total_pv,
       CAST(coalesce(sum(p.uv), 0) AS BIGINT) AS total_uv
FROM hosts h LEFT JOIN paths p USING (hostname)
GROUP BY h.hostname
"""

SITE_STATS_LOOKBACK_SQL = """
SELECT hostname, count(*) AS pv, count(DISTINCT ip) AS uv
FROM (SELECT DISTINCT * FROM visits) v
WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY hostname
"""

DASHBOARD_SUMMARY_WINDOWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
     hosts AS (SELECT DISTINCT hostname FROM visits),
     periods AS (SELECT unnest([7, 30, 90, 365]) AS days),
     grid AS (SELECT hostname, days FROM hosts, periods),
     per_path AS (
       SELECT g.hostname, g.days, v.path, count(*) AS pv, count(DISTINCT v.ip) AS uv
       FROM grid g JOIN v ON v.hostname = g.hostname
        AND v.created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - g.days * INTERVAL 1 DAY
       GROUP BY 1, 2, 3),
     per_site AS (
       SELECT g.hostname, g.days, count(DISTINCT v.ip) AS true_uv
       FROM grid g JOIN v ON v.hostname = g.hostname
        AND v.created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - g.days * INTERVAL 1 DAY
       GROUP BY 1, 2)
SELECT g.hostname, CAST(g.days AS INTEGER) AS days,
       CAST(coalesce((SELECT sum(pv) FROM per_path p WHERE p.hostname = g.hostname AND p.days = g.days), 0) AS BIGINT) AS total_pv,
       CAST(coalesce((SELECT sum(uv) FROM per_path p WHERE p.hostname = g.hostname AND p.days = g.days), 0) AS BIGINT) AS total_uv,
       CAST(coalesce(s.true_uv, 0) AS BIGINT) AS true_uv
FROM grid g LEFT JOIN per_site s ON s.hostname = g.hostname AND s.days = g.days
"""

HOST_LIST_SQL = "SELECT DISTINCT hostname FROM visits"

DEFAULT_HOSTNAME_SQL = "SELECT coalesce(min(hostname), '') AS hostname FROM visits"

TOP_PAGES_SQL = f"""
SELECT hostname, path, pv, uv,
       CAST(row_number() OVER (PARTITION BY hostname ORDER BY pv DESC, uv DESC, path ASC) AS INTEGER) AS rank
FROM ({PATH_BREAKDOWN_SQL}) b
"""

TOP_PAGES_LIMIT_SQL = f"SELECT * FROM ({TOP_PAGES_SQL}) r WHERE rank <= 10"

ORDERED_SERIES_SQL = f"""
SELECT hostname, strftime(date, '%Y-%m-%d') AS date, pv, uv,
       CAST(row_number() OVER (PARTITION BY hostname ORDER BY date) AS INTEGER) AS position
FROM ({DAILY_SERIES_SQL}) s
"""
