"""Jobs on how readers use the sites: sessions, traffic sources and return visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics.functions.time import instant, minus_days
from traffic_analytics.operators import alerts, related, sessions
from traffic_analytics.operators.log import unique_visits
from traffic_analytics.plans.defaults import MIN_VISITS, REPORT_AS_OF, REPORT_DAYS
from traffic_analytics.sources.tables import read_visits


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.visit_sessions(unique_visits(read_visits(spark, tables_dir), "hostname", "ip", "created_at", "path", "referer"))


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visitor session, with where it entered and left the site."""
    return _sessions(spark, tables_dir).drop("entry_referer")


def traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites sent each site its sessions of the last 30 days."""
    return sessions.traffic_sources(_sessions(spark, tables_dir), minus_days(instant(REPORT_AS_OF), REPORT_DAYS))


def traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's daily views beside their usual number, with unusual days marked."""
    return alerts.traffic_alerts(unique_visits(read_visits(spark, tables_dir), "hostname", "created_at"))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pages nearest to every page by their readers, for a list of what to read next."""
    return related.related_pages(unique_visits(read_visits(spark, tables_dir), "hostname", "path", "ip"), MIN_VISITS)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors gained in a month come back in later months."""
    return sessions.visitor_retention(read_visits(spark, tables_dir))


_SESSIONS = """
WITH v AS (SELECT DISTINCT * FROM visits),
marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM v WINDOW w AS (PARTITION BY hostname, ip ORDER BY created_at, id)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY hostname, ip ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS n
  FROM marked),
sessions AS (
  SELECT arg_min(id, (created_at, id)) AS entry_id, hostname, ip, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS views, count(DISTINCT path) AS pages,
    arg_min(path, (created_at, id)) AS entry_path, arg_max(path, (created_at, id)) AS exit_path,
    arg_min(coalesce(referer, ''), (created_at, id)) AS entry_referer
  FROM numbered GROUP BY hostname, ip, n)
"""

VISIT_SESSIONS_SQL = _SESSIONS + "SELECT * EXCLUDE (entry_referer) FROM sessions"

TRAFFIC_SOURCES_SQL = _SESSIONS + """
SELECT hostname, regexp_extract(entry_referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS source,
  count(*) AS sessions, sum(views)::BIGINT AS views, count(DISTINCT ip) AS visitors, count(*) FILTER (views = 1) AS single_view
FROM sessions WHERE started_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
GROUP BY ALL
"""

VISITOR_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT hostname, ip, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month FROM visits),
cohorts AS (SELECT hostname, ip, min(month) AS cohort FROM active GROUP BY hostname, ip),
sizes AS (SELECT hostname, cohort, count(*) AS cohort_size FROM cohorts GROUP BY hostname, cohort)
SELECT hostname, cohort, month, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM active JOIN cohorts USING (hostname, ip) JOIN sizes USING (hostname, cohort)
GROUP BY hostname, cohort, month
"""

TRAFFIC_ALERTS_SQL = """
WITH daily AS (
       SELECT hostname, CAST(timezone('UTC', created_at) AS DATE) AS date, count(*) AS pv
       FROM (SELECT DISTINCT id, hostname, created_at FROM visits) GROUP BY 1, 2),
     grid AS (
       SELECT hostname, CAST(unnest(generate_series(min(date) + 28, (SELECT max(date) FROM daily) - 1, INTERVAL 1 DAY)) AS DATE) AS date
       FROM daily GROUP BY hostname),
     usual AS (
       SELECT g.hostname, g.date, median(coalesce(d.pv, 0)) AS usual_pv
       FROM grid g CROSS JOIN (SELECT unnest([7, 14, 21, 28]) AS n) w
       LEFT JOIN daily d ON d.hostname = g.hostname AND d.date = g.date - CAST(w.n AS INTEGER)
       GROUP BY 1, 2)
SELECT u.hostname, u.date, coalesce(d.pv, 0) AS pv, u.usual_pv,
       CASE WHEN coalesce(d.pv, 0) >= 10 AND coalesce(d.pv, 0) >= 2 * u.usual_pv THEN 'high'
            WHEN u.usual_pv >= 10 AND 2 * coalesce(d.pv, 0) <= u.usual_pv THEN 'low' END AS alert
FROM usual u LEFT JOIN daily d ON d.hostname = u.hostname AND d.date = u.date
"""

RELATED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT id, hostname, path, ip FROM visits WHERE hostname <> 'github.com'),
     pages AS (SELECT hostname, path, count(DISTINCT ip) AS readers FROM v GROUP BY ALL HAVING count(*) >= 10),
     r AS (SELECT DISTINCT hostname, path, ip, readers FROM v JOIN pages USING (hostname, path)),
     pairs AS (
       SELECT a.hostname, a.path, b.path AS related_path, count(*) AS shared,
              count(*) / (a.readers + b.readers - count(*)) AS similarity
       FROM r a JOIN r b ON a.hostname = b.hostname AND a.ip = b.ip AND a.path <> b.path
       GROUP BY a.hostname, a.path, b.path, a.readers, b.readers)
SELECT *, CAST(row_number() OVER (PARTITION BY hostname, path ORDER BY similarity DESC, shared DESC, related_path) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 5
"""
