"""Answers to accepted requests, badges and incremental page counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.operators import badges, dashboard, incremental, responses, running
from traffic_analytics.operators.requests import accepted_visits
from traffic_analytics.plans.ingest import classified_hits
from traffic_analytics.plans.reports import visit_log
from traffic_analytics.session import new_workspace
from traffic_analytics.sources.tables import read_dashboard_requests, read_repo_checks


def counter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.counter_report(visit_log(spark, tables_dir), classified_hits(spark, tables_dir))


def hit_counter_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.hit_counter_responses(visit_log(spark, tables_dir), classified_hits(spark, tables_dir))


def badge_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.badge_responses(visit_log(spark, tables_dir), classified_hits(spark, tables_dir))


def running_page_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.running_page_counters(visit_log(spark, tables_dir))


def running_site_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.running_site_counters(visit_log(spark, tables_dir))


def repo_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badges.repo_views(visit_log(spark, tables_dir, "hostname", "path"))


def merge_renamed_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge views of every repository under its current address, new requests included."""
    log = responses.combined_log(visit_log(spark, tables_dir), classified_hits(spark, tables_dir))
    return badges.merged_views(badges.repo_views(log), read_repo_checks(spark, tables_dir))


def badge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badges.badge_table(repo_views(spark, tables_dir))


def badge_svg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badges.badge_images(repo_views(spark, tables_dir))


def resolve_dashboard_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.resolve_dashboard_params(read_dashboard_requests(spark, tables_dir), visit_log(spark, tables_dir))


def dashboard_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_request_answers(
        read_dashboard_requests(spark, tables_dir), visit_log(spark, tables_dir)
    )


def incremental_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build page counter state from the stored log, merge the ingested
    visits into it, merge the same batch again (no change), and read the
    counters."""
    root = new_workspace(spark, "page-counters")
    incremental.build_page_state(spark, visit_log(spark, tables_dir), root)
    batch_at = f"{root}-batch"
    accepted_visits(classified_hits(spark, tables_dir)).write.parquet(batch_at)
    batch = spark.read.parquet(batch_at)
    incremental.merge_page_batch(spark, batch, root)
    incremental.merge_page_batch(spark, batch, root)
    return incremental.read_page_counters(spark, root).select("hostname", "path", F.col("pv"), F.col("uv"))


RUNNING_PAGE_COUNTERS_SQL = """
SELECT id, hostname, path,
       count(*) OVER w AS pv,
       count(DISTINCT ip) OVER w AS uv
FROM (SELECT DISTINCT * FROM visits) v
WINDOW w AS (PARTITION BY hostname, path ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_SITE_COUNTERS_SQL = """
SELECT id, hostname,
       count(*) OVER w AS pv,
       count(DISTINCT ip) OVER w AS uv
FROM (SELECT DISTINCT * FROM visits) v
WINDOW w AS (PARTITION BY hostname ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REPO_VIEWS_SQL = """
SELECT path AS repo_url, count(*) AS pv
FROM (SELECT DISTINCT * FROM visits) v
WHERE hostname = 'github.com' AND starts_with(path, 'https://github.com/')
GROUP BY path
"""

BADGE_TABLE_SQL = f"""
SELECT repo_url, pv, CAST(pv AS VARCHAR) AS status, 54.0::DOUBLE AS subject_dx,
       (7 * length(CAST(pv AS VARCHAR)) + 13)::DOUBLE AS status_dx,
       (54 + 7 * length(CAST(pv AS VARCHAR)) + 13)::DOUBLE AS width,
       28.0::DOUBLE AS subject_x,
       (54 + (7 * length(CAST(pv AS VARCHAR)) + 13) / 2.0 - 1)::DOUBLE AS status_x,
       '#007ec6' AS color
FROM ({REPO_VIEWS_SQL}) r
"""

DASHBOARD_REQUEST_ANSWERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
     r AS (
       SELECT request_id, requested_at, hostname AS raw_host,
              CASE WHEN TRY_CAST(regexp_extract(coalesce(days, ''), '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) BETWEEN 1 AND 365
                   THEN CAST(regexp_extract(coalesce(days, ''), '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) ELSE 30 END AS days
       FROM dashboard_requests),
     p AS (
       SELECT r.request_id, r.requested_at, r.days,
              CASE WHEN coalesce(r.raw_host, '') = ''
                   THEN coalesce((SELECT min(hostname) FROM v WHERE v.created_at <= r.requested_at), '')
                   ELSE r.raw_host END AS hostname
       FROM r),
     w AS (
       SELECT p.request_id, v.path, v.ip, v.created_at
       FROM p JOIN v ON v.hostname = p.hostname
        AND v.created_at >= p.requested_at - p.days * INTERVAL 1 DAY AND v.created_at <= p.requested_at),
     per_path AS (SELECT request_id, path, count(DISTINCT ip) AS uv FROM w GROUP BY 1, 2),
     totals AS (
       SELECT request_id, count(*) AS total_pv, count(DISTINCT path) AS n_paths,
              count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS n_days
       FROM w GROUP BY 1)
SELECT p.request_id, p.hostname, p.days,
       CAST(coalesce(t.total_pv, 0) AS BIGINT) AS total_pv,
       CAST(coalesce((SELECT sum(uv) FROM per_path pp WHERE pp.request_id = p.request_id), 0) AS BIGINT) AS total_uv,
       CAST(coalesce(t.n_paths, 0) AS BIGINT) AS n_paths,
       CAST(coalesce(t.n_days, 0) AS BIGINT) AS n_days
FROM p LEFT JOIN totals t USING (request_id)
"""
