"""Rebuilding the streaming counters after a cleanup.

A stream's state still counts the visits that a cleanup removed.  So the
counters start again from the cleaned log, with a new checkpoint, and are
checked against the batch counters before anyone reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics import schema as S
from traffic_analytics.operators import counters
from traffic_analytics.plans.storage import cleanup, store_current_log
from traffic_analytics.session import new_workspace
from traffic_analytics.sources import visit_log
from traffic_analytics.streaming import counters as live

#: Micro-batches in which a stored log is counted.
BATCHES = 4

REBUILT_COUNTERS_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT id, hostname, path, ip FROM visits)
  QUALIFY count(*) OVER (PARTITION BY hostname, path) >= 10)
SELECT 'page' AS scope, hostname, path, count(*) AS pv, count(DISTINCT ip) AS uv FROM kept GROUP BY hostname, path
UNION ALL
SELECT 'site', hostname, NULL, count(*), count(DISTINCT ip) FROM kept GROUP BY hostname
"""


def _by_scope(pages: DataFrame, sites: DataFrame) -> DataFrame:
    columns = lambda scope, path: [F.lit(scope).alias("scope"), "hostname", path.alias("path"), "pv", "uv"]
    return pages.select(*columns("page", F.col("path"))).unionAll(sites.select(*columns("site", F.lit(None).cast("string"))))


def stream_counters(spark: SparkSession, pointer: str, workspace: str) -> DataFrame:
    """Page and site counters of the log behind ``pointer``, counted as a stream.

    A new ``workspace`` starts without any earlier state.  Run again with the
    same one, the stream goes on with the visits appended since.  Raises
    ``RuntimeError`` if the counters differ from the log's batch counters."""
    location = visit_log.current_log(spark, pointer)
    log = visit_log.read_log(spark, location)
    visits = live.visit_stream(spark, location, live.files_for_batches(spark, location, BATCHES), S.STORED_VISITS)
    sink = f"{workspace}/counts"
    live.start_pair_counts(visits, counters.PAGE_KEYS, sink, f"{workspace}/checkpoint").awaitTermination()

    pairs = live.read_pair_counts(spark, sink, counters.PAGE_KEYS)
    sites = pairs.groupBy("hostname").agg(F.sum("visits").alias("pv"), F.countDistinct("ip").alias("uv"))
    found = _by_scope(live.read_key_counters(spark, sink, counters.PAGE_KEYS), sites)
    expected = _by_scope(counters.page_stats(log), counters.site_stats(log))
    if not found.exceptAll(expected).unionAll(expected.exceptAll(found)).isEmpty():
        raise RuntimeError(f"streaming counters in {workspace} differ from the log at {location}")
    return found


def cleanup_then_stream_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove visits to low-visit pages, then rebuild the streaming counters."""
    ws = new_workspace(spark, "rebuild-counters")
    pointer = store_current_log(spark, tables_dir, ws)
    cleanup(spark, pointer, f"{ws}/log-cleaned")
    return stream_counters(spark, pointer, f"{ws}/counters")
