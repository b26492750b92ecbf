"""Jobs that write: storing, appending, compacting and cleaning the visit
log, and ingesting the request log.  Each run works in a new folder under
the cluster's shared checkpoint folder and returns the table it wrote."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics import schema as S
from traffic_analytics.functions.time import instant, minus_days
from traffic_analytics.operators import counters, requests, retention
from traffic_analytics.plans.defaults import DEPLOYMENT, MID_MONTH, MIN_VISITS, MONTH_END, NEXT_DEPLOYMENT, REPORT_DAYS
from traffic_analytics.plans.ingest import _inputs, append_rejects
from traffic_analytics.session import new_workspace, stored
from traffic_analytics.sources import visit_log
from traffic_analytics.sources.tables import read_visits


def store_log(spark: SparkSession, tables_dir: str, workspace: str) -> str:
    """Store the exported visits as a partitioned log; returns its location."""
    location = f"{workspace}/log"
    visit_log.store_visit_log(spark, read_visits(spark, tables_dir), location, f"{workspace}/quarantine")
    return location


def load_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log: one row per id, rows breaking the column rules
    quarantined apart (``quarantine`` next to it)."""
    ws = new_workspace(spark, "load-visit-log")
    return visit_log.read_log(spark, store_log(spark, tables_dir, ws))


def ingest(spark: SparkSession, tables_dir: str, workspace: str) -> tuple[str, str]:
    """Classify the request log once (written, so both outputs read it and
    lineage is cut), append the accepted visits to ``workspace/visits`` and
    write the refusals to ``workspace/rejects``.  Returns both locations."""
    hits, allow, checks = _inputs(spark, tables_dir)
    classified_at = f"{workspace}/classified"
    with visit_log.micros_timestamps(spark):
        requests.classify_hits(hits, allow, checks, DEPLOYMENT).write.mode("overwrite").parquet(classified_at)
    classified = spark.read.parquet(classified_at)
    visits_at, rejects_at = f"{workspace}/visits", f"{workspace}/rejects"
    visit_log.append_visits(spark, requests.accepted_visits(classified), visits_at)
    append_rejects(spark, classified, rejects_at)
    return visits_at, rejects_at


def ingest_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits appended by ingesting the request log."""
    ws = new_workspace(spark, "ingest-hits")
    visits_at, _ = ingest(spark, tables_dir, ws)
    return visit_log.read_log(spark, visits_at).select(*S.VISIT_COLUMNS)


def recheck(spark: SparkSession, tables_dir: str, workspace: str, deployment: str) -> DataFrame:
    """Judge the refused requests of an ingest (in ``workspace``) again by another allow-list.

    Visits of requests now accepted join the stored ones; a second run adds none.  Requests still
    refused are written to ``workspace``/still-refused with their new reason."""
    hits, allow, checks = _inputs(spark, tables_dir)
    refused = spark.read.parquet(f"{workspace}/rejects").select("hit_id", F.col("reason").alias("old_reason"))
    again = stored(requests.classify_hits(hits.join(refused, "hit_id", "left_semi"), allow, checks, deployment), "rechecked")
    visit_log.append_visits(spark, requests.accepted_visits(again), f"{workspace}/visits")
    append_rejects(spark, again, f"{workspace}/still-refused")
    accepted = lambda column: F.when(F.col("reason").isNull(), F.col(column)).alias(column)
    found = again.select("hit_id", F.col("reason").alias("new_reason"), accepted("hostname"), accepted("path"))
    return refused.join(found, "hit_id").select("hit_id", "old_reason", "new_reason", "hostname", "path")


def recheck_refused_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused requests under the next allow-list, with the visits that it adds."""
    ws = new_workspace(spark, "recheck")
    ingest(spark, tables_dir, ws)
    return recheck(spark, tables_dir, ws, NEXT_DEPLOYMENT)


def append_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log after appending the ingested visits (twice: the second
    append of the same batch adds nothing)."""
    ws = new_workspace(spark, "append-visit-log")
    log_at = store_log(spark, tables_dir, ws)
    new_at, _ = ingest(spark, tables_dir, f"{ws}/ingest")
    batch = visit_log.read_log(spark, new_at).select(*S.VISIT_COLUMNS)
    visit_log.append_visits(spark, batch, log_at)
    visit_log.append_visits(spark, batch, log_at)
    return visit_log.read_log(spark, log_at)


def compact_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log rewritten clustered by date, host, path and time, read through
    its pointer after the switch."""
    ws = new_workspace(spark, "compact-visit-log")
    source = store_log(spark, tables_dir, ws)
    pointer = f"{ws}/current"
    visit_log.switch_log(spark, pointer, source)
    target = f"{ws}/log-compacted"
    with visit_log.rewriting(spark, pointer, target) as location:
        visit_log.compact_log(spark, location, target)
    return visit_log.read_log(spark, visit_log.current_log(spark, pointer))


def cleanup(spark: SparkSession, pointer: str, target: str, min_visits: int = MIN_VISITS) -> int:
    """Remove visits to low-visit pages: hold appends, wait for those already running, write
    the kept rows to ``target``, then switch the pointer to it (appends resume there).  The
    location being read is never overwritten, and a failed run gives it back to
    appends.  Returns the number of deleted rows, also written to
    ``target``-deleted."""
    with visit_log.rewriting(spark, pointer, target) as source:
        log = visit_log.read_log(spark, source)
        views = stored(retention.page_views(log), "page-views")
        deleted = int(retention.count_low(views, min_visits).first()["deleted"])
        busy, others = retention.split_busy(log, views, min_visits)
        kept = retention.cleanup_visits(others, min_visits)
        # The log's files hold whole days, and so do the visits left of them.
        visit_log.write_log(spark, busy.select(*log.columns), target, cluster=False)
        visit_log.write_log(spark, kept.select(*log.columns), target, mode="append")
        spark.createDataFrame([(deleted,)], "deleted long").write.json(f"{target}-deleted")
    return deleted


def store_current_log(spark: SparkSession, tables_dir: str, workspace: str) -> str:
    """Store the exported visits, one row per id, and return the pointer to them."""
    pointer, location = f"{workspace}/current", f"{workspace}/log"
    visit_log.write_log(spark, visit_log.unique_by_date(read_visits(spark, tables_dir)), location, cluster=False)
    visit_log.switch_log(spark, pointer, location)
    return pointer


def cleanup_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "cleanup-visits")
    pointer = store_current_log(spark, tables_dir, ws)
    cleanup(spark, pointer, f"{ws}/log-cleaned")
    return visit_log.read_log(spark, visit_log.current_log(spark, pointer)).select(*S.VISIT_COLUMNS)


def close_month(spark: SparkSession, tables_dir: str, pointer: str, workspace: str) -> DataFrame:
    """Ingest the logged requests into the log behind ``pointer``, clean it up, and
    return the counters of every page left.  Refusals and the number of deleted visits
    are written to ``workspace``.  Run again in a new workspace, it gives the same rows."""
    new_at, _ = ingest(spark, tables_dir, f"{workspace}/ingest")
    visit_log.append_to_log(spark, visit_log.read_log(spark, new_at).select(*S.VISIT_COLUMNS), pointer)
    cleanup(spark, pointer, f"{workspace}/log-cleaned")
    log = visit_log.read_log(spark, visit_log.current_log(spark, pointer))
    return counters.page_overview(log, minus_days(instant(MONTH_END), REPORT_DAYS))


def month_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page, site and recent counters after a month's requests and a cleanup."""
    ws = new_workspace(spark, "month-end")
    return close_month(spark, tables_dir, store_current_log(spark, tables_dir, ws), ws)


def clean_while_serving(spark: SparkSession, pointer: str, early: DataFrame, late: DataFrame, target: str) -> int:
    """Clean the log up between two batches of new visits that arrive around it.

    ``early`` is still being appended when the cleanup is called, which waits for it and
    covers it.  ``late`` arrives while the cleanup runs and joins the cleaned log.  Returns the
    number of deleted visits."""
    version = visit_log.log_pointer(spark, pointer)["version"]
    moved = lambda: visit_log.log_pointer(spark, pointer)["version"] > version
    # One setting for all threads, since they share the session.
    with visit_log.micros_timestamps(spark), ThreadPoolExecutor(2) as pool:
        appending = pool.submit(visit_log.append_to_log, spark, early, pointer)
        while not (appending.done() or visit_log.running_appends(spark, pointer, version)):
            time.sleep(visit_log.POLL_SECONDS)
        cleaning = pool.submit(cleanup, spark, pointer, target)
        while not (cleaning.done() or moved()):
            time.sleep(visit_log.POLL_SECONDS)
        visit_log.append_to_log(spark, late, pointer, wait=visit_log.REWRITE_WAIT)
        appending.result()
        return cleaning.result()


def live_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after a cleanup during which a month's requests kept arriving."""
    ws = new_workspace(spark, "live-cleanup")
    pointer = store_current_log(spark, tables_dir, ws)
    new_at, _ = ingest(spark, tables_dir, f"{ws}/ingest")
    new = visit_log.read_log(spark, new_at).select(*S.VISIT_COLUMNS)
    is_early = F.col("created_at") < instant(MID_MONTH)
    clean_while_serving(spark, pointer, new.where(is_early), new.where(~is_early), f"{ws}/log-cleaned")
    log = visit_log.read_log(spark, visit_log.current_log(spark, pointer))
    return log.select("id", "hostname", "path", "ip", "created_at")
