"""Request-log jobs: checks, classification, ingest and refusals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics.functions.time import utc_date
from traffic_analytics.operators import allowlist, requests
from traffic_analytics.plans.defaults import DEPLOYMENT
from traffic_analytics.session import new_workspace
from traffic_analytics.sources.visit_log import existing_table, micros_timestamps
from traffic_analytics.sources.tables import read_hits, read_repo_checks, read_trusted_sources


def trusted_source_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allowlist.trusted_source_list(read_trusted_sources(spark, tables_dir))


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_hits(spark, tables_dir),
        trusted_source_list(spark, tables_dir),
        read_repo_checks(spark, tables_dir),
    )


def classified_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request with its outcome and visit, classified once and
    written to a new folder under the shared checkpoint folder, so jobs that
    use it several times read it instead of recomputing it."""
    hits, allow, checks = _inputs(spark, tables_dir)
    location = new_workspace(spark, "classified-hits")
    with micros_timestamps(spark):
        requests.classify_hits(hits, allow, checks, DEPLOYMENT).write.parquet(location)
    return spark.read.parquet(location)


def split_page_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.split_page_url(read_hits(spark, tables_dir))


def resolve_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.resolve_client_ip(read_hits(spark, tables_dir))


def assign_visitor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.assign_visitor_id(read_hits(spark, tables_dir))


def validate_repo_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.validate_repo_hits(read_hits(spark, tables_dir))


def requested_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requested_scopes(read_hits(spark, tables_dir))


def allowed_origin_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, allow, _ = _inputs(spark, tables_dir)
    return requests.allowed_origin_hits(hits, allow, DEPLOYMENT)


def allowed_owner_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, allow, _ = _inputs(spark, tables_dir)
    return requests.allowed_owner_hits(hits, allow, DEPLOYMENT)


def resolve_repo_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, allow, checks = _inputs(spark, tables_dir)
    return requests.resolve_repo_status(hits, allow, checks, DEPLOYMENT)


def accepted_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits ingest builds from the request log (without storing them)."""
    return requests.accepted_visits(classified_hits(spark, tables_dir))


def append_rejects(spark: SparkSession, classified: DataFrame, location: str) -> DataFrame:
    """Add refused requests to the rejects table at ``location``, by receive
    date, unless their id is there already; returns the table."""
    new = requests.rejected_hits(classified).withColumn("reject_date", utc_date("received_at"))
    if stored := existing_table(spark, location):
        new = new.join(stored.select("reject_date", "hit_id"), ["reject_date", "hit_id"], "left_anti")
    with micros_timestamps(spark):
        new.write.mode("append").partitionBy("reject_date").parquet(location)
    return spark.read.schema(new.schema).parquet(location)


def reject_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table written from the request log."""
    location = new_workspace(spark, "rejects")
    return append_rejects(spark, classified_hits(spark, tables_dir), location).select("hit_id", "reason")


def conform_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.conform_visits(classified_hits(spark, tables_dir))


def hit_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_hits(spark, tables_dir)
    return requests.hit_outcome_counts(hits, classified_hits(spark, tables_dir))


def refused_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.refused_origins(classified_hits(spark, tables_dir))


def rejects_by_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.rejects_by_reason_daily(requests.rejected_hits(classified_hits(spark, tables_dir)))
