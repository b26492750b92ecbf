"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics import schema as S


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table from a folder holding ``<name>.parquet`` (or a
    folder of files in ``fmt``) with its declared schema; no inference."""
    path = table_path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    return spark.read.format(fmt).schema(S.TABLES[name]).load(path)


def read_visits(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, "visits", fmt)


def read_hits(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, location, "hits", fmt)


def read_trusted_sources(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "trusted_sources")


def read_repo_checks(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "repo_checks")


def read_dashboard_requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "dashboard_requests")
