"""Page counters kept up to date batch by batch instead of recounting the log.

State lives under one folder, as versions:

* ``pages/version=N``: every page's ``pv`` and ``uv`` after version N;
* ``pairs/version=N``: the (hostname, path, ip) pairs first seen in N;
* ``ids/version=N/visit_date=D``: the ids of the visits merged in N, by
  date, so a merge reads only the dates its batch covers;
* ``commits/version=N``: written last; a version counts once committed.

A merge anti-joins the batch against the merged ids (so a batch fed twice
adds nothing), counts its new visits per page and its pairs not seen before
(exact UV increments), and writes version N+1.  A merge that stops before its
commit is simply redone: it rewrites the same uncommitted version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.functions.time import utc_date
from traffic_analytics.operators.counters import PAGE_KEYS
from traffic_analytics.session import stored
from traffic_analytics.sources.visit_log import existing_table

PAIR_KEYS = PAGE_KEYS + ["ip"]


def _path(root: str, part: str, version: int | None = None) -> str:
    base = f"{root.rstrip('/')}/{part}"
    return base if version is None else f"{base}/version={version}"


def committed_version(spark: SparkSession, root: str) -> int | None:
    commits = existing_table(spark, _path(root, "commits"))
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def _write(df: DataFrame, root: str, part: str, version: int, by: str | None = None) -> None:
    out = df if by is None else df.hint("rebalance", by)
    written = out.write.mode("overwrite")
    (written.partitionBy(by) if by else written).parquet(_path(root, part, version))


def _commit(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], "committed int").coalesce(1).write.mode("overwrite").parquet(
        _path(root, "commits", version)
    )


def _read(spark: SparkSession, root: str, part: str, upto: int) -> DataFrame:
    return spark.read.parquet(_path(root, part)).where(F.col("version") <= upto).drop("version")


def build_page_state(spark: SparkSession, log: DataFrame, root: str) -> int:
    """Version 0 from a log with one row per id."""
    log = stored(log.select("id", *PAIR_KEYS, "created_at"), "counted-visits")
    pairs = stored(log.groupBy(*PAIR_KEYS).agg(F.count(F.lit(1)).alias("visits")), "counted-pairs")
    pages = pairs.groupBy(*PAGE_KEYS).agg(F.sum("visits").alias("pv"), F.count("ip").alias("uv"))
    _write(pages, root, "pages", 0)
    _write(pairs.select(*PAIR_KEYS), root, "pairs", 0)
    _write(log.select(utc_date("created_at").alias("visit_date"), "id"), root, "ids", 0, by="visit_date")
    _commit(spark, root, 0)
    return 0


def merge_page_batch(spark: SparkSession, batch: DataFrame, root: str) -> int:
    """Merge new visits into the stored counters; returns the new version."""
    current = committed_version(spark, root)
    if current is None:
        raise ValueError(f"no committed page counters under {root}")
    version = current + 1
    candidates = batch.select("id", *PAIR_KEYS, "created_at").distinct().withColumn("visit_date", utc_date("created_at"))
    dates = [r.visit_date for r in candidates.select("visit_date").distinct().collect()]
    merged_ids = _read(spark, root, "ids", current).where(F.col("visit_date").isin(dates))
    new = stored(candidates.join(merged_ids, ["visit_date", "id"], "left_anti"), "new-visits")
    batch_pairs = stored(new.select(*PAIR_KEYS).distinct(), "new-pairs")
    # Only the batch's own pairs are looked for, so a small batch leaves the stored ones in place.
    seen_pairs = _read(spark, root, "pairs", current).join(batch_pairs, PAIR_KEYS, "left_semi")
    _write(batch_pairs.join(seen_pairs, PAIR_KEYS, "left_anti"), root, "pairs", version)
    new_pairs = spark.read.schema(batch_pairs.schema).parquet(_path(root, "pairs", version))
    added_pv = new.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("d_pv"))
    added_uv = new_pairs.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("d_uv"))
    pages = spark.read.parquet(_path(root, "pages", current))
    updated = (
        pages.join(added_pv, PAGE_KEYS, "full")
        .join(added_uv, PAGE_KEYS, "full")
        .select(
            *PAGE_KEYS,
            (F.coalesce("pv", F.lit(0)) + F.coalesce("d_pv", F.lit(0))).cast("long").alias("pv"),
            (F.coalesce("uv", F.lit(0)) + F.coalesce("d_uv", F.lit(0))).cast("long").alias("uv"),
        )
    )
    _write(updated, root, "pages", version)
    _write(new.select("visit_date", "id"), root, "ids", version, by="visit_date")
    _commit(spark, root, version)
    return version


def read_page_counters(spark: SparkSession, root: str) -> DataFrame:
    version = committed_version(spark, root)
    if version is None:
        raise ValueError(f"no committed page counters under {root}")
    return spark.read.parquet(_path(root, "pages", version))
