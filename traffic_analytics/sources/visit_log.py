"""The stored visit log: partitioned by ``visit_date`` (UTC date of
``created_at``), timestamps as microsecond Parquet timestamps so row groups
carry usable statistics, appended and rewritten but never updated in place.

Rewrites (compaction, cleanup) always write a new location and then switch
the log's pointer to it; the location being read is never overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from traffic_analytics import schema as S
from traffic_analytics.functions.addresses import with_canonical_ip
from traffic_analytics.functions.time import utc_date
from traffic_analytics.functions.visitors import CANONICAL_UUID
from traffic_analytics.operators.requests import MAX_HOSTNAME

REQUIRED = ["id", "hostname", "visitor_id", "path", "ip", "created_at"]
LAYOUT_ORDER = ["visit_date", "hostname", "path", "created_at"]
#: About a quarter of a gigabyte of compacted visits.
ROWS_PER_FILE = 5_000_000
#: Ids of a day that are gathered in one task.
IDS_PER_SLICE = 1_000_000
#: How long a rewrite waits for running appends, and how often it looks.
REWRITE_WAIT = 3600.0
POLL_SECONDS = 0.2


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write timestamps as TIMESTAMP_MICROS (the default, INT96, has no
    statistics and so no row-group skipping) for the duration of a write."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def with_visit_date(visits: DataFrame) -> DataFrame:
    return visits.withColumn("visit_date", utc_date("created_at"))


def unique_by_date(visits: DataFrame) -> DataFrame:
    """One row per id with its ``visit_date``, gathered by date and ready to be written by it.

    Copies share date and id, so the move that gathers the days also brings copies together, and
    rows cross the network once.  A day with many visits is split by ranges of ids."""
    dated = with_visit_date(visits).withColumn("_slice", F.floor(F.col("id") / IDS_PER_SLICE))
    return dated.repartition("visit_date", "_slice").distinct().drop("_slice")


def quarantine_reason() -> Column:
    """Why a stored row breaks the column rules, or null when it is fine."""
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, F.lit("missing_field"))
        .when(F.length("hostname") > MAX_HOSTNAME, F.lit("hostname_too_long"))
        .when(~F.col("visitor_id").rlike(CANONICAL_UUID), F.lit("bad_visitor_id"))
        .when(~F.coalesce(F.col("_canonical") == F.col("ip"), F.lit(False)), F.lit("bad_ip"))
    )


def checked_visits(visits: DataFrame) -> DataFrame:
    """One row per id with ``visit_date`` and ``reason`` (null for rows that pass), gathered by date."""
    unique = unique_by_date(visits.select(*S.VISIT_COLUMNS))
    return with_canonical_ip(unique, "ip", "_canonical").withColumn("reason", quarantine_reason()).drop("_canonical")


def write_log(spark: SparkSession, visits: DataFrame, location: str, mode: str = "errorifexists", cluster: bool = True) -> None:
    """Write date partitions.  Rows are first gathered by date, so a task writes a few whole days
    instead of a small file into every day.  The hint lets the size of the data set the number of
    writers: small days share one, and a hot day is split over several.  ``cluster=False`` leaves
    that out for rows that are gathered already."""
    if cluster:
        visits = visits.hint("rebalance", "visit_date")
    with micros_timestamps(spark):
        visits.write.mode(mode).partitionBy("visit_date").parquet(location)


def store_visit_log(spark: SparkSession, visits: DataFrame, location: str, quarantine: str) -> None:
    """Store the passing rows as the log and the others, with their reason,
    apart.  The checked rows are written once and both outputs read them."""
    staging = f"{location}_checked"
    with micros_timestamps(spark):
        checked_visits(visits).write.mode("errorifexists").parquet(staging)
    checked = spark.read.parquet(staging)
    good = checked.where(F.col("reason").isNull()).select(*S.STORED_VISITS.fieldNames())
    write_log(spark, good, location, cluster=False)
    with micros_timestamps(spark):
        checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """The stored log with its declared schema."""
    return spark.read.schema(S.STORED_VISITS).parquet(location)


def existing_table(spark: SparkSession, location: str, base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``location``, or None if nothing is there yet.
    With ``base``, ``location`` names some of the partition folders below it."""
    try:
        return spark.read.options(**{"basePath": base} if base else {}).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_visits(spark: SparkSession, new_visits: DataFrame, location: str) -> None:
    """Append visits whose id is not yet in the log; existing files are not
    touched, so a repeated append adds nothing.  Only the dates the batch
    covers are read, and if the log has none of them, nothing is compared."""
    batch = new_visits.select(*S.VISIT_COLUMNS)
    known = None
    if existing_table(spark, location):
        dates = [r[0] for r in batch.select(utc_date("created_at")).distinct().collect()]
        known = read_log(spark, location).where(F.col("visit_date").isin(dates)).select("visit_date", "id")
    if known is None or known.isEmpty():
        fresh = unique_by_date(batch)
    elif with_visit_date(batch).select("visit_date", "id").join(known, ["visit_date", "id"], "left_anti").isEmpty():
        return  # All are in the log; whole rows need not be moved to see that.
    else:
        # Placed by date and id, rows can be compared and freed of copies without moving again.
        placed = with_visit_date(batch).repartition("visit_date", "id")
        fresh = placed.join(known, ["visit_date", "id"], "left_anti").distinct().hint("rebalance", "visit_date")
    write_log(spark, fresh.select(*S.STORED_VISITS.fieldNames()), location, mode="append", cluster=False)


def compact_log(spark: SparkSession, source: str, target: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the log at ``target`` clustered by date, host, path and time,
    so host, page and time filters skip files and row groups.  Range
    partitioning includes ``created_at``, so a hot page on one day is still
    spread over several files."""
    log = read_log(spark, source)
    files = max(1, -(-log.count() // rows_per_file))
    clustered = log.repartitionByRange(files, *LAYOUT_ORDER).sortWithinPartitions(*LAYOUT_ORDER)
    write_log(spark, clustered, target, cluster=False)


ACTIVE = "active"
MAINTENANCE = "maintenance"


class LogBusy(RuntimeError):
    """The log is in use by a rewrite, or by an append that a rewrite has to wait for."""


POINTER = "version long, location string, state string"
REGISTER = "version long, append string, running boolean"


def switch_log(spark: SparkSession, pointer: str, location: str, state: str = ACTIVE) -> None:
    """Point the log's pointer table at ``location``.  ``state`` is
    ``maintenance`` while a rewrite runs, which holds appends.  Each switch
    adds a version and the highest counts, so a crash leaves the one before."""
    last = log_pointer(spark, pointer)
    row = (last["version"] + 1 if last else 0, location, state)
    spark.createDataFrame([row], POINTER).coalesce(1).write.mode("append").json(pointer)


def _small_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """A JSON table; empty before its first row."""
    try:
        return spark.read.schema(schema).json(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def log_pointer(spark: SparkSession, pointer: str) -> Row | None:
    """The current version of the pointer, or None before the first switch."""
    return _small_table(spark, pointer, POINTER).orderBy(F.desc("version")).first()


def current_log(spark: SparkSession, pointer: str) -> str:
    return log_pointer(spark, pointer)["location"]


def _note_append(spark: SparkSession, pointer: str, version: int, append: str, running: bool) -> None:
    row = spark.createDataFrame([(version, append, running)], REGISTER)
    row.coalesce(1).write.mode("append").json(f"{pointer}-appends/of={version}")


def running_appends(spark: SparkSession, pointer: str, version: int) -> list[str]:
    """Appends that started under a version of the pointer and haven't ended."""
    noted = _small_table(spark, f"{pointer}-appends/of={version}", REGISTER)
    return [r["append"] for r in noted.groupBy("append").agg(F.min("running").alias("running")).where("running").collect()]


def end_append(spark: SparkSession, pointer: str, version: int, append: str) -> None:
    """Take an append off the register; by hand only for one whose process died."""
    _note_append(spark, pointer, version, append, running=False)


def append_to_log(spark: SparkSession, new_visits: DataFrame, pointer: str, wait: float = 0) -> str:
    """Append to the location the pointer names and return it.

    While a rewrite (cleanup, compaction) holds the log, waits up to ``wait`` seconds and then
    raises ``LogBusy``.  The append is registered before it starts, so a rewrite called
    meanwhile waits for it.  If the pointer moves between reading it and registering, it tries again."""
    deadline = time.monotonic() + wait
    append = uuid.uuid4().hex
    while True:
        current = log_pointer(spark, pointer)
        if current["state"] == ACTIVE:
            _note_append(spark, pointer, current["version"], append, running=True)
            try:
                if log_pointer(spark, pointer)["version"] == current["version"]:
                    append_visits(spark, new_visits, current["location"])
                    return current["location"]
            finally:
                end_append(spark, pointer, current["version"], append)
        elif time.monotonic() >= deadline:
            raise LogBusy(f"visit log is in {current['state']}; append after the switch")
        else:
            time.sleep(POLL_SECONDS)


@contextmanager
def rewriting(spark: SparkSession, pointer: str, target: str, wait: float = REWRITE_WAIT) -> Iterator[str]:
    """Hold the log for a rewrite from the location given to ``target``.

    New appends are held first; then those already running are waited for, up to ``wait`` seconds.
    Afterwards the pointer names ``target``.  If anything fails, it names the old location again, and
    appends go on there."""
    before = log_pointer(spark, pointer)
    if before["state"] != ACTIVE:
        raise LogBusy(f"visit log is in {before['state']} already")
    switch_log(spark, pointer, before["location"], MAINTENANCE)
    try:
        deadline = time.monotonic() + wait
        while late := running_appends(spark, pointer, before["version"]):
            if time.monotonic() >= deadline:
                raise LogBusy(f"appends still running: {', '.join(late)}")
            time.sleep(POLL_SECONDS)
        yield before["location"]
    except BaseException:
        switch_log(spark, pointer, before["location"])
        raise
    switch_log(spark, pointer, target)


def import_visit_database(
    spark: SparkSession,
    url: str,
    table: str = "visits",
    properties: dict | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Read an existing visit table over JDBC, split into ``partitions``
    parallel range reads on ``id``; pass the result to
    :func:`store_visit_log`.  Needs the database's JDBC driver on the
    classpath."""
    options = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT min(id) AS lo, max(id) AS hi FROM {table}", **options)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **options)
    if bounds is not None and bounds["lo"] is not None:
        reader = reader.options(
            partitionColumn="id",
            lowerBound=str(bounds["lo"]),
            upperBound=str(bounds["hi"]),
            numPartitions=str(partitions),
        )
    raw = reader.load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.VISITS.fields])
