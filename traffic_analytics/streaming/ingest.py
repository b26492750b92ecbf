"""Streaming ingest of arriving request log files.

Each micro-batch (``foreachBatch``) is classified with the batch operators
and written under ``root`` into per-batch folders, replaced when a batch is
replayed, so every write is idempotent:

* ``classified/batch=N/received_date=D``: every classified request;
* ``visits/batch=N/visit_date=D``: accepted visits (the appended log);
* ``rejects/batch=N``: refused requests with their reason;
* ``outcomes/batch=N``: requests per outcome in the batch;
* ``answers/batch=N``: with a stored log, the counters of every request
  whose answer the batch changes.

The ids of all requests, preflights included, are stored by date (``streaming.seen``), so a copy
is dropped however late it arrives, and no request is dropped for being late.

Answers are counted in blocks of one day.  A batch rereads the visits of the days from its
earliest visit on, and of the sites it visits.  Everything before the week is one row per page
and address in ``history/batch=N``, to which a batch adds the visits that came in since.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from traffic_analytics import schema as S
from traffic_analytics.functions.time import instant, utc_date
from traffic_analytics.operators import requests
from traffic_analytics.operators.responses import COUNTED, COUNTER_COLUMNS, answers
from traffic_analytics.operators.running import coarser_pairs, pair_summary
from traffic_analytics.session import new_workspace, reusing, stored
from traffic_analytics.sources.visit_log import existing_table, micros_timestamps
from traffic_analytics.streaming.counters import OLDEST_FILE
from traffic_analytics.streaming.seen import take_new

PAGE_KEYS = ["hostname", "path"]
BATCHED_VISITS = StructType(S.STORED_VISITS.fields + [StructField("batch", IntegerType())])
_ANSWER_SCHEMA = "hit_id long, " + ", ".join(f"{c} long" for c in COUNTER_COLUMNS) + ", json string"


def hit_stream(spark: SparkSession, location: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(S.HITS).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", OLDEST_FILE).parquet(location)


def _part(root: str, name: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return base if batch_id is None else f"{base}/batch={batch_id}"


def process_batch(
    batch: DataFrame,
    batch_id: int,
    *,
    allowlist: DataFrame,
    checks: DataFrame,
    deployment: str,
    root: str,
    stored_log: DataFrame | None = None,
) -> None:
    spark = batch.sparkSession
    fresh = take_new(batch, _part(root, "hit_ids"), batch_id, "hit_id", "received_at")
    with micros_timestamps(spark):
        classified = requests.classify_hits(fresh, allowlist, checks, deployment).withColumn("received_date", utc_date("received_at"))
        # Gathered by date, so that no task writes a small file into every day.
        classified.hint("rebalance", "received_date").write.mode("overwrite").partitionBy("received_date").parquet(_part(root, "classified", batch_id))
        done = spark.read.schema(classified.schema).parquet(_part(root, "classified", batch_id))
        visits = requests.accepted_visits(done).withColumn("visit_date", utc_date("created_at"))
        visits.write.mode("overwrite").partitionBy("visit_date").parquet(_part(root, "visits", batch_id))
        requests.rejected_hits(done).write.mode("overwrite").parquet(_part(root, "rejects", batch_id))
        requests.hit_outcome_counts(fresh, done).write.mode("overwrite").parquet(_part(root, "outcomes", batch_id))
        if stored_log is not None:
            _answer(spark, done, batch_id, root, stored_log)


def _streamed_visits(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.schema(BATCHED_VISITS).parquet(_part(root, "visits")).where(F.col("batch") <= batch_id)


def _visits_before(spark: SparkSession, root: str, batch_id: int, day: date, stored_log: DataFrame, last: Row | None) -> DataFrame:
    """Visits before ``day`` per page and address (``_old``), and the time of the first.

    ``last`` names a stored history to go on from: the days since are added, and the visits that
    later batches brought for the days before."""
    added = _streamed_visits(spark, root, batch_id).where(F.col("visit_date") < F.lit(day))
    older = stored_log.where(F.col("created_at") < instant(day.isoformat()))
    if last is not None:
        added = added.where((F.col("visit_date") >= F.lit(last["until"])) | (F.col("batch") > last["batch"]))
        older = older.where(F.col("created_at") >= instant(last["until"].isoformat()))
    pairs = pair_summary(older.select(*COUNTED).unionByName(added.select(*COUNTED)), PAGE_KEYS, instant(day.isoformat()))
    if last is None:
        return pairs
    before = spark.read.parquet(_part(root, "history", last["batch"])).select(*pairs.columns)
    return coarser_pairs(pairs.unionByName(before), PAGE_KEYS)


def _history(spark: SparkSession, root: str, batch_id: int, day: date, stored_log: DataFrame) -> DataFrame:
    """Visits before ``day`` per page and address; a new history is stored for every week."""
    known = existing_table(spark, _part(root, "history_of"))
    usable = None if known is None else known.where((F.col("batch") < batch_id) & (F.col("until") <= F.lit(day)))
    last = None if usable is None else usable.orderBy(F.desc("until"), F.desc("batch")).first()
    week = day - timedelta(days=day.toordinal() % 7)
    if last is None or last["until"] < week:
        whole = _visits_before(spark, root, batch_id, week, stored_log, last)
        whole.write.mode("overwrite").parquet(_part(root, "history", batch_id))
        spark.createDataFrame([(week,)], "until date").write.mode("overwrite").parquet(_part(root, "history_of", batch_id))
        last = Row(until=week, batch=batch_id)
    return _visits_before(spark, root, batch_id, day, stored_log, last)


def _answer(spark: SparkSession, done: DataFrame, batch_id: int, root: str, stored_log: DataFrame) -> None:
    """Re-answer the accepted page-tracker requests of the days and sites that this batch changes."""
    accepted = done.where(F.col("reason").isNull())
    day = accepted.agg(F.min(utc_date("created_at"))).first()[0]
    if day is None:
        spark.createDataFrame([], _ANSWER_SCHEMA).write.mode("overwrite").parquet(_part(root, "answers", batch_id))
        return
    start = instant(day.isoformat())
    sites = accepted.select("hostname").distinct()
    streamed = _streamed_visits(spark, root, batch_id).where(F.col("visit_date") >= F.lit(day))
    recent = stored_log.where(F.col("created_at") >= start).select(*COUNTED).unionByName(streamed.select(*COUNTED))
    recent = recent.join(sites, "hostname", "left_semi")
    history = _history(spark, root, batch_id, day, stored_log).join(sites, "hostname", "left_semi")
    # Stored, since page and site counters read them several times.
    pairs = stored(coarser_pairs(history.unionByName(pair_summary(recent, PAGE_KEYS, start)), PAGE_KEYS), "page-pairs")
    classified = spark.read.parquet(_part(root, "classified")).where((F.col("batch") <= batch_id) & (F.col("received_date") >= F.lit(day)))
    asked = classified.where(F.col("reason").isNull() & ~F.col("badge")).join(sites, "hostname", "left_semi")
    found = answers(asked.select("hit_id", "want_page", "want_site"), recent, start, pairs)
    found.write.mode("overwrite").parquet(_part(root, "answers", batch_id))


def start_ingest(
    hits: DataFrame,
    allowlist: DataFrame,
    checks: DataFrame,
    deployment: str,
    root: str,
    checkpoint: str,
    stored_log: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; pass ``stored_log`` to also answer requests."""
    workspace = new_workspace(hits.sparkSession, "ingest-batch")

    def run(batch: DataFrame, batch_id: int) -> None:
        with reusing(workspace):
            process_batch(
                batch, batch_id, allowlist=allowlist, checks=checks, deployment=deployment, root=root, stored_log=stored_log
            )

    w = hits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    visits = existing_table(spark, _part(root, "visits"))
    return spark.createDataFrame([], S.VISITS) if visits is None else visits.select(*requests.VISIT_COLUMNS)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_part(root, "rejects")).select("hit_id", "reason")


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per outcome over all batches, every outcome listed."""
    counts = spark.createDataFrame([(o, 0) for o in requests.OUTCOMES], "outcome string, hits long")
    if stored := existing_table(spark, _part(root, "outcomes")):
        counts = counts.unionByName(stored.select("outcome", "hits"))
    return counts.groupBy("outcome").agg(F.sum("hits").cast("long").alias("hits"))


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """The latest answer of every request."""
    answers = spark.read.parquet(_part(root, "answers"))
    newest = F.max_by(F.struct(*COUNTER_COLUMNS, "json"), "batch")
    return answers.groupBy("hit_id").agg(newest.alias("_a")).select(
        "hit_id", *[F.col(f"_a.{c}").alias(c) for c in COUNTER_COLUMNS], F.col("_a.json").alias("json")
    )
