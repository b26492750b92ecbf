"""Sinks of streaming counts: every micro-batch writes a folder of its own.

Batch N writes ``<sink>/batch=N`` and replaces that folder if it is replayed after a failure,
so a sink is exact without transactions.  There are two kinds:

* Streaming aggregates write the rows they changed.  A key's value is its row from the
  highest batch (``latest``).
* Counts of new rows are added up (``totals``).  Every ``FOLD_EVERY`` batches their sum is
  written to ``<sink>-sums/upto=N``, so that a reader adds a few batches to one sum, however long the
  stream runs.  ``<sink>-folds`` names the sums that are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.sources.visit_log import existing_table

FOLD_EVERY = 50


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(sink, batch_id))


def writer(sink: str):
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, sink, batch_id)

    return write


def latest(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The current row of every key: values from its highest batch."""
    changes = existing_table(spark, sink)
    if changes is None:
        return spark.createDataFrame([], schema)
    newest = F.max_by(F.struct(*values), "batch")
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def add_counts(counts: DataFrame, sink: str, batch_id: int, value: str = "visits") -> None:
    """Write a batch's counts, and every so often the sum of all counts so far."""
    write_batch(counts, sink, batch_id)
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        spark = counts.sparkSession
        upto = batch_path(f"{sink}-sums", batch_id)
        totals(spark, sink, counts.schema.simpleString(), value, before=batch_id + 1).write.mode("overwrite").parquet(upto)
        spark.createDataFrame([(batch_id,)], "folded int").write.mode("overwrite").parquet(batch_path(f"{sink}-folds", batch_id))


def parts(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """Counts that add up to the totals, of all batches or those before one: the last complete sum
    and the batches since."""
    batches = existing_table(spark, sink)
    if batches is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        batches = batches.where(F.col("batch") < before)
    columns = [c for c in batches.columns if c != "batch"]
    folds = existing_table(spark, f"{sink}-folds")
    if folds is not None:
        done = folds.agg(F.max("folded")).first()[0] if before is None else folds.where(F.col("folded") < before - 1).agg(F.max("folded")).first()[0]
        if done is not None:
            sums = spark.read.schema(batches.select(*columns).schema).parquet(batch_path(f"{sink}-sums", done))
            batches = batches.where(F.col("batch") > done).select(*columns).unionByName(sums)
    return batches.select(*columns)


def totals(spark: SparkSession, sink: str, schema: str, value: str = "visits", before: int | None = None) -> DataFrame:
    """The sum of ``value`` for every combination of the other columns, over all batches or those
    before one."""
    counts = parts(spark, sink, schema, before)
    return counts.groupBy(*[c for c in counts.columns if c != value]).agg(F.sum(value).alias(value))
