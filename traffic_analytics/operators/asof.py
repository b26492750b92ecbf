"""As-of counts: for many probe instants, how many events of the same key
happened before each one.

Events and probes are cut into (key, time bucket) groups.  Inside a group a
running sum over time gives each probe the events before it in its bucket;
a small per-bucket table adds the events of all earlier buckets of the key.
No window ever holds more than one bucket of one key, so a hot key is split
across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.functions.time import bucket

DEFAULT_BUCKET_SECONDS = 600


def prefix_counts(
    events: DataFrame, probes: DataFrame, keys: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Count, for every probe, the events with the same ``keys`` and
    ``time`` before the probe's ``time`` (strictly before when the probe's
    ``strict`` is true, at or before otherwise).

    ``events``: keys + ``time``.  ``probes``: keys + ``time``, ``strict`` and
    ``probe_id``.  Returns ``probe_id, count``."""
    ev = events.select(*keys, "time").withColumns(
        {"_b": bucket("time", bucket_seconds), "_tag": F.lit(1), "_event": F.lit(1), "probe_id": F.lit(None).cast("long")}
    )
    pr = probes.select(*keys, "time", "probe_id", "strict").withColumns(
        {
            "_b": bucket("time", bucket_seconds),
            "_tag": F.when(F.col("strict"), F.lit(0)).otherwise(F.lit(2)),
            "_event": F.lit(0),
        }
    ).drop("strict")
    both = ev.unionByName(pr)
    part = keys + ["_b"]
    per_bucket = both.groupBy(*part).agg(F.sum("_event").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*part).orderBy("time", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_in", F.sum("_event").over(inside)).where(F.col("_event") == 0)
    return within.join(offsets, part, "inner").select(
        "probe_id", (F.col("_before") + F.col("_in")).cast("long").alias("count")
    )
