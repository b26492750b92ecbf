"""Running counters: for every visit, the PV and UV of its page or site at
that moment, the visit itself included, in (created_at, id) order.

Distinct counts have no window form, so UV is a running sum of a
first-seen flag: a visit is flagged when it is the first visit of its
address on that key.  The first visits come from an aggregate (map-side
combined), not from a window partitioned by address, so a crawler sending
a large share of all rows cannot put them on one task.

A window over a whole hot site would put a third of the log on one task.
Instead the visits are cut into ranges of about equal size, in order of key and
time, so a busy key has many ranges and thousands of quiet ones share one.  The running
sums are taken within (key, range).  Only keys that a cut goes through, two for each range
at most, need the totals of their earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.session import stored


def pair_summary(log: DataFrame, keys: list[str], start: Column) -> DataFrame:
    """One row per (keys, ip): its first visit and how many of its visits
    fall before ``start``.  One aggregate (combined map-side) serves both the
    first-visit flags and the history totals of the bounded counters."""
    return log.groupBy(*keys, "ip").agg(
        F.min(F.struct("created_at", "id")).alias("_first"),
        F.count(F.when(F.col("created_at") < start, 1)).alias("_old"),
    )


def coarser_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The summary for a coarser key (a site from its pages)."""
    return pairs.groupBy(*keys, "ip").agg(F.min("_first").alias("_first"), F.sum("_old").alias("_old"))


def earlier_ranges(ranged: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of a key's earlier ranges, for keys that lie in several.

    Such a key is the last of one range and the first of another."""
    key = F.struct(*keys)
    ends = ranged.groupBy("_range").agg(F.min(key).alias("least"), F.max(key).alias("most"))
    cut = ends.select(F.explode(F.array("least", "most")).alias("_k"), "_range").distinct().groupBy("_k").count().where("count > 1")
    totals = ranged.join(F.broadcast(cut.select("_k.*")), keys, "left_semi").groupBy(*keys, "_range").agg(
        F.sum("_n").alias("_n"), F.sum("_f").alias("_f")
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, "_range", F.sum("_n").over(before).alias("_pv_before"), F.sum("_f").over(before).alias("_uv_before"))


def running_counters(
    log: DataFrame,
    keys: list[str],
    start: Column | None = None,
    pairs: DataFrame | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``pv`` and ``uv`` as of each visit for its ``keys`` group.

    With ``start`` only visits at or after that instant are returned (with
    their true all-time counters): earlier visits enter the sums as one row per
    key, so answering recent requests does not sort the whole history.
    ``pairs`` may pass a precomputed :func:`pair_summary` for the same ``start``.
    ``ranges`` fixes the number of ranges, which otherwise follows the size of the data."""
    columns = log.columns
    if start is None:
        first = log.groupBy(*keys, "ip").agg(F.min(F.struct("created_at", "id")).alias("_first"))
    else:
        summary = pairs if pairs is not None else pair_summary(log, keys, start)
        log = log.where(F.col("created_at") >= start)
        first = summary.where(F.col("_first.created_at") >= start)
    first_ids = first.select(F.col("_first.id").alias("id"), F.lit(1).alias("_f"))
    visits = log.join(first_ids, "id", "left").select(*columns, F.lit(1).cast("long").alias("_n"), F.coalesce("_f", F.lit(0)).cast("long").alias("_f"))
    if start is not None:
        history = summary.where("_old > 0").groupBy(*keys).agg(F.sum("_old").alias("_n"), F.count(F.lit(1)).alias("_f"))
        visits = visits.unionByName(history, allowMissingColumns=True)
    order = [*keys, "created_at", "id"]
    spread = visits.repartitionByRange(ranges, *order) if ranges else visits.repartitionByRange(*order)
    ranged = stored(spread.withColumn("_range", F.spark_partition_id()), "key-ranges")
    inside = Window.partitionBy(*keys, "_range").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({"_pv_in": F.sum("_n").over(inside), "_uv_in": F.sum("_f").over(inside)}).where(F.col("id").isNotNull())
    out = summed.join(F.broadcast(earlier_ranges(ranged, keys)), [*keys, "_range"], "left")
    total = lambda name: (F.coalesce(f"_{name}_before", F.lit(0)) + F.col(f"_{name}_in")).cast("long").alias(name)
    return out.select(*columns, total("pv"), total("uv"))


def running_page_counters(log: DataFrame, ranges: int | None = None) -> DataFrame:
    return running_counters(log, ["hostname", "path"], ranges=ranges).select("id", "hostname", "path", "pv", "uv")


def running_site_counters(log: DataFrame, ranges: int | None = None) -> DataFrame:
    return running_counters(log, ["hostname"], ranges=ranges).select("id", "hostname", "pv", "uv")
