"""Streaming page, site, daily and repository counters over arriving visit
log files.

All-time counters count every visit id once, however late the visit or a copy of it arrives.
The ids taken in are stored by date (``streaming.seen``), so a batch reads those of its own
dates only.  Each batch then adds its new visits per (key, address) to a sink, and nothing
stays in the stream's memory.  PV of a key is the sum over its addresses, UV their number, so
a hot page's counts are spread by address.

The daily series instead uses one-day event-time windows with a watermark, whose state ends with
the lateness allowance.  After a cleanup the counters are rebuilt from the cleaned log with a new
sink and checkpoint (``plans.rebuild``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from traffic_analytics import schema as S
from traffic_analytics.functions.time import utc_date
from traffic_analytics.operators.dashboard import windows_of_days
from traffic_analytics.operators.requests import BADGE_HOST, REPO_URL_PREFIX
from traffic_analytics.streaming import changelog
from traffic_analytics.streaming.seen import take_new

# File streams skip files that are this much older than the newest one.
OLDEST_FILE = "36500d"
# No stored visit arrives more than this far behind earlier ones (event time).
VISIT_LATENESS = "4 days"
#: Columns of a visit that counters read.
COUNTED = ["id", "hostname", "path", "ip", "created_at"]


def visit_stream(spark: SparkSession, location: str, files_per_batch: int = 1, schema: StructType = S.VISITS) -> DataFrame:
    """Visit log files as a stream, in arrival order, with the declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", OLDEST_FILE)
        .parquet(location)
    )


def files_for_batches(spark: SparkSession, location: str | list[str], batches: int) -> int:
    """How many files a batch must take to read those at ``location`` in ``batches`` batches at most.

    Every batch has a fixed cost, so catching up on a large log one file at a time takes far longer."""
    paths = [location] if isinstance(location, str) else location
    return max(1, -(-len(spark.read.parquet(*paths).inputFiles()) // batches))


def unique_in_event_time(visits: DataFrame, lateness: str = VISIT_LATENESS) -> DataFrame:
    return visits.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["id"])


def _start(visits: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str) -> StreamingQuery:
    w = visits.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_new_visit_counts(visits: DataFrame, keys: list[Column | str], sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the number of new visits per ``keys`` to a sink, batch by batch."""

    def count(batch: DataFrame, batch_id: int) -> None:
        new = take_new(batch, f"{sink}-ids", batch_id)
        changelog.add_counts(new.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits")), sink, batch_id)

    return _start(visits.select(*COUNTED), count, checkpoint, available_now, "append")


def start_pair_counts(visits: DataFrame, keys: list[str], sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep visits per (keys, ip) current in a sink."""
    return start_new_visit_counts(visits, [*keys, "ip"], sink, checkpoint, available_now)


def read_pair_counts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current visits per (keys, ip)."""
    return changelog.totals(spark, sink, ", ".join(f"{k} string" for k in [*keys, "ip"]) + ", visits long")


def read_key_counters(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """PV and UV per key from the current pair counts."""
    return read_pair_counts(spark, sink, keys).groupBy(*keys).agg(
        F.sum("visits").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def start_dashboard_counts(visits: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep visits per page, address and UTC day current, for dashboards of any later day."""
    return start_new_visit_counts(visits, ["hostname", "path", "ip", utc_date("created_at").alias("date")], sink, checkpoint, available_now)


def read_summary_windows(spark: SparkSession, sink: str, as_of: datetime | str) -> DataFrame:
    """Every site's dashboard totals for the periods ending at ``as_of``, a midnight in UTC,
    from the stored daily counts; the visit log is not read again."""
    days = changelog.parts(spark, sink, "hostname string, path string, ip string, date date, visits long")
    return windows_of_days(days, as_of)


def start_daily_counts(
    visits: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = VISIT_LATENESS,
) -> StreamingQuery:
    """Visits per (host, UTC day, ip) in one-day event-time windows; a day's
    state is dropped once the watermark (``lateness`` behind the latest
    visit) passes its end, and visits later than that are not counted."""
    days = unique_in_event_time(visits, lateness).groupBy("hostname", F.window("created_at", "1 day"), "ip").agg(
        F.count(F.lit(1)).alias("visits")
    )
    flat = days.select("hostname", utc_date(F.col("window.start")).alias("date"), "ip", "visits")
    return _start(flat, changelog.writer(sink), checkpoint, available_now, "update")


def read_daily_series(spark: SparkSession, sink: str) -> DataFrame:
    pairs = changelog.latest(
        spark, sink, ["hostname", "date", "ip"], ["visits"], "hostname string, date date, ip string, visits long"
    )
    return pairs.groupBy("hostname", "date").agg(
        F.sum("visits").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def start_repo_views(visits: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    badge_rows = visits.where((F.col("hostname") == F.lit(BADGE_HOST)) & F.col("path").startswith(REPO_URL_PREFIX))
    return start_new_visit_counts(badge_rows, [F.col("path").alias("repo_url")], sink, checkpoint, available_now)


def read_repo_views(spark: SparkSession, sink: str) -> DataFrame:
    return changelog.totals(spark, sink, "repo_url string, visits long").select("repo_url", F.col("visits").alias("pv"))
