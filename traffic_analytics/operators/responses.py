"""Answers the counter service gives to accepted requests.

The log the answers are read from is the stored visit log plus the visits
the requests themselves create (a visit is saved before it is counted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.operators.badges import with_badge
from traffic_analytics.operators.counters import page_stats, site_stats
from traffic_analytics.operators.requests import BADGE_HOST, accepted_visits
from traffic_analytics.operators.running import coarser_pairs, pair_summary, running_counters
from traffic_analytics.session import stored

#: What counters read of a visit.
COUNTED = ["id", "hostname", "path", "ip", "created_at"]
COUNTER_COLUMNS = ["page_pv", "page_uv", "site_pv", "site_uv"]


def combined_log(log: DataFrame, classified: DataFrame) -> DataFrame:
    """What counters read of the stored log and of the accepted requests' visits
    (whose ids are request numbers, never equal to stored ids)."""
    return log.select(*COUNTED).unionByName(accepted_visits(classified).select(*COUNTED))


def accepted_plain(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull() & ~F.col("badge"))


def scoped(want: Column, value: Column) -> Column:
    return F.when(want, F.coalesce(value, F.lit(0))).otherwise(F.lit(0)).cast("long")


def _scoped_counters() -> list[Column]:
    """The answer's four counters from ``p_`` (page) and ``s_`` (site) ones."""
    wanted = {"page": "p", "site": "s"}
    return [scoped(F.col(f"want_{scope}"), F.col(f"{short}_{kind}")).alias(f"{scope}_{kind}") for scope, short in wanted.items() for kind in ("pv", "uv")]


def counter_report(log: DataFrame, classified: DataFrame) -> DataFrame:
    """Each accepted page-tracker request with the all-time counters of the
    scopes it asked for over the whole log (0 for scopes not asked)."""
    everything = combined_log(log, classified)
    pages = page_stats(everything).withColumnsRenamed({"pv": "p_pv", "uv": "p_uv"})
    sites = site_stats(everything).withColumnsRenamed({"pv": "s_pv", "uv": "s_uv"})
    requests = accepted_plain(classified).select("hit_id", "hostname", "path", "want_page", "want_site")
    joined = requests.join(pages, ["hostname", "path"], "left").join(sites, "hostname", "left")
    return joined.select("hit_id", *_scoped_counters())


def _first_request_time(requests: DataFrame) -> Column | None:
    """The earliest request instant, as a literal (one small aggregate)."""
    first = requests.agg(F.min(F.unix_micros("created_at"))).first()[0]
    if first is None:
        return None
    return F.timestamp_micros(F.lit(first))


def counter_json() -> Column:
    """The response body: all four counters, always present."""
    return F.to_json(F.struct(*[F.col(c) for c in COUNTER_COLUMNS]))


def answers(asked: DataFrame, log: DataFrame, start: Column, page_pairs: DataFrame) -> DataFrame:
    """The counters that each request of ``asked`` (``hit_id``, ``want_page``, ``want_site``) was
    shown, and the JSON body.  ``page_pairs`` summarises each page's addresses before and from
    ``start``; ``log`` holds the visits from ``start`` on."""
    found = asked
    for keys, name, pairs in ((["hostname", "path"], "p", page_pairs), (["hostname"], "s", coarser_pairs(page_pairs, ["hostname"]))):
        counted = running_counters(log, keys, start=start, pairs=pairs)
        found = found.join(counted.select(F.col("id").alias("hit_id"), F.col("pv").alias(f"{name}_pv"), F.col("uv").alias(f"{name}_uv")), "hit_id", "left")
    return found.select("hit_id", *_scoped_counters()).withColumn("json", counter_json())


def hit_counter_responses(log: DataFrame, classified: DataFrame) -> DataFrame:
    """Each accepted page-tracker request with the counters it was shown:
    those of the log up to and including its own visit, in (created_at, id)
    order, for the scopes it asked for; and the JSON body."""
    requests = accepted_plain(classified).select("hit_id", "created_at", "want_page", "want_site")
    start = _first_request_time(requests)
    if start is None:
        return requests.select(
            "hit_id", *[F.lit(0).cast("long").alias(c) for c in COUNTER_COLUMNS]
        ).withColumn("json", counter_json())
    everything = combined_log(log, classified)
    page_pairs = stored(pair_summary(everything, ["hostname", "path"], start), "page-pairs")
    return answers(requests.drop("created_at"), everything, start, page_pairs)


def badge_responses(log: DataFrame, classified: DataFrame) -> DataFrame:
    """Each accepted badge request with the view count its badge showed
    (log rows of its repository up to and including its own visit) and the
    badge measures."""
    requests = classified.where(F.col("reason").isNull() & F.col("badge")).select("hit_id", "created_at")
    start = _first_request_time(requests)
    everything = combined_log(log, classified).where(F.col("hostname") == F.lit(BADGE_HOST))
    if start is None:
        counts = requests.select("hit_id", F.lit(None).cast("string").alias("repo_url"), F.lit(0).cast("long").alias("pv"))
    else:
        running = running_counters(everything, ["hostname", "path"], start=start)
        counts = requests.join(running, requests["hit_id"] == running["id"], "inner").select(
            "hit_id", F.col("path").alias("repo_url"), "pv"
        )
    return with_badge(counts).select("hit_id", "repo_url", "pv", "status", "status_dx", "width", "color")
