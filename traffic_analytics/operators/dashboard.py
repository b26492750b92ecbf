"""Dashboard reports: lookback window, path breakdown, daily series,
summaries, host list, rankings and the per-site JSON document.

The window of ``days`` ending at ``as_of`` keeps ``created_at >= as_of - days
x 24 h`` with no upper bound; the cut-off is an instant, so the first day is
partial.  ``as_of`` is a parameter (the wall clock of a live dashboard).
When the log carries its ``visit_date`` partition column the window also
bounds it, so whole date partitions are skipped at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.functions.params import DASHBOARD_PERIODS, checked_days, lookback_days
from traffic_analytics.functions.time import MICROS_PER_DAY, instant, minus_days, utc_date
from traffic_analytics.operators.asof import prefix_counts
from traffic_analytics.operators.counters import page_stats, pv_uv, site_stats
from traffic_analytics.session import new_workspace, stored

SERIES_KEYS = ["hostname", "date"]


def lookback(log: DataFrame, days: int, as_of: datetime | str) -> DataFrame:
    """Visits inside the dashboard window; ``days`` outside 1..365 is 30."""
    cutoff = minus_days(instant(as_of), checked_days(days))
    kept = log.where(F.col("created_at") >= cutoff)
    if "visit_date" in log.columns:
        kept = kept.where(F.col("visit_date") >= utc_date(cutoff))
    return kept


def scope_filter(log: DataFrame, hostname: str, path: str | None = None) -> DataFrame:
    """Visits of one site, or of one page when ``path`` is given; exact,
    case-sensitive matching with no trimming."""
    kept = log.where(F.col("hostname") == F.lit(hostname))
    if path is not None:
        kept = kept.where(F.col("path") == F.lit(path))
    return kept


def path_breakdown(log: DataFrame, days: int, as_of: datetime | str) -> DataFrame:
    return page_stats(lookback(log, days, as_of))


def with_visit_day(log: DataFrame) -> DataFrame:
    return log.withColumn("date", utc_date("created_at"))


def daily_series_all_time(log: DataFrame) -> DataFrame:
    """PV and UV per site and UTC day; days without visits have no row."""
    return pv_uv(with_visit_day(log), SERIES_KEYS)


def daily_series(log: DataFrame, days: int, as_of: datetime | str) -> DataFrame:
    return daily_series_all_time(lookback(log, days, as_of))


def host_list(log: DataFrame) -> DataFrame:
    """Every site ever seen, compared exactly, whatever the window."""
    return log.select("hostname").distinct()


def default_hostname(log: DataFrame) -> DataFrame:
    """The smallest hostname in code-point order, or '' for an empty log."""
    return log.agg(F.coalesce(F.min("hostname"), F.lit("")).alias("hostname"))


def summary_from_breakdown(hosts: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Sum each host's path rows; the UV total sums per-path UVs, so an
    address seen on two pages counts twice.  Hosts without rows get zeros."""
    totals = breakdown.groupBy("hostname").agg(
        F.sum("pv").alias("total_pv"), F.sum("uv").alias("total_uv")
    )
    return hosts.join(totals, "hostname", "left").select(
        "hostname",
        F.coalesce("total_pv", F.lit(0)).cast("long").alias("total_pv"),
        F.coalesce("total_uv", F.lit(0)).cast("long").alias("total_uv"),
    )


def dashboard_summary(log: DataFrame, days: int, as_of: datetime | str) -> DataFrame:
    return summary_from_breakdown(host_list(log), path_breakdown(log, days, as_of))


def site_stats_lookback(log: DataFrame, days: int, as_of: datetime | str) -> DataFrame:
    """True PV and distinct addresses per site inside the window."""
    return site_stats(lookback(log, days, as_of))


def rank_pages(breakdown: DataFrame, limit: int | None = None) -> DataFrame:
    """Number each host's pages by PV, then UV, both descending, then path.

    With a limit only the first ``limit`` ranks are kept; Spark then applies
    the limit per group before the shuffle (window group limit).  Without
    one, a host's pages are cut into ranges in rank order and saved.  Each
    range is numbered on its own, from the sizes of the ranges before it, so
    the pages of a large site are spread over tasks."""
    order = [F.col("pv").desc(), F.col("uv").desc(), F.col("path").asc()]
    if limit is not None:
        ranked = breakdown.withColumn("rank", F.row_number().over(Window.partitionBy("hostname").orderBy(*order)))
        return ranked.where(F.col("rank") <= limit)
    spark = breakdown.sparkSession
    saved = new_workspace(spark, "page-ranges")
    breakdown.repartitionByRange("hostname", *order).withColumn("_range", F.spark_partition_id()).write.parquet(saved)
    pages = spark.read.parquet(saved)
    earlier = Window.partitionBy("_host").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pages.groupBy(F.col("hostname").alias("_host"), F.col("_range").alias("_number")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("hostname", "_range").orderBy(*order))
    numbered = pages.withColumn("_place", place).join(
        offsets, F.col("hostname").eqNullSafe(F.col("_host")) & (F.col("_range") == F.col("_number"))
    )
    return numbered.select(*breakdown.columns, (F.col("_before") + F.col("_place")).cast("int").alias("rank"))


def top_pages(log: DataFrame, days: int, as_of: datetime | str, limit: int | None = None) -> DataFrame:
    return rank_pages(path_breakdown(log, days, as_of), limit)


def ordered_series(series: DataFrame) -> DataFrame:
    """Daily points as 'yyyy-MM-dd' text, numbered in ascending date order."""
    order = Window.partitionBy("hostname").orderBy("date")
    return series.select(
        "hostname",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "pv",
        "uv",
        F.row_number().over(order).alias("position"),
    )


def dashboard_documents(
    log: DataFrame, days: int, as_of: datetime | str, page_limit: int | None = None
) -> DataFrame:
    """One JSON document per site, as the dashboard API returns it: the host
    list, the window's summary, its daily series and every ranked page (or
    the first ``page_limit`` pages; the summary still covers all of them).

    The log is read once, into visits per page, address and day of the window; visits before it
    only leave their host.  Path and series rows are aggregated from there before they are
    gathered, so a document holds one entry per page or day, never per visit."""
    days = checked_days(days)
    inside = F.col("created_at") >= minus_days(instant(as_of), days)
    kept = lambda column: F.when(inside, column)
    keys = [kept(F.col("path")).alias("path"), kept(F.col("ip")).alias("ip"), kept(utc_date("created_at")).alias("date")]
    counts = stored(log.groupBy("hostname", *keys).agg(F.count(F.lit(1)).alias("visits")), "dashboard-counts")
    window = counts.where(F.col("date").isNotNull())
    added_up = lambda *by: window.groupBy(*by).agg(F.sum("visits").alias("pv"), F.countDistinct("ip").alias("uv"))
    hosts = host_list(counts)
    breakdown = added_up("hostname", "path")
    summary = summary_from_breakdown(hosts, breakdown)
    series = (
        added_up("hostname", "date")
        .groupBy("hostname")
        .agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("date").alias("d"), "pv", "uv"))
            ).alias("_series")
        )
        .select(
            "hostname",
            F.transform(
                "_series",
                lambda p: F.struct(
                    F.date_format(p["d"], "yyyy-MM-dd").alias("date"),
                    p["pv"].alias("pv"),
                    p["uv"].alias("uv"),
                ),
            ).alias("timeseries"),
        )
    )
    listed_pages = breakdown if page_limit is None else rank_pages(breakdown, page_limit)
    by_rank = F.struct((-F.col("pv")).alias("less_pv"), (-F.col("uv")).alias("less_uv"), "path")
    paths = (
        listed_pages.groupBy("hostname")
        .agg(F.array_sort(F.collect_list(by_rank)).alias("_paths"))
        .select(
            "hostname",
            F.transform(
                "_paths", lambda p: F.struct(p["path"].alias("path"), (-p["less_pv"]).alias("pv"), (-p["less_uv"]).alias("uv"))
            ).alias("paths"),
        )
    )
    # The host list is small (sites do not grow with traffic); a window over
    # it gives every host row the whole ascending list without a join.
    everyone = Window.orderBy("hostname").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = hosts.select("hostname", F.collect_list("hostname").over(everyone).alias("hostnames"))
    empty_series = F.array().cast("array<struct<date:string,pv:bigint,uv:bigint>>")
    empty_paths = F.array().cast("array<struct<path:string,pv:bigint,uv:bigint>>")
    doc = (
        listed.join(summary, "hostname", "left")
        .join(series, "hostname", "left")
        .join(paths, "hostname", "left")
        .select(
            "hostname",
            F.struct(
                F.col("hostname"),
                F.lit(days).alias("days"),
                F.col("hostnames"),
                F.struct("total_pv", "total_uv").alias("summary"),
                F.coalesce("timeseries", empty_series).alias("timeseries"),
                F.coalesce("paths", empty_paths).alias("paths"),
            ).alias("_doc"),
        )
    )
    return doc.select("hostname", F.to_json("_doc", {"ignoreNullFields": "false"}).alias("json"))


def write_documents(documents: DataFrame, location: str) -> DataFrame:
    """Write each site's document as a JSON file in a folder named after the site; returns what is there."""
    folder = F.concat(F.lit("site-"), F.url_encode("hostname")).alias("folder")
    documents.select("json", folder).write.partitionBy("folder").text(location)
    return read_documents(documents.sparkSession, location)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """``hostname`` and ``json`` of every written document."""
    hostname = F.from_json("value", "hostname string")["hostname"]
    return spark.read.text(location).select(hostname.alias("hostname"), F.col("value").alias("json"))


def _periods(periods: Iterable[int], as_of: datetime | str) -> dict[int, Column]:
    """The first instant of every period."""
    return {p: minus_days(instant(as_of), p) for p in sorted({checked_days(p) for p in periods})}


def summary_windows(log: DataFrame, as_of: datetime | str, periods: Iterable[int] = DASHBOARD_PERIODS) -> DataFrame:
    """Each site's dashboard totals for several periods from one pass.

    Visits are first reduced to one row per (host, path, address) holding the
    per-period visit counts and the latest visit time; a pair is in a period
    when its latest visit is.  ``total_uv`` sums per-path UVs as the
    dashboard does and ``true_uv`` counts distinct addresses of the site."""
    cutoffs = _periods(periods, as_of)
    pairs = lookback(log, max(cutoffs), as_of).groupBy("hostname", "path", "ip").agg(
        F.max("created_at").alias("last_at"),
        *[F.count(F.when(F.col("created_at") >= since, 1)).alias(f"pv_{p}") for p, since in cutoffs.items()],
    )
    return _window_totals(host_list(log), pairs, cutoffs)


def windows_of_days(days: DataFrame, as_of: datetime | str, periods: Iterable[int] = DASHBOARD_PERIODS) -> DataFrame:
    """The same totals from ``visits`` per (hostname, path, ip, date), which may be spread over several
    rows; ``as_of`` is a midnight in UTC."""
    if _as_datetime(as_of).time() != time():
        raise ValueError(f"daily counts give windows that end at a midnight in UTC, not at {as_of}")
    cutoffs = {p: utc_date(since) for p, since in _periods(periods, as_of).items()}
    pairs = days.where(F.col("date") >= cutoffs[max(cutoffs)]).groupBy("hostname", "path", "ip").agg(
        F.max("date").alias("last_at"),
        *[F.sum(F.when(F.col("date") >= since, F.col("visits"))).alias(f"pv_{p}") for p, since in cutoffs.items()],
    )
    return _window_totals(host_list(days), pairs, cutoffs)


def _window_totals(hosts: DataFrame, pairs: DataFrame, cutoffs: dict[int, Column]) -> DataFrame:
    """Totals per host and period from ``pv_<days>`` and ``last_at`` per (host, path, address).

    The totals per address carry all three figures, so the pairs are made and moved once."""
    seen = lambda name: [F.count(F.when(F.col("last_at") >= since, 1)).alias(f"{name}_{p}") for p, since in cutoffs.items()]
    sums = lambda name: [F.sum(f"{name}_{p}").alias(f"{name}_{p}") for p in cutoffs]
    by_address = pairs.groupBy("hostname", "ip").agg(F.max("last_at").alias("last_at"), *sums("pv"), *seen("pages"))
    by_host = by_address.groupBy("hostname").agg(*sums("pv"), *sums("pages"), *seen("true_uv"))
    for p in cutoffs:
        by_host = by_host.withColumnsRenamed({f"pv_{p}": f"total_pv_{p}", f"pages_{p}": f"total_uv_{p}"})
    wide = hosts.join(by_host, "hostname", "left")
    total = lambda name, p: F.coalesce(F.col(f"{name}_{p}"), F.lit(0)).cast("long").alias(name)
    rows = [F.struct(F.lit(p).alias("days"), *[total(name, p) for name in ("total_pv", "total_uv", "true_uv")]) for p in cutoffs]
    return wide.select("hostname", F.explode(F.array(*rows)).alias("_w")).select("hostname", "_w.*")


def approx_daily_uv(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per site and UTC day: exact PV and a mergeable HLL sketch of addresses
    (``sketch``) with its estimate; sketches of several days union into the
    estimate of their period."""
    daily = with_visit_day(log).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("ip", lg_k).alias("sketch")
    )
    return daily.withColumn(
        "uv_estimate", F.greatest(F.lit(1), F.hll_sketch_estimate("sketch")).cast("long")
    )


def approx_windows(log: DataFrame, as_of: datetime | str, periods=DASHBOARD_PERIODS, lg_k: int = 14) -> DataFrame:
    """Estimated true UV per site for several periods, merged from one set of
    daily HLL sketches instead of recounting raw rows per period.

    A period whose cut-off falls inside a day gets one extra sketch for the
    in-window part of that edge day; every other day reuses its daily sketch."""
    periods = sorted({checked_days(p) for p in periods})
    end = _as_datetime(as_of)
    window = with_visit_day(lookback(log, max(periods), end))
    daily = window.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("ip", lg_k).alias("sketch")
    )
    first_full, edges = {}, []
    for p in periods:
        cutoff = end - timedelta(days=p)
        if cutoff == datetime.combine(cutoff.date(), datetime.min.time(), cutoff.tzinfo):
            first_full[p] = cutoff.date()
        else:
            first_full[p] = cutoff.date() + timedelta(days=1)
            edges.append(
                window.where((F.col("date") == F.lit(cutoff.date())) & (F.col("created_at") >= instant(cutoff)))
                .groupBy("hostname")
                .agg(F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("ip", lg_k).alias("sketch"))
                .withColumn("days", F.lit(p))
            )
    in_periods = F.filter(
        F.array(*[F.struct(F.lit(p).alias("days"), F.lit(first_full[p]).alias("start")) for p in periods]),
        lambda w: F.col("date") >= w["start"],
    )
    parts = daily.select("hostname", "pv", "sketch", F.explode(in_periods).alias("_w")).select(
        "hostname", "pv", "sketch", F.col("_w.days").alias("days")
    )
    for edge in edges:
        parts = parts.unionByName(edge)
    merged = parts.groupBy("hostname", "days").agg(
        F.sum("pv").alias("pv"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv_estimate")
    )
    grid = host_list(log).select("hostname", F.explode(F.array(*[F.lit(p) for p in periods])).alias("days"))
    return grid.join(merged, ["hostname", "days"], "left").select(
        "hostname",
        "days",
        F.coalesce("pv", F.lit(0)).cast("long").alias("pv"),
        F.coalesce("uv_estimate", F.lit(0)).cast("long").alias("uv_estimate"),
    )


def _as_datetime(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def default_host_steps(log: DataFrame) -> DataFrame:
    """The default host (smallest hostname seen so far) as a step function
    of time: one row per change with ``valid_from``/``valid_to``.  It has at
    most one row per site."""
    first_seen = log.groupBy("hostname").agg(F.min("created_at").alias("valid_from"))
    timeline = Window.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = first_seen.select("valid_from", F.min("hostname").over(timeline).alias("default_host"))
    steps = running.groupBy("valid_from").agg(F.min("default_host").alias("default_host"))
    nxt = Window.orderBy("valid_from")
    return steps.select("valid_from", F.lead("valid_from").over(nxt).alias("valid_to"), "default_host")


def resolve_dashboard_params(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Each dashboard call's site, window length and window start.

    ``days`` reads a leading integer (30 when missing, unreadable or outside
    1..365).  A missing or empty host means the smallest hostname among
    visits up to the call.  The as-of lookup is an equi-join on the UTC day
    (each step is listed under every day it covers) plus a range test, so a
    call matches exactly one step."""
    steps = default_host_steps(log)
    last_call = requests.agg(F.max(F.unix_micros("requested_at"))).first()[0]
    end_day = utc_date(F.coalesce(F.col("valid_to"), F.col("valid_from")))
    if last_call is not None:
        end_day = F.when(F.col("valid_to").isNull(), utc_date(F.timestamp_micros(F.lit(last_call)))).otherwise(end_day)
    by_day = steps.select(
        "*", F.explode(F.sequence(utc_date(F.col("valid_from")), F.greatest(end_day, utc_date(F.col("valid_from"))))).alias("day")
    )
    calls = requests.select(
        "request_id",
        "requested_at",
        F.col("hostname").alias("raw_host"),
        lookback_days(F.col("days")).alias("days"),
        utc_date("requested_at").alias("day"),
    ).alias("c")
    s = by_day.alias("s")
    cond = (
        (F.col("c.day") == F.col("s.day"))
        & (F.col("c.requested_at") >= F.col("s.valid_from"))
        & (F.col("s.valid_to").isNull() | (F.col("c.requested_at") < F.col("s.valid_to")))
    )
    joined = calls.join(s, cond, "left")
    host = F.when(F.coalesce(F.col("raw_host"), F.lit("")) == "", F.col("default_host")).otherwise(F.col("raw_host"))
    return joined.select(
        "request_id",
        F.coalesce(host, F.lit("")).alias("hostname"),
        "days",
        minus_days(F.col("requested_at"), F.col("days")).alias("since"),
    )


def _item_days(days: DataFrame, item: list[str]) -> DataFrame:
    """Per (host, item, UTC day): the day's first and last visit, rolled up
    from finer per-day rows."""
    return days.groupBy("hostname", *item, "date").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _item_events(days: DataFrame, item: list[str], name: str, widths: list[int]) -> DataFrame:
    """Events describing when items of ``item`` are seen:

    * ``first``/``last``: an item's first and last visit;
    * ``gap_from``/``gap_to`` (with ``w``): the ends of a pause between two
      consecutive visits longer than ``w`` days.  A pause longer than a day
      can only fall between consecutive active days, so it comes from the
      per-day rows, and the window holds one row per active day of an item.
    """
    per_item = days.groupBy("hostname", *item).agg(F.min("first_at").alias("f"), F.max("last_at").alias("l"))
    ends = per_item.select(
        "hostname",
        F.explode(
            F.array(
                F.struct(F.lit(f"{name}_first").alias("kind"), F.col("f").alias("time")),
                F.struct(F.lit(f"{name}_last").alias("kind"), F.col("l").alias("time")),
            )
        ).alias("e"),
    ).select("hostname", "e.kind", F.lit(0).alias("w"), "e.time")
    if widths:
        order = Window.partitionBy("hostname", *item).orderBy("date")
        gaps = days.select("hostname", F.lag("last_at").over(order).alias("p"), F.col("first_at").alias("n")).where(
            F.col("p").isNotNull()
        )
        length = F.unix_micros("n") - F.unix_micros("p")
        longer = F.filter(F.array(*[F.lit(w) for w in widths]), lambda w: length > w.cast("long") * F.lit(MICROS_PER_DAY))
        both_ends = F.array(
            F.struct(F.lit(f"{name}_gap_from").alias("kind"), F.col("p").alias("time")),
            F.struct(F.lit(f"{name}_gap_to").alias("kind"), F.col("n").alias("time")),
        )
        gaps = gaps.select("hostname", F.explode(longer).alias("w"), both_ends.alias("ends"))
        ends = ends.unionByName(
            gaps.select("hostname", "w", F.explode("ends").alias("e")).select("hostname", "e.kind", "w", "e.time")
        )
    return ends


# Terms of a call's answer: (group, event kind, uses the call's window
# length, at the window's end rather than its start, strictly before, sign).
ANSWER_TERMS = [
    ("visits", "visit", False, True, False, 1),
    ("visits", "visit", False, False, True, -1),
    ("pair", "pair_first", False, True, False, 1),
    ("pair", "pair_last", False, False, True, -1),
    ("pair", "pair_gap_from", True, False, True, -1),
    ("pair", "pair_gap_to", True, True, False, 1),
    ("path", "path_first", False, True, False, 1),
    ("path", "path_last", False, False, True, -1),
    ("path", "path_gap_from", True, False, True, -1),
    ("path", "path_gap_to", True, True, False, 1),
    ("day", "day_first", False, True, False, 1),
    ("day", "day_last", False, False, True, -1),
]
ANSWER_GROUPS = {"total_pv": "visits", "total_uv": "pair", "n_paths": "path", "n_days": "day"}


def dashboard_request_answers(requests: DataFrame, log: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Answer each logged dashboard call with the totals the log held at
    call time for its site and window [since, requested_at]: visits, summed
    per-path distinct addresses, distinct paths and distinct UTC days.

    A distinct count over a window is (items first seen by its end) minus
    (items last seen before its start) minus (items pausing across the whole
    window); with the window's length W fixed per call, the last term is
    (pauses longer than W starting before the start) minus (those ending by
    the end).  Every term is a count of events before an instant, answered
    by :func:`prefix_counts`, so no call is joined to the visits of its
    window."""
    params = resolve_dashboard_params(requests, log)
    widths = sorted({r.days for r in params.select("days").distinct().collect()})
    pair_days = with_visit_day(log).groupBy("hostname", "path", "ip", "date").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    visits = log.select("hostname", F.lit("visit").alias("kind"), F.lit(0).alias("w"), F.col("created_at").alias("time"))
    events = (
        visits.unionByName(_item_events(pair_days, ["path", "ip"], "pair", widths))
        .unionByName(_item_events(_item_days(pair_days, ["path"]), ["path"], "path", widths))
        .unionByName(_item_events(_item_days(pair_days, []).withColumn("_day", F.col("date")), ["_day"], "day", []))
    )
    calls = params.join(requests.select("request_id", "requested_at"), "request_id")
    n = len(ANSWER_TERMS)
    terms = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("term"),
                    F.lit(kind).alias("kind"),
                    F.lit(widthed).alias("widthed"),
                    F.lit(at_end).alias("at_end"),
                    F.lit(strict).alias("strict"),
                )
                for i, (_, kind, widthed, at_end, strict, _) in enumerate(ANSWER_TERMS)
            ]
        )
    )
    probes = calls.select("request_id", "hostname", "days", "since", "requested_at", terms.alias("t")).select(
        (F.col("request_id") * F.lit(n) + F.col("t.term")).alias("probe_id"),
        "hostname",
        F.col("t.kind").alias("kind"),
        F.when(F.col("t.widthed"), F.col("days")).otherwise(F.lit(0)).alias("w"),
        F.when(F.col("t.at_end"), F.col("requested_at")).otherwise(F.col("since")).alias("time"),
        F.col("t.strict").alias("strict"),
    )
    counted = prefix_counts(events, probes, ["hostname", "kind", "w"], bucket_seconds)
    signs = F.create_map(*[x for i, t in enumerate(ANSWER_TERMS) for x in (F.lit(i), F.lit(t[5]))])
    groups = F.create_map(*[x for i, t in enumerate(ANSWER_TERMS) for x in (F.lit(i), F.lit(t[0]))])
    term = (F.col("probe_id") % n).cast("int")
    signed = counted.select(
        (F.col("probe_id") / F.lit(n)).cast("long").alias("request_id"),
        F.element_at(groups, term).alias("group"),
        (F.col("count") * F.element_at(signs, term)).alias("value"),
    )
    totals = signed.groupBy("request_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("group") == g, F.col("value"))), F.lit(0)).cast("long").alias(name)
            for name, g in ANSWER_GROUPS.items()
        ]
    )
    return params.join(totals, "request_id", "left").select(
        "request_id",
        "hostname",
        "days",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ANSWER_GROUPS],
    )
