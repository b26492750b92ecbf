"""Visitor sessions, where they come from, and how many visitors return.

A visitor is an address (``ip``) on one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.functions.time import utc_date

SESSION_GAP_MINUTES = 30
#: Scheme, then the host as written, with its port.
REFERER_ORIGIN = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def visit_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of a visitor, named by its first visit (``entry_id``).

    A visit more than ``gap_minutes`` after the visitor's previous one opens a session.
    Sessions are first cut within each visitor's UTC day, so a busy crawler never fills
    one task.  A day's first piece then continues the session of the day before if the
    pause between them is short enough; that needs one row per visitor and active day.
    """
    visitor_day = ["hostname", "ip", "day"]
    gap = F.lit(gap_minutes * 60_000_000)
    in_day = Window.partitionBy(*visitor_day).orderBy("created_at", "id")
    pause = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(in_day))
    visits = log.withColumn("day", utc_date("created_at")).withColumn("_opens", F.when(pause > gap, F.col("id")))
    visits = visits.withColumn("_opened", F.last("_opens", ignorenulls=True).over(in_day))
    pieces = visits.groupBy(*visitor_day, "_opened", "path").agg(
        F.count(F.lit(1)).alias("views"),
        F.min(F.struct("created_at", "id", "referer")).alias("first"),
        F.max(F.struct("created_at", "id")).alias("last"),
    )

    days = pieces.groupBy(*visitor_day).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("_opened", "last").alias("_opened"))
    by_day = Window.partitionBy("hostname", "ip").orderBy("day")
    pause = F.unix_micros("first.created_at") - F.unix_micros(F.lag("last.created_at").over(by_day))
    days = days.withColumn("_own", F.when(pause.isNull() | (pause > gap), F.col("first.id")))
    still_open = F.last(F.coalesce("_opened", "_own"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*visitor_day, F.coalesce("_own", still_open).alias("_carried"))

    named = pieces.join(days, visitor_day).withColumn("entry_id", F.coalesce("_opened", "_carried"))
    sessions = named.groupBy("entry_id", "hostname", "ip").agg(
        F.min(F.struct("first", "path")).alias("_entry"),
        F.max(F.struct("last", "path")).alias("_exit"),
        F.sum("views").alias("views"),
        F.count_distinct("path").alias("pages"),
    )
    return sessions.select(
        "entry_id", "hostname", "ip",
        F.col("_entry.first.created_at").alias("started_at"), F.col("_exit.last.created_at").alias("ended_at"),
        "views", "pages",
        F.col("_entry.path").alias("entry_path"), F.col("_exit.path").alias("exit_path"),
        F.col("_entry.first.referer").alias("entry_referer"),
    )


def referring_site(referer: Column) -> Column:
    """Host and port of a referring URL; empty if there is none."""
    return F.regexp_extract(F.coalesce(referer, F.lit("")), REFERER_ORIGIN, 1)


def traffic_sources(sessions: DataFrame, since: Column) -> DataFrame:
    """Sessions started at or after ``since`` by site and referring site."""
    recent = sessions.filter(F.col("started_at") >= since)
    return recent.groupBy("hostname", referring_site(F.col("entry_referer")).alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("views").alias("views"),
        F.count_distinct("ip").alias("visitors"),
        F.count_if(F.col("views") == 1).alias("single_view"),
    )


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Visitors of each monthly cohort who came in each month.

    A visitor belongs to the month of their first visit to the site.  Copies of a visit
    do no harm, as visits are reduced to one row per visitor and month at once.
    """
    active = visits.select("hostname", "ip", F.trunc(utc_date("created_at"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("hostname", "ip"))
    months = active.withColumn("cohort", cohort).groupBy("hostname", "cohort", "month").agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("visitors"))).over(Window.partitionBy("hostname", "cohort"))
    return months.withColumn("cohort_size", size)
