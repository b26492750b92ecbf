"""Repository badges: all-time views per repository and the badge each
shows.  The badge says "visitors" but, like the counter it mirrors, shows
page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_analytics.functions.badges import badge_svg, color_column, text_width
from traffic_analytics.operators.requests import BADGE_HOST, REPO_URL_PREFIX
from traffic_analytics.session import stored

DEFAULT_SUBJECT = "visitors"
DEFAULT_COLOR = "blue"


def repo_views(log: DataFrame) -> DataFrame:
    """Views per repository URL; plain visits to the badge host with a bare
    path are not badge views."""
    badge_rows = log.where(
        (F.col("hostname") == F.lit(BADGE_HOST)) & F.col("path").startswith(REPO_URL_PREFIX)
    )
    return badge_rows.groupBy(F.col("path").alias("repo_url")).agg(F.count(F.lit(1)).alias("pv"))


def latest_moves(checks: DataFrame) -> DataFrame:
    """``repo_url`` and ``location`` of the repositories whose latest check says that they moved.

    Among checks at one instant, the lowest status counts, then the smallest location."""
    order = F.struct(-F.unix_micros("checked_at"), "status", F.col("location").isNull(), "location")
    last = checks.groupBy("repo").agg(F.min_by(F.struct("status", "location"), order).alias("last"))
    moved = (F.col("last.status") == 301) & (F.coalesce("last.location", F.lit("")) != "")
    return last.where(moved).select(F.concat(F.lit(REPO_URL_PREFIX), "repo").alias("repo_url"), "last.location")


def last_addresses(moves: DataFrame) -> DataFrame:
    """Where following the moves from each ``repo_url`` ends, as ``location``.

    Every step doubles the number of moves followed, so after more steps than the moves have
    binary digits, only circles still go on.  Addresses that lead into one are left out."""
    ends = stored(moves, "moves")
    for _ in range(ends.count().bit_length()):
        further = ends.select(F.col("repo_url").alias("location"), F.col("location").alias("next"))
        ends = stored(ends.join(further, "location", "left").select("repo_url", F.coalesce("next", "location").alias("location")), "moves")
    return ends.join(moves.select(F.col("repo_url").alias("location")), "location", "left_anti")


def merged_views(views: DataFrame, checks: DataFrame) -> DataFrame:
    """Views per current address; ``moved_pv`` counts those made under earlier addresses."""
    found = views.join(last_addresses(latest_moves(checks)), "repo_url", "left").withColumn("location", F.coalesce("location", "repo_url"))
    earlier = F.coalesce(F.sum(F.when(F.col("repo_url") != F.col("location"), F.col("pv"))), F.lit(0))
    return found.groupBy("location").agg(F.sum("pv").alias("pv"), earlier.alias("moved_pv")).withColumnRenamed("location", "repo_url")


def with_badge(counts: DataFrame, subject: str = DEFAULT_SUBJECT, color: str = DEFAULT_COLOR) -> DataFrame:
    """Add the badge text and measures for a ``pv`` column."""
    staged = counts.withColumns(
        {
            "status": F.col("pv").cast("string"),
            "subject_dx": text_width(F.lit(subject)),
            "color": color_column(F.lit(color)),
        }
    )
    staged = staged.withColumn("status_dx", text_width(F.col("status")))
    return staged.withColumns(
        {
            "width": F.col("subject_dx") + F.col("status_dx"),
            "subject_x": F.col("subject_dx") / 2 + 1,
            "status_x": F.col("subject_dx") + F.col("status_dx") / 2 - 1,
        }
    )


def badge_table(counts: DataFrame, subject: str = DEFAULT_SUBJECT, color: str = DEFAULT_COLOR) -> DataFrame:
    return with_badge(counts, subject, color).select(
        "repo_url", "pv", "status", "subject_dx", "status_dx", "width", "subject_x", "status_x", "color"
    )


def badge_images(counts: DataFrame, subject: str = DEFAULT_SUBJECT, color: str = DEFAULT_COLOR) -> DataFrame:
    """SVG text of every repository's badge."""
    measured = with_badge(counts, subject, color)
    svg = badge_svg(
        F.lit(subject),
        F.col("status"),
        F.col("color"),
        F.col("subject_dx"),
        F.col("status_dx"),
        F.col("subject_x"),
        F.col("status_x"),
    )
    return measured.select("repo_url", "pv", svg.alias("svg"))
