"""Pages that a page's readers also read.

Pages are compared by their readers: the addresses that visited both, over those that
visited either.  Ordinary readers are joined with themselves on their address, which gives every
pair of pages with a common reader.  A crawler that reads every page would give all pairs of
pages, so readers of very many pages take another way.  Each page keeps the list of its
wide readers, and pages with equal lists form a group.  Two pages without an ordinary reader in common
share exactly what their lists have in common, so within a group the pages with the fewest readers
are the nearest, and each group offers only its first few.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.operators.requests import BADGE_HOST
from traffic_analytics.session import stored

PAGE = ["hostname", "path"]
#: Readers of more pages of a site than this don't enter the self-join.
WIDE_READER = 500


def _first(rows: DataFrame, n: int, by: list[str], *order: Column | str) -> DataFrame:
    """The first ``n`` rows of every ``by`` group, numbered by ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= n)


def related_pages(log: DataFrame, min_visits: int, limit: int = 5, wide_reader: int = WIDE_READER) -> DataFrame:
    """``related_path``, ``shared`` readers, ``similarity`` and ``rank`` of each page's nearest pages.

    Badges and pages with fewer than ``min_visits`` visits are left out.  Equal similarities are
    ordered by common readers, then by path."""
    visitors = log.where(F.col("hostname") != BADGE_HOST).groupBy(*PAGE, "ip").agg(F.count(F.lit(1)).alias("visits"))
    visitors = stored(visitors, "page-visitors")
    pages = visitors.groupBy(*PAGE).agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("readers")).where(F.col("visits") >= min_visits)
    read = visitors.join(pages.select(*PAGE), PAGE).select(*PAGE, "ip")
    widths = read.groupBy("hostname", "ip").agg((F.count(F.lit(1)) > wide_reader).alias("wide"))
    read = stored(read.join(widths, ["hostname", "ip"]), "page-readers")

    lists = read.where("wide").groupBy(*PAGE).agg(F.sort_array(F.collect_set("ip")).alias("crawlers"))
    no_one = F.array().cast("array<string>")
    pages = stored(pages.join(lists, PAGE, "left").select(*PAGE, "readers", F.coalesce("crawlers", no_one).alias("crawlers")), "read-pages")
    other = pages.select("hostname", *[F.col(c).alias(f"related_{c}") for c in ("path", "readers", "crawlers")])
    both = lambda a, b: F.size(F.array_intersect(a, b)).cast("long")

    # Pages with an ordinary reader in common, whichever wide readers they share besides.
    ordinary = read.where("not wide").select("hostname", "ip", "path")
    met = ordinary.join(ordinary.withColumnRenamed("path", "related_path"), ["hostname", "ip"]).where("path != related_path")
    near = met.groupBy(*PAGE, "related_path").agg(F.count(F.lit(1)).alias("shared"))
    near = near.join(pages, PAGE).join(other, ["hostname", "related_path"])
    near = near.select(*PAGE, "readers", "related_path", "related_readers", (F.col("shared") + both("crawlers", "related_crawlers")).alias("shared"))

    # Pages that wide readers alone connect: the first few of each group, one more than needed for the page itself.
    groups = pages.where(F.size("crawlers") > 0).select("hostname", "crawlers").distinct()
    offered = _first(other.where(F.size("related_crawlers") > 0), limit + 1, ["hostname", "related_crawlers"], "related_readers", "related_path").drop("rank")
    offered = groups.join(offered, "hostname").withColumn("shared", both("crawlers", "related_crawlers")).where("shared > 0")
    offered = _first(offered, limit + 1, ["hostname", "crawlers", "shared"], "related_readers", "related_path").drop("rank", "related_crawlers")
    wide = pages.join(offered, ["hostname", "crawlers"]).where("path != related_path").select(*near.columns)

    found = near.unionByName(wide).groupBy(*PAGE, "readers", "related_path", "related_readers").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("readers") + F.col("related_readers") - F.col("shared")))
    ranked = _first(found, limit, PAGE, F.desc("similarity"), F.desc("shared"), "related_path")
    return ranked.select(*PAGE, "related_path", "shared", "similarity", "rank")
