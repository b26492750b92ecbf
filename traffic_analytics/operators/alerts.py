"""Days on which a site's traffic was far from usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.functions.time import utc_date

#: A day is compared with the same weekday of the four weeks before.
WEEKS_BEFORE = (7, 14, 21, 28)
#: Fewer views than this are too few to tell.
LEAST_VIEWS = 10


def traffic_alerts(log: DataFrame) -> DataFrame:
    """Every site's views per finished day beside their usual number.

    The usual number is the median of the same weekday in the four weeks before.  ``alert`` is
    ``high`` at twice that or more, ``low`` at half or less, and null otherwise.  Days without
    visits have a row, so a tracker that stopped reporting shows.  A site's first four weeks
    have none."""
    daily = log.groupBy("hostname", utc_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("pv"))
    unfinished = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    sites = daily.groupBy("hostname").agg(F.min("date").alias("first")).where(F.col("first") < unfinished)
    days = sites.select("hostname", "first", F.explode(F.sequence("first", F.date_sub(unfinished, 1))).alias("date"))
    dense = days.join(daily, ["hostname", "date"], "left").withColumn("pv", F.coalesce("pv", F.lit(0)).cast("long"))
    by_day = Window.partitionBy("hostname").orderBy("date")
    before = [F.lag("pv", n).over(by_day) for n in WEEKS_BEFORE]
    middle = sum(before[1:], before[0]) - F.greatest(*before) - F.least(*before)
    compared = dense.withColumn("usual_pv", middle / F.lit(2.0)).where(F.col("date") >= F.date_add("first", max(WEEKS_BEFORE)))
    pv, usual = F.col("pv"), F.col("usual_pv")
    alert = F.when((pv >= LEAST_VIEWS) & (pv >= 2 * usual), "high").when((usual >= LEAST_VIEWS) & (2 * pv <= usual), "low")
    return compared.select("hostname", "date", "pv", "usual_pv", alert.alias("alert"))
