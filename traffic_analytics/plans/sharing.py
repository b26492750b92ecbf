"""A copy of the visit log that gives every counter but identifies no reader."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.operators.counters import page_site_stats
from traffic_analytics.plans.reports import visit_log
from traffic_analytics.session import new_workspace
from traffic_analytics.sources.visit_log import micros_timestamps

#: Session setting with the job's secret; a run without it makes up its own.
SECRET_SETTING = "spark.trafficAnalytics.visitorSecret"


def anonymised(log: DataFrame, secret: str) -> DataFrame:
    """``visitor`` in place of the address; visitor id, browser and referrer are left out.

    The value depends on the site, so nobody can be followed to another one.  The secret goes in
    before and after the address, and without it no address can be tried out.  With the same secret a
    later run gives every earlier visit the same value."""
    parts = [F.lit(secret), F.sha2("hostname", 256), F.sha2("ip", 256), F.lit(secret)]
    visitor = F.sha2(F.concat(*parts), 256)
    return log.select("id", "hostname", "path", visitor.alias("visitor"), "created_at")


def anonymise_log(spark: SparkSession, log: DataFrame, secret: str, location: str) -> DataFrame:
    """Write the copy to ``location`` and return it.  Raises ``RuntimeError`` if a page's or site's
    counters differ from the log's."""
    with micros_timestamps(spark):
        anonymised(log, secret).write.parquet(location)
    copy = spark.read.parquet(location)
    # As bytes, a visitor takes half the space of its hexadecimal text.
    found, expected = page_site_stats(copy.withColumn("ip", F.unhex("visitor"))), page_site_stats(log)
    if not found.exceptAll(expected).unionAll(expected.exceptAll(found)).isEmpty():
        raise RuntimeError(f"counters of the copy in {location} differ from the visit log's")
    return copy


def anonymise_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit log for others to keep or study, stored apart from the log itself."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return anonymise_log(spark, visit_log(spark, tables_dir), secret, new_workspace(spark, "anonymous-visits"))
