"""Declared schemas of the stored tables; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The stored visit log: one row per accepted page view.
VISITS = StructType(
    [
        StructField("id", LongType()),
        StructField("hostname", StringType()),
        StructField("visitor_id", StringType()),
        StructField("path", StringType()),
        StructField("ip", StringType()),
        StructField("ua", StringType()),
        StructField("referer", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

VISIT_COLUMNS = [f.name for f in VISITS.fields]

# The stored log adds its partition column, the UTC date of created_at.
STORED_VISITS = StructType(VISITS.fields + [StructField("visit_date", DateType())])

# Logged requests to the counter endpoint, one row per request.
HITS = StructType(
    [
        StructField("hit_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("method", StringType()),
        StructField("mode", StringType()),
        StructField("repo", StringType()),
        StructField("report", StringType()),
        StructField("page_url", StringType()),
        StructField("client_ua", StringType()),
        StructField("user_agent", StringType()),
        StructField("referer", StringType()),
        StructField("cookie_vid", StringType()),
        StructField("x_forwarded_for", StringType()),
        StructField("x_real_ip", StringType()),
        StructField("x_appengine_addr", StringType()),
        StructField("remote_addr", StringType()),
    ]
)

# Allow-list configuration, one row per deployment.
TRUSTED_SOURCES = StructType(
    [
        StructField("deployment", StringType()),
        StructField("production", BooleanType()),
        StructField("domain", ArrayType(StringType())),
        StructField("github", ArrayType(StringType())),
    ]
)

# Status checks of repository URLs.
REPO_CHECKS = StructType(
    [
        StructField("repo", StringType()),
        StructField("status", IntegerType()),
        StructField("location", StringType()),
        StructField("checked_at", TimestampType()),
    ]
)

# Logged calls to the dashboard API with their raw parameters.
DASHBOARD_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("hostname", StringType()),
        StructField("days", StringType()),
    ]
)

# Refused requests with the first check they failed.
REJECTS = StructType(
    [
        StructField("hit_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

TABLES = {
    "visits": VISITS,
    "hits": HITS,
    "trusted_sources": TRUSTED_SOURCES,
    "repo_checks": REPO_CHECKS,
    "dashboard_requests": DASHBOARD_REQUESTS,
}
