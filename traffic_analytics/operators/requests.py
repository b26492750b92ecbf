"""From logged counter requests to visit rows and refusals.

Every distinct request (``hit_id``) that is not a browser preflight
(``OPTIONS``) ends up either as one visit or as one refusal carrying the
first check it failed:

* page-tracker (plain) mode: ``bad_url``, ``origin_not_allowed``;
* badge mode (``mode`` exactly ``github``): ``not_camo``, ``missing_repo``,
  ``bad_repo``, ``owner_not_allowed``, ``repo_not_found``;
* both, last: ``invalid_row`` when the row would break the log's column
  rules (host over 255 characters, no canonical address, refused cookie).

The request log is read and parsed once, into a stored table.  Its distinct origins
and repository owners are matched with the allow-list, and only requests that have
passed the checks so far are joined: with the trusted values, and badge requests
also with the repository status as of their time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_analytics.functions.addresses import with_client_ip
from traffic_analytics.functions.text import blank
from traffic_analytics.functions.time import utc_date
from traffic_analytics.functions.urls import with_url_parts
from traffic_analytics.functions.visitors import with_visitor_id
from traffic_analytics.operators.allowlist import deployment_patterns, listed_values
from traffic_analytics.session import stored

BADGE_HOST = "github.com"
REPO_URL_PREFIX = "https://github.com/"
IMAGE_PROXY_AGENT = "github-camo"
MAX_HOSTNAME = 255

PLAIN_REASONS = ["bad_url", "origin_not_allowed"]
BADGE_REASONS = ["not_camo", "missing_repo", "bad_repo", "owner_not_allowed", "repo_not_found"]
INVALID_ROW = "invalid_row"
REASONS = PLAIN_REASONS + BADGE_REASONS + [INVALID_ROW]
OUTCOMES = ["plain_visit", "badge_visit", "options"] + REASONS

VISIT_COLUMNS = ["id", "hostname", "visitor_id", "path", "ip", "ua", "referer", "created_at"]


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``; repeated log lines are exact copies, so a
    ``distinct`` (hash aggregate, combined map-side) removes them."""
    return hits.distinct()


def is_preflight() -> Column:
    return F.col("method").eqNullSafe(F.lit("OPTIONS"))


def is_badge() -> Column:
    return F.coalesce(F.col("mode") == F.lit("github"), F.lit(False))


def counted_hits(hits: DataFrame) -> DataFrame:
    """Distinct requests that are not preflights."""
    return distinct_hits(hits).where(~is_preflight())


MODE_COLUMNS = ("hit_id", "method", "mode")
ADDRESS_COLUMNS = ("x_forwarded_for", "x_real_ip", "x_appengine_addr", "remote_addr")


def plain_hits(hits: DataFrame) -> DataFrame:
    return counted_hits(hits).where(~is_badge())


def badge_hits(hits: DataFrame) -> DataFrame:
    return counted_hits(hits).where(is_badge())


def split_page_url(hits: DataFrame) -> DataFrame:
    """Origin, host and decoded path of each page-tracker request."""
    parsed = with_url_parts(plain_hits(hits.select(*MODE_COLUMNS, "page_url")).select("hit_id", "page_url"), "page_url")
    return parsed.select(
        "hit_id", F.col("url_ok").alias("ok"), "origin", F.col("url_host").alias("hostname"), F.col("url_path").alias("path")
    )


def resolve_client_ip(hits: DataFrame) -> DataFrame:
    return with_client_ip(distinct_hits(hits.select("hit_id", *ADDRESS_COLUMNS))).select("hit_id", F.col("raw_ip").alias("ip"), "canonical_ip")


def assign_visitor_id(hits: DataFrame) -> DataFrame:
    staged = with_visitor_id(counted_hits(hits.select("hit_id", "method", "cookie_vid")).select("hit_id", "cookie_vid"))
    return staged.select("hit_id", "visitor_id", "is_new", "valid")


def requested_scopes(hits: DataFrame) -> DataFrame:
    """Which counters a page-tracker request asked for; tokens are split on
    single spaces and compared exactly."""
    tokens = F.split(blank(F.col("report")), " ")
    return plain_hits(hits.select(*MODE_COLUMNS, "report")).select(
        "hit_id",
        F.array_contains(tokens, "page").alias("want_page"),
        F.array_contains(tokens, "site").alias("want_site"),
    )


def repo_check_reason() -> Column:
    """First failing badge request check before the allow-list, or null."""
    camo = blank(F.col("user_agent")).contains(IMAGE_PROXY_AGENT)
    return (
        F.when(~camo, F.lit("not_camo"))
        .when(F.col("repo").isNull(), F.lit("missing_repo"))
        .when(F.size(F.split(F.col("repo"), "/")) != 2, F.lit("bad_repo"))
    )


def with_repo_owner(hits: DataFrame) -> DataFrame:
    reason = repo_check_reason()
    return hits.withColumn("repo_reason", reason).withColumn(
        "owner", F.when(reason.isNull(), F.split_part(F.col("repo"), F.lit("/"), F.lit(1)))
    )


def validate_repo_hits(hits: DataFrame) -> DataFrame:
    requests = badge_hits(hits.select(*MODE_COLUMNS, "repo", "user_agent"))
    return with_repo_owner(requests).select("hit_id", "owner", F.col("repo_reason").alias("reason"))


def _keep_listed(requests: DataFrame, column: str, patterns: DataFrame, match: str) -> DataFrame:
    """``hit_id`` and ``column`` of the requests whose value is trusted."""
    parsed = stored(requests.select("hit_id", column), "parsed-requests")
    trusted = stored(listed_values(parsed.select(F.col(column).alias("value")), patterns, match), "trusted-values")
    return parsed.join(trusted.withColumnRenamed("value", column), column, "left_semi").select("hit_id", column)


def allowed_origin_hits(
    hits: DataFrame, allowlist: DataFrame, deployment: str, match: str = "substring"
) -> DataFrame:
    """Page-tracker requests with a parsable URL whose origin contains a
    trusted origin of the deployment (or equals one, with ``match="exact"``)."""
    patterns = deployment_patterns(allowlist, deployment, "domain")
    return _keep_listed(split_page_url(hits).where("ok"), "origin", patterns, match)


def allowed_owner_hits(
    hits: DataFrame, allowlist: DataFrame, deployment: str, match: str = "substring"
) -> DataFrame:
    """Well-formed badge requests whose owner contains a trusted owner."""
    patterns = deployment_patterns(allowlist, deployment, "github")
    return _keep_listed(validate_repo_hits(hits).where("reason is null"), "owner", patterns, match)


def check_intervals(checks: DataFrame) -> DataFrame:
    """Each repository's status as a step function of time.

    Among checks at one instant the lowest status, then the smallest
    location, wins; a check holds from its time until the next check of the
    same repository.  An as-of lookup is then an equi-join on ``repo`` that
    matches at most one interval per request, never all earlier checks."""
    winners = checks.groupBy("repo", "checked_at").agg(
        F.min(
            F.struct("status", F.col("location").isNull().alias("_no_location"), "location")
        ).alias("_w")
    )
    nxt = Window.partitionBy("repo").orderBy("checked_at")
    return winners.select(
        "repo",
        F.col("checked_at").alias("valid_from"),
        F.lead("checked_at").over(nxt).alias("valid_to"),
        F.col("_w.status").alias("status"),
        F.col("_w.location").alias("location"),
    )


def with_repo_status(requests: DataFrame, checks: DataFrame, key: Column) -> DataFrame:
    """Add ``status`` and ``repo_url`` from the latest check of ``key`` at or
    before ``received_at``.  Status 200 counts the repository URL, 301 the
    new location; anything else, or no check, gives a null URL."""
    iv = check_intervals(checks).alias("iv")
    req = requests.withColumn("_repo_key", key).alias("rq")
    cond = (
        (F.col("rq._repo_key") == F.col("iv.repo"))
        & (F.col("rq.received_at") >= F.col("iv.valid_from"))
        & (F.col("iv.valid_to").isNull() | (F.col("rq.received_at") < F.col("iv.valid_to")))
    )
    joined = req.join(iv, cond, "left")
    url = (
        F.when(F.col("iv.status") == 200, F.concat(F.lit(REPO_URL_PREFIX), F.col("rq._repo_key")))
        .when((F.col("iv.status") == 301) & (blank(F.col("iv.location")) != ""), F.col("iv.location"))
    )
    return joined.select("rq.*", F.col("iv.status").alias("status"), url.alias("repo_url")).drop("_repo_key")


def resolve_repo_status(
    hits: DataFrame, allowlist: DataFrame, checks: DataFrame, deployment: str
) -> DataFrame:
    trusted = allowed_owner_hits(hits, allowlist, deployment).select("hit_id")
    asked = badge_hits(hits.select(*MODE_COLUMNS, "repo", "received_at"))
    requests = asked.join(trusted, "hit_id", "left_semi").select("hit_id", "repo", "received_at")
    return with_repo_status(requests, checks, F.col("repo")).select("hit_id", "status", "repo_url")


def parsed_hits(hits: DataFrame) -> DataFrame:
    """Every distinct non-preflight request, parsed: the visit it would make (``v_`` columns),
    the ``value`` that must be trusted (origin, or repository owner in badge mode), and in
    ``mode_reason`` the first check it fails before that."""
    rows = counted_hits(hits).withColumn("badge", is_badge()).withColumn("page_url", F.when(~F.col("badge"), F.col("page_url")))
    parsed = with_url_parts(with_repo_owner(with_visitor_id(rows)), "page_url")
    by_mode = lambda badge, plain: F.when(F.col("badge"), badge).otherwise(plain)
    tokens = F.split(blank(F.col("report")), " ")
    return parsed.select(
        "hit_id",
        "received_at",
        "badge",
        "repo",
        F.when(~F.col("badge"), F.col("origin")).alias("origin"),
        *ADDRESS_COLUMNS,
        "visitor_id",
        "valid",
        by_mode(F.col("owner"), F.col("origin")).alias("value"),
        by_mode(F.col("repo_reason"), F.when(~F.col("url_ok"), F.lit("bad_url"))).alias("mode_reason"),
        by_mode(F.lit(BADGE_HOST), F.col("url_host")).alias("v_hostname"),
        by_mode(F.lit(None), F.col("url_path")).alias("v_path"),
        by_mode(blank(F.col("user_agent")), blank(F.col("client_ua"))).alias("v_ua"),
        by_mode(F.lit(""), blank(F.col("referer"))).alias("v_referer"),
        (~F.col("badge") & F.array_contains(tokens, "page")).alias("want_page"),
        (~F.col("badge") & F.array_contains(tokens, "site")).alias("want_site"),
    )


def classify_hits(
    hits: DataFrame, allowlist: DataFrame, checks: DataFrame, deployment: str, match: str = "substring"
) -> DataFrame:
    """Every distinct non-preflight request with its outcome and its visit.

    Columns: the visit columns, ``badge``, ``received_at``, ``origin`` (plain
    mode), ``canonical_ip``, ``reason`` (null when accepted), ``passed_mode``
    (all mode-specific checks passed) and ``want_page``/``want_site``."""
    parsed = stored(parsed_hits(hits), "parsed-hits")
    sound = parsed.where("mode_reason is null")

    def looked_up(requests: DataFrame, kind: str) -> DataFrame:
        # Stored, so that its size is known before the join; as a rule, the requests then stay in place.
        trusted = stored(listed_values(requests.select("value"), deployment_patterns(allowlist, deployment, kind), match), "trusted-values")
        found = requests.join(trusted.withColumn("_trusted", F.lit(True)), "value", "left")
        return found.withColumn("_trusted", F.coalesce("_trusted", F.lit(False)))

    plain = looked_up(sound.where("not badge"), "domain").withColumn("mode_reason", F.when(~F.col("_trusted"), F.lit("origin_not_allowed")))
    badge = with_repo_status(looked_up(sound.where("badge"), "github"), checks, F.col("repo")).withColumns({
        "mode_reason": F.when(~F.col("_trusted"), F.lit("owner_not_allowed")).when(F.col("repo_url").isNull(), F.lit("repo_not_found")),
        "v_path": F.when(F.col("_trusted"), F.col("repo_url")),
    })
    checked = [df.select(*parsed.columns) for df in (plain, badge)]
    every = with_client_ip(parsed.where("mode_reason is not null").unionByName(checked[0]).unionByName(checked[1]))
    row_invalid = (
        (F.length("v_hostname") > MAX_HOSTNAME) | F.col("canonical_ip").isNull() | ~F.col("valid")
    )
    reason = F.when(F.col("mode_reason").isNotNull(), F.col("mode_reason")).when(row_invalid, F.lit(INVALID_ROW))
    return every.select(
        F.col("hit_id").alias("id"),
        F.col("v_hostname").alias("hostname"),
        "visitor_id",
        F.col("v_path").alias("path"),
        F.col("canonical_ip").alias("ip"),
        F.col("v_ua").alias("ua"),
        F.col("v_referer").alias("referer"),
        F.col("received_at").alias("created_at"),
        "hit_id",
        "received_at",
        "badge",
        "origin",
        "canonical_ip",
        F.col("mode_reason").isNull().alias("passed_mode"),
        reason.alias("reason"),
        "want_page",
        "want_site",
    )


def accepted_visits(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*VISIT_COLUMNS)


def rejected_hits(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("hit_id", "received_at", "reason")


def conform_visits(classified: DataFrame) -> DataFrame:
    """Candidates that passed their mode's checks, split into rows the log
    stores and rows its column rules refuse."""
    return classified.where(F.col("passed_mode")).select(
        "hit_id", F.col("reason").isNull().alias("stored"), "reason"
    )


def hit_outcome_counts(hits: DataFrame, classified: DataFrame) -> DataFrame:
    """Distinct requests per outcome, all eleven outcomes listed."""
    outcome = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        F.col("badge"), F.lit("badge_visit")
    ).otherwise(F.lit("plain_visit"))
    counted = classified.select(outcome.alias("outcome"))
    preflights = distinct_hits(hits.select("hit_id", "method")).where(is_preflight()).select(F.lit("options").alias("outcome"))
    totals = counted.unionByName(preflights).agg(
        *[F.count(F.when(F.col("outcome") == F.lit(o), 1)).alias(o) for o in OUTCOMES]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("hits")) for o in OUTCOMES]))
    return totals.select(rows.alias("r")).select("r.outcome", F.col("r.hits").cast("long").alias("hits"))


def rejects_by_reason_daily(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy(utc_date("received_at").alias("date"), "reason").agg(
        F.countDistinct("hit_id").alias("rejects")
    )


def refused_origins(classified: DataFrame) -> DataFrame:
    """Origins of refused page-tracker requests with how many requests and
    distinct addresses they sent, and when."""
    refused = classified.where(F.col("reason") == F.lit("origin_not_allowed"))
    return refused.groupBy("origin").agg(
        F.countDistinct("hit_id").alias("hits"),
        F.countDistinct("canonical_ip").alias("ips"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
