"""Edge cases of the request rules and reports, on rows built here.

All hosts, addresses, cookies and URLs below are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from traffic_analytics import schema as S
from traffic_analytics.functions.params import lookback_days
from traffic_analytics.operators import allowlist, badges, counters, dashboard, requests, retention, running

HIT_FIELDS = S.HITS.fieldNames()


def hit(spark_rows_id, **kw):
    row = {f: None for f in HIT_FIELDS}
    row.update(hit_id=spark_rows_id, received_at=datetime(2025, 12, 5, 12, 0, 0), method="GET")
    row["remote_addr"] = "10.9.0.1:5000"
    row.update(kw)
    return tuple(row[f] for f in HIT_FIELDS)


def hits_df(spark, rows):
    return spark.createDataFrame(rows, S.HITS)


def allow_df(spark, domains=("https://a.example",), owners=("acme",), production=True):
    src = spark.createDataFrame([("live", production, list(domains), list(owners))], S.TRUSTED_SOURCES)
    return allowlist.trusted_source_list(src)


URL_CASES = [
    ("https://u:p@a.example:8443/a%20b+c?x=1#f", (True, "https://a.example:8443", "a.example:8443", "/a b+c")),
    ("HTTPS://a.example", (True, "https://a.example", "a.example", "")),
    ("https://a.example/a b?q=100%", (True, "https://a.example", "a.example", "/a b")),
    ("https://a.example/%zz", (False, None, None, None)),
    ("https://a.example:80x/", (False, None, None, None)),
    ("https://a.example/%C3", (False, None, None, None)),
    ("https://a.example/x#%zz", (False, None, None, None)),
    # A tab inside the URL: a control character, made up for the test.
    ("https://a.example/x\ty", (False, None, None, None)),
    ("/relative/page", (True, "://", "", "/relative/page")),
    ("", (True, "://", "", "")),
    (None, (True, "://", "", "")),
    ("https://a.example/%E6%96%87", (True, "https://a.example", "a.example", "/文")),
    ("https://a.example/a/", (True, "https://a.example", "a.example", "/a/")),
]


@pytest.mark.parametrize("url,expected", URL_CASES)
def test_split_page_url(spark, url, expected):
    out = requests.split_page_url(hits_df(spark, [hit(1, page_url=url)])).collect()[0]
    assert (out.ok, out.origin, out.hostname, out.path) == expected


def test_origin_allow_list_is_a_substring_test(spark):
    rows = [
        hit(1, page_url="https://a.example.evil.test/"),
        hit(2, page_url="http://a.example/"),
        hit(3, page_url="https://A.example/"),
        hit(4, page_url=""),
        hit(5, page_url="https://a.example/ok"),
    ]
    kept = requests.allowed_origin_hits(hits_df(spark, rows), allow_df(spark), "live")
    assert sorted(r.hit_id for r in kept.collect()) == [1, 5]


@pytest.mark.parametrize("production,local_ok", [(True, False), (False, True), (None, True)])
def test_local_origins_outside_production(spark, production, local_ok):
    allow = allow_df(spark, production=production)
    kept = requests.allowed_origin_hits(hits_df(spark, [hit(1, page_url="http://localhost:8080/")]), allow, "live")
    assert (kept.count() == 1) == local_ok


def test_trusted_source_list_dedups_and_keeps_case(spark):
    src = spark.createDataFrame(
        [("live", True, ["https://a.example", "https://a.example", "https://A.example"], None)], S.TRUSTED_SOURCES
    )
    rows = {(r.kind, r.pattern) for r in allowlist.trusted_source_list(src).collect()}
    assert rows == {("domain", "https://a.example"), ("domain", "https://A.example")}


IP_CASES = [
    (dict(x_forwarded_for=" 1.1.1.1 , 2.2.2.2"), "1.1.1.1", "1.1.1.1"),
    (dict(x_forwarded_for=", 2.2.2.2", x_real_ip="3.3.3.3"), "3.3.3.3", "3.3.3.3"),
    (dict(remote_addr="[::1]:80"), "::1", "::1"),
    (dict(remote_addr="1.1.1.1"), "unknown", None),
    (dict(remote_addr=None), "unknown", None),
    (dict(x_real_ip="0:0:0:0:0:0:0:1"), "0:0:0:0:0:0:0:1", "::1"),
    (dict(x_real_ip="2001:0DB8:0000:0000:0000:0000:0000:0001"), "2001:0DB8:0000:0000:0000:0000:0000:0001", "2001:db8::1"),
    (dict(x_real_ip="10.0.0.1\t"), "10.0.0.1", "10.0.0.1"),
    (dict(x_appengine_addr="10.0.0.1\t"), "10.0.0.1\t", None),
    (dict(x_real_ip="10.0.0.256"), "10.0.0.256", None),
    (dict(x_real_ip="10.0.0.0/8"), "10.0.0.0/8", None),
    (dict(x_real_ip="fe80::1%eth0"), "fe80::1%eth0", None),
]


@pytest.mark.parametrize("headers,ip,canonical", IP_CASES)
def test_resolve_client_ip(spark, headers, ip, canonical):
    out = requests.resolve_client_ip(hits_df(spark, [hit(1, **headers)])).collect()[0]
    assert (out.ip, out.canonical_ip) == (ip, canonical)


COOKIE_CASES = [
    (None, None, True, True),
    ("", None, True, True),
    ("83EE095D-BCDB-4475-811C-E14148B4FA0F", "83ee095d-bcdb-4475-811c-e14148b4fa0f", False, True),
    ("{83ee095d-bcdb-4475-811c-e14148b4fa0f}", "83ee095d-bcdb-4475-811c-e14148b4fa0f", False, True),
    ("83ee095dbcdb4475811ce14148b4fa0f", "83ee095d-bcdb-4475-811c-e14148b4fa0f", False, True),
    ("83ee095d-bcdb-4475-811c-e14148", None, False, False),
    ("not-a-uuid", None, False, False),
]


@pytest.mark.parametrize("cookie,vid,is_new,valid", COOKIE_CASES)
def test_assign_visitor_id(spark, cookie, vid, is_new, valid):
    out = requests.assign_visitor_id(hits_df(spark, [hit(7, cookie_vid=cookie)])).collect()[0]
    assert (out.is_new, out.valid) == (is_new, valid)
    if vid is not None:
        assert out.visitor_id == vid
    elif is_new:
        assert out.visitor_id is not None and len(out.visitor_id) == 36
    else:
        assert out.visitor_id is None


REPO_CASES = [
    (None, "missing_repo"),
    ("", "bad_repo"),
    ("acme", "bad_repo"),
    ("a/b/c", "bad_repo"),
    ("acme/", None),
    ("not-acme/lib", None),
]


@pytest.mark.parametrize("repo,reason", REPO_CASES)
def test_validate_repo_hits(spark, repo, reason):
    row = hit(1, mode="github", repo=repo, user_agent="github-camo (x)")
    out = requests.validate_repo_hits(hits_df(spark, [row])).collect()[0]
    assert out.reason == reason
    assert (out.owner is None) == (reason is not None)


def test_badge_checks_in_order(spark):
    checks = spark.createDataFrame(
        [
            ("acme/app", 200, None, datetime(2025, 11, 1)),
            ("acme/old", 301, "https://github.com/acme/app", datetime(2025, 11, 1)),
            ("acme/gone", 404, None, datetime(2025, 11, 1)),
            ("acme/late", 200, None, datetime(2025, 12, 20)),
        ],
        S.REPO_CHECKS,
    )
    rows = [
        hit(1, mode="github", repo="acme/app", user_agent="curl/8"),
        hit(2, mode="github", repo="acme/app", user_agent="github-camo"),
        hit(3, mode="github", repo="other/app", user_agent="github-camo"),
        hit(4, mode="github", repo="acme/old", user_agent="github-camo"),
        hit(5, mode="github", repo="acme/gone", user_agent="github-camo"),
        hit(6, mode="github", repo="acme/late", user_agent="github-camo"),
        hit(7, mode="GitHub", page_url="https://a.example/", cookie_vid=""),
        hit(8, method="OPTIONS", mode="github"),
    ]
    classified = requests.classify_hits(hits_df(spark, rows), allow_df(spark), checks, "live")
    got = {r.hit_id: (r.reason, r.path) for r in classified.collect()}
    assert got == {
        1: ("not_camo", None),
        2: (None, "https://github.com/acme/app"),
        3: ("owner_not_allowed", None),
        4: (None, "https://github.com/acme/app"),
        5: ("repo_not_found", None),
        6: ("repo_not_found", None),
        7: (None, "/"),
    }


def test_requested_scopes(spark):
    rows = [hit(1, report="page bogus page"), hit(2, report="site"), hit(3, report=None), hit(4, report="page site")]
    got = {r.hit_id: (r.want_page, r.want_site) for r in requests.requested_scopes(hits_df(spark, rows)).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (False, False), 4: (True, True)}


@pytest.mark.parametrize(
    "raw,days",
    [(None, 30), ("abc", 30), ("0", 30), ("-1", 30), ("366", 30), ("", 30), ("1", 1), ("365", 365),
     ("7abc", 7), (" 30", 30), ("365days", 365), ("+7", 7), ("99999999999999999999", 30)],
)
def test_days_parameter(spark, raw, days):
    got = spark.createDataFrame([(raw,)], "d string").select(lookback_days(F.col("d")).alias("x")).first().x
    assert got == days


def test_badge_measures(spark):
    counts = spark.createDataFrame([("https://github.com/acme/app", 1234)], "repo_url string, pv long")
    row = badges.badge_table(counts).first()
    assert (row.status, row.subject_dx, row.status_dx, row.width, row.subject_x, row.status_x, row.color) == (
        "1234", 54.0, 41.0, 95.0, 28.0, 73.5, "#007ec6"
    )
    pink = badges.badge_table(counts, color="pink").first()
    assert pink.color == "pink"
    svg = badges.badge_images(counts).first().svg
    assert svg.startswith("<svg") and 'width="95"' in svg and ">1234<" in svg


# Hand-sized log: two addresses share pages, one page differs by a slash.
HAND = [
    (1, "a.example", "/x", "10.0.0.1", datetime(2024, 1, 24, 11, 59, 59)),
    (2, "a.example", "/x", "10.0.0.1", datetime(2024, 1, 24, 12, 0, 0)),
    (3, "a.example", "/x", "10.0.0.2", datetime(2024, 1, 24, 23, 59, 59)),
    (4, "a.example", "/y", "10.0.0.1", datetime(2024, 1, 25, 0, 0, 0)),
    (5, "a.example", "/y", "10.0.0.1", datetime(2024, 1, 27, 8, 0, 0)),
    (6, "a.example", "/x/", "10.0.0.3", datetime(2024, 1, 31, 9, 0, 0)),
    (7, "b.example", "/x", "10.0.0.1", datetime(2024, 1, 30, 10, 0, 0)),
]
AS_OF = "2024-01-31T12:00:00+00:00"


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, "id long, hostname string, path string, ip string, created_at timestamp")


def test_hand_counters(hand):
    pages = {(r.hostname, r.path): (r.pv, r.uv) for r in counters.page_stats(hand).collect()}
    assert pages[("a.example", "/x")] == (3, 2)
    sites = {r.hostname: (r.pv, r.uv) for r in counters.site_stats(hand).collect()}
    assert sites["a.example"] == (6, 3)


def test_hand_lookback_keeps_the_cutoff_instant(hand):
    ids = sorted(r.id for r in dashboard.lookback(hand, 7, AS_OF).collect())
    assert ids == [2, 3, 4, 5, 6, 7]


def test_hand_dashboard(hand):
    a = dashboard.path_breakdown(hand, 7, AS_OF).where("hostname = 'a.example'")
    assert {(r.path, r.pv, r.uv) for r in a.collect()} == {("/x", 2, 2), ("/y", 2, 1), ("/x/", 1, 1)}
    ranked = [r.path for r in dashboard.rank_pages(a).orderBy("rank").collect()]
    assert ranked == ["/x", "/y", "/x/"]
    series = dashboard.daily_series(hand, 7, AS_OF).where("hostname = 'a.example'")
    assert sorted((str(r.date), r.pv, r.uv) for r in series.collect()) == [
        ("2024-01-24", 2, 2), ("2024-01-25", 1, 1), ("2024-01-27", 1, 1), ("2024-01-31", 1, 1)
    ]
    summary = {r.hostname: (r.total_pv, r.total_uv) for r in dashboard.dashboard_summary(hand, 7, AS_OF).collect()}
    assert summary["a.example"] == (5, 4)


def test_ranks_run_on_across_ranges(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        pages = spark.range(500).selectExpr(
            "if(id % 7 = 0, null, concat('h', id % 3)) hostname", "concat('/', id) path", "id % 5 pv", "id % 2 uv"
        )
        split = dashboard.rank_pages(pages)
        assert spark.read.parquet(*split.inputFiles()).select("_range").distinct().count() > 1
        assert sorted(map(str, split.collect())) == sorted(map(str, dashboard.rank_pages(pages, 500).collect()))
    finally:
        spark.conf.unset(key)


def test_hand_running_site_counters(hand):
    rows = running.running_site_counters(hand, ranges=3).where("hostname = 'a.example'").orderBy("id")
    assert [(r.pv, r.uv) for r in rows.collect()] == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3)]


def test_hand_cleanup_thresholds(hand):
    assert retention.cleanup_visits(hand, 10).count() == 0
    kept = sorted(r.id for r in retention.cleanup_visits(hand, 3).collect())
    assert kept == [1, 2, 3]
    assert retention.cleanup_count(hand, 3).first().deleted == 4


def test_hand_documents(hand):
    import json

    docs = {r.hostname: json.loads(r.json) for r in dashboard.dashboard_documents(hand, 7, AS_OF).collect()}
    a = docs["a.example"]
    assert a["days"] == 7 and a["hostnames"] == ["a.example", "b.example"]
    assert a["summary"] == {"total_pv": 5, "total_uv": 4}
    assert [p["path"] for p in a["paths"]] == ["/x", "/y", "/x/"]
    assert [t["date"] for t in a["timeseries"]] == ["2024-01-24", "2024-01-25", "2024-01-27", "2024-01-31"]


def test_idle_host_gets_empty_arrays(spark, hand):
    docs = dashboard.dashboard_documents(hand, 1, "2024-02-20T00:00:00+00:00").collect()
    import json

    for r in docs:
        d = json.loads(r.json)
        assert d["timeseries"] == [] and d["paths"] == [] and d["summary"] == {"total_pv": 0, "total_uv": 0}


def test_empty_log_default_hostname(spark):
    empty = spark.createDataFrame([], S.VISITS)
    assert dashboard.default_hostname(empty).first().hostname == ""


def test_allowlist_file_and_exact_match(spark, tmp_path):
    from traffic_analytics.sources.allowlist_config import read_allowlist_file

    config = tmp_path / "allowed.yml"
    # A made-up allow-list configuration.
    config.write_text("domain:\n  - https://a.example\n  - https://a.example\ngithub:\n  - acme\n")
    sources = read_allowlist_file(spark, str(config), "live")
    allow = allowlist.trusted_source_list(sources)
    assert {(r.kind, r.pattern) for r in allow.collect()} == {
        ("domain", "https://a.example"), ("domain", "http://localhost"), ("domain", "http://0.0.0.0"),
        ("github", "acme"),
    }
    rows = [hit(1, page_url="https://a.example.evil.test/"), hit(2, page_url="https://a.example/x")]
    exact = requests.allowed_origin_hits(hits_df(spark, rows), allow, "live", match="exact")
    assert [r.hit_id for r in exact.collect()] == [2]
    broken = tmp_path / "broken.yml"
    broken.write_text("- just\n- a list\n")
    with pytest.raises(ValueError):
        read_allowlist_file(spark, str(broken), "live")


def test_allow_lists_match_by_substring(spark):
    rows = [
        hit(1, page_url="https://a.example.evil.test/"),
        hit(2, page_url="http://a.example/"),
        hit(3, page_url="https://b.example:8443/x"),
        hit(4, page_url=""),
        hit(5, page_url="https://a.example/ok"),
        hit(6, page_url="https://a.example/ok", method=None),
    ]
    allowed = lambda *domains: sorted(
        r.hit_id for r in requests.allowed_origin_hits(hits_df(spark, rows), allow_df(spark, domains=domains), "live").collect()
    )
    assert allowed("https://a.example", "b.example:84", "zzz") == [1, 3, 5, 6]
    assert set(allowed("", "zzz")) >= {1, 2, 3, 5, 6}


def test_documents_with_a_page_limit(hand):
    import json

    docs = {r.hostname: json.loads(r.json) for r in dashboard.dashboard_documents(hand, 7, AS_OF, page_limit=2).collect()}
    a = docs["a.example"]
    assert [p["path"] for p in a["paths"]] == ["/x", "/y"]
    assert a["summary"] == {"total_pv": 5, "total_uv": 4}
