"""Request classification checked against the row-at-a-time rules in
``brute.py`` on whole small tables (including the odd copy with nulls,
repeated rows and repeated keys)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import rows_of
from traffic_analytics.operators import allowlist, requests
from traffic_analytics.sources.tables import read_hits, read_repo_checks, read_trusted_sources

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    hits = read_hits(spark, d)
    allow = allowlist.trusted_source_list(read_trusted_sources(spark, d))
    checks = read_repo_checks(spark, d)
    classified = requests.classify_hits(hits, allow, checks, "live").cache()
    expected = brute.classify(rows_of(d, "hits"), rows_of(d, "trusted_sources"), rows_of(d, "repo_checks"))
    return hits, allow, checks, classified, expected


def test_outcome_counts_match(case):
    hits, _, _, classified, expected = case
    got = {r.outcome: r.hits for r in requests.hit_outcome_counts(hits, classified).collect()}
    want = Counter(r["outcome"] for r in expected.values())
    assert got == {o: want.get(o, 0) for o in requests.OUTCOMES}
    assert sum(got.values()) == len(expected)


def test_each_hit_gets_the_same_reason(case):
    _, _, _, classified, expected = case
    got = {r.hit_id: r.reason for r in classified.select("hit_id", "reason").collect()}
    want = {k: v["reason"] for k, v in expected.items() if v["outcome"] != "options"}
    assert got == want


def test_visit_rows_match(case):
    _, _, _, classified, expected = case
    got = {
        r.id: (r.hostname, r.path, r.ip, r.ua, r.referer, r.visitor_id)
        for r in requests.accepted_visits(classified).collect()
    }
    want = {
        k: (v["hostname"], v["path"], v["ip"], v["ua"], v["referer"], v["visitor_id"])
        for k, v in expected.items()
        if v["outcome"] in ("plain_visit", "badge_visit")
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:5] == w[:5], k
        if w[5] is not None:
            assert g[5] == w[5]


def test_new_visitor_ids_are_distinct_uuids(case):
    hits, *_ = case
    ids = requests.assign_visitor_id(hits).where(F.col("is_new")).select("visitor_id").collect()
    values = [r.visitor_id for r in ids]
    assert len(values) == len(set(values))
    assert all(brute.UUID_FORMS[0].fullmatch(v) and v == v.lower() for v in values)


def test_visitor_ids_repeat_on_rerun(case):
    hits, *_ = case
    a = {r.hit_id: r.visitor_id for r in requests.assign_visitor_id(hits).collect()}
    b = {r.hit_id: r.visitor_id for r in requests.assign_visitor_id(hits).collect()}
    assert a == b


def test_split_page_url_matches(case):
    hits, _, _, _, expected = case
    got = {r.hit_id: (r.ok, r.origin, r.hostname, r.path) for r in requests.split_page_url(hits).collect()}
    want = {}
    seen = set()
    for h in rows_of_hits(hits):
        if h["hit_id"] in seen or h["method"] == "OPTIONS" or h["mode"] == "github":
            seen.add(h["hit_id"])
            continue
        seen.add(h["hit_id"])
        want[h["hit_id"]] = brute.split_url(h["page_url"])
    assert got == want


def rows_of_hits(hits):
    return [r.asDict() for r in hits.collect()]


def test_client_ip_matches(case):
    hits, *_ = case
    got = {r.hit_id: (r.ip, r.canonical_ip) for r in requests.resolve_client_ip(hits).collect()}
    want = {}
    for h in rows_of_hits(hits):
        ip = brute.client_ip(h)
        want[h["hit_id"]] = (ip, brute.canonical(ip))
    assert got == want


def test_repo_status_matches(case):
    hits, allow, checks, _, expected = case
    got = {r.hit_id: (r.status, r.repo_url) for r in requests.resolve_repo_status(hits, allow, checks, "live").collect()}
    want = {k: (v["status"], v["repo_url"]) for k, v in expected.items() if "repo_url" in v}
    assert got == want


def test_conform_visits_splits_candidates(case):
    _, _, _, classified, expected = case
    got = {r.hit_id: (r.stored, r.reason) for r in requests.conform_visits(classified).collect()}
    want = {k: (v["reason"] is None, v["reason"]) for k, v in expected.items() if v.get("passed_mode")}
    assert got == want


def test_refused_origins_counts(case):
    _, _, _, classified, expected = case
    got = {r.origin: (r.hits, r.ips) for r in requests.refused_origins(classified).collect()}
    want = {}
    for v in expected.values():
        if v.get("reason") == "origin_not_allowed":
            hits_, ips = want.get(v["origin"], (0, set()))
            want[v["origin"]] = (hits_ + 1, ips | ({v["ip"]} if v["ip"] is not None else set()))
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}
