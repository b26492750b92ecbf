"""Requests judged again, renamed repositories, anonymous copies and written documents."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from traffic_analytics.operators import allowlist, badges, dashboard, requests, running
from traffic_analytics.plans import ingest, reports, sharing, storage
from traffic_analytics.sources import visit_log
from traffic_analytics.sources.tables import read_hits, read_repo_checks, read_trusted_sources

REPO = "https://github.com/"


def test_refused_requests_under_the_next_allow_list(spark, data_root, tmp_path):
    tables, ws = f"{data_root}/sf0.01", str(tmp_path)
    storage.ingest(spark, tables, ws)
    stored_visits = lambda: visit_log.read_log(spark, f"{ws}/visits").count()
    before = stored_visits()
    found = storage.recheck(spark, tables, ws, "staging").collect()
    assert bag((r.hit_id, r.old_reason) for r in found) == bag(ingest.reject_hits(spark, tables).collect())
    inputs = read_hits(spark, tables), allowlist.trusted_source_list(read_trusted_sources(spark, tables)), read_repo_checks(spark, tables)
    new = {r.hit_id: r for r in requests.classify_hits(*inputs, "staging").collect()}
    assert all(r.new_reason == new[r.hit_id].reason for r in found)
    accepted = [r for r in found if r.new_reason is None]
    assert accepted and all((r.hostname, r.path) == (new[r.hit_id].hostname, new[r.hit_id].path) for r in accepted)
    assert all(r.hostname is None and r.path is None for r in found if r.new_reason)
    assert stored_visits() == before + len(accepted)
    storage.recheck(spark, tables, ws, "staging")
    assert stored_visits() == before + len(accepted)
    assert spark.read.parquet(f"{ws}/still-refused").count() == len(found) - len(accepted)


def test_requests_are_read_once_and_joined_without_nulls(spark, data_root):
    tables = f"{data_root}/sf0.001"
    allow = allowlist.trusted_source_list(read_trusted_sources(spark, tables))
    judged = requests.classify_hits(read_hits(spark, tables), allow, read_repo_checks(spark, tables), "live")
    plan = judged._jdf.queryExecution().toString()
    assert "hits.parquet" not in plan
    assert judged.count() == requests.counted_hits(read_hits(spark, tables)).count()


def test_renamed_repositories(spark):
    day = lambda n: f"2025-12-{n:02d} 00:00:00"
    moved = lambda repo, to, n=1: (repo, 301, REPO + to, day(n))
    checks = [moved(f"a/{i}", f"a/{i + 1}") for i in range(9)]
    checks += [moved("c/1", "c/2"), moved("c/2", "c/1"), moved("c/0", "c/1")]
    # Made-up checks that disagree: the latest counts, then the lowest status, then the smallest location.
    checks += [moved("d/1", "a/0", 1), ("d/1", 200, None, day(2)), ("d/2", 404, None, day(3)), moved("d/2", "z/z", 3), moved("d/2", "a/9", 3)]
    checks += [("d/3", 301, "", day(1)), ("d/4", 301, None, day(1))]
    table = spark.createDataFrame(checks, "repo string, status int, location string, checked_at string")
    table = table.withColumn("checked_at", F.to_timestamp("checked_at"))
    names = ["a/0", "a/5", "a/9", "c/0", "c/1", "c/2", "d/1", "d/2", "d/3", "d/4", "e/1"]
    views = spark.createDataFrame([(REPO + n, 10 + i) for i, n in enumerate(names)], "repo_url string, pv long")
    found = {r.repo_url[len(REPO) :]: (r.pv, r.moved_pv) for r in badges.merged_views(views, table).collect()}
    alone = {n: (10 + i, 0) for i, n in enumerate(names) if n not in ("a/0", "a/5", "a/9", "d/2")}
    assert found == alone | {"a/9": (10 + 11 + 12 + 17, 10 + 11 + 17)}


def test_anonymous_copies(spark, data_root, tmp_path):
    log = reports.visit_log(spark, f"{data_root}/sf0.001")
    copy = sharing.anonymise_log(spark, log, "made-up secret", str(tmp_path / "a"))
    both = copy.join(log.select("id", "ip"), "id").select("hostname", "visitor", "ip").distinct().collect()
    assert len({r.visitor for r in both}) == len(both) == len({(r.hostname, r.ip) for r in both})
    again = sharing.anonymised(log.limit(50), "made-up secret")
    assert again.exceptAll(copy).isEmpty()
    assert sharing.anonymised(log.limit(50), "other").join(copy, ["id", "visitor"]).isEmpty()


def test_documents_are_written_one_per_site(spark, tmp_path):
    hosts = ["a.example", "", "b.example:80/é %", "__HIVE_DEFAULT_PARTITION__", "12"]
    rows = [(i, h, "/", f"10.0.0.{i % 3}", "2025-06-01 12:00:00") for i, h in enumerate(hosts * 3)] + [(99, "old.example", "/", "::1", "2020-01-01 00:00:00")]
    log = spark.createDataFrame(rows, "id long, hostname string, path string, ip string, created_at string").withColumn("created_at", F.to_timestamp("created_at"))
    made = dashboard.dashboard_documents(log, 7, "2025-06-02T00:00:00+00:00")
    written = dashboard.write_documents(made, str(tmp_path / "docs"))
    assert bag(written.collect()) == bag(made.collect())
    assert len(list((tmp_path / "docs").glob("folder=*"))) == 6
    found = {r.hostname: json.loads(r.json) for r in written.collect()}
    assert found[""]["summary"] == {"total_pv": 3, "total_uv": 3} and found["old.example"]["paths"] == []
    assert found["12"]["hostnames"] == sorted([*hosts, "old.example"])


@pytest.mark.parametrize("ranges", [None, 1, 9])
def test_running_counters_across_ranges(spark, ranges):
    draw = random.Random(ranges)
    rows = [(i, "hot" if draw.random() < 0.6 else f"h{draw.randrange(30)}", f"/{draw.randrange(3)}", f"10.0.0.{draw.randrange(40)}", draw.randrange(300)) for i in range(600)]
    log = spark.createDataFrame(rows, "id long, hostname string, path string, ip string, s long").select("id", "hostname", "path", "ip", F.timestamp_seconds("s").alias("created_at"))
    expected, seen = {}, {}
    for i, host, path, ip, s in sorted(rows, key=lambda r: (r[4], r[0])):
        ips = seen.setdefault((host, path), [])
        ips.append(ip)
        expected[i] = (len(ips), len(set(ips)))
    late = {i for i, *_, s in rows if s >= 200}
    keys = ["hostname", "path"]
    every = running.running_counters(log, keys, ranges=ranges).collect()
    recent = running.running_counters(log, keys, start=F.timestamp_seconds(F.lit(200)), ranges=ranges).collect()
    assert {r.id: (r.pv, r.uv) for r in every} == expected
    assert {r.id: (r.pv, r.uv) for r in recent} == {i: expected[i] for i in late}
