"""Laws, round trips and brute-force checks of the jobs that have no SQL."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import rows_of
from traffic_analytics.operators import counters, dashboard, incremental, requests, retention
from traffic_analytics.operators.log import unique_visits
from traffic_analytics.plans import ingest, reports, storage
from traffic_analytics.plans import responses as response_jobs
from traffic_analytics.sources import visit_log
from traffic_analytics.sources.tables import read_visits

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/{SMALL}"


def test_uv_never_exceeds_pv_and_pages_add_up(spark, small):
    pages = reports.page_stats(spark, small)
    sites = {r.hostname: r for r in reports.site_stats(spark, small).collect()}
    assert pages.where("uv > pv").count() == 0
    for r in pages.groupBy("hostname").agg(F.sum("pv").alias("pv"), F.max("uv").alias("mx"), F.sum("uv").alias("su")).collect():
        assert r.pv == sites[r.hostname].pv
        assert r.mx <= sites[r.hostname].uv <= r.su


def test_cleanup_is_idempotent_and_accounts_for_every_row(spark, small):
    log = unique_visits(read_visits(spark, small))
    once = retention.cleanup_visits(log)
    twice = retention.cleanup_visits(once)
    assert once.count() == twice.count()
    deleted = retention.cleanup_count(log).first().deleted
    assert once.count() + deleted == log.count()


def test_cleanup_job_switches_to_the_cleaned_log(spark, small):
    out = storage.cleanup_visits(spark, small)
    log = unique_visits(read_visits(spark, small))
    assert out.count() == retention.cleanup_visits(log).count()


def test_stored_log_round_trip(spark, small, data_root):
    stored = storage.load_visit_log(spark, small)
    log = unique_visits(read_visits(spark, small))
    assert stored.count() == log.count()
    assert stored.where(F.col("visit_date") != F.to_date(F.col("created_at"))).count() == 0


def test_quarantine_catches_bad_rows(spark, tmp_path):
    # Made-up visit rows: one good, the rest each breaking one column rule.
    rows = [
        (1, "a.example", "83ee095d-bcdb-4475-811c-e14148b4fa0f", "/", "10.0.0.1", None, None, "2025-01-01 00:00:00"),
        (2, "a.example", "NOT-A-UUID", "/", "10.0.0.1", "", "", "2025-01-01 00:00:00"),
        (3, "a.example", "83ee095d-bcdb-4475-811c-e14148b4fa0f", "/", "10.0.0.01x", "", "", "2025-01-01 00:00:00"),
        (4, "a.example", "83ee095d-bcdb-4475-811c-e14148b4fa0f", "/", "2001:DB8::1", "", "", "2025-01-01 00:00:00"),
        (5, "h" * 256, "83ee095d-bcdb-4475-811c-e14148b4fa0f", "/", "10.0.0.1", "", "", "2025-01-01 00:00:00"),
        (6, "a.example", "83ee095d-bcdb-4475-811c-e14148b4fa0f", None, "10.0.0.1", "", "", "2025-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "id long, hostname string, visitor_id string, path string, ip string, ua string, referer string, created_at string")
    df = df.withColumn("created_at", F.to_timestamp("created_at"))
    reasons = {r.id: r.reason for r in visit_log.checked_visits(df).collect()}
    assert reasons == {1: None, 2: "bad_visitor_id", 3: "bad_ip", 4: "bad_ip", 5: "hostname_too_long", 6: "missing_field"}
    location = str(tmp_path / "log")
    visit_log.store_visit_log(spark, df, location, str(tmp_path / "quarantine"))
    assert [r.id for r in visit_log.read_log(spark, location).collect()] == [1]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 5


def test_append_is_idempotent(spark, small):
    out = storage.append_visit_log(spark, small)
    log = unique_visits(read_visits(spark, small))
    new = ingest.accepted_visits(spark, small)
    assert out.count() == log.count() + new.count()
    assert out.select("id").distinct().count() == out.count()


def test_compaction_keeps_every_row(spark, small):
    out = storage.compact_visit_log(spark, small)
    stored = storage.load_visit_log(spark, small)
    assert out.exceptAll(stored).count() == 0 and stored.exceptAll(out).count() == 0


def test_ingest_rerun_adds_nothing(spark, small, tmp_path):
    ws = str(tmp_path / "ingest")
    visits_at, rejects_at = storage.ingest(spark, small, ws)
    first = visit_log.read_log(spark, visits_at).count()
    storage.ingest(spark, small, ws)
    assert visit_log.read_log(spark, visits_at).count() == first
    hits = ingest.classified_hits(spark, small)
    assert first + spark.read.parquet(rejects_at).count() == hits.count()


def test_incremental_equals_recount(spark, small, tmp_path):
    log = unique_visits(read_visits(spark, small))
    batch = ingest.accepted_visits(spark, small)
    root = str(tmp_path / "state")
    incremental.build_page_state(spark, log, root)
    v1 = incremental.merge_page_batch(spark, batch, root)
    v2 = incremental.merge_page_batch(spark, batch, root)
    assert (v1, v2) == (1, 2)
    got = incremental.read_page_counters(spark, root)
    want = counters.page_stats(log.select(*requests.VISIT_COLUMNS).unionByName(batch))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _brute_log(small):
    log = {}
    for v in rows_of(small, "visits"):
        log[v["id"]] = v
    expected = brute.classify(rows_of(small, "hits"), rows_of(small, "trusted_sources"), rows_of(small, "repo_checks"))
    for k, v in expected.items():
        if v["outcome"] in ("plain_visit", "badge_visit"):
            log[k] = {"id": k, "hostname": v["hostname"], "path": v["path"], "ip": v["ip"], "created_at": v["created_at"]}
    return sorted(log.values(), key=lambda r: (r["created_at"], r["id"])), expected


def test_hit_counter_responses_brute(spark, small):
    ordered, expected = _brute_log(small)
    got = {r.hit_id: (r.page_pv, r.page_uv, r.site_pv, r.site_uv, json.loads(r.json)) for r in
           response_jobs.hit_counter_responses(spark, small).collect()}
    want = {}
    position = {r["id"]: i for i, r in enumerate(ordered)}
    for k, v in expected.items():
        if v["outcome"] != "plain_visit":
            continue
        upto = ordered[: position[k] + 1]
        page = [r for r in upto if r["hostname"] == v["hostname"] and r["path"] == v["path"]]
        site = [r for r in upto if r["hostname"] == v["hostname"]]
        p = (len(page), len({r["ip"] for r in page})) if v["want_page"] else (0, 0)
        s = (len(site), len({r["ip"] for r in site})) if v["want_site"] else (0, 0)
        want[k] = p + s
    assert {k: g[:4] for k, g in got.items()} == want
    assert all(g[4] == dict(zip(["page_pv", "page_uv", "site_pv", "site_uv"], g[:4])) for g in got.values())


def test_counter_report_brute(spark, small):
    ordered, expected = _brute_log(small)
    got = {r.hit_id: tuple(r)[1:] for r in response_jobs.counter_report(spark, small).collect()}
    want = {}
    for k, v in expected.items():
        if v["outcome"] != "plain_visit":
            continue
        page = [r for r in ordered if r["hostname"] == v["hostname"] and r["path"] == v["path"]]
        site = [r for r in ordered if r["hostname"] == v["hostname"]]
        p = (len(page), len({r["ip"] for r in page})) if v["want_page"] else (0, 0)
        s = (len(site), len({r["ip"] for r in site})) if v["want_site"] else (0, 0)
        want[k] = p + s
    assert got == want


def test_badge_responses_brute(spark, small):
    ordered, expected = _brute_log(small)
    got = {r.hit_id: (r.repo_url, r.pv, r.status, r.status_dx, r.width) for r in
           response_jobs.badge_responses(spark, small).collect()}
    want = {}
    position = {r["id"]: i for i, r in enumerate(ordered)}
    for k, v in expected.items():
        if v["outcome"] != "badge_visit":
            continue
        pv = sum(1 for r in ordered[: position[k] + 1] if r["hostname"] == "github.com" and r["path"] == v["path"])
        width = 7.0 * len(str(pv)) + 13
        want[k] = (v["path"], pv, str(pv), width, 54 + width)
    assert got == want


def test_resolve_dashboard_params_brute(spark, small):
    visits = rows_of(small, "visits")
    got = {r.request_id: (r.hostname, r.days, r.since) for r in response_jobs.resolve_dashboard_params(spark, small).collect()}
    want = {}
    for q in rows_of(small, "dashboard_requests"):
        days = brute.days_param(q["days"])
        host = q["hostname"]
        if host is None or host == "":
            seen = [v["hostname"] for v in visits if v["created_at"] <= q["requested_at"]]
            host = min(seen) if seen else ""
        want[q["request_id"]] = (host, days, q["requested_at"] - timedelta(days=days))
    assert got == want


def test_approx_counters_stay_within_five_percent(spark, small):
    exact = {(r.hostname, r.path): r.uv for r in reports.page_stats(spark, small).collect()}
    for r in reports.approx_page_uv(spark, small).collect():
        e = exact[(r.hostname, r.path)]
        assert abs(r.uv_estimate - e) <= max(1, 0.05 * e) and r.uv_estimate >= 1
    windows = {(r.hostname, r.days): r.true_uv for r in reports.dashboard_summary_windows(spark, small).collect()}
    for r in reports.approx_dashboard_windows(spark, small).collect():
        e = windows[(r.hostname, r.days)]
        assert abs(r.uv_estimate - e) <= max(1, 0.05 * e) if e else r.uv_estimate == 0


def test_documents_agree_with_flat_reports(spark, small):
    docs = {r.hostname: json.loads(r.json) for r in reports.dashboard_documents(spark, small).collect()}
    hosts = sorted(r.hostname for r in reports.host_list(spark, small).collect())
    assert sorted(docs) == hosts
    ranked = {}
    for r in reports.top_pages(spark, small).collect():
        ranked.setdefault(r.hostname, []).append((r.rank, r.path, r.pv, r.uv))
    for host, d in docs.items():
        assert d["hostnames"] == hosts and d["days"] == 30
        want = [{"path": p, "pv": pv, "uv": uv} for _, p, pv, uv in sorted(ranked.get(host, []))]
        assert d["paths"] == want
        assert d["summary"]["total_pv"] == sum(p["pv"] for p in want)
        assert sum(t["pv"] for t in d["timeseries"]) == d["summary"]["total_pv"]


def test_daily_dates_do_not_depend_on_session_zone(spark, small):
    before = {tuple(r) for r in reports.daily_series_all_time(spark, small).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {tuple(r) for r in reports.daily_series_all_time(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_window_prunes_date_partitions(spark, small):
    stored = storage.load_visit_log(spark, small)
    plan = dashboard.path_breakdown(stored, 30, "2025-12-01T00:00:00+00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(visit_date" in plan
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_counters_stay_in_the_jvm(spark, small):
    for job in (reports.page_stats, reports.site_stats, reports.top_pages, reports.dashboard_summary_windows):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_appends_wait_while_the_log_is_rewritten(spark, small, tmp_path):
    log = visit_log.with_visit_date(unique_visits(read_visits(spark, small)))
    source, pointer = str(tmp_path / "log"), str(tmp_path / "current")
    visit_log.write_log(spark, log, source)
    visit_log.switch_log(spark, pointer, source, visit_log.MAINTENANCE)
    batch = ingest.accepted_visits(spark, small)
    with pytest.raises(visit_log.LogBusy):
        visit_log.append_to_log(spark, batch, pointer)
    visit_log.switch_log(spark, pointer, source)
    deleted = storage.cleanup(spark, pointer, str(tmp_path / "cleaned"))
    assert deleted == retention.cleanup_count(log).first().deleted
    assert visit_log.append_to_log(spark, batch, pointer) == str(tmp_path / "cleaned")
    after = visit_log.read_log(spark, visit_log.current_log(spark, pointer))
    assert after.count() == retention.cleanup_visits(log).count() + batch.count()
