"""Streaming jobs equal their batch counterparts over several arrival files,
with copies split across batches, late rows and a restart from the
checkpoint.  Hosts, addresses and ids are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from traffic_analytics import schema as S
from traffic_analytics.operators import allowlist, counters, dashboard, requests
from traffic_analytics.streaming import changelog, seen
from traffic_analytics.streaming import counters as stream_counters
from traffic_analytics.streaming import ingest as stream_ingest

T0 = datetime(2025, 6, 1, 12, 0, 0)


def visit(i, host, path, ip, hours):
    return (i, host, "83ee095d-bcdb-4475-811c-e14148b4fa0f", path, ip, "", "", T0 + timedelta(hours=hours))


# Arrival files: the third repeats visit 3 (a copy) and brings visit 9,
# which is two days behind the latest visit already seen (a late row).
FILES = [
    [visit(1, "a.example", "/", "10.0.0.1", 0), visit(2, "a.example", "/", "10.0.0.2", 1),
     visit(3, "a.example", "/x", "10.0.0.1", 2)],
    [visit(4, "a.example", "/", "10.0.0.1", 50), visit(5, "b.example", "/", "10.0.0.9", 51),
     visit(6, "github.com", "https://github.com/acme/app", "10.0.0.3", 52)],
    [visit(3, "a.example", "/x", "10.0.0.1", 2), visit(9, "a.example", "/x", "10.0.0.5", 3),
     visit(7, "a.example", "/", "10.0.0.2", 80)],
    [visit(8, "github.com", "https://github.com/acme/app", "10.0.0.4", 90)],
]


def arrive(spark, folder, i):
    spark.createDataFrame(FILES[i], S.VISITS).coalesce(1).write.parquet(f"{folder}/f{i}")


def all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], S.VISITS).distinct()


def run_in_two_parts(spark, tmp_path, start):
    incoming = str(tmp_path / "in")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for part in ((0, 1), (2, 3)):
        for i in part:
            arrive(spark, incoming, i)
        start(stream_counters.visit_stream(spark, f"{incoming}/*"), sink, ck).awaitTermination()
    return sink


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_page_counters_equal_batch(spark, tmp_path):
    keys = ["hostname", "path"]
    sink = run_in_two_parts(spark, tmp_path, lambda s, sk, ck: stream_counters.start_pair_counts(s, keys, sk, ck))
    got = stream_counters.read_key_counters(spark, sink, keys)
    assert same(got, counters.page_stats(all_rows(spark)))


def test_stream_site_counters_equal_batch(spark, tmp_path):
    keys = ["hostname"]
    sink = run_in_two_parts(spark, tmp_path, lambda s, sk, ck: stream_counters.start_pair_counts(s, keys, sk, ck))
    assert same(stream_counters.read_key_counters(spark, sink, keys), counters.site_stats(all_rows(spark)))


def test_stream_daily_series_equal_batch(spark, tmp_path):
    sink = run_in_two_parts(spark, tmp_path, stream_counters.start_daily_counts)
    assert same(stream_counters.read_daily_series(spark, sink), dashboard.daily_series_all_time(all_rows(spark)))


def test_stream_dashboard_windows_equal_batch_for_any_day(spark, tmp_path):
    sink = run_in_two_parts(spark, tmp_path, stream_counters.start_dashboard_counts)
    for day in ("2025-06-02", "2025-06-05", "2025-06-10", "2026-06-03", "2027-01-01"):
        as_of = f"{day}T00:00:00+00:00"
        found = stream_counters.read_summary_windows(spark, sink, as_of)
        assert same(found, dashboard.summary_windows(all_rows(spark), as_of)), day
    with pytest.raises(ValueError):
        stream_counters.read_summary_windows(spark, sink, "2025-06-02T12:00:00+00:00")


def test_dashboard_totals_move_stored_counts_once(spark, tmp_path):
    sink = run_in_two_parts(spark, tmp_path, stream_counters.start_dashboard_counts)
    found = stream_counters.read_summary_windows(spark, sink, "2025-06-05T00:00:00+00:00")
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_path = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "path#" in line]
    assert len(by_path) == 1


def test_a_copy_a_year_late_counts_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 2)
    incoming, sink, ck = (str(tmp_path / name) for name in ("in", "sink", "ck"))
    first = [visit(1, "a.example", "/", "10.0.0.1", 0), visit(2, "a.example", "/", "10.0.0.2", 1)]
    year_on = [visit(10 + i, "a.example", "/", "10.0.0.3", 24 * 365 + i) for i in range(3)]
    for i, rows in enumerate([first, year_on[:1], [first[0], year_on[0], year_on[1]], [first[1]], [*first, *year_on]]):
        spark.createDataFrame(rows, S.VISITS).coalesce(1).write.parquet(f"{incoming}/f{i}")
        stream_counters.start_pair_counts(stream_counters.visit_stream(spark, f"{incoming}/*"), ["hostname"], sink, ck).awaitTermination()
    assert [tuple(r) for r in stream_counters.read_key_counters(spark, sink, ["hostname"]).collect()] == [("a.example", 5, 3)]
    assert spark.read.parquet(f"{sink}-folds").count() == 2


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([visit(i, "a.example", "/", f"10.0.0.{i}", 30 * i) for i in range(4)], S.VISITS)
    ids = lambda batch, n: {r.id for r in seen.take_new(rows.where(f"id < {n}"), str(tmp_path), batch).collect()}
    assert ids(0, 2) == {0, 1} and ids(0, 2) == {0, 1}
    assert ids(1, 4) == {2, 3} and ids(1, 4) == {2, 3} and ids(2, 4) == set()


def test_rows_without_copies_stay_in_place(spark, tmp_path):
    rows = [visit(i, "a.example", "/", f"10.0.0.{i}", 30 * i) for i in range(6)]
    root = str(tmp_path / "ids")
    seen.take_new(spark.createDataFrame(rows[:2], S.VISITS), root, 0)
    new = seen.take_new(spark.createDataFrame([*rows[1:], rows[1], rows[4], rows[4]], S.VISITS), root, 1)
    assert sorted(r.id for r in new.collect()) == [2, 3, 4, 5]
    # Only the rows that have copies are moved to drop them.
    plan = new._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_stream_repo_views_equal_batch(spark, tmp_path):
    from traffic_analytics.operators import badges

    sink = run_in_two_parts(spark, tmp_path, stream_counters.start_repo_views)
    assert same(stream_counters.read_repo_views(spark, sink), badges.repo_views(all_rows(spark)))


def hit(i, url, hours, **kw):
    row = {f: None for f in S.HITS.fieldNames()}
    row.update(hit_id=i, received_at=T0 + timedelta(hours=hours), method="GET", page_url=url,
               remote_addr=f"10.1.0.{i}:4000", report="page site")
    row.update(kw)
    return tuple(row[f] for f in S.HITS.fieldNames())


HIT_FILES = [
    [hit(101, "https://a.example/", 0), hit(102, "https://a.example/x", 1), hit(103, "https://evil.test/", 2)],
    [hit(104, "https://a.example/", 30), hit(101, "https://a.example/", 0), hit(105, None, 31, method="OPTIONS")],
    [hit(106, "https://a.example/x", 5), hit(107, "https://a.example/%zz", 40)],
]


def test_stream_ingest_equals_batch_and_answers_late_hits(spark, tmp_path):
    src = spark.createDataFrame([("live", True, ["https://a.example"], ["acme"])], S.TRUSTED_SOURCES)
    allow = allowlist.trusted_source_list(src)
    checks = spark.createDataFrame([], S.REPO_CHECKS)
    stored = spark.createDataFrame([visit(1, "a.example", "/", "10.9.9.9", -5)], S.VISITS)
    incoming, root, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(HIT_FILES):
        spark.createDataFrame(rows, S.HITS).coalesce(1).write.parquet(f"{incoming}/f{i}")
        stream_ingest.start_ingest(
            stream_ingest.hit_stream(spark, f"{incoming}/*"), allow, checks, "live", root, ck, stored_log=stored
        ).awaitTermination()
    hits = spark.createDataFrame([r for f in HIT_FILES for r in f], S.HITS)
    classified = requests.classify_hits(hits, allow, checks, "live")
    assert same(stream_ingest.read_visits(spark, root), requests.accepted_visits(classified))
    assert same(stream_ingest.read_rejects(spark, root), requests.rejected_hits(classified).select("hit_id", "reason"))
    outcomes = {r.outcome: r.hits for r in stream_ingest.read_outcomes(spark, root).collect()}
    assert outcomes["plain_visit"] == 4 and outcomes["options"] == 1 and outcomes["bad_url"] == 1
    assert outcomes["origin_not_allowed"] == 1 and sum(outcomes.values()) == 7
    answers = {r.hit_id: (r.page_pv, r.site_pv) for r in stream_ingest.read_answers(spark, root).collect()}
    # 106 arrives last but was received at hour 5: 104 (hour 30) is answered
    # again and counts it; 102 (hour 1) does not.
    assert answers == {101: (2, 2), 102: (1, 3), 104: (3, 5), 106: (2, 4)}


def test_a_batch_of_requests_writes_one_file_a_day(spark, tmp_path):
    rows = [hit(i, "https://a.example/" if i % 4 < 2 else "https://a.example/%zz", 24 * (i % 2)) for i in range(8)]
    src = spark.createDataFrame([("live", True, ["https://a.example"], ["acme"])], S.TRUSTED_SOURCES)
    root = str(tmp_path / "out")
    stream_ingest.process_batch(
        spark.createDataFrame(rows, S.HITS), 0, allowlist=allowlist.trusted_source_list(src),
        checks=spark.createDataFrame([], S.REPO_CHECKS), deployment="live", root=root,
    )
    assert len(spark.read.parquet(f"{root}/classified").inputFiles()) == 2
    assert {r.outcome: r.hits for r in stream_ingest.read_outcomes(spark, root).collect() if r.hits} == {"plain_visit": 4, "bad_url": 4}


def test_many_files_are_read_in_few_batches(spark, tmp_path):
    incoming, sink, ck = (str(tmp_path / name) for name in ("in", "sink", "ck"))
    rows = [visit(i, "a.example", "/", f"10.0.0.{i}", 30 * i) for i in range(12)]
    spark.createDataFrame(rows + rows[:3], S.VISITS).repartition(6).write.parquet(incoming)
    files = stream_counters.files_for_batches(spark, incoming, 2)
    stream_counters.start_pair_counts(stream_counters.visit_stream(spark, incoming, files), ["hostname"], sink, ck).awaitTermination()
    assert [tuple(r) for r in stream_counters.read_key_counters(spark, sink, ["hostname"]).collect()] == [("a.example", 12, 12)]
    assert spark.read.parquet(sink).select("batch").distinct().count() == 2
