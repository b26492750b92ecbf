"""Appends and rewrites of one visit log at the same time."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from traffic_analytics.operators import incremental, retention
from traffic_analytics.plans import storage
from traffic_analytics.sources import visit_log


def visits(spark, first, n, path="/"):
    return spark.range(first, first + n).selectExpr(
        "id", "'h' hostname", "'v' visitor_id", f"'{path}' path", "'10.0.0.1' ip", "'' ua", "'' referer", "timestamp'2025-01-01' created_at"
    )


@pytest.fixture
def pointer(spark, tmp_path):
    at = str(tmp_path / "current")
    visit_log.write_log(spark, visit_log.with_visit_date(visits(spark, 0, 8).unionByName(visits(spark, 50, 3, "/rare"))), str(tmp_path / "log"))
    visit_log.switch_log(spark, at, str(tmp_path / "log"))
    return at


def ids(spark, pointer):
    return sorted(r.id for r in visit_log.read_log(spark, visit_log.current_log(spark, pointer)).select("id").collect())


def test_a_cleanup_waits_for_the_running_append(spark, pointer, tmp_path, monkeypatch):
    started, append = threading.Event(), visit_log.append_visits

    def slow_append(*args):
        started.set()
        time.sleep(3)
        append(*args)

    monkeypatch.setattr(visit_log, "append_visits", slow_append)
    running = threading.Thread(target=visit_log.append_to_log, args=(spark, visits(spark, 100, 2), pointer))
    running.start()
    started.wait(30)
    # The append brings the page to ten visits, so that it stays.
    assert storage.cleanup(spark, pointer, str(tmp_path / "clean")) == 3
    running.join()
    assert ids(spark, pointer) == [*range(8), 100, 101]


def test_an_append_waits_for_the_rewrite(spark, pointer, tmp_path):
    with visit_log.rewriting(spark, pointer, str(tmp_path / "new")) as source:
        with pytest.raises(visit_log.LogBusy):
            visit_log.append_to_log(spark, visits(spark, 100, 1), pointer)
        with pytest.raises(visit_log.LogBusy), visit_log.rewriting(spark, pointer, str(tmp_path / "other")):
            pass
        waiting = threading.Thread(target=visit_log.append_to_log, args=(spark, visits(spark, 100, 1), pointer, 60))
        waiting.start()
        visit_log.compact_log(spark, source, str(tmp_path / "new"), rows_per_file=4)
    waiting.join()
    assert ids(spark, pointer) == [*range(8), 50, 51, 52, 100]


def test_a_failed_compaction_and_a_dead_append_release_the_log(spark, pointer, tmp_path):
    before = ids(spark, pointer)
    with pytest.raises(ZeroDivisionError), visit_log.rewriting(spark, pointer, str(tmp_path / "failed")):
        1 / 0
    assert ids(spark, pointer) == before
    version = visit_log.log_pointer(spark, pointer)["version"]
    visit_log._note_append(spark, pointer, version, "dead", running=True)
    with pytest.raises(visit_log.LogBusy, match="dead"), visit_log.rewriting(spark, pointer, str(tmp_path / "late"), wait=0):
        pass
    visit_log.append_to_log(spark, visits(spark, 100, 1), pointer)
    assert ids(spark, pointer) == [*before, 100]


def test_live_cleanup_keeps_every_late_visit(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = storage.live_cleanup(spark, tables).collect()
    assert len({r.id for r in found}) == len(found)
    old = {r.id: (r.hostname, r.path) for r in storage.read_visits(spark, tables).distinct().collect()}
    new = {r.id: r for r in storage.ingest_hits(spark, tables).collect()}
    late = {i for i, r in new.items() if r.created_at.day >= 16}
    pages = [*old.values(), *[(r.hostname, r.path) for i, r in new.items() if i not in late]]
    kept = {page for page in set(pages) if pages.count(page) >= 10}
    expected = late | {i for i, page in old.items() if page in kept} | {i for i, r in new.items() if (r.hostname, r.path) in kept}
    assert {r.id for r in found} == expected


def moves(df):
    """How often the plan moves rows between tasks, apart from broadcasts."""
    return df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")


def test_storing_a_log_moves_its_rows_once(spark):
    twice = visits(spark, 0, 5).unionByName(visits(spark, 3, 5))
    unique = visit_log.unique_by_date(twice)
    assert moves(unique) == 1
    assert sorted(r.id for r in unique.collect()) == [*range(8)]


def test_an_append_to_dates_in_the_log_adds_new_ids_once(spark, pointer, tmp_path):
    batch = visits(spark, 6, 4).unionByName(visits(spark, 9, 2))
    visit_log.append_to_log(spark, batch, pointer)
    visit_log.append_to_log(spark, batch, pointer)
    assert ids(spark, pointer) == [*range(11), 50, 51, 52]


def test_a_cleanup_leaves_visits_to_busy_pages_in_place(spark, tmp_path):
    location = str(tmp_path / "log")
    log = visits(spark, 0, 12).unionByName(visits(spark, 50, 3, "/rare"))
    visit_log.write_log(spark, visit_log.with_visit_date(log), location)
    log = visit_log.read_log(spark, location)
    views = spark.createDataFrame(retention.page_views(log).collect())
    busy, others = retention.split_busy(log, views)
    assert moves(busy) == moves(others) == 0
    assert (busy.count(), others.count()) == (12, 3)


def test_page_state_computes_its_log_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(ip):
        read.add(1)
        return ip

    incremental.build_page_state(spark, visits(spark, 0, 7).withColumn("ip", noted("ip")), str(tmp_path / "state"))
    assert read.value == 7
