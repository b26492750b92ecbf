"""Tables that jobs write: refusals add up, a failed cleanup lets go of the log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from traffic_analytics.functions.addresses import with_client_ip
from traffic_analytics.functions.visitors import cookie_visitor_id
from traffic_analytics.operators import retention
from traffic_analytics.plans import ingest, storage
from traffic_analytics.sources import visit_log
from traffic_analytics.streaming import counters, ingest as live


def test_refusals_of_both_batches_stay(spark, data_root, tmp_path):
    classified = ingest.classified_hits(spark, f"{data_root}/sf0.001")
    refused = ingest.requests.rejected_hits(classified).select("hit_id").distinct()
    at = str(tmp_path / "rejects")
    ingest.append_rejects(spark, classified.filter("hit_id % 2 = 0"), at)
    ingest.append_rejects(spark, classified, at)
    assert ingest.append_rejects(spark, classified, at).count() == refused.count() > 0


def test_failed_cleanup_releases_the_log(spark, tmp_path, monkeypatch):
    visits = spark.range(3).selectExpr("id", "'h' hostname", "'v' visitor_id", "'/' path", "'1.1.1.1' ip", "'' ua", "'' referer", "timestamp'2025-01-01' created_at")
    pointer, source = str(tmp_path / "current"), str(tmp_path / "log")
    visit_log.write_log(spark, visit_log.with_visit_date(visits), source)
    visit_log.switch_log(spark, pointer, source)
    with monkeypatch.context() as m:
        m.setattr(retention, "cleanup_visits", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            storage.cleanup(spark, pointer, str(tmp_path / "failed"))
    assert visit_log.append_to_log(spark, visits.filter("id = 1"), pointer) == source
    target = str(tmp_path / "clean")
    assert storage.cleanup(spark, pointer, target, min_visits=4) == 3
    assert spark.read.json(f"{target}-deleted").first()["deleted"] == 3


def test_line_breaks_are_no_part_of_addresses_and_cookies(spark):
    row = spark.createDataFrame([(None, None, "10.0.0.7\n", None)], "x_forwarded_for string, x_real_ip string, x_appengine_addr string, remote_addr string")
    assert with_client_ip(row).first()["canonical_ip"] is None
    cookie = spark.range(1).select(cookie_visitor_id(F.lit("0" * 32 + "\n"))).first()[0]
    assert cookie is None


def test_late_files_and_late_copies_count_once(spark, tmp_path):
    incoming, days = tmp_path / "in", 86_400
    start = lambda: counters.start_pair_counts(
        counters.visit_stream(spark, f"{incoming}/*"), ["hostname"], str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    ).awaitTermination()
    for name, ids, age in (("a", [1, 2], 10), ("b", [3], 40), ("c", [1, 4], 4)):
        rows = spark.createDataFrame([(i,) for i in ids], "id long").selectExpr(
            "id", "'h' hostname", "'v' visitor_id", "'/' path", "cast(id as string) ip", "'' ua", "'' referer", "timestamp'2025-01-01' created_at"
        )
        rows.coalesce(1).write.parquet(f"{incoming}/{name}")
        for file in (incoming / name).iterdir():
            os.utime(file, (1.7e9 - age * days,) * 2)
        start()
    assert counters.read_key_counters(spark, str(tmp_path / "sink"), ["hostname"]).first()["pv"] == 4


def test_outcomes_before_any_batch_are_zero(spark, tmp_path):
    rows = live.read_outcomes(spark, str(tmp_path)).collect()
    assert len(rows) == 11 and not any(r.hits for r in rows)
