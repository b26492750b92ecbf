"""Sessions, traffic sources and return visits against reference SQL and by hand."""

import datetime as dt
import random

import pytest

from tests.helpers import bag, duck
from traffic_analytics.operators import related, sessions
from traffic_analytics.plans import audience

CASES = [
    (audience.visit_sessions, audience.VISIT_SESSIONS_SQL),
    (audience.traffic_sources, audience.TRAFFIC_SOURCES_SQL),
    (audience.visitor_retention, audience.VISITOR_RETENTION_SQL),
    (audience.traffic_alerts, audience.TRAFFIC_ALERTS_SQL),
    (audience.related_pages, audience.RELATED_PAGES_SQL),
]
SCHEMA = "id long, hostname string, ip string, created_at timestamp, path string, referer string"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    df = job(spark, f"{data_root}/{tables}")
    rel = duck(f"{data_root}/{tables}").sql(sql)
    assert df.columns == rel.columns
    assert bag(df.collect()) == bag(rel.fetchall())


def at(day, hour, minute, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def test_sessions_cross_midnight_and_split_after_the_gap(spark):
    # Made-up visits: one every 30 minutes for over a day, then one a second too late.
    steady = [at(1, 23, 0) + dt.timedelta(minutes=30 * i) for i in range(60)]
    times = [*steady, steady[-1] + dt.timedelta(minutes=30, seconds=1)]
    rows = [(100 - i, "a.example", "10.0.0.1", t, f"/{i % 2}", None) for i, t in enumerate(times)]
    rows += [(500, "a.example", "10.0.0.2", at(1, 23, 59), "/x", ""), (501, "a.example", "10.0.0.2", at(3, 0, 1), "/y", "")]
    found = {r.entry_id: (r.views, r.pages, r.entry_path, r.exit_path) for r in sessions.visit_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {100: (60, 2, "/0", "/1"), 40: (1, 1, "/0", "/0"), 500: (1, 1, "/x", "/x"), 501: (1, 1, "/y", "/y")}


def test_a_session_opened_late_in_a_day_goes_on_the_next_day(spark):
    rows = [(i, "a.example", "10.0.0.1", t, "/", "") for i, t in enumerate([at(1, 8, 0), at(1, 23, 50), at(2, 0, 10), at(2, 12, 0)])]
    found = {r.entry_id: r.views for r in sessions.visit_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: 1, 1: 2, 3: 1}


def test_referring_sites(spark):
    cases = {"https://News.example:8080/a?b": "News.example:8080", "android-app://org.reader": "org.reader", "news.example/a": "", "1x://a": "", None: ""}
    df = spark.createDataFrame([(r,) for r in cases], "referer string")
    assert {r.referer: r.s for r in df.select("referer", sessions.referring_site(df.referer).alias("s")).collect()} == cases


@pytest.mark.parametrize("wide_reader", [0, 2, 6, 500])
def test_related_pages_with_readers_of_every_page(spark, wide_reader):
    draw = random.Random(6)
    # Made-up readers: two crawlers that see nearly all pages, and others that see a few.
    seen = {(f"/{p}", ip) for ip in ("c1", "c2") for p in range(12) if draw.random() < 0.9}
    seen |= {(f"/{draw.randrange(12)}", f"r{draw.randrange(9)}") for _ in range(30)}
    readers = {}
    for path, ip in seen:
        readers.setdefault(path, set()).add(ip)
    expected = {}
    for path, own in readers.items():
        near = [(-len(own & o) / len(own | o), -len(own & o), other) for other, o in readers.items() if other != path and own & o]
        expected |= {(path, i + 1): (other, -shared) for i, (_, shared, other) in enumerate(sorted(near)[:5])}
    log = spark.createDataFrame([(i, "a.example", *v) for i, v in enumerate(sorted(seen))], "id long, hostname string, path string, ip string")
    found = related.related_pages(log, 1, wide_reader=wide_reader).collect()
    assert {(r.path, r["rank"]): (r.related_path, r.shared) for r in found} == expected
