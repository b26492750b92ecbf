"""Closing a month: counters over the stored log, the new visits and a cleanup."""

import duckdb

from tests.helpers import bag
from traffic_analytics.plans import storage
from traffic_analytics.sources import visit_log

OVERVIEW_SQL = """
WITH log AS (
  SELECT id, hostname, path, ip, created_at FROM read_parquet('{visits}')
  UNION SELECT id, hostname, path, ip, created_at FROM read_parquet('{new}/*/*.parquet')),
kept AS (SELECT * FROM log QUALIFY count(*) OVER (PARTITION BY hostname, path) >= 10),
sites AS (SELECT hostname, count(*) AS site_pv, count(DISTINCT ip) AS site_uv FROM kept GROUP BY hostname)
SELECT hostname, path, count(*), count(DISTINCT ip), any_value(site_pv), any_value(site_uv),
  count(*) FILTER (created_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00'),
  count(DISTINCT ip) FILTER (created_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00')
FROM kept JOIN sites USING (hostname) GROUP BY hostname, path
"""


def test_month_end_counters(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    pointer = storage.store_current_log(spark, tables, first)
    before = visit_log.current_log(spark, pointer)
    found = storage.close_month(spark, tables, pointer, first)
    rows = bag(found.collect())
    expected = duckdb.sql(OVERVIEW_SQL.format(visits=f"{tables}/visits.parquet", new=f"{first}/ingest/visits"))
    assert rows == bag(expected.fetchall())
    assert spark.read.parquet(f"{first}/ingest/rejects").count() > 0
    removed = spark.read.json(f"{first}/log-cleaned-deleted").first()["deleted"]
    kept = visit_log.read_log(spark, visit_log.current_log(spark, pointer)).count()
    assert visit_log.read_log(spark, before).count() == kept + removed
    assert bag(storage.close_month(spark, tables, pointer, second).collect()) == rows
