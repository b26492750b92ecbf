"""Streaming counters rebuilt from a cleaned log."""

from tests.helpers import bag, duck
from traffic_analytics import schema as S
from traffic_analytics.plans import rebuild, storage
from traffic_analytics.sources import visit_log


def test_rebuilt_counters_follow_the_log(spark, data_root, tmp_path):
    tables, ws = f"{data_root}/sf0.001", str(tmp_path)
    pointer = storage.store_current_log(spark, tables, ws)
    storage.cleanup(spark, pointer, f"{ws}/clean")
    first = bag(rebuild.stream_counters(spark, pointer, f"{ws}/counters").collect())
    assert first == bag(duck(tables).sql(rebuild.REBUILT_COUNTERS_SQL).fetchall())

    old = visit_log.read_log(spark, f"{ws}/clean").select(*S.VISIT_COLUMNS).limit(1)
    late = spark.range(2).selectExpr(
        "-1 - id id", "'late.example' hostname", "'v' visitor_id", "'/' path", "'1.1.1.1' ip", "'' ua", "'' referer", "timestamp'2020-01-01' created_at"
    )
    visit_log.append_to_log(spark, late.unionByName(old), pointer)
    again = bag(rebuild.stream_counters(spark, pointer, f"{ws}/counters").collect())
    assert again - first == bag([("page", "late.example", "/", 2, 1), ("site", "late.example", None, 2, 1)])
    assert not first - again
