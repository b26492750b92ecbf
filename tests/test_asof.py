"""As-of prefix counts against a direct count, including ties between probe
and event instants and probes in buckets without events."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from traffic_analytics.operators.asof import prefix_counts

T0 = datetime(2025, 3, 1)

instants = st.integers(min_value=0, max_value=5000)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), instants), max_size=60),
    st.lists(st.tuples(st.sampled_from(["a", "b", "d"]), instants, st.booleans()), min_size=1, max_size=30),
)
def test_prefix_counts_match_direct_count(spark, events, probes):
    ev = spark.createDataFrame([(k, T0 + timedelta(seconds=s)) for k, s in events] or [("z", T0)], "k string, time timestamp")
    pr = spark.createDataFrame(
        [(i, k, T0 + timedelta(seconds=s), strict) for i, (k, s, strict) in enumerate(probes)],
        "probe_id long, k string, time timestamp, strict boolean",
    )
    got = {r.probe_id: r["count"] for r in prefix_counts(ev, pr, ["k"], bucket_seconds=60).collect()}
    want = {
        i: sum(1 for ek, es in events if ek == k and (es < s if strict else es <= s))
        for i, (k, s, strict) in enumerate(probes)
    }
    assert got == want
