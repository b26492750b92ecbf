"""Canonical IPv6 text checked against Python's ipaddress on generated
spellings of random addresses (upper case, zero padding, unshortened,
embedded IPv4)."""

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from traffic_analytics.functions.addresses import with_canonical_ip


def spellings(value: int, style: int) -> str:
    a = ipaddress.IPv6Address(value)
    groups = a.exploded.split(":")
    if style == 0:
        return a.exploded.upper()
    if style == 1:
        return ":".join(g.lstrip("0") or "0" for g in groups)
    if style == 2:
        return a.compressed.upper()
    if style == 3 and a.ipv4_mapped is None:
        v4 = ipaddress.IPv4Address(value & 0xFFFFFFFF)
        return ":".join(groups[:6]) + ":" + str(v4)
    return a.compressed


addresses = st.one_of(
    st.integers(min_value=0, max_value=2**128 - 1),
    st.integers(min_value=0, max_value=2**32 - 1).map(lambda v: (0xFFFF << 32) | v),
    st.lists(st.sampled_from([0, 0, 0, 1, 0xFFFF, 0xDB8, 0x2001]), min_size=8, max_size=8).map(
        lambda gs: sum(g << (16 * (7 - i)) for i, g in enumerate(gs))
    ),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(addresses, st.integers(min_value=0, max_value=4)), min_size=1, max_size=40))
def test_ipv6_matches_ipaddress(spark, values):
    texts = [spellings(v, s) for v, s in values]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r.c for r in with_canonical_ip(df, "ip", "c").collect()]
    assert got == [brute.canonical(t) for t in texts]


def test_not_addresses(spark):
    junk = ["1::2::3", ":1::2", "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:7:8::", "12345::", "g::1", "::1.2.3.256",
            "1.2.3.4::", ":::", "1:2:3:4:5:6:7", ""]
    df = spark.createDataFrame([(t,) for t in junk], "ip string")
    got = [r.c for r in with_canonical_ip(df, "ip", "c").collect()]
    assert got == [brute.canonical(t) for t in junk]
    assert all(g is None for g in got)
