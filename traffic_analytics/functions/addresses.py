"""Client address selection and canonical address text.

The client address is the UV identity, so two spellings of one address must
give the same text.  Both IPv4 and IPv6 are canonicalised with JVM column
expressions: IPv6 is expanded to eight groups, each group loses its leading
zeros, and the leftmost longest run of two or more zero groups becomes
``::`` (RFC 5952); IPv4-mapped addresses keep their dotted tail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.functions.text import blank, non_empty, trim_space

IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
IPV6_CHARS = r"^[0-9A-Fa-f:.]+\z"
HEX_GROUP = r"^[0-9a-f]{1,4}\z"
V4_TAIL = r"^(.*:)([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})\z"


def peer_host(remote_addr: Column) -> Column:
    """Host part of ``host:port`` with IPv6 brackets removed, or 'unknown'
    when there is no port (or no text)."""
    peer = trim_space(blank(remote_addr))
    bracketed = r"(?s)^\[([^\[\]]*)\]:([^:\[\]]*)$"
    plain = r"(?s)^([^:\[\]]*):([^:\[\]]*)$"
    return (
        F.when(peer.rlike(bracketed), F.regexp_extract(peer, bracketed, 1))
        .when(peer.rlike(plain), F.regexp_extract(peer, plain, 1))
        .otherwise(F.lit("unknown"))
    )


def client_ip(
    x_forwarded_for: Column,
    x_real_ip: Column,
    x_appengine_addr: Column,
    remote_addr: Column,
) -> Column:
    """First non-empty of: the first forwarded hop (trimmed), the real-IP
    header (trimmed), the platform header as given, then the peer host."""
    first_hop = trim_space(F.split_part(blank(x_forwarded_for), F.lit(","), F.lit(1)))
    return F.coalesce(
        non_empty(first_hop),
        non_empty(trim_space(blank(x_real_ip))),
        non_empty(blank(x_appengine_addr)),
        peer_host(remote_addr),
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Intermediate results bound this way are never substituted into the
    expressions that use them, so the expression stays linear in size even
    when the optimizer inlines it into pushed-down filters."""
    return F.element_at(F.transform(F.array(value), body), 1)


def canonical_ipv4(ip: Column) -> Column:
    octets = [F.regexp_extract(ip, IPV4, i).cast("int") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.when(ip.rlike(IPV4) & in_range, F.concat_ws(".", *[o.cast("string") for o in octets]))


def _v4_as_groups(v4: Column) -> Column:
    """Dotted IPv4 text as two hex groups, or null when an octet exceeds 255."""
    o = [F.regexp_extract(v4, IPV4, i).cast("int") for i in range(1, 5)]
    ok = (o[0] <= 255) & (o[1] <= 255) & (o[2] <= 255) & (o[3] <= 255)
    hi = F.lower(F.conv((o[0] * 256 + o[1]).cast("string"), 10, 16))
    lo = F.lower(F.conv((o[2] * 256 + o[3]).cast("string"), 10, 16))
    return F.when(ok, F.concat(hi, F.lit(":"), lo))


def _eight_groups(halves: Column) -> Column:
    """The eight hex groups of an address split at its ``::``, or null."""
    empty = F.array().cast("array<string>")
    head = F.when(halves[0] == "", empty).otherwise(F.split(halves[0], ":"))
    tail = F.when((F.size(halves) < 2) | (halves[1] == ""), empty).otherwise(F.split(halves[1], ":"))
    return let(
        F.struct(head.alias("h"), tail.alias("t")),
        lambda ht: let(
            F.size(ht["h"]) + F.size(ht["t"]),
            lambda n: F.when(F.size(halves) == 1, F.when(n == 8, ht["h"])).when(
                F.size(halves) == 2,
                F.when(n <= 7, F.concat(ht["h"], F.array_repeat(F.lit("0"), 8 - n), ht["t"])),
            ),
        ),
    )


def _compress(g: Column) -> Column:
    """RFC 5952 text of eight normalised groups: the leftmost longest run of
    two or more zero groups becomes ``::``; IPv4-mapped keeps a dotted tail."""
    zeros = F.concat_ws("", F.transform(g, lambda x: F.when(x == "0", F.lit("z")).otherwise(F.lit("n"))))

    def with_run(z):
        run_len, run_pos = F.lit(0), F.lit(0)
        for length in range(2, 9):
            found = F.instr(z, "z" * length)
            run_len = F.when(found > 0, F.lit(length)).otherwise(run_len)
            run_pos = F.when(found > 0, found).otherwise(run_pos)

        def text(r):
            run, at = r["len"], r["pos"]
            left = F.concat_ws(":", F.slice(g, F.lit(1), F.greatest(at - 1, F.lit(0))))
            right = F.concat_ws(":", F.slice(g, F.least(at + run, F.lit(9)), F.greatest(F.lit(9) - at - run, F.lit(0))))
            compressed = F.when(run == 0, F.concat_ws(":", g)).otherwise(F.concat(left, F.lit("::"), right))
            dotted = F.concat_ws(
                ".", *[F.conv(F.lpad(g[i], 4, "0").substr(k, 2), 16, 10) for i in (6, 7) for k in (1, 3)]
            )
            mapped = z.startswith("zzzzz") & (g[5] == "ffff")
            return F.when(mapped, F.concat(F.lit("::ffff:"), dotted)).otherwise(compressed)

        return let(F.struct(run_len.alias("len"), run_pos.alias("pos")), text)

    return let(zeros, with_run)


def canonical_ipv6(text: Column) -> Column:
    """RFC 5952 text of an IPv6 address (any case, zero padding or embedded
    IPv4 tail), or null when ``text`` is not one."""

    def parse(t):
        tail = F.when(
            t.rlike(V4_TAIL),
            F.concat(F.regexp_extract(t, V4_TAIL, 1), _v4_as_groups(F.regexp_extract(t, V4_TAIL, 2))),
        ).otherwise(t)
        return let(
            _eight_groups(F.split(tail, "::")),
            lambda g: F.when(
                g.isNotNull() & F.forall(g, lambda x: x.rlike(HEX_GROUP)),
                _compress(F.transform(g, lambda x: F.lower(F.conv(x, 16, 16)))),
            ),
        )

    return let(F.lower(text), parse)


def canonical_ip(ip: Column) -> Column:
    """Canonical text of a single host address, null when it is not one
    (names, 'unknown', netmasks, zone ids and junk)."""
    return let(
        ip,
        lambda v: F.coalesce(
            canonical_ipv4(v), F.when(v.contains(":") & v.rlike(IPV6_CHARS), canonical_ipv6(v))
        ),
    )


def with_canonical_ip(df: DataFrame, ip_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the canonical text of the address in ``ip_col``."""
    return df.withColumn(out_col, canonical_ip(F.col(ip_col)))


def with_client_ip(df: DataFrame) -> DataFrame:
    """Add ``raw_ip`` (the chosen address text) and ``canonical_ip``."""
    staged = df.withColumn(
        "raw_ip",
        client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("x_appengine_addr"), F.col("remote_addr")),
    )
    return with_canonical_ip(staged, "raw_ip", "canonical_ip")
