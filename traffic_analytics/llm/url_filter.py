"""URL filters: path rules, and a Bloom filter cascade for a list of blocked hosts.

A Bloom filter alone answers "perhaps listed".  The cascade makes that exact for all
hosts of the corpus: level 1 encodes the listed hosts, level 2 the unlisted ones that
pass level 1, level 3 the listed ones that pass level 2, and so on until nothing passes
wrongly.  A host is listed if the first level that refuses it is an even one, or if an odd
last level accepts it.  Judging a URL then takes a few bit tests on its own row; no URL
is joined or shuffled.

A filter is an array of longs in one row.  Its size follows the number of hosts that it
encodes (``BITS_PER_KEY`` bits each), not the number of URLs.

Defined cases: null URLs and URLs without ``://`` have an empty host and path and match no
rule; repeated rows are judged alike; an empty list blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import saved
from traffic_analytics.llm.words import ascii_lower

BITS_PER_KEY = 8
HASHES = 4
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``, both empty if the URL has none."""
    part = lambda i: F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL_PARTS, i)
    return pages.withColumns({"host": ascii_lower(part(1)), "path": part(2)})


def _bits(key: Column, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(size)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, size: int) -> DataFrame:
    """One row with one array of ``size`` / 64 longs, in which the bits of all keys are set."""
    spark = keys.sparkSession
    places = keys.select(F.explode(F.array(*_bits(F.col("key"), size))).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    longs = places.select((F.col("bit") / 64).cast("long").alias("id"), one.alias("bits"))
    empty = spark.range(size // 64).select("id", F.lit(0).cast("long").alias("bits"))
    dense = longs.unionAll(empty).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", "bits"))), lambda x: x["bits"]).alias("bits"))


def passes(key: Column, bits: Column, size: int) -> Column:
    """Whether a filter has all bits of the key."""
    test = lambda bit: F.getbit(F.get(bits, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1
    return reduce(Column.__and__, [test(bit) for bit in _bits(key, size)])


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[DataFrame, int]]:
    """Filters by level, exact for every key of ``universe``.  Both have a column ``key``."""
    inside = saved(listed.select("key").distinct(), "listed-keys")
    outside = saved(universe.select("key").distinct().join(inside, "key", "left_anti"), "unlisted-keys")
    levels = []
    encoded, others = inside, outside
    while n := encoded.count():
        # An odd number of hash slots per level keeps the levels' errors independent.
        size = 64 * (-(-n * BITS_PER_KEY // 64) + len(levels))
        bits = saved(bloom_filter(encoded, max(size, 64)), "url-filter")
        levels.append((bits, max(size, 64)))
        encoded, others = saved(others.filter(passes(F.col("key"), bits.scalar(), max(size, 64))), "passed-keys"), encoded
    return levels


def is_listed(key: Column, cascade: Sequence[tuple[DataFrame, int]]) -> Column:
    """Exact membership of a key of the universe."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in range(len(cascade), 0, -1):
        bits, size = cascade[level - 1]
        answer = F.when(passes(key, bits.scalar(), size), answer).otherwise(level % 2 == 0)
    return answer


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule is a host and a path start, like ``example.net/en/``; it covers the host's
    subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked_hosts: DataFrame) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule`` and ``verdict``; ``blocked_hosts`` has a column ``key``."""
    parts = with_url_parts(pages)
    cascade = build_cascade(blocked_hosts, parts.select(F.col("host").alias("key")))
    out = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(is_listed(F.col("host"), cascade), "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", by_list)}).drop("_rule")
