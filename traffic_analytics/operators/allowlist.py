"""Allow-list patterns and the substring test against them.

A request is trusted when its URL origin (or repository owner) *contains* a
listed pattern, case-sensitive and untrimmed, so a listed origin followed by
more text still matches.  Distinct values are cut into substrings of the
lengths that occur in the list, and those are matched by an equi-join, for a
list of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Origins trusted outside production, in addition to the listed ones.
LOCAL_ORIGINS = ["http://localhost", "http://0.0.0.0"]


def trusted_source_list(sources: DataFrame) -> DataFrame:
    """One row per deployment, kind and distinct pattern, kept as written.
    Unless ``production`` is true the local origins are added."""
    domain = sources.select("deployment", F.lit("domain").alias("kind"), F.explode("domain").alias("pattern"))
    owners = sources.select("deployment", F.lit("github").alias("kind"), F.explode("github").alias("pattern"))
    local = sources.where(~F.coalesce(F.col("production"), F.lit(False))).select(
        "deployment",
        F.lit("domain").alias("kind"),
        F.explode(F.array(*[F.lit(o) for o in LOCAL_ORIGINS])).alias("pattern"),
    )
    return domain.unionByName(owners).unionByName(local).where(F.col("pattern").isNotNull()).distinct()


def deployment_patterns(allowlist: DataFrame, deployment: str, kind: str) -> DataFrame:
    return allowlist.where((F.col("deployment") == F.lit(deployment)) & (F.col("kind") == F.lit(kind))).select(
        "pattern"
    )


def _substrings(value: Column, lengths: list[int]) -> Column:
    """Every substring of ``value`` that has one of ``lengths`` characters."""
    of_length = lambda k: F.when(
        F.length(value) >= k,
        F.transform(F.sequence(F.lit(1), F.length(value) - k + 1), lambda i: F.substring(value, i, F.lit(k))),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *map(of_length, lengths)))


def listed_values(values: DataFrame, patterns: DataFrame, match: str = "substring") -> DataFrame:
    """The distinct non-null values (one column, ``value``) that contain some pattern.

    ``match="exact"`` asks for equality instead, closing the substring
    test's gap (a listed origin followed by ``.evil.test`` passes it)."""
    distinct = values.where(F.col("value").isNotNull()).distinct()
    if match == "exact":
        return distinct.join(patterns.withColumnRenamed("pattern", "value"), "value", "left_semi")
    lengths = sorted(r[0] for r in patterns.select(F.length("pattern")).distinct().collect())
    pieces = distinct.select("value", F.explode(_substrings(F.col("value"), lengths)).alias("pattern"))
    return pieces.join(patterns, "pattern", "left_semi").select("value").distinct()
