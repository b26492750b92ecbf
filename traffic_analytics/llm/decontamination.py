"""Benchmark decontamination: find test passages in training documents.

Texts are compared as words: A-Z in lower case, letters, digits and all non-ASCII
characters; everything else separates words.  A benchmark item yields one window for
every ``WINDOW`` consecutive words, or a single shorter one if it has fewer.  The windows
go to every executor in a hash table under their longest word, usually their rarest.
Documents are scanned word by word against that table, and a match of one word is
verified against the whole window in place, so only true hits leave the scan.

A benchmark too large for one table is scanned in blocks of ``MAX_BROADCAST_WINDOWS``
windows, with the same result.

Defined cases: null texts, blank texts and items without words never match; repeated
documents each get their own row; repeated items count once; an empty benchmark leaves
all documents clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import saved
from traffic_analytics.llm.words import ascii_lower

WINDOW = 10
#: About 200 MB in memory on each executor.
MAX_BROADCAST_WINDOWS = 500_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: ``anchor`` (longest word), ``at`` (its place), ``window``, ``items``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("_words")).filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("_words", i, WINDOW))).alias("window"))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("at"), w.alias("w"))))
    return (
        windows.groupBy("window").agg(F.collect_set("item").alias("items"))
        .withColumn("_longest", longest)
        .select(F.col("_longest.w").alias("anchor"), (-F.col("_longest.at")).alias("at"), "window", "items")
    )


def text_key(text: Column) -> Column:
    """Identifies a text; equal texts have equal hits."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Contaminated texts: ``text_key``, ``spans`` (word ranges, end exclusive) and ``items``."""
    windows = benchmark_windows(benchmark).persist()
    blocks = max(1, -(-windows.count() // MAX_BROADCAST_WINDOWS))
    words = docs.select(text_key(F.col(text)).alias("text_key"), normal_words(F.col(text)).alias("_words"))
    scanned = words.select("text_key", "_words", F.posexplode("_words").alias("_pos", "_word"))
    start = F.col("_pos") - F.col("at")
    hits = []
    for block in range(blocks):
        own = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        whole = F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        found = scanned.join(F.broadcast(own), (F.col("_word") == F.col("anchor")) & (start >= 0) & whole)
        hits.append(found.select("text_key", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "items"))
    hits = reduce(DataFrame.unionAll, hits)
    # Saved, so that joins to it see its size: a small table is broadcast, and beside a
    # large one a text with very many copies can be split over tasks.
    found = saved(hits.groupBy("text_key").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ), "benchmark-hits")
    windows.unpersist()
    return found


def words_covered(spans: Column) -> Column:
    """Words inside sorted spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("n"),
        F.greatest(acc["reach"], s["end"]).alias("reach"),
    )
    return F.aggregate(spans, start, step)["n"]


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with ``n_words``, ``n_hit``, ``items`` and ``contaminated``, without their text.

    Columns that had one of these names before are replaced."""
    counted = docs.drop("n_hit", "items", "contaminated").withColumns({
        "text_key": text_key(F.col("text")),
        "n_words": F.coalesce(F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long"),
    }).drop("text")
    hits = find_passages(docs, benchmark).select("text_key", words_covered(F.col("spans")).alias("n_hit"), "items")
    return counted.join(hits, "text_key", "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
        "items": F.coalesce("items", F.array().cast("array<string>")),
        "contaminated": F.col("n_hit").isNotNull(),
    }).drop("text_key")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, as they are."""
    hits = find_passages(docs, benchmark).select(F.col("text_key").alias("_hit"))
    return docs.join(hits, text_key(docs["text"]) == hits["_hit"], "left_anti")
