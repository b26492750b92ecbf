"""Line dedup: delete later copies of line runs that repeat across the corpus.

Every line start is a suffix of its document's sequence of line ids.  Prefix doubling names
the first 1, 2, 4, ... lines of each suffix: the name of 2k lines combines the names of
their halves.  Two overlapping names cover any length between.  A suffix counts from the
shortest prefix that has ``MIN_WORDS`` words, so doubling ends there.  Suffixes that share
such a prefix are an interval of the suffix array with a long enough common prefix.  Its
first member in order of ``doc_id`` and line stays, and the prefixes of all others are
deleted.  Read from the other end, each line also closes its shortest run of ``MIN_WORDS``
words; these reach the last lines of a repeated run.  Joined where they overlap, the deleted
pieces are whole repeated runs, of any length.

Names are 64-bit hashes, so a document is named on its own and only (name, place) pairs are
shuffled.  A name shared by very many documents is reduced before the shuffle and matched by
a join that can be split.

Defined cases: null and blank texts have no runs; lines are compared without the white
space around them; of documents that share an id, or repeated rows, the first read stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from traffic_analytics.llm.tables import saved

MIN_WORDS = 50
RUNS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def shortest_windows(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the shortest windows of lines with ``min_words`` words, given the words of each line.

    One window starts and one ends at every line that has words, where the text is long enough.
    """
    ends = np.cumsum(words)
    before = ends - words
    first = np.flatnonzero((words > 0) & (before + min_words <= ends[-1]))
    last = np.flatnonzero((words > 0) & (ends >= min_words))
    start = np.concatenate([first, np.searchsorted(before, ends[last] - min_words, side="right") - 1])
    length = np.concatenate([np.searchsorted(ends, before[first] + min_words), last]) + 1 - start
    return np.divmod(np.unique(start * (len(words) + 1) + length), len(words) + 1)


def name_runs(lines: list[str], min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, length and name of a text's shortest windows."""
    start, length = shortest_windows(np.array([len(line.split()) for line in lines]), min_words)
    name = np.array([xxhash.xxh3_64_intdigest(line.strip().encode("utf-8", "replace")) for line in lines], np.uint64)
    out, size = np.zeros(len(start), np.uint64), 1
    while len(start) and size <= length.max():
        now = np.flatnonzero((length >= size) & (length < 2 * size))
        halves = _combine(name[start[now]], name[start[now] + length[now] - size])
        out[now] = _combine(halves, length[now].astype(np.uint64))
        name = _combine(name[:-size], name[size:]) if len(name) > size else name[:0]
        size *= 2
    return start, length, out


def run_prefixes(numbered: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Prefixes of all suffixes, and one row without a name per document with its line count."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames = []
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                lines = (text or "").split("\n")
                start, length, name = name_runs(lines, min_words)
                frames.append((
                    np.full(len(start) + 1, row), [None if pd.isna(doc) else int(doc)] * (len(start) + 1),
                    np.append(start, -1), np.append(length, len(lines)), [*name.view(np.int64).tolist(), None],
                ))
            for k in range(0, len(frames), 1000):
                columns = [np.concatenate(c) if i in (0, 2, 3) else sum(c, []) for i, c in enumerate(zip(*frames[k : k + 1000], strict=True))]
                out = pd.DataFrame(dict(zip(("row", "doc_id", "line", "lines", "name"), columns, strict=True)))
                yield out.astype({"doc_id": "Int64", "name": "Int64"})

    return numbered.select("row", "doc_id", "text").mapInPandas(read, "row long, doc_id long, line int, lines int, name long")


def repeated_runs(numbered: DataFrame) -> DataFrame:
    """Per document: ``row``, ``doc_id``, ``n_lines`` and ``runs`` to delete (start and end line)."""
    prefixes = saved(run_prefixes(numbered), "run-prefixes")
    place = F.struct("doc_id", "row", "line")
    suffixes = prefixes.filter("name is not null")
    intervals = saved(suffixes.groupBy("name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "run-intervals")
    later = suffixes.join(intervals, "name").filter(place != F.col("first"))
    run = F.when(F.col("later"), F.struct(F.col("line").alias("start"), (F.col("line") + F.col("lines")).alias("end")))
    marks = later.select("row", "doc_id", "line", "lines", F.lit(True).alias("later"))
    every = prefixes.filter("name is null").select("row", "doc_id", "line", "lines", F.lit(False).alias("later")).unionByName(marks)
    found = every.groupBy("row", "doc_id").agg(F.max(F.when(~F.col("later"), F.col("lines"))).alias("n_lines"), F.sort_array(F.collect_list(run)).alias("_runs"))
    return found.withColumn("runs", join_runs(F.col("_runs"))).drop("_runs")


@F.pandas_udf(RUNS)
def join_runs(runs: pd.Series) -> pd.Series:
    """Sorted runs, with those that touch or overlap joined."""

    def joined(spans):
        out: list[dict] = []
        for s in spans:
            if out and s["start"] <= out[-1]["end"]:
                out[-1]["end"] = max(out[-1]["end"], s["end"])
            else:
                out.append({"start": s["start"], "end": s["end"]})
        return out

    return runs.map(joined)


@F.pandas_udf(StringType())
def cut_lines(text: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without their deleted runs."""

    def cut(t, spans):
        if t is None or spans is None or not len(spans):
            return t
        lines = t.split("\n")
        for s in reversed(list(spans)):
            del lines[s["start"] : s["end"]]
        return "\n".join(lines)

    return pd.Series([cut(t, s) for t, s in zip(text, runs, strict=True)], dtype=object)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the later copies of repeated runs; those left without a word are dropped."""
    # Saved, so that every later read sees the same row numbers.
    numbered = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    runs = repeated_runs(numbered.select(F.col("_row").alias("row"), "doc_id", "text"))
    runs = runs.filter(F.size("runs") > 0).select(F.col("row").alias("_row"), F.col("runs").alias("_runs"))
    cut = numbered.join(runs, "_row", "left").withColumn("text", cut_lines("text", "_runs"))
    return cut.filter(F.col("_runs").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
