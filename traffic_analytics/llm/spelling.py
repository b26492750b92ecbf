"""Spelling variants: words one edit apart, found with a dictionary of trie-node pairs.

Every word is a path in a trie and, read backwards, a path in a reversed trie.  A cut of the
word is then a pair of integers: the node of the part before it and the node of the part
after it.  Each word is listed

* under its cuts *between* two code points (position inserted), and
* under its cuts that *skip* one code point.

Two words listed under one pair with a skip each differ by one replaced code point.  A skip
and a plain cut under one pair are a deletion and the insertion that undoes it.  This finds
every such pair and no other, without comparing words.  A pair of nodes has one plain cut at
most, and one skip for each letter of the alphabet, so a group never holds more than 91 words.

Nodes are numbered by their path, as a sum of random 64-bit numbers for each (position,
code point), so all tasks give a node the same number without sharing a table.  For two
different cuts of a billion words to get the same pair of numbers the odds are below one in 10^17.

A word's ``form`` is its most frequent neighbour, if that is frequent enough; ``root`` is where
following the forms ends.

Defined cases: null and empty texts have no words; repeated rows count again; words with other
letters than A-Z and U+00C0 to U+00FF are cut there; only A-Z become lower case.  Without
words, the result is empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import saved
from traffic_analytics.llm.words import strings

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is this many times as frequent as its variant.
DOMINANCE = 5
#: Distinct words that a task counts before it passes them on.
MAX_COUNTED = 500_000
#: Code points that one batch of words is cut at.
CUT_AT_ONCE = 100_000
#: Frequencies grow at least fivefold with every form and fit in 63 bits, so chains have under 2^5 steps.
JUMPS = 5

PLAIN, SKIP, REPEATED_SKIP = 0, 1, 2


def ascii_lower(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(ASCII_LOWER)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = Counter()

    def found() -> pd.DataFrame:
        long = [(w, n) for w, n in counts.items() if len(w) >= MIN_LENGTH]
        return pd.DataFrame({"word": strings([ascii_lower(w) for w, _ in long]), "n": [n for _, n in long]})

    for batch in batches:
        for text in batch["text"].dropna():
            counts.update(LETTERS.findall(text))
            if len(counts) > MAX_COUNTED:
                yield found()
                counts.clear()
    yield found()


def count_words(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of six letters or more that occur often enough."""
    counted = texts.select("text").mapInPandas(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _numbers(points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for every code point at its position."""
    x = points.astype(np.uint64) + (positions.astype(np.uint64) << np.uint64(8))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x += np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _before(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every place of every word, the sum of the values before it in that word."""
    running = np.cumsum(values) - values
    return running - np.repeat(running[starts], lengths)


def cut_words(words: list[str]) -> pd.DataFrame:
    """All cuts: index of the word in the list, nodes of its two sides, and kind of cut."""
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(points)) - starts[word]
    forward = _numbers(points, place)
    backward = _numbers(points, lengths[word] - 1 - place)
    before = _before(forward, starts, lengths)
    # The node after a place is the sum of all backward numbers from there on.
    whole = np.add.reduceat(backward, starts)
    after = whole[word] - _before(backward, starts, lengths)
    # Of a run of equal letters, only the first counts as deleted.
    repeated = (place > 0) & (points == np.roll(points, 1))
    return pd.DataFrame({
        "word": np.concatenate([word, word, np.arange(len(words))]),
        "prefix": np.concatenate([before, before, before[starts + lengths - 1] + forward[starts + lengths - 1]]).view(np.int64),
        "suffix": np.concatenate([after - backward, after, np.zeros(len(words), np.uint64)]).view(np.int64),
        "kind": np.concatenate([np.where(repeated, REPEATED_SKIP, SKIP), np.full(len(points) + len(words), PLAIN)]),
    })


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        share = batch["word"].str.len().cumsum() // CUT_AT_ONCE
        for _, some in batch.groupby(share):
            cuts = cut_words(some["word"].tolist())
            row = cuts.pop("word")
            yield cuts.assign(id=some["id"].to_numpy()[row], n=some["n"].to_numpy()[row])


def neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``n`` and negated ``id`` of the most frequent) of words with a near word.

    ``words`` has ``id`` (ascending in code-point order), ``word`` and ``n``, and is saved.
    """
    cuts = words.select("id", "word", "n").mapInPandas(_cut, "prefix long, suffix long, kind int, id long, n long")
    entry = F.struct("n", (-F.col("id")).alias("less_id"), "kind")
    groups = cuts.groupBy("prefix", "suffix").agg(F.collect_list(entry).alias("all")).filter(F.size("all") > 1)
    mine = groups.select("all", F.explode("all").alias("own"))
    own, skip = F.col("own"), F.lit(SKIP)
    # Two skips replace a letter; a plain cut pairs with skips of a run's first letter only.
    near = lambda o: (o["less_id"] != own["less_id"]) & (((o["kind"] > PLAIN) & (own["kind"] > PLAIN)) | (o["kind"] + own["kind"] == skip))
    met = mine.select((-own["less_id"]).alias("id"), F.filter("all", near).alias("near")).filter(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda o: F.struct(o["n"].alias("n"), o["less_id"].alias("less_id"))))
    return met.select("id", F.size("near").alias("found"), best.alias("best")).groupBy("id").agg(F.sum("found").alias("n_near"), F.max("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``: the last of the chain that starts with ``form_id``."""
    chains = saved(forms.select("id", F.col("form_id").alias("root_id")), "spelling-forms")
    for _ in range(JUMPS):
        further = chains.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        chains = saved(chains.join(further, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id")), "spelling-roots")
    return chains


def group_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every counted word."""
    words = saved(saved(counts, "word-counts").orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = saved(words.join(neighbours(words), "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best"), "near-words")
    forms = near.filter(F.col("best.n") >= dominance * F.col("n")).select("id", (-F.col("best.less_id")).alias("form_id"), F.col("best.n").alias("form_n"))
    ends = forms.join(roots(forms), "id")
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    known = ends.join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root", "form_n")
    return near.join(known, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(texts: DataFrame) -> DataFrame:
    """Variants among the words of all texts (column ``text``)."""
    return group_variants(count_words(texts))
