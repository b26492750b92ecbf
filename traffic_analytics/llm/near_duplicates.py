"""N-gram Jaccard join with a MinHash LSH forest.

Texts are sets of five-word shingles; two are linked if their Jaccard similarity is 0.8 or
more.

1. Each distinct text gets a MinHash signature.  A forest of ``TREES`` prefix tries holds
   the signatures, each tree reading other values of them.  Texts that share a prefix in
   some tree are candidates.  Prefixes start at full length and are shortened until a pair
   at the threshold meets in some tree with probability ``TARGET_RECALL``.
2. Every text is tied to the first text of its prefix, not to all others there, so work
   grows with the number of texts.  Ties whose signatures differ too much are dropped.
   Tied texts form clusters.  Where texts of one prefix are then in different clusters, the
   signatures of each two such texts are compared too, and clusters that they tie are joined.
3. Within clusters, all pairs are compared exactly.  A large cluster is cut into blocks and
   each pair of blocks is a task of its own.  Only counts and one tie per text leave a task.

Exact copies are one text throughout and are never compared with each other.

Defined cases: A-Z count as lower case; a text of fewer than five words is one shingle; null
and empty texts are copies of each other and have no links; repeated rows are copies.  A class
is named by the smallest ``doc_id`` in it, null if all are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from traffic_analytics.llm.tables import saved, whole_texts

SHINGLE = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
TREES = 32
LONGEST_PREFIX = 12
HASHES = 128
#: Ties need this share of equal signature values: four standard deviations below the threshold.
LEAST_AGREEMENT = THRESHOLD - 4 * (THRESHOLD * (1 - THRESHOLD) / HASHES) ** 0.5
#: Texts of a cluster that one task compares with each other.
BLOCK = 500

_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 1 << 32, HASHES, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, HASHES, np.uint32)
TREE_VALUES = np.array([_random.permutation(HASHES)[:LONGEST_PREFIX] for _ in range(TREES)])


@cache
def prefix_length(threshold: float = THRESHOLD, target: float = TARGET_RECALL) -> int:
    """The longest prefix with which a pair at the threshold meets often enough."""
    length = LONGEST_PREFIX
    while length > 1 and recall(length, threshold) < target:
        length -= 1
    return length


def recall(length: int, threshold: float = THRESHOLD, trials: int = 50_000) -> float:
    """Share of drawn pairs that meet in some tree; trees have signature values in common, so they are not independent."""
    equal = np.random.default_rng(12).random((HASHES, trials)) < threshold
    met = np.zeros(trials, bool)
    for tree in TREE_VALUES:
        met |= equal[tree[:length]].all(axis=0)
    return float(met.mean())


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all runs of five words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.zeros(max(len(one) - SHINGLE + 1, 1), np.uint64)
    for i in range(min(SHINGLE, len(one))):
        out = (out ^ one[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return np.unique(out)


def signature(items: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (short[k : k + 2048, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    weights = _powers(prefix_length())
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        marks = np.array([signature(s) for s in sets]).reshape(len(sets), HASHES)
        prefixes = (marks[:, TREE_VALUES[:, : len(weights)]].astype(np.uint64) * weights).sum(axis=2)
        prefixes = (prefixes ^ np.arange(TREES, dtype=np.uint64)).view(np.int64)
        yield pd.DataFrame({
            "id": batch["id"], "size": [len(s) for s in sets], "signature": [m.astype(np.uint8).tobytes() for m in marks], "prefixes": list(prefixes),
        })


def _powers(n: int) -> np.ndarray:
    return np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(n)], np.uint64)


def components(ties: DataFrame, name: str) -> DataFrame:
    """Connected components of (``a``, ``b``) ties: ``id`` and the smallest id as ``label``.

    Every round replaces each tie's ends by the smallest neighbours known, and then lets each
    label jump to the label of its own text; rounds grow with the logarithm of the longest chain.
    """
    both = saved(ties.select("a", "b").unionAll(ties.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{name}-ties")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("label")), f"{name}-labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        closer = saved(closer, f"{name}-closer")
        jump = closer.select(F.col("id").alias("label"), F.col("label").alias("further"))
        moved = saved(closer.join(jump, "label").select("id", "old", F.least("label", "further").alias("label")), f"{name}-labels")
        labels = moved.drop("old")
        if moved.filter("label != old").isEmpty():
            return labels


@F.pandas_udf(DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal values of two signatures."""
    return pd.Series([np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) for x, y in zip(a, b, strict=True)], dtype=float)


def _tie_clusters(pair: pd.DataFrame) -> pd.DataFrame:
    """Ties between clusters with like signatures in one block of a prefix, or in two."""
    left, right = pair["i"].iloc[0], pair["j"].iloc[0]
    label, block = pair["label"].to_numpy().copy(), pair["block"].to_numpy()
    marks = np.frombuffer(b"".join(pair["signature"]), np.uint8).reshape(len(pair), HASHES)
    ties = []
    for k in np.flatnonzero(block == left):
        others = np.flatnonzero((label != label[k]) & (block == right))
        like = others[(marks[others] == marks[k]).mean(axis=1) >= LEAST_AGREEMENT]
        for other in np.unique(label[like]):
            ties.append((label[k], other))
            label[label == other] = label[k]
    return pd.DataFrame(ties, columns=["a", "b"], dtype=np.int64)


def block_pairs() -> Column:
    """Every pair (``i``, ``j``) of blocks that the row's own ``block`` is in."""
    pair = lambda o: F.struct(F.least(o, F.col("block")).alias("i"), F.greatest(o, F.col("block")).alias("j"))
    return F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair))


def join_clusters(places: DataFrame, marks: DataFrame, clusters: DataFrame) -> DataFrame:
    """``clusters``, joined where texts of one prefix (``places``) have like signatures but different labels."""
    labelled = saved(places.join(clusters, "id", "left").withColumn("label", F.coalesce("label", "id")), "labelled-places")
    spread = labelled.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("least"), F.max("label").alias("most"))
    # Two texts alone have been compared already.
    mixed = spread.filter("n > 2 and least != most").select("prefix", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    texts = labelled.join(mixed, "prefix").join(marks, "id").withColumn("block", F.pmod(F.hash("id"), "blocks"))
    pairs = texts.withColumn("_pair", block_pairs()).select("prefix", "_pair.i", "_pair.j", "block", "label", "signature")
    found = saved(pairs.groupBy("prefix", "i", "j").applyInPandas(_tie_clusters, "a long, b long"), "cluster-ties")
    joined = components(found, "clusters").select(F.col("id").alias("label"), F.col("label").alias("joined"))
    every = clusters.select("id", "label").unionByName(joined.select(F.col("label").alias("id"), "label")).distinct()
    return saved(every.join(joined, "label", "left").select("id", F.coalesce("joined", "label").alias("label")), "joined-clusters")


def candidate_clusters(signed: DataFrame) -> DataFrame:
    """Clusters (``id``, ``label``) that hold every two texts with a common prefix and like signatures."""
    places = signed.filter("size > 0").select("id", F.explode("prefixes").alias("prefix"))
    heads = saved(places.groupBy("prefix").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b != last").drop("last"), "prefix-heads")
    shared = saved(places.join(heads, "prefix").distinct(), "shared-prefixes")
    ties = shared.filter("id != b").select(F.col("id").alias("a"), "b").distinct()
    marks = signed.groupBy("id").agg(F.first("signature").alias("signature"))
    tied = saved(shared.select("id").distinct().join(marks, "id"), "tied-signatures")
    ends = lambda side: tied.select(F.col("id").alias(side), F.col("signature").alias(f"{side}_signature"))
    close = ties.join(ends("a"), "a").join(ends("b"), "b").filter(agreement("a_signature", "b_signature") >= LEAST_AGREEMENT)
    return join_clusters(shared.select("id", "prefix"), tied, components(close, "candidates"))


def _compare(pair: pd.DataFrame) -> pd.DataFrame:
    """Exact links between the texts of one block, or of two."""
    left, right = pair["i"].iloc[0], pair["j"].iloc[0]
    pair = pair.sort_values("id")
    ids, copies, block = pair["id"].to_numpy(), pair["copies"].to_numpy(), pair["block"].to_numpy()
    sets = [shingles(t) for t in pair["text"]]
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    links = np.zeros(len(ids), np.int64)
    label = np.arange(len(ids))
    for k in range(len(ids)):
        if left != right and block[k] != left:
            continue
        mine = np.zeros(len(distinct), np.int32)
        mine[codes[starts[k] : starts[k] + sizes[k]]] = 1
        common = np.add.reduceat(mine[codes], starts)
        linked = common >= THRESHOLD * (sizes + sizes[k] - common) - 1e-9
        linked[k] = False
        if left != right:
            linked &= block == right
            links[linked] += copies[k]
        links[k] += copies[linked].sum()
        group = np.unique(label[np.append(np.flatnonzero(linked), k)])
        label[np.isin(label, group)] = group[0]
    return pd.DataFrame({"id": ids, "links": links, "first": ids[label]})


def text_id() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_classes(docs: DataFrame) -> DataFrame:
    """Every distinct text (``id``) with ``class_id``, ``n_links`` and whether it is the class's ``head``."""
    rows = docs.select("doc_id", text_id().alias("id"))
    groups = saved(rows.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "text-groups")
    signed = saved(docs.select(text_id().alias("id"), "text").mapInPandas(_sign, "id long, size int, signature binary, prefixes array<long>"), "signatures")
    clusters = candidate_clusters(signed)

    sizes = clusters.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = saved(clusters.join(sizes, "label").join(groups.select("id", "doc_id", "copies"), "id").withColumn("block", F.pmod(F.hash("id"), "blocks")), "cluster-members")
    # Texts are fetched by one document of each, so copies stay where they are.  The members grow
    # with the corpus, so the join takes one way at every size.
    wanted = members.select("id", "doc_id", F.col("id").alias("mark")).hint("merge")
    texts = whole_texts(docs, wanted).join(members.drop("doc_id"), "id")
    pairs = texts.withColumn("_pair", block_pairs()).select("label", "_pair.i", "_pair.j", "block", "id", "copies", "text")
    found = saved(pairs.groupBy("label", "i", "j").applyInPandas(_compare, "id long, links long, first long"), "links")
    classes = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    merged = groups.join(classes, "id", "left").join(links, "id", "left").withColumn("label", F.coalesce("label", "id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "id")).alias("first")
    named = merged.join(merged.groupBy("label").agg(first), "label")
    n_links = F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")
    return saved(named.select("id", F.col("first.doc_id").alias("class_id"), n_links, (F.col("id") == F.col("first.id")).alias("head")), "text-classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` (documents of other texts linked to it) of every document."""
    return docs.select("doc_id", text_id().alias("id")).join(text_classes(docs), "id").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, with its own columns."""
    heads = text_classes(docs).filter("head").select(F.col("id").alias("_id"))
    place = F.row_number().over(Window.partitionBy("_id").orderBy(F.col("doc_id").asc_nulls_last()))
    return docs.withColumn("_id", text_id()).join(heads, "_id").withColumn("_place", place).filter("_place = 1").select(*docs.columns)
