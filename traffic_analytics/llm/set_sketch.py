"""Near-duplicate groups from SetSketch registers.

Texts are sets of four-word shingles.  Two are linked if their Jaccard similarity is 0.8 or
more; a group is everything that links connect.

1. Each text becomes a sketch of 512 one-byte registers.  A register holds the least of
   exponentially distributed hash values, truncated and on an exponential scale, so the sketch
   of a union is the greater value of each register, and similar sets have most registers equal.
2. Each eight registers are a band.  Texts with an equal band meet in its bucket; of two texts at
   the threshold, all but 3 in a million pairs meet.
3. A text is tied to the leaders of a few of its buckets.  The similarity of two sketches is
   estimated from how many registers are greater, less and equal, by maximum likelihood with the
   known set sizes.  Ties well below the threshold are dropped, the others form clusters.  Buckets
   that hold several clusters compare the sketches across them, so no tie is missed.
4. Links are confirmed on whole shingle sets: first those of the ties, then, in each cluster, every
   text that these leave outside the main group is compared with all others.  Large clusters are
   cut into blocks.

Sets that are equal are one text throughout, so exact copies cost nothing.  No step lists all pairs
of a group, and a group's rows are never gathered in one task.

Defined cases: only A-Z count as lower case; a text of fewer than four words is one shingle; null
and empty texts have none and are linked with nothing; repeated rows are copies.  A group is named
by its smallest ``doc_id``, null if all are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from traffic_analytics.llm.near_duplicates import components
from traffic_analytics.llm.tables import look_up, saved, whole_texts

SHINGLE = 4
#: Linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
REGISTERS = 512
BAND = 8
#: Base of the register scale, and rate of the hash values.  Sets of up to ten million shingles fit.
BASE, RATE = 1.08, 20.0
#: Sketches count as similar from four standard deviations below the threshold.
LEAST = PERCENT / 100 - 4 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Bucket leaders that a text is tied to at first.
TIES = 2
#: Texts of a bucket or cluster that one task compares with others.
BLOCK = 1000

_random = np.random.default_rng(31)
FACTORS = _random.integers(1, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all runs of four words, ascending."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(len(one) - SHINGLE + 1, 1), np.uint64)
    for i in range(min(SHINGLE, len(one))):
        runs = (runs ^ one[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def registers(least: np.ndarray) -> np.ndarray:
    """Register values of the least 32-bit hashes of a set."""
    values = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch(items: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 128):
        np.minimum(least, (short[k : k + 128, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return registers(least)


def likely_similar(greater: np.ndarray, less: np.ndarray, a: np.ndarray, b: np.ndarray, at: float = LEAST) -> np.ndarray:
    """Whether the most likely Jaccard similarity is ``at`` or more.

    ``greater`` and ``less`` count registers where the first set's value is above or below the
    other's; ``a`` and ``b`` are the set sizes.  The likelihood has one peak, so its slope at
    ``at`` tells on which side the peak lies.
    """
    u, v = a / (a + b), b / (a + b)
    only_a, only_b = u - v * at, v - u * at  # shares of the union at this similarity
    possible = (only_a > 0) & (only_b > 0)
    step = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * step) / np.log(BASE)
    slope = lambda x: step / (1 - x * step) / np.log(BASE)
    x, y = np.where(possible, only_a, 0.5), np.where(possible, only_b, 0.5)
    equal = REGISTERS - greater - less
    rise = equal * (v * slope(x) + u * slope(y)) / (1 - chance(x) - chance(y))
    return possible & (rise >= greater * v * slope(x) / chance(x) + less * u * slope(y) / chance(y))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield batch.drop(columns="text").assign(
            size=[len(s) for s in sets],
            same=[xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            bands=[sketch(s).view(np.int64) for s in sets],
        )


def _bytes(bands: pd.Series) -> np.ndarray:
    return np.stack(bands.to_numpy()).astype(np.int64).view(np.uint8).reshape(len(bands), REGISTERS)


@F.pandas_udf(BooleanType())
def alike(a: pd.Series, a_size: pd.Series, b: pd.Series, b_size: pd.Series) -> pd.Series:
    """Whether two sketches are likely to be of linked sets."""
    left, right = _bytes(a), _bytes(b)
    return pd.Series(likely_similar((left > right).sum(axis=1), (left < right).sum(axis=1), a_size.to_numpy(), b_size.to_numpy()))


def linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (a + b - common)


@F.pandas_udf(BooleanType())
def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the shingle sets of two texts are linked."""
    found = []
    for one, other in zip(map(shingles, a), map(shingles, b), strict=True):
        found.append(linked(len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other)))
    return pd.Series(found, dtype=bool)


def _ends(ties: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """``ties`` with the named columns of the texts ``a`` and ``b``, as ``a_size`` and so on."""
    for end in ("a", "b"):
        ties = ties.join(texts.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
    return ties


def bucket_places(texts: DataFrame) -> DataFrame:
    """``id``, ``bucket`` and ``leader`` for all buckets with several texts.

    The leader has the smallest id after mixing with the bucket's number, so that each bucket
    of a large group has another one.
    """
    places = texts.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    mixed = F.xxhash64("bucket", "id")
    found = places.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.min(mixed).alias("first"))
    shared = saved(found.filter("least != most").select("bucket", "first"), "shared-buckets")
    met = saved(places.join(shared, "bucket"), "bucket-places")
    leaders = met.filter(mixed == F.col("first")).select("bucket", F.col("id").alias("leader"))
    return saved(met.join(leaders, "bucket").select("id", "bucket", "leader"), "bucket-leaders")


def first_ties(places: DataFrame) -> DataFrame:
    """Up to two ties (``a``, ``b``) of each text with bucket leaders."""
    order = F.struct(F.xxhash64("id", "leader"), F.col("leader").alias("b"))
    some = F.slice(F.array_sort(F.collect_set(order)), 1, TIES)
    chosen = places.filter("id != leader").groupBy("id").agg(some.alias("some"))
    return chosen.select(F.col("id").alias("a"), F.explode("some.b").alias("b"))


def _blocks(column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(column) - 1))


def _compare_sketches(group: pd.DataFrame) -> pd.DataFrame:
    """Ties between clusters with similar sketches in one block of a bucket, or in two."""
    left, right = group["i"].iloc[0], group["j"].iloc[0]
    label, block, size = group["label"].to_numpy().copy(), group["block"].to_numpy(), group["size"].to_numpy()
    marks, ties = _bytes(group["bands"]), []
    for k in np.flatnonzero(block == left):
        others = np.flatnonzero((label != label[k]) & (block == right))
        near = likely_similar((marks[k] > marks[others]).sum(axis=1), (marks[k] < marks[others]).sum(axis=1), size[k], size[others])
        for other in np.unique(label[others[near]]):
            ties.append((label[k], other))
            label[label == other] = label[k]
    return pd.DataFrame(ties, columns=["a", "b"], dtype=np.int64)


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``; texts without one are their own."""
    return rows.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))


def merged(labels: DataFrame, ties: DataFrame, name: str) -> DataFrame:
    """``labels`` after joining the labels that ``ties`` connect."""
    joined = components(ties, name).withColumnRenamed("label", "joined")
    every = labels.unionByName(joined.select("id", F.col("id").alias("label"))).groupBy("id").agg(F.min("label").alias("label"))
    joined = joined.withColumnRenamed("id", "label")
    return saved(every.join(joined, "label", "left").select("id", F.coalesce("joined", "label").alias("label")), name)


def candidate_clusters(texts: DataFrame, places: DataFrame, ties: DataFrame) -> DataFrame:
    """Clusters (``id``, ``label``) holding every two texts of one bucket with similar sketches."""
    labels = components(ties, "similar-sketches")
    labelled = saved(with_labels(places.select("id", "bucket"), labels), "labelled-places")
    spread = labelled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("least"), F.max("label").alias("most"))
    mixed = spread.filter("least != most").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = labelled.join(mixed, "bucket").join(texts.select("id", "size", "bands"), "id").withColumn("block", F.pmod(F.hash("id"), "blocks"))
    other = rows.withColumn("other", _blocks("blocks"))
    pairs = other.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "label", "size", "bands")
    found = saved(pairs.groupBy("bucket", "i", "j").applyInPandas(_compare_sketches, "a long, b long"), "bucket-ties")
    return merged(labels, found, "candidate-clusters")


def _compare_texts(group: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between a block of texts left outside (``asks``) and a block of their cluster."""
    label, asks = group["label"].to_numpy().copy(), group["asks"].to_numpy()
    sets = [shingles(t) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    ties = []
    for k in np.flatnonzero(asks):
        mine = np.zeros(len(distinct), np.int32)
        mine[codes[starts[k] : starts[k] + sizes[k]]] = 1
        near = linked(np.add.reduceat(mine[codes], starts), sizes, sizes[k]) & (label != label[k])
        for other in np.unique(label[near]):
            ties.append((label[k], other))
            label[label == other] = label[k]
    return pd.DataFrame(ties, columns=["a", "b"], dtype=np.int64)


def confirmed_groups(texts: DataFrame, clusters: DataFrame, ties: DataFrame) -> DataFrame:
    """Groups (``id``, ``label``) that links between whole shingle sets connect."""
    sure = saved(_ends(ties, texts, "text").filter(confirmed("a_text", "b_text")).select("a", "b"), "confirmed-ties")
    labels = components(sure, "confirmed-groups")
    members = saved(with_labels(clusters.withColumnRenamed("label", "cluster"), labels), "cluster-members")
    parts = members.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main")).filter("n > main.n")
    count = lambda n: F.ceil(n / BLOCK).cast("int")
    open_ones = whole.select("cluster", F.col("main.label").alias("main"), count(F.col("n")).alias("blocks"), count(F.col("n") - F.col("main.n")).alias("askers"))
    rows = members.join(open_ones, "cluster").join(texts.select("id", "text"), "id")
    asking = rows.filter("label != main").withColumn("i", F.pmod(F.hash("id"), "askers")).withColumn("j", _blocks("blocks"))
    asked = rows.withColumn("j", F.pmod(F.hash("id"), "blocks")).withColumn("i", _blocks("askers"))
    columns = ["cluster", "i", "j", "label", "text"]
    pairs = asking.select(*columns, F.lit(True).alias("asks")).unionByName(asked.select(*columns, F.lit(False).alias("asks")))
    found = saved(pairs.groupBy("cluster", "i", "j").applyInPandas(_compare_texts, "a long, b long"), "confirmed-links")
    return merged(labels, found, "linked-texts")


def link_texts(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` that links reach)."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, id long, mark long, size long, same binary, bands array<long>"
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("id"), F.xxhash64("text").alias("mark"), "text")
    signed = saved(rows.mapInPandas(_sketch, schema), "sketches")
    sets = signed.filter("size > 0").groupBy("same").agg(F.min("id").alias("id"), F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"))
    sets = saved(sets, "distinct-sets")
    texts = saved(signed.select("id", "doc_id", "mark", "size", "bands").join(sets.select("id"), "id"), "distinct-sketches")

    places = bucket_places(texts)
    ties = _ends(first_ties(places), texts, "bands", "size").filter(alike("a_bands", "a_size", "b_bands", "b_size"))
    ties = saved(ties.select("a", "b"), "sketch-ties")
    clusters = candidate_clusters(texts, places, ties)
    near = saved(whole_texts(docs, texts.select("id", "doc_id", "mark").join(clusters.select("id"), "id")), "clustered-texts")
    groups = confirmed_groups(near, clusters, ties)

    named = saved(with_labels(sets, groups), "named-sets")
    first = named.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    ids = saved(named.join(first, "label").select("same", "component_id", "copies"), "component-ids")
    rows = signed.select("doc_id", F.col("size").alias("n_shingles"), "same")
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return look_up(rows.filter("n_shingles > 0"), ids, "same", "copies").drop("same").unionByName(alone)


def with_kept(linked_docs: DataFrame) -> DataFrame:
    """Add ``kept``: whether the document names its group."""
    return linked_docs.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
