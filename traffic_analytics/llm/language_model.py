"""Language-model scoring by prediction by partial matching (PPM) over bytes.

The model predicts each byte from up to ``ORDER`` bytes before it.  A byte unseen in the
longest known context escapes to the next shorter one, in which the bytes that the longer
context would have predicted are excluded.  Escapes have the weight of the number of
distinct bytes seen in the context.  A pretrained model is static, so the whole walk
reduces to two looked-up numbers per context length: the log probability of a byte in its
context, and the cost of leaving a context.

The model keeps every byte string of the training documents, so it grows with them.  It is
split by the last ``SHARED`` bytes of the context: a part and the table of short strings hold
all that the walk from any of its strings can meet.  Each part scores the distinct strings of
all documents once.  Documents then look their strings up: the most frequent ones in a table
that travels to the executors, all others by a join.

Texts are read as their words: A-Z in lower case, one blank after each word, then an end
mark.  A smoothed word-frequency model is scored beside it as a base line.  The most
frequent words' counts travel with the model; all others are joined by word.

Defined cases: null and blank texts are just an end mark; repeated rows each get their row;
an empty training set predicts all bytes alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import saved

ORDER = 5
#: Context bytes that strings of one part of the model have in common.
SHARED = 3
#: Byte strings in one part of the model.
PART_STRINGS = 500_000
#: About 25 MB in each Python worker.
FREQUENT_STRINGS = 1 << 20
#: About 15 MB in each Python worker.
FREQUENT_WORDS = 100_000
#: Never part of UTF-8 text: ends every text and fills the context before its first byte.
EDGE = b"\xff"
#: Bytes coded at once.
CHUNK = 1 << 20


def read_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def byte_strings(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` + 1 bytes at each byte of the streams as one number, and where each stream starts."""
    pad = EDGE * ORDER
    data = np.frombuffer(pad + pad.join(s + EDGE for s in streams), np.uint8)
    code = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        code = (code << np.uint64(8)) | data[i : i + len(code)]
    lengths = np.array([len(s) + 1 for s in streams])
    starts = np.concatenate([[0], np.cumsum(lengths + ORDER)[:-1]]).astype(np.int64)
    real = np.ones(len(code), bool)
    for i in range(ORDER):  # codes that end in the filling before a stream
        real[starts[1:] - 1 - i] = False
    return code[real], np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def _chunks(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    rows, words, size = [], [], 0
    for row, text in enumerate(texts):
        own = read_words(text)
        rows.append(row)
        words.append(own)
        size += len(text or "") + 1
        if size >= CHUNK:
            yield rows, words
            rows, words, size = [], [], 0
    if rows:
        yield rows, words


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts: ``n`` in training documents of words (null: end marks) and byte strings, ``uses`` of strings in all."""
    seen: Counter = Counter()
    codes, counts, uses = [], [], []

    def flush():
        n = list(seen.values())
        words = pd.DataFrame({"word": list(seen.keys()), "code": pd.array([None] * len(n), "Int64"), "n": n, "uses": n})
        seen.clear()
        distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
        sums = {name: np.bincount(place, np.concatenate(own)).astype(np.int64) for name, own in (("n", counts), ("uses", uses))}
        for own in (codes, counts, uses):
            own.clear()
        return words, pd.DataFrame({"word": None, "code": distinct.astype(np.int64), **sums})

    for batch in batches:
        for training, part in batch.groupby("training"):
            for _, words in _chunks(part["text"]):
                if training:
                    for own in words:
                        seen.update(own)
                    seen[None] += len(words)
                distinct, n = np.unique(byte_strings([b" ".join(w) for w in words])[0], return_counts=True)
                codes.append(distinct)
                counts.append(n * int(training))
                uses.append(n)
                if len(seen) > 500_000 or sum(map(len, codes)) > 2_000_000:
                    yield from flush()
    if codes:
        yield from flush()


class Trie:
    """Byte strings and contexts of each length with their log10 numbers."""

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]]):
        self.strings, self.contexts = [], []
        below = None
        for order, (code, n) in enumerate(grams):
            place = np.argsort(code)
            code, n = code[place], n[place].astype(float)
            context, at, kinds = np.unique(code >> np.uint64(8), return_inverse=True, return_counts=True)
            total = np.bincount(at, n, len(context)) + kinds
            if order == 0:
                shorter, left = 1.0, np.full(len(context), 256.0) - kinds
            else:
                mask = np.uint64((1 << 8 * order) - 1)
                known, known_n, known_context, known_total = below
                shorter = known_total[np.searchsorted(known_context, context & (mask >> np.uint64(8)))]
                left = shorter - np.bincount(at, known_n[np.searchsorted(known, code & mask)], len(context))
            leave = np.log10(kinds / total) + np.log10(shorter) - np.log10(np.maximum(left, 1))
            self.strings.append(Lookup(code, np.log10(n / total[at])))
            self.contexts.append(Lookup(context, leave))
            below = code, n, context, total

    def score(self, code: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each byte string."""
        out = np.zeros(len(code)) if self.strings else np.full(len(code), -np.log10(257))
        todo = np.arange(len(code))
        for order in range(len(self.strings) - 1, -1, -1):
            own = code[todo] & np.uint64((1 << 8 * (order + 1)) - 1)
            found, value = self.strings[order].get(own)
            out[todo] += value
            todo, own = todo[~found], own[~found]
            out[todo] += self.contexts[order].get(own >> np.uint64(8))[1]
        return out


class Lookup:
    """A hash table with one slot per hash: the last key of a slot holds it, the others are searched in order."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length()))
        self.keys = np.full(1 << int(64 - self.shift), 2**64 - 1, np.uint64)
        self.values = np.zeros(len(self.keys), np.float32)
        slot = self._slot(keys)
        self.keys[slot], self.values[slot] = keys, values
        rest = self.keys[slot] != keys
        place = np.argsort(keys[rest])
        self.more, self.more_values = keys[rest][place], values[rest][place]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value or 0."""
        slot = self._slot(keys)
        found = self.keys[slot] == keys
        value = np.where(found, self.values[slot], 0)
        if len(self.more):
            miss = np.flatnonzero(~found)
            place = np.minimum(np.searchsorted(self.more, keys[miss]), len(self.more) - 1)
            hit = self.more[place] == keys[miss]
            found[miss[hit]], value[miss[hit]] = True, self.more_values[place[hit]]
        return found, value


def _most_frequent(table: DataFrame, n: str, limit: int) -> Column:
    """Holds for the rows with the largest ``n``: at most ``limit`` of them."""
    step = F.floor(F.log2(n) * 8)
    sizes = table.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    over = sizes[sizes["count"].cumsum() > limit]
    return step > (int(over["step"].max()) if len(over) else -1)


def string_scores(strings: DataFrame) -> DataFrame:
    """``code``, ``uses`` and log10 probability (``value``) of byte strings, from their counts ``n`` in training."""
    cut = lambda k: F.struct(F.lit(k).alias("order"), F.col("code").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("code"))
    shorter = strings.filter("n > 0").select(F.explode(F.array(*map(cut, range(ORDER)))).alias("g"), "n")
    grams = shorter.groupBy("g.order", "g.code").agg(F.sum("n").alias("n")).withColumn("uses", F.lit(0).cast("long"))
    grams = saved(grams.unionByName(strings.select(F.lit(ORDER).alias("order"), "code", "n", "uses")), "byte-strings")
    short = grams.filter(F.col("order") < SHARED).toPandas()
    base = strings.sparkSession.sparkContext.broadcast([(g["code"].to_numpy(np.uint64), g["n"].to_numpy()) for _, g in short.groupby("order")])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat([pd.DataFrame({"order": [], "code": [], "n": [], "uses": []}, dtype=np.int64), *batches])
        known = part[part["n"] > 0].groupby("order")
        trie = Trie(base.value + [(g["code"].to_numpy(np.uint64), g["n"].to_numpy()) for _, g in known])
        asked = part[part["order"] == ORDER]
        yield pd.DataFrame({"code": asked["code"], "uses": asked["uses"], "value": trie.score(asked["code"].to_numpy(np.uint64))})

    longer = grams.filter(F.col("order") >= SHARED)
    context = F.shiftright("code", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    parts = longer.repartition(1 + longer.count() // PART_STRINGS, context)
    return saved(parts.mapInPandas(score, "code long, uses long, value double"), "string-scores")


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document with a model of those for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.
    """
    spark = docs.sparkSession
    partial = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInPandas(_count_batches, "word binary, code long, n long, uses long")
    counts = saved(partial.groupBy("word", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "token-counts")
    tokens = counts.filter("code is null")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    values = string_scores(counts.filter("code is not null").select("code", "n", "uses"))
    often = _most_frequent(values, "uses", FREQUENT_STRINGS)
    top = values.filter(often).toArrow().sort_by("uses")
    strings = spark.sparkContext.broadcast(Lookup(top["code"].to_numpy().astype(np.uint64), top["value"].to_numpy()))
    words = tokens.filter("word is not null")
    frequent = _most_frequent(words, "n", FREQUENT_WORDS)
    ends = tokens.filter("word is null").first()
    top = words.filter(frequent).select("word", "n").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(map(bytes, top["word"]), top["n"].tolist(), strict=True)) | {None: ends.n if ends else 0})
    log_all = float(np.log10(total + distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, table = strings.value, known.value
        logs = {w: float(np.log10(n + 1)) for w, n in table.items()}
        for batch in batches:
            for rows, words in _chunks(batch["text"]):
                code, starts = byte_strings([b" ".join(w) for w in words])
                found, value = model.get(code)
                rare = np.flatnonzero(~found)
                lengths = np.array([len(w) + 1 for w in words])
                common = [[x for x in map(logs.get, own) if x is not None] for own in words]
                n_common = np.array([len(x) for x in common])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[rows].array,
                    "n_tokens": lengths,
                    "n_known": n_common + (table[None] > 0),
                    "base": np.array([sum(x) for x in common]) + logs[None] - log_all * lengths,
                    "score": np.add.reduceat(value.astype(float), starts),
                    "words": pd.Series([[w for w in own if w not in logs] if n < len(own) else [] for own, n in zip(words, n_common, strict=True)], dtype=object),
                    "codes": pd.Series(np.split(code[rare].astype(np.int64), np.searchsorted(rare, starts[1:])), dtype=object),
                })

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_tokens long, n_known long, base double, score double, words array<binary>, codes array<long>"
    scored = docs.select("doc_id", "text").mapInPandas(score, schema)
    parts = saved(scored.withColumn("row", F.monotonically_increasing_id()), "score-parts")
    # What the tables that travel don't hold is looked up by joins.
    rare_words = words.filter(~frequent).select("word", F.log10(F.col("n") + 1).alias("log"))
    more_words = parts.select("row", F.explode("words").alias("word")).join(rare_words, "word")
    more_words = more_words.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum("log").alias("more_base"))
    more_strings = parts.select("row", F.explode("codes").alias("code")).join(values.filter(~often).select("code", "value"), "code")
    more_strings = more_strings.groupBy("row").agg(F.sum("value").alias("more_score"))
    whole = parts.drop("words", "codes").join(more_words, "row", "left").join(more_strings, "row", "left")
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return whole.select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score"),
    )
