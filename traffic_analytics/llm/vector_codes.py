"""Product quantisation of integer-scaled vectors, with memoised grid cells.

A vector is scaled, rounded down to integers and cut into equal parts.  Each part position
has a codebook of up to 256 entries, and a vector's code names the nearest entry of every
part.  The codebooks start from the vectors with the smallest ids and are improved by a fixed
number of rounds of assigning and averaging, all in integers, so every run gives the same
codes on any number of tasks.

To find the nearest entry, space is cut into boxes (cells).  For a cell met for the first
time, an entry is kept unless another one is nearer to the whole box: its greatest distance
is below the first one's least.  The kept entries are remembered, and the parts that fall in
the cell are compared with those alone.  The result equals a search of the whole codebook.

Only sums and counts per entry reach the driver: ``parts`` x ``entries`` rows at most.

Defined cases: vectors that are null, hold null or non-finite components or components beyond
2^20, or are not as long as the first one that can be cut into equal parts, get no row.
Repeated ids are coded each; among equal ids the smaller vector starts a codebook first, and null
ids come last.  With fewer vectors than entries the codebooks are shorter.  An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import look_up, saved
from traffic_analytics.llm.words import strings

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger components could overflow the squared distances.
LARGEST = 2**20
#: Cells that a task remembers before it starts afresh.
MAX_CELLS = 200_000

_mix = np.random.default_rng(13).integers(1, 1 << 62, 4096) | 1


class Codebook:
    """The entries of one part position, and the cells seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = max(1, int(entries.std()))
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """The entries that can be nearest to some point of each cell, in ascending order."""
        keys = [c.tobytes() for c in cells]
        if len(self.cells) > MAX_CELLS:
            self.cells.clear()
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        for start in range(0, len(new), 1024):
            some = new[start : start + 1024]
            low = (cells[some] * self.width)[:, None]
            below, above = low - self.entries, self.entries - (low + self.width - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            for i, kept in zip(some, least <= most.min(axis=1, keepdims=True), strict=True):
                self.cells[keys[i]] = np.flatnonzero(kept)
        return [self.cells[key] for key in keys]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each point; ties go to the lower index."""
        cells = points // self.width
        _, first, place = np.unique(cells @ _mix[: cells.shape[1]], return_index=True, return_inverse=True)
        if (cells[first][place] != cells).any():  # two cells with one hash
            _, first, place = np.unique(cells, axis=0, return_index=True, return_inverse=True)
        listed = self.candidates(cells[first])
        longest = max(map(len, listed))
        table = np.array([np.pad(c, (0, longest - len(c)), mode="edge") for c in listed])[place.ravel()]
        distance = ((points[:, None] - self.entries[table]) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)[:, None]
        return np.take_along_axis(table, best, 1)[:, 0], np.take_along_axis(distance, best, 1)[:, 0]


def _parts(batch: pd.DataFrame, parts: int) -> np.ndarray:
    """The batch's integer vectors as (part, row, component)."""
    return np.stack(batch["vector"].to_numpy()).astype(np.int64).reshape(len(batch), parts, -1).transpose(1, 0, 2)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, length = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [Codebook(b) for b in books]
        sums = np.zeros((parts, entries, length + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch, parts) if len(batch) else ()):
                index, _ = search[part].nearest(points)
                np.add.at(sums[part], index, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pd.DataFrame({"part": part, "entry": entry, "sums": list(sums[part, entry])})

    found = vectors.mapInPandas(add_up, "part int, entry int, sums array<long>")
    totals = found.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(length + 1)])
    books = books.copy()
    for part, entry, *sums, count in totals.collect():
        books[part, entry] = [s // count for s in sums]
    return books


def _encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [Codebook(b) for b in books]
        for batch in batches:
            if len(batch):
                found = [s.nearest(points) for s, points in zip(search, _parts(batch, len(books)), strict=True)]
                codes = np.array([index for index, _ in found], np.uint8).T
                error = np.sum([distance for _, distance in found], axis=0)
                yield batch.drop(columns="vector").assign(code=strings([c.tobytes().hex() for c in codes]).to_numpy(), error=error)

    kept = vectors.drop("vector")
    return vectors.mapInPandas(encode, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, code string, error long")


def integer_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (components times ``scale``, rounded down) of usable rows."""
    number = F.col("embedding")
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))
    kept = vectors.filter((F.size(number) > 0) & (F.size(number) % parts == 0) & F.forall(number, usable))
    return kept.select("vec_id", "label", F.transform(number, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_entries(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """Codebooks (part, entry, component) cut from the vectors with the smallest ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return None
    return np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, with commas between them."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes (``vec_id``, ``label``, ``code`` as hex digits, ``error``) and the codebooks."""
    whole = saved(integer_vectors(vectors, parts), "integer-vectors")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    whole = whole.filter(F.size("vector") == (first[0] if first else 0))
    books = first_entries(whole, parts, entries)
    if books is None:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds):
        books = _improved(whole, books)
    return saved(_encoded(whole, books), "vector-codes"), books


def with_group_error(codes: DataFrame, group: str = "label") -> DataFrame:
    """Add ``label_error``: the error of all rows with an equal ``group``, nulls together."""
    sums = codes.groupBy(group).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    return look_up(codes, saved(sums, "group-errors"), group, "rows")


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The integer vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code), strict=True)])
