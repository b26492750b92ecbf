"""Near-duplicate groups, spelling variants and vector codes against brute force, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from traffic_analytics.llm import set_sketch, spelling, vector_codes

DOCS = "doc_id long, text string"


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def brute_groups(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = {k: least if g == most else g for k, g in group.items()}
    return {i: (i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_linked_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_sketch, "BLOCK", 7)
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(4000)}"
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "one  two", 6: "two one", 7: "one"}
    passage = [word() for _ in range(60)]
    for base in range(25):
        words = [word() for _ in range(draw.choice([20, 90, 200]))] + (passage if base % 2 else [])
        for copy in range(draw.choice([1, 2, 12])):
            changed = list(words)
            for _ in range(copy % 5):
                changed[draw.randrange(len(changed))] = word()
            texts[len(texts) + 1] = " ".join(changed)
    rows = list(texts.items())
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = {r.doc_id: tuple(r) for r in set_sketch.with_kept(set_sketch.link_texts(docs)).collect()}
    assert got == brute_groups(texts)


def test_linked_texts_of_odd_tables(spark):
    assert set_sketch.link_texts(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "x y"), (None, None), (4, None)]
    got = Counter(map(tuple, set_sketch.link_texts(spark.createDataFrame(rows, DOCS)).collect()))
    assert got == Counter([(None, 2, 3), (3, 2, 3), (3, 2, 3), (None, 1, None), (None, 0, None), (4, 0, 4)])


def test_sketches_merge_and_estimate():
    draw = np.random.default_rng(1)
    items = draw.integers(0, 1 << 63, 3000).astype(np.uint64) * np.uint64(2)
    a, b = items[:2000], items[200:2100]
    assert (set_sketch.sketch(np.union1d(a, b)) == np.maximum(set_sketch.sketch(a), set_sketch.sketch(b))).all()

    def similar(a, b, at):
        x, y = set_sketch.sketch(a), set_sketch.sketch(b)
        return bool(set_sketch.likely_similar((x > y).sum(), (x < y).sum(), len(a), len(b), at))

    # The similarity is 1800 / 2100, or 0.857.
    assert similar(a, b, 0.79) and not similar(a, b, 0.92) and not similar(items[:1000], items[900:1900], 0.2)


def edits(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(counts):
    near = {w: [v for v in counts if edits(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spelling_variants_match_brute_force(spark):
    draw = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choice("abé") for _ in range(draw.choice([6, 7, 8])))
        counts[word] = draw.choice([5, 6, 30, 31, 200, 1200])
    counts |= {"zzzzzz": 5, "zzzzzzz": 25, "zzzzzzzz": 125, "ÀÀÀÀÀÀÀ": 9, "x" * 3000: 5, "x" * 3001: 40}
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)]
    texts[0] = texts[0].replace("z", "Z").replace(" ", "_1\n") + " rarely rarely short"
    rows = [(t,) for t in [*texts, None, "", "123"]]
    got = {r.word: tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert got == brute_variants(counts)
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def brute_codes(rows, parts, entries, rounds):
    kept = sorted((i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows)
    length = len(kept[0][1]) // parts
    cut = {i: [v[p * length : (p + 1) * length] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            found = [[] for _ in book]
            for vector in cut.values():
                found[nearest(vector[p], book)].append(vector[p])
            books[p] = [[sum(c) // len(f) for c in zip(*f, strict=True)] if f else book[e] for e, f in enumerate(found)]
    codes = {}
    for i, vector in cut.items():
        index = [nearest(part, book) for part, book in zip(vector, books, strict=True)]
        codes[i] = (bytes(index).hex(), sum(far(part, book[e]) for part, book, e in zip(vector, books, index, strict=True)))
    return codes, sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


@pytest.mark.parametrize("spread", [0.02, 0.5, 300.0])
def test_vector_codes_match_brute_force(spark, spread):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.normal(0, spread, 12).astype(np.float32)], int(i) % 3 if i % 5 else None) for i in range(300)]
    rows += [(900 + i, rows[i][1], 7) for i in range(20)]
    odd = [(-1, None, 1), (-2, [None] * 12, 1), (-3, [float("nan")] * 12, 1), (-4, [float("-inf")] + [0.0] * 11, 1), (-5, [], 1), (1000, [0.0] * 8, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    coded, books = vector_codes.compress_vectors(vectors, parts=4, entries=16)
    got = {r.vec_id: r for r in vector_codes.with_group_error(coded).collect()}
    expected, digest = brute_codes(rows, 4, 16, 2)
    assert {i: (r.code, r.error) for i, r in got.items()} == expected and vector_codes.codebook_digest(books) == digest
    sums = Counter()
    for i, _, label in rows:
        sums[label] += expected[i][1]
    assert all(r.label_error == sums[r.label] for r in got.values())
    restored = vector_codes.decode(got[7].code, books)
    assert ((restored - np.floor(256 * np.array(rows[7][1]))) ** 2).sum() == got[7].error


def test_vector_codes_of_an_empty_table(spark):
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert vector_codes.with_group_error(coded).count() == 0
