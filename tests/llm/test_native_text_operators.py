"""Text operators built from column expressions, against plain Python on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from traffic_analytics.llm import decontamination, line_dedup, near_duplicates, quality_rules, source_mix, url_filter
from traffic_analytics.llm.tables import saved

BLANK = re.compile(r"[\x20\x09-\x0D]+")
PROSE = "the cat and the dog went to the lake in the morning, as it was warm for the time of year"
TEXTS = [
    None, "", " \n\t ", "one", PROSE, PROSE + "\n" + PROSE, "a b a b a b a b", "x\u00a0y  \u00c9t\u00e9\n\n\u00e9t\u00e9 # $ <b>",
    "\n".join(["same line here"] * 5 + ["other"]), "w " * 3000, " ".join(str(i % 97) for i in range(5000)), "THE " * 60,
]


def words(text):
    return [w for w in BLANK.split(text or "") if w]


def repeated(ws):
    windows = Counter(zip(ws, ws[1:], ws[2:], strict=False))
    return len({i + j for i in range(len(ws) - 2) if windows[tuple(ws[i : i + 3])] > 1 for j in range(3)})


def test_text_counts_match_plain_python(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)] + [(3, "one", "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _words int")
    got = quality_rules.with_text_counts(docs.withColumnRenamed("_words", "extra")).collect()
    assert len(got) == len(rows)
    for r in got:
        ws, lines = words(r.text), [x for x in (r.text or "").split("\n") if words(x)]
        want = (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), repeated(ws))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_prose_is_kept_and_noise_rejected(spark):
    plain = PROSE.split()
    prose = " ".join(plain[(i * i + i // 7) % len(plain)] for i in range(160))
    noise = " ".join(f"{w}{i}$$$" for i, w in enumerate(prose.split()))
    docs = spark.createDataFrame([(1, prose, "en"), (2, noise, "en"), (3, None, None), (4, prose, "en")], "doc_id long, text string, lang string")
    references = quality_rules.language_references(saved(quality_rules.with_text_counts(docs.filter("doc_id = 1")), "counts"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, references).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: True}
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_languages_are_judged_by_their_own_reference(spark):
    mixed = lambda text: " ".join(random.Random(4).choices(text.split(), k=160))
    english, russian = mixed(PROSE), mixed("кот и пёс пошли к озеру утром, потому что было тепло для этого времени года")
    noise = " ".join(f"{w}{i}$$$" for i, w in enumerate(english.split()))  # made up for the test
    rows = [(1, english, "en"), (2, noise, "en"), (3, noise, "ru"), (4, noise, None), (5, russian, None), (6, noise, "xx"), (7, english, None)]
    rows += [(i, russian, "ru") for i in range(10, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality_rules.language_references(saved(quality_rules.with_text_counts(docs.filter("doc_id = 1 or doc_id >= 10")), "counts"))
    assert set(references) == {"en", "ru"}
    kept = {r.doc_id for r in quality_rules.judge_documents(docs, references).filter("kept").collect()}
    assert kept == {1, 5, 6, 7, *range(10, 20)}


def test_contamination_matches_plain_python(spark):
    item = "Alpha beta-gamma delta; epsilon zeta eta theta iota kappa lambda mu \u00c9nu"
    bench = [("a", item), ("b", "short one"), ("c", None), ("d", "--"), ("a", item), (None, "qq rr")]
    docs = [None, "", "beta gamma", "x " + item.upper().replace("\u00c9", "\u00c9") + " y " + item, "a short, ONE short one", item[:40], "qq rr", "x" * 10]
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    b = spark.createDataFrame(bench, "item_id string, text string")
    d = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)] + [(3, docs[3], 1)], "doc_id long, text string, items int")
    got = decontamination.with_contamination(d, b).collect()
    assert len(got) == len(docs) + 1
    for r in got:
        ws, hit, items = split(docs[r.doc_id]), set(), set()
        for name, text in bench:
            it = split(text)
            for k in range(max(1, len(it) - 9)) if it else []:
                window = it[k : k + 10]
                for s in range(len(ws) - len(window) + 1):
                    if ws[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        items |= {name} - {None}
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(ws), len(hit), items)
        assert r.contaminated == bool(hit)
    assert {r.doc_id for r in decontamination.remove_contaminated(d, b).collect()} == {0, 1, 2, 5, 7}
    assert decontamination.remove_contaminated(d, b.limit(0)).count() == len(docs) + 1


def test_blocks_of_windows_give_the_same_hits(spark, monkeypatch):
    b = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(14))) for i in range(4)], "item_id long, text string")
    d = b.withColumnRenamed("item_id", "doc_id")
    whole = decontamination.with_contamination(d, b).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 7)
    assert decontamination.with_contamination(d, b).orderBy("doc_id").collect() == whole
    assert all(r.n_hit == 14 for r in whole)


def test_cascade_is_exact_for_every_known_host(spark):
    hosts = [f"h{i}.example" for i in range(3000)] + [None, ""]
    universe = spark.createDataFrame([(h,) for h in hosts], "key string")
    listed = universe.filter(F.col("key").endswith("7.example"))
    cascade = url_filter.build_cascade(listed, universe)
    assert len(cascade) > 1
    got = universe.select("key", url_filter.is_listed(F.col("key"), cascade).alias("y")).filter("key is not null").collect()
    assert all(r.y == r.key.endswith("7.example") for r in got)
    assert url_filter.build_cascade(universe.limit(0), universe) == []


def test_longest_rule_decides(spark):
    rules = (("block", "net/"), ("allow", "example.net/en/"))
    urls = {
        "http://a.net/x": ("net/", "block"), "HTTP://B.Example.NET/en/1?q": ("example.net/en/", "allow"), "http://notexample.net/en/": ("net/", "block"),
        "x": (None, "allow"), None: (None, "allow"), "http://bad.org/": (None, "block"), "s://planet/": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    got = url_filter.judge_urls(pages, rules, spark.createDataFrame([("bad.org",)], "key string")).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == urls


def test_targets_share_what_limited_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 300), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # a is limited to 30, c to 0; b (weight 2) and the null source (weight 5) share the other 780.
    assert got["a"] == pytest.approx(30) and got["c"] == 0
    assert got["b"] == pytest.approx(780 * 2 / 7) and got[None] == pytest.approx(780 * 5 / 7)


def test_mix_meets_targets_and_repeats_exactly(spark):
    rows = [(i, ["a", "b", None][i % 3], 1 + i * 7919 % 400) for i in range(900)] + [(None, "a", 50)] * 40 + [(1, "b", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = source_mix.with_copies(docs).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 3).all()
    by = got.assign(taken=got.copies * got["size"]).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by.taken - by.target).abs().max() <= 200
    again = source_mix.with_copies(docs.repartition(5)).toPandas()
    key = ["source", "doc_id", "size", "copies"]
    assert got[key].sort_values(key).astype(str).values.tolist() == again[key].sort_values(key).astype(str).values.tolist()
    assert source_mix.with_copies(docs.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark):
    draw = random.Random(8)
    # Made-up sources in which one document holds a large part of all words.
    rows = [(100 * s + i, f"s{s:02d}", 5000 if i == 0 else draw.randrange(20, 400)) for s in range(12) for i in range(20)]
    got = source_mix.with_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    for _, own in got.groupby("source"):
        assert own.copies.between(0, 3).all() and abs((own.copies * own["size"]).sum() - own.target.iloc[0]) <= own["size"].median() / 2


def test_stages_leave_clashing_columns_alone(spark):
    names = ["n_words", "kept", "base_failed", "unit", "rows", "target", "copy", "copies", "source_size", "items", "size", "label", "runs"]
    plain = PROSE.split()
    text = lambda k: " ".join(plain[(i * i + i // (7 + k)) % len(plain)] for i in range(160))
    rows = [(i, text(i), "en", "x", *[-777 - n for n in range(len(names))]) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    bench = spark.createDataFrame([("q", "no such words here")], "item_id string, text string")
    stages = [quality_rules.keep_good_documents, line_dedup.remove_repeated_lines, near_duplicates.keep_one_of_each, lambda d: decontamination.remove_contaminated(d, bench)]
    for stage in stages:
        kept = stage(docs)
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and not kept.isEmpty()
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "_copy"] and mixed.drop("_copy").distinct().exceptAll(docs).isEmpty()


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5), (2, None, "x", 5), (3, "d e", None, 5)], "doc_id long, text string, source string, size int")
    got = source_mix.mix_sources(docs)
    assert got.columns == ["doc_id", "text", "source", "size", "copy"]
    assert {r.doc_id for r in got.collect()} <= {1, 3}
