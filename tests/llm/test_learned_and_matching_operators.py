"""Dedup, similarity and learned text operators on small made-up texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from traffic_analytics.llm import language_id, language_model, line_dedup, near_duplicates, quality_classifier

DOCS = "doc_id long, text string"


def prose(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def test_later_copies_of_runs_go(spark):
    line = lambda seed, n=20: " ".join(prose(seed, n))
    run = [line(i) for i in range(3)]
    texts = {
        1: [line(10), *run, line(11)], 2: [line(12), *run, line(13)], 3: [run[0], line(14)], 4: [*run], 5: None, 6: [""], 7: [line(15, 70)],
    }
    docs = spark.createDataFrame([(i, t and "\n".join(t)) for i, t in texts.items()], DOCS).withColumn("runs", F.lit(0))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert 4 not in got and got[2] == "\n".join([texts[2][0], texts[2][4]])
    assert all(got[i] == (texts[i] and "\n".join(texts[i])) for i in (1, 3, 5, 7)) and got[6] == ""


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(3)
    pool = [" ".join(prose(100 + i, draw.choice([3, 8, 20, 45, 60]))) for i in range(12)]
    texts = [[draw.choice(pool) for _ in range(draw.randrange(1, 9))] for _ in range(60)]
    seen, expected = set(), {}
    for doc, lines in enumerate(texts):
        gone = set()
        spans = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        for i, j in spans:
            run = tuple(lines[i:j])
            if sum(len(line.split()) for line in run) >= line_dedup.MIN_WORDS:
                if run in seen:
                    gone |= set(range(i, j))
                seen.add(run)
        if len(gone) < len(lines):
            expected[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == expected


def test_similar_texts_match_brute_force(spark):
    rows = []
    for base in range(12):
        words = prose(base, 120)
        for copy in range(4):
            changed = list(words)
            for k in range(copy):
                changed[k * 29 + base] = f"x{copy}{k}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(100, rows[0][1]), (101, None), (102, "few words"), (103, "few words only")]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").split()) else set() for i, t in rows}
    texts = dict(rows)
    for i, a in sets.items():
        near = [j for j, b in sets.items() if texts[i] != texts[j] and a and len(a & b) >= 0.8 * len(a | b)]
        assert got[i].n_links == len(near)
        assert all(got[i].class_id == got[j].class_id for j in near)
    assert got[100].class_id == got[0].class_id and got[102].class_id != got[103].class_id


def test_like_texts_meet_behind_an_unlike_first_text(spark):
    draw = np.random.default_rng(5)
    first, one, two = (bytes(draw.integers(0, 256, near_duplicates.HASHES, np.uint8)) for _ in range(3))
    rows = [(1, first), (2, one), (3, one), (3, one), (4, two), (5, two[:-9] + one[-9:]), (6, one[:-9] + two[-9:])]
    signed = spark.createDataFrame([(i, 9, mark, [7]) for i, mark in rows], "id long, size int, signature binary, prefixes array<long>")
    label = {r.id: r.label for r in near_duplicates.candidate_clusters(signed).collect()}
    assert label[2] == label[3] == label[6] != label[4] == label[5] and 1 not in label.values()


def test_trees_reach_the_target_recall():
    equal = np.random.default_rng(6).random((100_000, near_duplicates.HASHES)) < near_duplicates.THRESHOLD
    met = equal[:, near_duplicates.TREE_VALUES[:, : near_duplicates.prefix_length()]].all(axis=2).any(axis=1)
    assert met.mean() >= near_duplicates.TARGET_RECALL


def test_byte_probabilities_sum_to_one():
    code, _ = language_model.byte_strings([b"the cat the hat", b"", b"that"])
    grams = [np.unique(code & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(language_model.ORDER + 1)]
    trie = language_model.Trie(grams)
    for context in (b"e cat", b"zzzzz", b"\xff\xff\xffth"):
        start = int.from_bytes(context, "big") << 8
        logs = trie.score(np.arange(start, start + 256, dtype=np.uint64))
        assert (10**logs).sum() == pytest.approx(1, abs=1e-4)


def test_scores_use_every_string_of_the_training_texts(spark, monkeypatch):
    texts = [" ".join(prose(i, 3000)) for i in range(14)] + ["\0" * 9, None]
    read = lambda t: language_model.byte_strings([b" ".join(language_model.read_words(x)) for x in t])[0]
    code = read(texts[2:])
    trie = language_model.Trie([np.unique(code & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(language_model.ORDER + 1)])
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    monkeypatch.setattr(language_model, "PART_STRINGS", 20_000)
    for frequent in (0, 1000, 1 << 20):
        monkeypatch.setattr(language_model, "FREQUENT_STRINGS", frequent)
        got = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") >= 2).collect()}
        assert [got[i] for i in range(len(texts))] == pytest.approx([trie.score(read([t])).sum() for t in texts], rel=1e-5)


def test_base_score_counts_rare_and_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 1)
    docs = spark.createDataFrame([(1, "a a b"), (2, "A c"), (3, None), (3, None)], DOCS)
    got = sorted(language_model.score_documents(docs, F.col("doc_id") != 2).collect(), key=lambda r: r.doc_id)
    counts, n = {"a": 2, "b": 1, "": 3}, 6
    base = lambda tokens: sum(np.log10((counts.get(t, 0) + 1) / (n + len(counts) + 1)) for t in tokens)
    want = [["a", "a", "b", ""], ["a", "c", ""], [""], [""]]
    assert [r.n_tokens for r in got] == [4, 3, 1, 1] and [r.n_known for r in got] == [4, 2, 1, 1]
    assert [r.base_score for r in got] == pytest.approx([base(w) for w in want])


def test_quality_holds_on_unseen_rows(spark):
    rows = [(i, " ".join(prose(i, 60)) if i % 3 else " ".join(f"{w}$$$" for w in prose(i, 60)), float(i % 3 > 0)) for i in range(240)]
    x = quality_classifier.with_statistics(spark.createDataFrame(rows, DOCS + ", label double"))
    got = quality_classifier.score_quality(x, x.filter("doc_id % 4 < 2"), x.filter("doc_id % 4 = 3")).filter("doc_id % 4 = 2").collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.7) == (r.label == 1) for r in got)


def test_hosts_decide_for_empty_pages(spark):
    text = {"en": "the thing that they think with them there", "de": "und nicht durch geschützt auf schicht zwischen"}
    docs = spark.createDataFrame([(k, v) for k, v in text.items()] * 5, "lang string, text string")
    pages = [(i, f"http://{k}.example.org/{i}", f"<html lang='{k}'><p>{text[k]}</p>") for i, k in enumerate(["en", "de"] * 20)]
    pages += [(90, "http://de.example.org/", ""), (91, None, None)]
    got = {r.page_id: r.language for r in language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert len(got) == 42 and got[90] == "de" and all(got[i] == k for i, k in enumerate(["en", "de"] * 20))


def test_markup_is_read_in_one_pass():
    hidden = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")
    pieces = ["<", ">", "<!--", "-->", "<script>", "</SCRIPT >", "<style x", "</style>", "a", "é b", "&amp;", "&x", "\n", "<p class='a'>", "</p>"]
    draw = random.Random(1)
    for _ in range(3000):
        page = "".join(draw.choices(pieces, k=draw.randrange(12)))
        assert language_id.read_markup(page)[0] == hidden.sub(" ", page), page
    for tag, language in {"<html lang=en>": "en", "<HTML class=a LANG = 'De-at'>": "de", "<html data-lang='fr'>": "", "<html>": "", "<p lang=es>": ""}.items():
        assert language_id.read_markup(f"<!doctype html>{tag}<html lang=xx>")[1] == (language or "xx")
    start = time.monotonic()
    for piece in ("<!--", "<", "<script", "<html ", "<html lang", "&a"):
        language_id.read_markup(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 6


def test_languages_come_from_the_documents(spark):
    words = {"ru": "кот и пёс пошли к озеру утром", "it": "il gatto e il cane vanno al lago di mattina"}
    docs = spark.createDataFrame([(lang, text) for lang, text in words.items()] * 20 + [(None, "x")], "lang string, text string")
    pages = spark.createDataFrame([(i, f"http://h{i}.example/", f"<p>{t}</p>") for i, t in enumerate([*words.values(), None])], "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language_id.identify_languages(pages, docs).collect()}
    assert (found[0], found[1], len(found)) == ("ru", "it", 3)
    assert {r.language for r in language_id.identify_languages(pages, docs.limit(0)).collect()} == {"und"}
    assert language_id.identify_languages(pages.limit(0), docs).count() == 0
