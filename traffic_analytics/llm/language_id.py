"""Language identification of web pages by Bayesian evidence fusion.

Four kinds of evidence add up as log probabilities:

* the text: letter triples, with likelihoods learned from documents of known language;
* the language that the markup declares, by how often pages of each language declare it;
* the address suffix, such as ``org``, in the same way;
* the host: the languages of its other pages.  A host with few pages leans on its domain,
  a small domain on its suffix, and that on all pages.

The last three come from grouped sums of the text's verdicts, so they follow the corpus.
A page never counts as evidence for itself.

Defined cases: null and empty pages have no text evidence and rest on the others; a missing
declaration is a value like any other; repeated rows are judged alike; documents of null
language are not learned from; without any known language, all pages are ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import saved
from traffic_analytics.llm.url_filter import with_url_parts
from traffic_analytics.llm.words import strings

#: A language is learned if one in so many documents of known language are in it, so there are no more than that.
ONE_IN = 1000
#: Hashed letter triples.
BUCKETS = 1 << 14
#: Neighbouring triples are not independent, so a text weighs as so many of them at most.
TEXT_WEIGHT = 60
#: Pages' worth of belief in the wider group.
PRIOR_PAGES = 5.0
ENTITY = re.compile(r"&\w+;")
#: What has a closing mark of its own, and any other tag.
CODE = re.compile(r"<(script|style)\b", re.IGNORECASE)
CLOSED = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style")} | {"comment": re.compile("-->"), "tag": re.compile(">")}
DECLARED = re.compile(r"<html\s(?:.*?\s)?lang\s*=\s*[\"']?([a-z]+)", re.IGNORECASE | re.DOTALL)


def read_markup(html: str | None) -> tuple[str, str]:
    """A page's visible text, and the language that its markup declares, or ``""``.

    Each part of the page is read once: a closing mark that is missing from some point on is not
    searched for again.
    """
    html, shown, declared, at, missing = html or "", [], "", 0, set()
    while (start := html.find("<", at)) >= 0:
        shown.append(html[at:start])
        code = CODE.match(html, start)
        kinds = [code[1].lower()] if code else ["comment"] if html.startswith("<!--", start) else []
        at = start + 1
        for kind in [*kinds, "tag"]:
            after = 4 if kind == "comment" else 1
            end = None if kind in missing else CLOSED[kind].search(html, start + after)
            if end:
                at = end.end()
                if not declared and html[start : start + 5].lower() == "<html":
                    found = DECLARED.match(html, start, at)
                    declared = found[1].lower() if found else ""
                shown.append(" ")
                break
            missing.add(kind)
        else:
            shown.append("<")
    return ENTITY.sub(" ", "".join([*shown, html[at:]])), declared


def triples(text: str | None) -> np.ndarray:
    """How often each bucket of letter triples occurs."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    letters = np.where((data >= 97) & (data <= 122) | (data > 127), data, 32)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))] if len(letters) else letters
    code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(18), minlength=BUCKETS)


def known_languages(docs: DataFrame) -> list[str]:
    """The languages that documents declare often enough, in order."""
    counts = docs.filter("lang is not null").groupBy("lang").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r.lang for r in counts.filter(F.col("count") * ONE_IN >= total).collect())


def learn_triples(docs: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log probabilities of triples, one row per language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total[languages.index(lang)] += triples(text)
        language, bucket = np.nonzero(total)
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": total[language, bucket]})

    known = docs.filter(F.col("lang").isin(*languages)).select("lang", "text").mapInPandas(count, "language int, bucket int, n long")
    sums = known.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.full((len(languages), BUCKETS), 0.5)
    total[sums["language"].to_numpy(int), sums["bucket"].to_numpy(int)] += sums["n"].to_numpy(float)
    return np.log(total / total.sum(axis=1, keepdims=True))


def _softmax(logs: Column) -> Column:
    shares = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def _sums(pages: DataFrame, key: str, n: int) -> DataFrame:
    """Pages of each language by ``key``, as a table with an array ``key``_pages."""
    parts = [F.sum(F.get("by_text", F.lit(i))) for i in range(n)]
    return pages.groupBy(key).agg(F.array(*parts).alias(f"{key}_pages"))


def identify_languages(pages: DataFrame, docs: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """``page_id``, ``language``, its ``probability`` and the language of the ``text`` alone.

    The languages to tell apart come from the documents unless given."""
    languages = languages or known_languages(docs) or ["und"]
    model = pages.sparkSession.sparkContext.broadcast(learn_triples(docs, languages).astype(np.float32))
    n = len(languages)

    @F.pandas_udf("logs array<double>, declared string")
    def evidence(html: pd.Series) -> pd.DataFrame:
        logs, declared = [], []
        for page in html:
            text, own = read_markup(page)
            found = triples(text)
            logs.append(model.value @ found * (min(TEXT_WEIGHT, found.sum()) / max(found.sum(), 1)))
            declared.append(own)
        return pd.DataFrame({"logs": pd.Series(logs, dtype=object), "declared": strings(declared)})

    parts = with_url_parts(pages.select("page_id", "url", "html"))
    label = lambda count: F.substring_index("host", ".", count)
    read = parts.select(
        "page_id", "host", label(-2).alias("domain"), label(-1).alias("suffix"),
        evidence("html").alias("found"),
    ).select("page_id", "host", "domain", "suffix", "found.*")
    read = saved(read.withColumn("by_text", _softmax(F.col("logs"))), "page-evidence")
    out = read
    for key in ("host", "domain", "suffix", "declared"):
        out = out.join(_sums(read, key, n), key)
    totals = [float(x or 0) for x in read.agg(*(F.sum(F.get("by_text", F.lit(i))) for i in range(n))).first()]
    score = []
    for i in range(n):
        own, at = F.get("by_text", F.lit(i)), F.lit(i)
        everywhere = (totals[i] + 1) / (sum(totals) + n)
        prior = F.lit(everywhere)
        for key in ("suffix", "domain", "host"):
            others = F.greatest(F.get(f"{key}_pages", at) - own, F.lit(0.0))
            pages_there = F.greatest(F.aggregate(f"{key}_pages", F.lit(0.0), lambda a, b: a + b) - 1, F.lit(0.0))
            prior = (others + PRIOR_PAGES * prior) / (pages_there + PRIOR_PAGES)
        declares = (F.greatest(F.get("declared_pages", at) - own, F.lit(0.0)) + 0.5) / (totals[i] + 1)
        score.append(F.get("logs", at) + F.log(prior) + F.log(declares))
    fused = out.withColumn("_logs", F.array(*score)).withColumn("_shares", _softmax(F.col("_logs")))
    names = F.array(*map(F.lit, languages))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return fused.select("page_id", best(F.col("_shares")).alias("language"), F.array_max("_shares").alias("probability"), best(F.col("by_text")).alias("text_language"))
