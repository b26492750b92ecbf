"""Quality rules: word counts, repetition, and divergence from language references.

A document is judged in two steps.  Base rules reject texts that are very short or
that mostly repeat three-word windows.  Then two histograms of the text, one over
character classes and one over common words, are compared with language references by
Jensen-Shannon distance; a text far from them is not running prose (shouting, markup,
symbol soup, link lists).  References are means over the documents of each declared
language, so they follow the corpus.

Texts in a language of ``COMMON_WORDS`` are compared with the nearest of these languages.
Texts in any other language are compared with its own character classes only.  A text of
undeclared language is accepted if it passes as either.

Everything is a projection over single rows, apart from the grouped means: no text is
shuffled and a long text costs in proportion to its length.

Defined cases: null and blank texts have no words and fail the base rules; repeated
rows are judged alike, each on its own row; texts with fewer than
``min_compared_words`` words are not compared; without a reference for the declared
language, or any at all, only the base rules apply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_analytics.llm.tables import bring_back, saved, set_aside
from traffic_analytics.llm.words import ASCII_LOWER, WHITE_SPACE, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Shorter texts have histograms too noisy to compare.
MIN_COMPARED_WORDS = 50
#: Largest accepted Jensen-Shannon distance (0 to 1) from the nearest reference.
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.2
SYMBOLS = "#*$%&|<>"

#: Character classes as Java patterns.  Small ASCII letters form a class before these,
#: all characters outside them one after.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"[.,;:?'\"()-]", r"[#*$%&|<>]", "!")

#: Frequent function words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "ist", "nicht", "mit", "auf", "sich"),
    "fr": ("le", "la", "les", "des", "et", "en", "une", "du", "pour", "que", "de", "un"),
    "es": ("el", "los", "las", "de", "y", "un", "por", "con", "para", "se", "que", "la"),
}


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or
    more.  Each window becomes one long: the high bits of its fingerprint, then its
    place, in as many low bits as the text's length needs.  Sorted, equal windows are
    neighbours.  A repeated window covers three words, less those that the next
    repeated one covers too.
    """
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    out = docs.withColumns({"_words": split_words(F.col(text)), "_lines": F.coalesce(lines, F.array().cast("array<string>"))})
    places = F.pow(F.lit(2), F.ceil(F.log2(F.size("_words") + 1))).cast("long")
    out = out.withColumns({
        "_solid": F.concat_ws("", "_words"),
        "_starts": F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        "_places": places,
        "_high": F.lit(2**63 - 1) - places + 1,
    })
    word = lambda i: F.get(F.col("_words"), i)
    window = lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)).bitwiseAND(F.col("_high")).bitwiseOR(i)
    out = out.withColumn("_windows", F.sort_array(F.transform("_starts", window)))
    at = lambda k: F.get(F.col("_windows"), k)
    repeated = F.filter("_windows", lambda x, k: (at(k + 1) - x < F.col("_places")) | (x - at(k - 1) < F.col("_places")))
    out = out.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_places") - 1))))
    covered = F.transform("_repeated", lambda i, k: F.least(F.lit(3), F.get(F.col("_repeated"), k + 1) - i))
    every_common = sorted({w for words in COMMON_WORDS.values() for w in words})
    out = out.withColumns({
        "_rest": F.translate("_solid", ASCII_LOWER, ""),
        "_common": F.filter("_words", lambda w: w.isin(every_common)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length("_solid").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda n, more: n + more),
    })
    without = lambda chars: F.length("_rest") - F.length(F.translate("_rest", chars, ""))
    classes = [F.regexp_count("_rest", F.lit(c)) for c in CHARACTER_CLASSES]
    found = lambda own: F.size(F.filter("_common", lambda w: w.isin(*own)))
    common = [found(own) for own in COMMON_WORDS.values()]
    out = out.withColumns({
        "n_symbols": without(SYMBOLS).cast("long"),
        "class_counts": F.array(F.col("word_chars") - F.length("_rest"), *classes).cast("array<double>"),
        "common_counts": F.array(*common, F.size("_words") - F.size("_common")).cast("array<double>"),
    })
    return out.drop(*(c for c in out.columns if c.startswith("_") and c not in docs.columns))


def shares(counts: str) -> Column:
    """A histogram that sums to one; all zeros where nothing was counted."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(0.0))


def language_references(counted: DataFrame, lang: str = "lang") -> dict[str, dict[str, list[float]]]:
    """Mean histograms of the documents that pass the base rules, by declared language.

    One short row per language reaches the driver.
    """
    usable = counted.filter(F.col(lang).isNotNull() & ~base_failed() & (F.col("n_words") >= MIN_COMPARED_WORDS))
    sizes = {"class_counts": len(CHARACTER_CLASSES) + 1, "common_counts": len(COMMON_WORDS) + 1}
    hists = usable.select(F.col(lang).alias("lang"), *(shares(c).alias(c) for c in sizes))
    means = [F.array(*(F.avg(F.get(F.col(c), F.lit(i))) for i in range(n))).alias(c) for c, n in sizes.items()]
    return {row["lang"]: {c: row[c] for c in sizes} for row in hists.groupBy("lang").agg(*means).collect()}


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def jensen_shannon(p: Column, q: list[float] | Column, size: int) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal, 1 for disjoint ones."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = []
    for i in range(size):
        x, y = F.get(p, F.lit(i)), F.get(q, F.lit(i)) if isinstance(q, Column) else F.lit(float(q[i]))
        terms.append(part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(reduce(Column.__add__, terms) / 2, F.lit(0.0)))


def with_verdict(counted: DataFrame, references: dict[str, dict[str, list[float]]], lang: str = "lang") -> DataFrame:
    """Add ``base_failed``, the distances from the nearest reference, and ``kept``."""
    none, declared = F.lit(None).cast("double"), F.col(lang)
    common = {name: r for name, r in references.items() if name in COMMON_WORDS}
    others = {name: r["class_counts"] for name, r in references.items() if name not in COMMON_WORDS}

    def nearest(counts: str) -> Column:
        # The histogram is a lambda variable, so a filter on the verdict computes it once.
        least = lambda p: F.least(*(jensen_shannon(p, r[counts], len(r[counts])) for r in common.values()), F.lit(1.0))
        return F.get(F.transform(F.array(shares(counts)), least), F.lit(0)) if common else none

    elsewhere = none
    if others:
        table = F.array(*(F.struct(F.lit(name).alias("lang"), F.lit(own).alias("shares")) for name, own in others.items()))
        own = F.filter(table, lambda r: declared.isNull() | (r["lang"] == declared))
        distances = lambda p: F.array_min(F.transform(own, lambda r: jensen_shannon(p, r["shares"], len(CHARACTER_CLASSES) + 1)))
        elsewhere = F.get(F.transform(F.array(shares("class_counts")), distances), F.lit(0))
    compared = F.col("n_words") >= MIN_COMPARED_WORDS
    usual = compared & (declared.isNull() | declared.isin(*common))
    out = counted.withColumns({
        "_class": F.when(usual, nearest("class_counts")), "_word": F.when(usual, nearest("common_counts")), "_elsewhere": F.when(compared, elsewhere),
    })
    passes = F.coalesce(F.col("_elsewhere") <= MAX_CLASS_DISTANCE, F.lit(False))
    far = (F.col("_class") > MAX_CLASS_DISTANCE) | (F.col("_word") > MAX_WORD_DISTANCE)
    far = ~passes & F.coalesce(far, F.col("_elsewhere") > MAX_CLASS_DISTANCE, F.lit(False))
    out = out.withColumns({"class_distance": F.least("_class", "_elsewhere"), "word_distance": F.when(~passes, F.col("_word"))})
    return out.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~far}).drop("_class", "_word", "_elsewhere")


def judge_documents(docs: DataFrame, references: dict | None = None) -> DataFrame:
    """Documents with their counts and verdict; references are learned from ``docs`` unless given.

    The counts are saved first.  Both the references and a filter on the verdict read them,
    and the optimizer would otherwise copy their long expressions into each filter.
    """
    counted = saved(with_text_counts(docs), "text-counts")
    return with_verdict(counted, language_references(counted) if references is None else references)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    used = ("text", "lang")
    return judge_documents(set_aside(docs, *used)).filter("kept").select(*bring_back(docs.columns, *used))
