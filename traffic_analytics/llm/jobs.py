"""Jobs over the corpus tables: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_analytics.llm import decontamination, language_id, language_model, line_dedup, near_duplicates, quality_classifier, quality_rules, set_sketch, source_mix, url_filter, vector_codes
from traffic_analytics.llm.tables import saved
from traffic_analytics.llm.words import split_words

#: Rules by host and path start; the longest that fits decides.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: A host is listed if one of its labels is among these.
BLOCKED_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    counted = saved(quality_rules.with_text_counts(docs).drop("text"), "text-counts")
    judged = quality_rules.with_verdict(counted, quality_rules.language_references(counted))
    return judged.drop("lang", "class_counts", "common_counts")


def find_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = decontamination.with_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block or allow every page by the URL rules and the list of blocked hosts."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    hosts = url_filter.with_url_parts(pages).select(F.col("host").alias("key")).distinct()
    listed = hosts.filter(F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, BLOCKED_LABELS))))
    return url_filter.judge_urls(pages, URL_RULES, listed).select("page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = saved(docs.select("doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size")), "document-sizes")
    mixed = source_mix.with_copies(sized)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a byte model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score_documents(docs, ~held_out).withColumn("held_out", held_out)


def find_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The line runs of every document that are later copies, as start and end lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["end"] - run["start"])
    return line_dedup.repeated_runs(docs).select("doc_id", "n_lines", removed.alias("n_removed"), "runs")


def score_text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels stays unseen."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    documents = saved(quality_classifier.with_statistics(docs), "text-statistics")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = documents.join(labels, "doc_id").withColumn("fold", fold)
    scored = quality_classifier.score_quality(documents, labelled.filter("fold < 2"), labelled.filter("fold = 3"))
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def identify_page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every page; letter statistics come from the documents of known language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text")
    return language_id.identify_languages(spark.read.parquet(f"{sf_dir}/pages.parquet"), docs)


def link_similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of linked texts of every document, and the document that each group keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return set_sketch.with_kept(set_sketch.link_texts(docs))


def encode_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compressed code of every vector with its error and the error of its label."""
    codes, books = vector_codes.compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_group_error(codes).select("vec_id", "code", "error", "label_error", digest)
