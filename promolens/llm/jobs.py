"""The corpus operators applied to the tables of a folder: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import (
    decontamination, language, lexical_search, licences, line_templates, mixing, page_text, quality_model, quality_rules, repeated_text, simhash,
    url_rules,
)
from promolens.llm.common import table


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is by a classifier that was given no labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_model.score_quality(docs).select("doc_id", "likelihood", "score", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    mix = mixing.mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that recur from earlier ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    kept = line_templates.without_recurring_lines(docs.withColumn("n_chars", F.length("text")))
    return kept.select("doc_id", "n_lines", "n_chars", "text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses if every passage of 200 bytes that occurs twice is removed."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["first"])
    return repeated_text.without_repeats(docs).select(
        "doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and items that each document shares with the benchmark."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, table(spark, root, "benchmark"))
    n_hit = decontamination.hit_words(F.col("found.spans"))
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    texts = page_text.main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


URL_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule decides on each page's address, and how."""
    words = [(word, url_rules.BLOCK) for word in url_rules.BLOCKED_WORDS]
    rules = spark.createDataFrame([*URL_RULES, *words], "rule string, verdict string")
    judged = url_rules.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a quarter of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    network = language.train(docs.filter("NOT held_out"))
    return language.identify(docs.drop("lang"), network).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Traits of each document and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge_quality(docs, table(spark, root, "labels"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_capitals", "severity",
    )


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, and those whose texts it repeats."""
    found = licences.find_licences(table(spark, root, "documents").select("doc_id", "text"))
    first, named = F.col("licences.phrases.first"), F.col("licences.phrases.label")
    labels = F.concat(named, F.col("licences.spans.label"))
    covered = F.greatest(F.when(F.size(named) > 0, 1.0), F.array_max("licences.spans.covered"), F.lit(0.0))
    return found.select(
        "doc_id", "licences.n_words", F.size(first).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"), covered.alias("score"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each item of the benchmark."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
