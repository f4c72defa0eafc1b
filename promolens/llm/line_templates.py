"""Dropping boilerplate lines by log templates.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words.  A leaf holds any number of templates.  Each is seeded by a
line; lines that agree with it at most places are its instances, and where they
vary the template has a variable field.  Lines without a template seed the next
ones, until no line agrees with a seed.  Only lines that agree on one of several
stretches of words are compared, which loses none: lines that are alike enough
differ at fewer places than there are stretches.  Words with a digit are
variable everywhere.  Lines of few words have no variable fields, as they would
agree by chance: each is a template of its own, digits included.

A template that recurs in several documents is boilerplate: its lines stay in
the first of these documents and go from the others.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import lookup, packed, stored, unpacked
from promolens.llm.components import connected_components

FIELD = "<*>"
LEADING_WORDS = 3
MOST_SEEDS = 16


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc, doc_id, at, words, leaf, exact`` for each line with a word; one of fewer than ``least_words`` has a leaf to itself.

    ``words`` are hashes, which take a fraction of the room.
    """
    text, line = F.col("text"), F.col("line")
    spaced = F.when(text.rlike("[\t\x0b\x0c\r]"), F.translate(text, "\t\x0b\x0c\r", "    ")).otherwise(text)
    single = F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, " +", " ")).otherwise(line)
    n_words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    short = F.substring_index(line, " ", least_words - 1) == line
    masked = F.when(~short & line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", FIELD)).otherwise(line)
    start = F.when(short, line).otherwise(F.substring_index(line, " ", LEADING_WORDS))
    return (
        docs.select(_row(), "doc_id", F.posexplode(F.split(spaced, "\n")).alias("at", "line"))
        .select("doc", "doc_id", "at", F.trim(single).alias("line"))
        .filter(line != "")
        .select("doc", "doc_id", "at", masked.alias("line"), n_words.alias("n_words"))
        .select(
            "doc", "doc_id", "at", F.when(~short, F.transform(F.split(line, " "), lambda word: F.hash(word))).alias("words"),
            F.xxhash64("n_words", start).alias("leaf"), F.xxhash64("line").alias("exact"),
        )
    )


def _row() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def _instances(lines: DataFrame, variants: DataFrame, least_alike: float) -> DataFrame:
    """``exact, n, template`` of the lines that share a template with a different line.

    ``variants`` counts the different lines of each leaf; only leaves with
    more than one of them are looked at word by word.
    """
    leaves = stored(variants.groupBy("leaf").agg(F.sum("n").alias("n"), (F.count("*") > 1).alias("mixed")), "leaves")
    texts = stored(
        lookup(lines.filter("words IS NOT NULL").select("leaf", "exact", "words"), leaves, "leaf", "n", F.col("exact"))
        .filter("mixed").groupBy("exact", "leaf").agg(F.first("words").alias("words")),
        "different-lines",
    )
    same = connected_components(_links(texts, least_alike))
    members = same.select(F.col("node").alias("exact"), F.col("root").alias("template"))
    named = members.union(same.select("root", "root").distinct())
    return variants.groupBy("exact").agg(F.sum("n").alias("n")).join(named, "exact")


def _links(texts: DataFrame, least_alike: float) -> DataFrame:
    """``a, b``: a line and the seed of a template that it is an instance of.

    Each round compares the lines that share a stretch of words with a few of
    them, its seeds.  Seeds and their instances then leave the stretch.  There
    are more seeds in later rounds, as the lines left have little in common.
    """
    n_words = F.size("words")
    stretches = (F.floor((1 - least_alike) * n_words + 1e-9) + 1).cast("int")
    width = F.floor((n_words - LEADING_WORDS) / stretches).cast("int")
    stretch = F.transform(
        F.sequence(F.lit(0), stretches - 1), lambda at: F.xxhash64("leaf", at, F.slice("words", LEADING_WORDS + 1 + at * width, width))
    )
    rest = stored(texts.select("exact", F.explode(stretch).alias("stretch")), "stretches")

    def alike(seed: Column) -> Column:
        agree = F.size(F.filter(F.zip_with("words", seed["words"], lambda a, b: a == b), lambda same: same))
        return (seed["exact"] != F.col("exact")) & (agree >= least_alike * n_words - 1e-9)

    links = []
    for n_seeds in chain([1, 4], repeat(MOST_SEEDS)):
        part = F.pmod(F.xxhash64("exact", F.lit(len(links))), F.lit(n_seeds))
        picked = F.array_compact(F.array(*(F.min(F.when(part == i, F.col("exact"))) for i in range(n_seeds))))
        seeds = rest.groupBy("stretch").agg(F.count("*").alias("n"), picked.alias("seeds")).filter("n > 1")
        seeds = seeds.select("stretch", "n", F.explode("seeds").alias("exact")).join(texts, "exact")
        seeds = stored(seeds.groupBy("stretch", "n").agg(F.collect_list(F.struct("exact", "words")).alias("seeds")), "seeds")
        compared = lookup(rest, seeds, "stretch", "n", F.col("exact")).filter("seeds IS NOT NULL").join(texts.select("exact", "words"), "exact")
        found = stored(
            compared.select(
                "exact", "stretch", F.filter("seeds", alike)["exact"].alias("like"), F.array_contains(F.col("seeds")["exact"], F.col("exact")).alias("is_seed")
            ),
            "compared-lines",
        )
        links.append(found.select(F.col("exact").alias("a"), F.explode("like").alias("b")))
        rest = found.filter("NOT is_seed AND size(like) = 0").select("exact", "stretch")
        if rest.isEmpty():
            return reduce(DataFrame.union, links)


def recurring_lines(docs: DataFrame, least_words: int = 5, least_alike: float = 0.8) -> DataFrame:
    """``doc, at``: the lines of each document whose template an earlier one has.

    ``doc`` is the hash of doc_id and text, ``at`` the line's place from 0.
    Earlier means a smaller doc_id.  Lines of fewer than ``least_words`` words
    are listed only where they recur word for word; those of a document without
    an id never are.
    """
    lines = stored(_lines(docs.select("doc_id", "text"), least_words), "lines")
    placed = lines.drop("words")
    variants = stored(placed.groupBy("leaf", "exact").agg(F.count("*").alias("n")), "variants")
    instances = stored(_instances(lines, variants, least_alike), "instances")
    named = stored(
        lookup(placed.drop("leaf"), instances, "exact", "n", F.col("doc"))
        .select("doc", "doc_id", "at", F.coalesce("template", "exact").alias("template")),
        "templates",
    )
    first = (
        named.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .filter("first < last").select("template", "n", "first")
    )
    return lookup(named, stored(first, "recurring"), "template", "n", F.col("doc")).filter("doc_id > first").select("doc", "at")


def without_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines of :func:`recurring_lines`.

    Each row stays, if need be with an empty text; texts that lose nothing, null
    ones too, stay as they are.  ``n_chars`` is counted anew where lines went.
    """
    gone = recurring_lines(docs, **options).groupBy("doc").agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("gone", at))
    changed = (
        docs.select(packed(docs), _row()).join(gone, "doc", "left")
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")))
    )
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return unpacked(changed, **new)
