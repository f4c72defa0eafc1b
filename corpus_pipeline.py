"""From raw documents to a training mix.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``, so a lost executor never
costs more than the stage at work.  ``root`` is the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.llm import decontamination, line_templates, mixing, quality_rules, simhash
from promolens.llm.common import stored, table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.documents_of_quality(docs, table(spark, root, "labels"))


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines whose template an earlier document has go."""
    return line_templates.without_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.one_of_each(docs, shingle=4, most_bits=4)


def benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Text of the benchmark goes."""
    return decontamination.decontaminated(docs, table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each source is repeated or thinned to its weight."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
