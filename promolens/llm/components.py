"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import lookup, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (two long columns ``a, b``) but the roots.

    ``root`` is the smallest node that can be reached.  Alternates two steps
    until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.  The number of passes grows
    with the logarithm of the longest chain.  Links to itself and repeated
    links are allowed; a null on either side is no link.
    """
    edges = stored(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = _to_smallest(edges, F.lit(True))


def _to_smallest(edges: DataFrame, moved: Column) -> DataFrame:
    """Link the ``moved`` neighbours b of each node a, and a itself, to the smallest node that a knows."""
    smallest = stored(edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"), F.count("*").alias("n")), "smallest")
    handed = lookup(edges.filter(moved), smallest, "a", "n", F.col("b")).select(F.col("b").alias("x"), "m")
    own = smallest.select(F.col("a").alias("x"), "m")
    return stored(handed.union(own).filter("x > m").distinct().toDF("a", "b"), "links")
