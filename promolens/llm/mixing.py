"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.common import numbered, stored, unpacked

WORD = r"[^\x20\x09-\x0D]+"
# Documents are sampled in order of size, in steps of about a tenth.
SIZE_STEPS = 8
OFFSETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """``source, source_size, target``: what each source gives to the mix, in words.

    ``sizes`` has ``source, size``.  Sources take ``weights`` in turn, by code
    point, the null source last, and share the size of the whole corpus; none
    gives more than ``most_repeats`` times its own size, and what is cut there
    is shared out again by weight.  One row per source is all that meets here.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), 1 + (F.row_number().over(by_name) - 1) % len(weights))
    named = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    )
    # Sources that reach their limit first come first.  The share of one unit
    # of weight is largest just where the sources before are at their limit
    # and those from here on are not.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    return (
        named.withColumn("unit", left / F.sum("weight").over(later))
        .withColumn("target", F.least("most", F.col("weight") * F.max("unit").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3, seed: int = 7, also: Sequence[str] = ()
) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    Within a source every document is expected ``target / source_size`` times.
    These expectations are summed up along the source, one offset drawn from
    ``seed`` is added, and a document is taken once for each whole number that
    its part of the sum crosses; so none is taken more than ``most_repeats``
    times (rounded up).  Documents lie along the sum in order of size, which
    keeps the words taken within about one long document of the target.

    The sum never runs through one task: it is built from counts per size
    step, then per slice of a step, then within a slice.

    A null text has size 0; a null source is a source; repeated rows count each
    time; an empty table gives an empty result; of other columns, those named in
    ``also`` are passed on, and tell apart rows that are alike.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stored(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("tie"), *also,
        ),
        "sizes",
    ).withColumns({
        "step": F.floor(F.log1p("size") * SIZE_STEPS).cast("int"),
        "slice": F.pmod("tie", F.lit(slices)).cast("int"),
        "key": F.xxhash64(F.col("source").isNull(), "source"),
    })

    place = ["key", "step", "slice"]
    counts = sizes.groupBy(*place).agg(F.count("*").alias("n"))
    steps = counts.groupBy("key", "step").agg(F.sum("n").alias("n"))
    ahead = Window.unboundedPreceding, -1
    before_step = F.sum("n").over(Window.partitionBy("key").orderBy("step").rowsBetween(*ahead))
    before_slice = F.sum("n").over(Window.partitionBy("key", "step").orderBy("slice").rowsBetween(*ahead))
    starts = (
        counts.withColumn("in_step", F.coalesce(before_slice, F.lit(0)))
        .join(steps.select("key", "step", F.coalesce(before_step, F.lit(0)).alias("in_source")), ["key", "step"])
        .select(*place, (F.col("in_step") + F.col("in_source")).alias("start"))
    )
    targets = source_targets(sizes, weights, most_repeats).select(
        F.xxhash64(F.col("source").isNull(), "source").alias("key"), "source_size", "target",
        F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("each"),
        (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) / OFFSETS).alias("offset"),
    )
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("tie", "doc_id", "size", *also))
    crossed = lambda n: F.floor((F.col("start") + n) * F.col("each") + F.col("offset"))
    return (
        sizes.withColumn("nth", nth)
        .join(starts.join(targets, "key"), place)
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (crossed(F.col("nth")) - crossed(F.col("nth") - 1)).alias("copies"), *also,
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix has them: each row as often as :func:`mix_sources` takes it, numbered by ``copy`` (a column of that name is replaced)."""
    rows = numbered(docs, "rows")
    copies = mix_sources(rows.select("row.doc_id", "row.source", "row.text", "_row"), also=["_row"], **options)
    taken = rows.join(copies.filter("copies > 0").select("_row", "copies"), "_row")
    return unpacked(taken, copy=F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
