"""Near-duplicate documents by SimHash fingerprints and a general pigeonhole search.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
enough.  The bits are split into parts with one threshold each, such that any
two linked fingerprints are within the threshold in at least one part.  Only
fingerprints that agree there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promolens.llm.common import lookup, numbered, stored
from promolens.llm.components import connected_components

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
# Fingerprints compared in one group; larger buckets are compared block by block.
BLOCK = 8192
# What a row sent to a bucket costs, in comparisons of two fingerprints.
ROW_COST = 300


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text, as a signed number; 0 for one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    digests = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.fromiter(digests, "<u8", min(HASHES_AT_ONCE, n - start))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text of a string column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many distinct fingerprints have both bit i and bit j set, over all of ``prints``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch["print"].to_numpy("<i8"))
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"at": range(BITS * BITS), "n": total.ravel()})

    both = np.zeros(BITS * BITS)
    for at, n in prints.select("print").mapInPandas(counted, "at int, n double").groupBy("at").agg(F.sum("n")).collect():
        both[at] = n
    return both.reshape(BITS, BITS)


def bucket_masks(both: np.ndarray, n: int, most_bits: int) -> list[int]:
    """The sets of bits on which fingerprints must agree to be compared.

    For each number of parts, bits that vary together go to the same part, and
    dynamic programming shares out the thresholds, which add up to
    ``most_bits - parts + 1`` (-1: the part is not used).  The split with the
    least estimated work for ``n`` fingerprints is taken.  Two fingerprints
    within a threshold t in a part agree there on all but some t bits, so one
    mask is made for each choice of t bits to leave out.
    """
    share = np.diag(both) / max(n, 1)
    spread = share * (1 - share)
    together = np.abs(both / max(n, 1) - np.outer(share, share)) / np.sqrt(np.outer(spread, spread) + 1e-9)

    def parts(m: int) -> list[list[int]]:
        free, found = set(range(BITS)), []
        for i in range(m):
            part = [max(sorted(free), key=lambda b: spread[b])]
            free.remove(part[0])
            while len(part) < (BITS + i) // m:
                nearest = max(sorted(free), key=lambda b: together[b, part].sum())
                part.append(nearest)
                free.remove(nearest)
            found.append(part)
        return found

    def work(part: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0
        differ = np.zeros(threshold + 1)  # how likely two fingerprints differ in 0, 1, ... bits of the part
        differ[0] = 1
        for b in part:
            odds = 2 * spread[b]
            differ[1:] = differ[1:] * (1 - odds) + differ[:-1] * odds
            differ[0] *= 1 - odds
        met = sum(p * comb(len(part) - k, threshold - k) for k, p in enumerate(differ))
        return n * n / 2 * met + ROW_COST * n * comb(len(part), threshold)

    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, most_bits + 2):
        plans = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
        for part in parts(m):
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, min(3, len(part), most_bits - used) + 1):
                    total = cost + work(part, t)
                    if used + t + 1 <= most_bits + 1 and total < step.get(used + t + 1, (float("inf"),))[0]:
                        step[used + t + 1] = total, [*chosen, (part, t)]
            plans = step
        if most_bits + 1 in plans:
            best = min(best, plans[most_bits + 1], key=lambda x: x[0])
    return [
        sum(1 << b for b in part if b not in left_out)
        for part, t in best[1] if t >= 0 for left_out in combinations(part, t)
    ]


def near(prints: np.ndarray, nodes: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that are close to one another; at most one for each."""
    if len(prints) <= 128:
        close = np.bitwise_count(prints[:, None] ^ prints) <= most_bits
        if close.sum() == len(prints):
            return
    left = np.arange(len(prints))
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            hit = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= most_bits
            if hit.any():
                reached.extend(left[hit])
                yield from ((int(nodes[first]), int(nodes[x])) for x in left[hit])
                left = left[~hit]


def similar_prints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints differ in at most ``most_bits``.

    ``prints`` has distinct fingerprints ``print`` and their ``node``.  Not
    every pair is linked, but all that are close end up connected.
    """
    n = prints.count()
    masks = bucket_masks(bit_counts(prints), n, most_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    mask = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.lit(m).cast("long").alias("bits")) for i, m in enumerate(signed))))
    dealt = prints.select("print", "node", mask.alias("m")).select(
        "print", "node", F.col("m.mask").alias("mask"), F.col("print").bitwiseAND(F.col("m.bits")).alias("agreed")
    )
    # A bucket of more than one block is compared once for each pair of its blocks.
    blocks = (
        dealt.groupBy("mask", "agreed").count().filter(F.col("count") > BLOCK)
        .select("mask", "agreed", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    one = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    bucket = ["mask", "agreed", "i", "j"]
    split = (
        dealt.join(blocks, ["mask", "agreed"], "left")
        .select("print", "node", "mask", "agreed", F.explode(F.when(F.col("blocks") > 1, others).otherwise(one)).alias("pair"))
        .select("mask", "agreed", "pair.i", "pair.j", "print", "node")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[bucket].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            yield linked(rows, starts, starts[-1])
            rest = rows.iloc[starts[-1]:]
        if rest is not None:
            yield linked(rest, np.array([0]), len(rest))

    def linked(rows: pd.DataFrame, starts: np.ndarray, end: int) -> pd.DataFrame:
        values, nodes = rows["print"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy(np.int64)
        ends = np.r_[starts[1:], len(rows)]
        found = [x for s, e in zip(starts, ends) if e - s > 1 and s < end for x in near(values[s:e], nodes[s:e], most_bits)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return split.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id, print, component_id`` for each document.

    Words are runs of anything but ASCII white space, A-Z in lower case.  Each
    shingle of ``shingle`` words counts as often as it occurs; a shorter text
    is one shingle, and a null text or one without words has fingerprint 0,
    which is linked like any other.  ``component_id`` is the smallest doc_id
    that can be reached over links of at most ``most_bits`` differing bits,
    the document's own included; it is null only where none has an id.
    Documents without an id link others all the same, and rows that share an
    id are judged each by its own text.

    Equal fingerprints are one node throughout, so copies never multiply work.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    # Classes are linked by numbers of their own: ids can be missing, or shared by unlike texts.
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    roots = connected_components(similar_prints(classes, most_bits))
    rooted = stored(classes.join(roots, "node", "left").select("print", "n", "id", F.coalesce("root", "node").alias("root")), "rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("classes")), "smallest")
    components = stored(lookup(rooted, smallest, "root", "classes", F.col("print")).select("print", "n", "component_id"), "components")
    return lookup(prints, components, "print", "n", F.col("doc_id"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of smallest doc_id.

    A row without a doc_id comes after those with one; of rows that repeat a
    doc_id, or have none, one stays.
    """
    rows = numbered(docs, "rows")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "row.text"), **options)
    ids = rows.select("_row", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row"))["_row"]
    kept = groups.withColumnRenamed("doc_id", "_row").join(ids, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select("row.*")
