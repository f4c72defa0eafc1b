"""Removing passages that occur more than once, by suffix arrays.

A passage of ``length`` bytes is repeated if the same bytes also start
elsewhere, in the same text or another.  Texts are cut into pieces, so that
the passages that start in a piece all hold the same landmark: the run of bytes
with the smallest hash among those inside.  The landmark depends on the
passage alone, hence equal passages are always in pieces with equal landmarks.
Equal pieces are counted once, a landmark that occurs once settles its piece,
and of the pieces that differ but share a landmark, those that agree on enough
bytes around it meet in a shard, whose suffix array tells which of their
passages are repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import lookup, packed, stored, unpacked
from promolens.llm.suffixes import sorted_suffixes

LANDMARK = 32
# Bytes of a text that are cut at once, of pieces that are sorted at once, and of pieces that a task gets.
CUT_BYTES = 1 << 16
SHARD_BYTES = 1 << 20
TASK_BYTES = 1 << 26
# A landmark with more different pieces is left to a count of its passages.
MOST_KINDS = 100_000

_SPREAD = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
# Bits of a run's hash that give way to its place when landmarks are compared.
_LOW = np.uint64((1 << 18) - 1)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    return np.append(np.uint64(1), np.cumprod(np.full(n, base, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def _hashes(data: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums that give the hash of any stretch of ``data``, up to ``most`` bytes, the factors for it, and the hash of each run."""
    up, down = _powers(_BASE, most), _powers(pow(_BASE, -1, 1 << 64), most)
    sums = np.append(np.uint64(0), np.cumsum(_SPREAD[data] * up[:len(data)]))
    return sums, down, _mixed((sums[LANDMARK:] - sums[:-LANDMARK]) * down[:len(data) - LANDMARK + 1])


def pieces_of(text: bytes, length: int) -> np.ndarray:
    """``start, n, landmark, content`` of each piece: passages start at the ``n`` places from ``start`` on."""
    out = []
    for offset in range(0, len(text) - length + 1, CUT_BYTES):
        data = np.frombuffer(text, np.uint8, min(CUT_BYTES + length - 1, len(text) - offset), offset)
        sums, down, runs = _hashes(data, CUT_BYTES + length)
        smallest = _sliding_min(runs & ~_LOW | np.arange(len(runs), dtype=np.uint64), length - LANDMARK + 1)
        mark = (smallest & _LOW).astype(np.int64)
        start = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
        n = np.diff(np.append(start, len(mark)))
        content = (sums[start + n + length - 1] - sums[start]) * down[start] + n.astype(np.uint64)
        out.append(np.stack([start + offset, n, runs[mark[start]].view(np.int64), _mixed(content).view(np.int64)]))
    return np.concatenate(out, axis=1) if out else np.empty((4, 0), np.int64)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch[first:first + 500]
                found = [pieces_of(t, length) for t in some["text"]]
                start, n, landmark, content = np.concatenate(found, axis=1)
                doc = np.repeat(some["doc"].to_numpy(), [f.shape[1] for f in found])
                yield pd.DataFrame({"doc": doc, "start": start, "n": n, "landmark": landmark, "content": content})

    long_enough = docs.filter(F.length("text") >= length)
    return long_enough.mapInPandas(cut, "doc long, start int, n short, landmark long, content long")


def repeated_in_shard(texts: list[bytes], copies: np.ndarray, length: int) -> list[list[int]]:
    """For each piece, the places (from 0) where a repeated passage starts.  Equal texts are sorted once."""
    numbers: dict[bytes, int] = {}
    number = [numbers.setdefault(text, len(numbers)) for text in texts]
    texts, copies = list(numbers), np.bincount(number, copies)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 2
    ends = np.cumsum([len(t) + 1 for t in texts])
    firsts = np.append(0, ends[:-1])
    symbols[ends - 1] = 1
    symbols[-1] = 0
    order, shared = sorted_suffixes(symbols, length)
    piece = np.searchsorted(ends, order, side="right")
    group = np.cumsum(shared < length)
    starts = order + length < ends[piece]  # passages that end inside their piece
    piece, at, group = piece[starts], (order - firsts[piece])[starts], group[starts]
    repeated = np.bincount(group, copies[piece])[group] > 1
    piece, at = piece[repeated], at[repeated]
    order = np.lexsort((at, piece))
    found = [part.tolist() for part in np.split(at[order], np.searchsorted(piece[order], np.arange(1, len(texts))))]
    return [found[n] for n in number]


def repeated_in_crowd(texts: list[bytes], copies: np.ndarray, landmark: int, length: int) -> list[list[int]]:
    """The same for many pieces with one ``landmark``, in suffix arrays of bounded size.

    Passages with between ``low`` and ``high`` (not included) bytes before the
    landmark have a stretch in common, so only pieces that agree on it are
    sorted together.  Where these are still too many, the range is halved,
    down to a single passage of each piece, which is then the stretch itself.
    """
    found: list[list[int]] = [[] for _ in texts]
    shard, size = [], 0

    def settle() -> None:
        parts = [texts[row][first:end] for row, first, end in shard]
        for (row, first, _), places in zip(shard, repeated_in_shard(parts, copies[[row for row, _, _ in shard]], length)):
            found[row] += [first + place for place in places]

    runs = _hashes(np.frombuffer(texts[0], np.uint8), 1 << len(texts[0]).bit_length())[2]
    place = int(np.argmax((runs | _LOW) == (np.int64(landmark).view(np.uint64) | _LOW)))
    mark = [text.find(texts[0][place:place + LANDMARK]) for text in texts]
    crowds = [(range(len(texts)), 0, length - LANDMARK + 1)]
    while crowds:
        rows, least, most = crowds.pop()
        for low, high in ((least, (least + most) // 2), ((least + most) // 2, most)):
            agreeing = defaultdict(list)
            for row in rows:
                first, end = mark[row] - low, mark[row] - high + 1 + length
                if first >= 0 and end <= len(texts[row]):
                    agreeing[texts[row][first:end]].append(row)
            for some in agreeing.values():
                more = len(some) * (length + high - low)
                if len(some) == 1:
                    continue
                if high - low == 1:
                    for row in some:
                        found[row].append(mark[row] - low)
                elif more > SHARD_BYTES:
                    crowds.append((some, low, high))
                else:
                    if size + more > SHARD_BYTES:
                        settle()
                        shard, size = [], 0
                    shard += [(row, max(mark[row] - high + 1, 0), min(mark[row] - low + length, len(texts[row]))) for row in some]
                    size += more
    if shard:
        settle()
    return [sorted(places) for places in found]


def _around_landmarks(texts: list[bytes], landmarks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the landmark of each piece stands, and the hashes of the passages with 0, 1, ... bytes before it (0 where there is none)."""
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    firsts = np.append(0, ends[:-1])
    sums, down, runs = _hashes(data, 1 << len(data).bit_length())
    marks = np.flatnonzero((runs | _LOW) == np.repeat(landmarks.view(np.uint64) | _LOW, ends - firsts)[:len(runs)])
    # Its landmark is where the run stands first in a piece.
    piece, first = np.unique(np.searchsorted(ends, marks, side="right"), return_index=True)
    places = np.zeros(len(texts), np.int64)
    places[piece] = marks[first] - firsts[piece]
    start = (places + firsts)[:, None] - np.arange(length - LANDMARK + 1)
    inside = (start >= firsts[:, None]) & (start + length <= ends[:, None])
    hashes = np.zeros(start.shape, np.uint64)
    hashes[inside] = _mixed((sums[start[inside] + length] - sums[start[inside]]) * down[start[inside]]) | np.uint64(1)
    return places, hashes


def may_repeat(texts: list[bytes], landmarks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The part (first, end) of each piece that can hold a passage which another piece of its landmark has too.

    Equal passages have equally many bytes before their landmark, so hashes
    are compared for one such number at a time.  The part reaches from the
    first passage whose hash another piece has to the last; where there is
    none, first is end.
    """
    sizes = np.array([len(t) for t in texts])
    # Hashes take many times the memory of their text, so only some pieces are hashed at once.
    cuts = np.unique(np.append(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), CUT_BYTES)), len(texts)))
    found = [_around_landmarks(texts[a:b], landmarks[a:b], length) for a, b in zip(cuts[:-1], cuts[1:])]
    mark, hashes = (np.concatenate(column) for column in zip(*found))
    first, end = sizes.copy(), np.zeros(len(texts), np.int64)
    for before, column in enumerate(hashes.T):
        shared = np.flatnonzero(pd.Series(column).duplicated(keep=False).to_numpy() & (column > 0))
        first[shared] = mark[shared] - before
        end[shared] = np.maximum(end[shared], mark[shared] - before + length)
    return first, np.maximum(first, end)


def _whole_landmarks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by landmark, in frames that each hold all rows of their landmarks."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["landmark"].iat[-1] if len(batch) else None
        done = batch["landmark"] != last
        if done.any():
            yield pd.concat([*held, batch[done]], ignore_index=True)
            held = []
        elif held and held[-1]["landmark"].iat[-1] != last:
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch[~done])
    if held:
        yield pd.concat(held, ignore_index=True)


def _by_size(pieces: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, int]]:
    """``pieces``, sorted by landmark, in frames of whole landmarks with their bytes: at most ``SHARD_BYTES``, or one landmark that has more."""
    landmark, sizes = pieces["landmark"].to_numpy(), pieces["text"].map(len).to_numpy(np.int64)
    ends = np.append(np.flatnonzero(landmark[1:] != landmark[:-1]) + 1, len(pieces)) if len(pieces) else []
    first = last = size = 0
    for end in ends:
        more = int(sizes[last:end].sum())
        if size and size + more > SHARD_BYTES:
            yield pieces[first:last], size
            first, size = last, 0
        last, size = end, size + more
    if size:
        yield pieces[first:last], size


def ranges_of(places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last place of each run of neighbours among sorted ``places``."""
    at = np.array(places, np.int32)
    gap = np.diff(at) > 1
    return at[np.append(True, gap)[:len(at)]], at[np.append(gap, True)[:len(at)]]


def _in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """``kind, copies, at`` of pieces with repeated passages, sorted shard by shard.

    ``at`` has the (first, last) places of each run of passages: a long repeated
    stretch is one run, however many passages start in it.
    """

    def settled(shard: pd.DataFrame, found: list[list[int]]) -> pd.DataFrame:
        runs = [(first + start, first + last) for first, (start, last) in zip(shard["first"], map(ranges_of, found))]
        start, last = (pd.Series([run[i] for run in runs], shard.index, dtype=object) for i in (0, 1))
        return pd.DataFrame({"kind": shard["kind"], "copies": shard["copies"], "first": start, "last": last})[start.map(len) > 0]

    def in_one(shards: list[pd.DataFrame]) -> pd.DataFrame:
        shard = pd.concat(shards, ignore_index=True)
        return settled(shard, repeated_in_shard(list(shard["text"]), shard["copies"].to_numpy(), length))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for some in _whole_landmarks(batch for batch in batches if len(batch)):
            first, end = may_repeat(list(some["text"]), some["landmark"].to_numpy(), length)
            texts = [text[a:b] for text, a, b in zip(some["text"], first, end)]
            some = some.assign(first=first, text=texts)[end - first >= length]
            for group, more in _by_size(some):
                if more > SHARD_BYTES:
                    found = repeated_in_crowd(list(group["text"]), group["copies"].to_numpy(), group["landmark"].iat[0], length)
                    yield settled(group, found)
                    continue
                if size + more > SHARD_BYTES:
                    yield in_one(waiting)
                    waiting, size = [], 0
                waiting.append(group)
                size += more
        if waiting:
            yield in_one(waiting)

    columns = pieces.select("landmark", "kind", "copies", "text").sortWithinPartitions("landmark")
    runs = columns.mapInPandas(sort, "kind long, copies long, first array<int>, last array<int>")
    return runs.select("kind", "copies", F.arrays_zip("first", "last").alias("at"))


def _by_count(pieces: DataFrame, length: int) -> DataFrame:
    """The same for landmarks with very many different pieces: each passage is counted by a digest of 128 bits."""
    passage = F.substring("text", F.col("at") + 1, F.lit(length))
    passages = stored(
        pieces.select("kind", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
        .select("kind", "copies", "at", F.unhex(F.md5(passage)).alias("digest")),
        "passages",
    )
    often = stored(passages.groupBy("digest").agg(F.sum("copies").alias("all"), F.count("*").alias("rows")), "digests")
    found = lookup(passages, often, "digest", "rows", F.col("kind")).filter("all > 1")
    place = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return found.groupBy("kind").agg(F.first("copies").alias("copies"), F.collect_set(place).alias("at"))


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc, starts``: where the repeated passages of each text start.

    ``docs`` has ``doc`` (a hash of the row) and ``text`` (binary).
    ``starts`` lists (first, last) ranges of places from 0.
    """
    spark = docs.sparkSession
    kind = F.xxhash64("landmark", "content").alias("kind")
    pieces = stored(_pieces(docs, length).select("doc", "start", "n", "landmark", kind), "pieces")
    kinds = stored(
        pieces.groupBy("kind").agg(
            F.count("*").alias("copies"), F.first("landmark").alias("landmark"), F.min(F.struct("doc", "start", "n")).alias("where"),
        ),
        "kinds",
    )
    landmarks = stored(kinds.groupBy("landmark").agg(F.count("*").alias("kinds")).withColumn("different", F.col("kinds")), "landmarks")
    shared = stored(lookup(kinds, landmarks.filter("kinds > 1"), "landmark", "kinds", F.col("kind")).filter("different > 1"), "shared-landmarks")
    wanted = shared.groupBy("where.doc").agg(F.collect_list(F.struct("where.start", "where.n", "kind", "landmark", "copies", "different")).alias("piece"))
    texts = stored(
        docs.join(wanted, "doc").select("text", F.explode("piece").alias("piece"))
        .select("piece.*", F.substring("text", F.col("piece.start") + 1, F.col("piece.n") + length - 1).alias("text")),
        "shared-pieces",
    )
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    settled = (
        _in_shards(texts.filter(F.col("different") <= MOST_KINDS).repartition(shards, "landmark"), length)
        .unionByName(_by_count(texts.filter(F.col("different") > MOST_KINDS), length))
        .withColumn("whole", F.lit(False))
    )
    copied = kinds.filter("copies > 1").select("kind", "copies", F.lit(None).cast("array<struct<first:int,last:int>>").alias("at"), F.lit(True).alias("whole"))
    repeated = stored(
        settled.unionByName(copied).groupBy("kind")
        .agg(F.max("copies").alias("copies"), F.max("whole").alias("whole"), F.first("at", ignorenulls=True).alias("at")),
        "repeated",
    )
    places = F.when(F.col("whole"), F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last"))))
    some = F.transform("at", lambda at: F.struct((F.col("start") + at["first"]).alias("first"), (F.col("start") + at["last"]).alias("last")))
    return (
        lookup(pieces.select("doc", "start", "n", "kind"), repeated, "kind", "copies", F.col("doc")).filter("whole IS NOT NULL")
        .groupBy("doc").agg(F.flatten(F.collect_list(places.otherwise(some))).alias("starts"))
    )


def _cut_out(text: Column, starts: Column, length: int) -> Column:
    """``removed``, the bytes that passages starting at ``starts`` cover, as sorted (first, end) runs that don't touch, and ``kept``, the others."""

    @F.pandas_udf("removed array<struct<first:int,end:int>>, kept binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for text, first, last in zip(texts, firsts, lasts):
            if first is None or not len(first):
                removed.append([])
                kept.append(text)
                continue
            order = np.argsort(first, kind="stable")
            first, end = first[order], np.maximum.accumulate(last[order]) + length
            new = np.append(True, first[1:] > end[:-1])
            first, end = first[new].tolist(), end[np.append(new[1:], True)].tolist()
            removed.append([{"first": a, "end": b} for a, b in zip(first, end)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*first, len(text)])))
        return pd.DataFrame({"removed": pd.Series(removed, dtype=object), "kept": pd.Series(kept, dtype=object)})

    return cut(text, starts["first"], starts["last"])


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``removed``, the repeated runs of bytes of ``text``, and ``kept``, the other bytes.

    All occurrences go, the first one too; what is repeated is judged on the
    whole input.  A null text counts as empty, and a text shorter than
    ``length`` loses nothing.  Repeated rows are copies of each other.
    """
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    keyed = docs.select(packed(docs), F.xxhash64("doc_id", "text").alias("doc"))
    starts = repeated_passages(keyed.select("doc", text.alias("text")), length)
    # One function for both results, so that a task needs a single Python process.
    found = keyed.join(starts, "doc", "left").select("row", _cut_out(text, F.col("starts"), length).alias("cut"))
    return unpacked(found, removed=F.col("cut.removed"), kept=F.col("cut.kept"))
