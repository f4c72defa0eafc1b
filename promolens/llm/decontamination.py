"""Removing benchmark text from a corpus with a suffix automaton of the benchmark.

The automaton accepts every run of words of every item.  The words of a
document are streamed through it once; at each word it knows the longest run
ending there that some item also has.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import numbered, packed, stored, unpacked
from promolens.llm.suffix_automaton import SuffixAutomaton, words_of

# The words of ``words_of``, before A-Z are folded.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Benchmark text, in bytes, that one automaton holds; it takes about thirty times as much memory.
BLOCK_BYTES = 8 << 20


class Windows:
    """The windows of ``window`` consecutive words of some items, by the automaton state in which they end."""

    def __init__(self, items: Iterable[tuple[str, bytes | None]], window: int):
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        self.names = [name for name, _ in texts]
        self.automaton = automaton = SuffixAutomaton([words for _, words in texts])
        self.shortest = min((min(window, len(words)) for _, words in texts), default=0)
        rows = array("i")
        for number, (_, words) in enumerate(texts):
            n = min(window, len(words))
            for _, state in automaton.ends(words, n):
                while automaton.length[automaton.link[state]] >= n:
                    state = automaton.link[state]
                rows.extend((state, n, number))
        self.windows = np.unique(np.array(rows, "i").reshape(-1, 3), axis=0)
        length, link = np.array(automaton.length), automaton.link
        self.first = array("i", np.searchsorted(self.windows[:, 0], np.arange(len(length) + 1)).astype("i").tobytes())
        # The nearest state, from a state up, that has windows; 0 if none has.
        self.near = array("i", bytes(4 * len(length)))
        for state in np.argsort(length, kind="stable")[1:].tolist():
            self.near[state] = state if self.first[state + 1] > self.first[state] else self.near[link[state]]

    def spans(self, words: list[bytes]) -> tuple[list[int], set[str | None]]:
        """Where windows occur in ``words``, as start, end, start, end, ..., and the items they are from."""
        near, first, link = self.near, self.first, self.automaton.link
        spans: list[int] = []
        items: set[int] = set()
        for end, state, matched in self.automaton.runs(words, self.shortest or len(words) + 1):
            state = near[state]
            while state:
                for _, n, item in self.windows[first[state]:first[state + 1]].tolist():
                    if n <= matched:
                        items.add(item)
                        start = end - n
                        while spans and start <= spans[-1]:
                            start = min(start, spans[-2])
                            del spans[-2:]
                        spans += start, end
                state = near[link[state]]
        return spans, {self.names[item] for item in items}


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``found``: what each document shares with the benchmark.

    ``found`` has ``n_words``; ``spans``, the words inside any occurrence of a
    window of ``window`` consecutive item words, as start, end, ... (the end
    not included); and ``items``, the item_ids of those windows as sorted
    text.  An item of fewer words is one window; one without words matches
    nothing, and one without an id is not listed.  A null document has no words.

    The benchmark is read in blocks of about ``BLOCK_BYTES``.  A worker holds
    the automaton of one block at a time: documents pass through the first
    block, then through each of the others, and what these find is joined.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary"))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    overlaps = [_overlap(F.col("text"), [tuple(r) for r in items.filter(block == b).collect()], window, docs) for b in range(blocks)]
    if blocks == 1:
        return docs.withColumn("found", overlaps[0])
    rows = numbered(docs, "documents")
    texts = rows.select("_row", F.col("row.text").alias("text"))
    passes = [texts.select("_row", overlap.alias("more")).filter("size(more.spans) > 0") for overlap in overlaps[1:]]
    more = stored(reduce(DataFrame.union, passes).groupBy("_row").agg(F.collect_list("more").alias("more")), "overlaps")
    joined = rows.withColumn("text", F.col("row.text")).select("*", overlaps[0].alias("found")).join(more, "_row", "left")
    both = F.struct(
        "found.n_words",
        F.pandas_udf(_joined_spans, "array<int>")(F.concat(F.array("found.spans"), F.col("more.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.concat("found.items", F.flatten("more.items")))).alias("items"),
    )
    return unpacked(joined, found=F.when(F.col("more").isNull(), F.col("found")).otherwise(both))


def _joined_spans(found: pd.Series) -> pd.Series:
    """All spans as one list, those that overlap or adjoin as one span."""
    rows = []
    for lists in found:
        spans: list[int] = []
        for start, end in sorted(pair for one in (lists if lists is not None else ()) for pair in zip(one[::2], one[1::2])):
            if spans and start <= spans[-1]:
                spans[-1] = max(spans[-1], end)
            else:
                spans += start, end
        rows.append(spans)
    return pd.Series(rows, dtype=object)


_FOUND = "n_words long, spans array<int>, items array<string>"
# The windows that this worker process holds, with the name of their block.
_held: tuple[str, Windows] | None = None


def _windows(block: str, items: Broadcast, window: int) -> Windows:
    global _held
    if not _held or _held[0] != block:
        _held = None
        _held = block, Windows(items.value, window)
    return _held[1]


def _overlap(text: Column, items: list[tuple[str | None, bytes | None]], window: int, docs: DataFrame) -> Column:
    held, block = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    @F.pandas_udf(_FOUND)
    def overlap(texts: pd.Series) -> pd.DataFrame:
        windows = _windows(block, held, window)
        rows = []
        for t in texts:
            words = words_of(t)
            spans, names = windows.spans(words)
            rows.append((len(words), spans, sorted(names - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return overlap(text.cast("binary"))


def hit_words(spans: Column) -> Column:
    """How many words lie in ``spans``: the ends less the starts."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text.

    Words inside benchmark windows go, with what stands between them.  A
    document goes as a whole when more than ``most_coverage`` of its words are
    inside.  All others stay as they are, null and empty texts too; ``n_chars``
    is counted anew where text was removed.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, inside in zip(texts, spans):
            if text is None:
                out.append(None)
                continue
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for start, end in zip(inside[::2], inside[1::2]):
                kept.append(text[at:places[start][0]])
                at = places[end - 1][1]
            out.append(b"".join([*kept, text[at:]]).decode())
        return pd.Series(out, dtype=object)

    found = benchmark_overlap(docs.select(packed(docs), "text"), benchmark, window)
    clean = F.size("found.spans") == 0
    kept = found.filter(clean | (hit_words(F.col("found.spans")) <= most_coverage * F.col("found.n_words")))
    text = F.when(clean, F.col("text")).otherwise(cut(F.when(~clean, F.col("text").cast("binary")), F.col("found.spans")))
    changed = kept.withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(clean, F.col("row.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return unpacked(changed, **new)
