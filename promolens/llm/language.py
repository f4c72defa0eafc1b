"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes; the
strongest response of each filter in a window goes to a softmax over the
languages.  Since the input is single bytes, a filter is a table of one number
per byte value and place, and applying it is a lookup.  A document's language
is the one with the largest probability, averaged over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import packed, unpacked

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
PASSES = 12
BATCH = 64
RATE = 0.01
WINDOWS_AT_ONCE = 32  # few enough to stay in a core's cache


@dataclass
class ByteNetwork:
    """``tables[k]`` has the shape (width, 256, filters); ``weights`` and ``bias`` are the softmax layer's."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def responses(windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """What each filter gives at each place of each window."""
        n = windows.shape[1] - max(WIDTHS) + 1
        total = table[0].take(windows[:, :n], axis=0)
        for place in range(1, len(table)):
            total += table[place].take(windows[:, place:place + n], axis=0)
        return total

    @cached_property
    def pairs(self) -> np.ndarray:
        """What all filters give to bytes 0 and 1, and to bytes 2 and 3, of a place, by the two bytes' values."""
        places = np.zeros((4, 256, FILTERS * len(self.tables)), np.float32)
        for k, table in enumerate(self.tables):
            places[:len(table), :, k * FILTERS:(k + 1) * FILTERS] = table
        first, second = places[::2], places[1::2]
        return (second[:, :, None] + first[:, None]).reshape(2, 1 << 16, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The languages' shares for each window; the same as by :meth:`responses`, with two lookups a place."""
        pair = windows[:, :-1] | windows[:, 1:].astype(np.uint16) << 8
        given = self.pairs[0].take(pair[:, :-2], axis=0)
        given += self.pairs[1].take(pair[:, 2:], axis=0)
        return _softmax(np.maximum(given.max(1), 0) @ self.weights + self.bias)

    @classmethod
    def trained(cls, windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
        """Fit all layers by Adam on ``windows`` (bytes) with ``labels`` (indexes of ``languages``)."""
        draw = np.random.default_rng(seed)
        net = cls(
            languages,
            [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
            draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )
        layers = [*net.tables, net.weights, net.bias]
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
        step = 0
        for _ in range(PASSES):
            order = draw.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                some = order[start:start + BATCH]
                step += 1
                for layer, slope, (mean, square) in zip(layers, net._slopes(windows[some], labels[some]), moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    layer -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return net

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The loss's slope in each layer: only each filter's strongest place passes it on."""
        given = [self.responses(windows, t) for t in self.tables]
        strongest = [g.argmax(1) for g in given]
        pooled = np.concatenate([g.max(1) for g in given], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.weights + self.bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (pooled > 0)
        rows, filters = np.indices((len(labels), FILTERS))
        slopes = []
        for k, (table, at) in enumerate(zip(self.tables, strongest)):
            slope = np.zeros_like(table)
            for place in range(len(table)):
                np.add.at(slope[place], (windows[rows, at + place], filters), back[:, k * FILTERS:(k + 1) * FILTERS])
            slopes.append(slope)
        return [*slopes, active.T @ error, error.sum(0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All of ``text`` in rows of ``WINDOW`` bytes, the last one filled up with spaces."""
    data = np.frombuffer(text + b" " * (-len(text) % WINDOW), np.uint8)
    return data.reshape(-1, WINDOW)


def train(labelled: DataFrame, per_language: int = 400, seed: int = 0) -> ByteNetwork | None:
    """A network for the languages in ``labelled`` (``doc_id, text, lang``).

    It is fitted on about ``per_language`` documents of each language, chosen
    by a hash over all of them, and on up to 4 windows' length of each, from a
    place that the hash picks: a bounded sample, whatever the size of the data.
    None if no row has a text and a language.
    """
    known = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30))
    odds = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(F.lit(1), F.length("text") - 4 * WINDOW)).cast("int")
    sample = known.filter(luck < odds[F.col("lang")] * (1 << 30)).select("lang", F.substring("text", start, F.lit(4 * WINDOW)).alias("text"))
    rows = sorted(tuple(r) for r in sample.collect())
    if not rows:
        return None
    languages = sorted(counts)
    parts = [windows_of(text.encode()) for _, text in rows]
    labels = np.repeat([languages.index(lang) for lang, _ in rows], [len(p) for p in parts])
    return ByteNetwork.trained(np.concatenate(parts), labels, languages, seed)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole text.

    A text that is null or has no letter, and every text if there is no
    network, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        net, out = shared.value, []
        texts = [t or b"" for t in texts]
        start = 0
        while start < len(texts):  # some documents at a time, a long one in pieces
            end, n = start, 0
            while end < len(texts) and n < 16 * WINDOWS_AT_ONCE:
                n += max(1, -(-len(texts[end]) // WINDOW))
                end += 1
            parts = [windows_of(t or b" ") for t in texts[start:end]]
            rows = np.concatenate(parts)
            odds = np.concatenate([net.probabilities(rows[i:i + WINDOWS_AT_ONCE]) for i in range(0, len(rows), WINDOWS_AT_ONCE)])
            firsts = np.cumsum([0, *map(len, parts[:-1])])
            mean = np.add.reduceat(odds, firsts) / np.array([*map(len, parts)])[:, None]
            out += ((net.languages[k], float(min(1, p[k]))) for p, k in zip(mean, mean.argmax(1)))
            start = end
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    found = docs.select(packed(docs), "text", predicted(F.col("text").cast("binary")).alias("found"))
    return unpacked(
        found,
        lang_pred=F.when(letters, F.col("found.lang_pred")).otherwise(UNKNOWN),
        score=F.when(letters, F.col("found.score")).otherwise(0.0),
    )
