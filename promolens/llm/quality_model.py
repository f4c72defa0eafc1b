"""A quality classifier that needs no labels.

Simple heuristics vote on each document, and often disagree.  Expectation
maximisation over all documents' votes estimates how far each heuristic can be
trusted, and so how likely a document is good.  These likelihoods are the
labels of a linear scorer over hashed runs of three bytes, which also judges
documents on which the heuristics have nothing to say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import packed, stored, unpacked
from promolens.llm.quality_rules import text_traits

BUCKETS = 1 << 13
GOOD, BAD, SILENT = 1, 0, 2
FIRM = 50
STEPS = 200
RATE = 8.0


def votes() -> dict[str, Column]:
    """What each heuristic says of a document: ``GOOD``, ``BAD`` or ``SILENT``."""

    def by(share: Column, good: float, bad: float) -> Column:
        return F.when(share >= bad, BAD).when(share <= good, GOOD).otherwise(SILENT)

    def of(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    length = of("word_chars", "n_words")
    return {
        "symbols": by(of("n_symbols", "word_chars"), 0.001, 0.03),
        "capitals": by(of("n_capitals", "word_chars"), 0.05, 0.3),
        "repeated_words": by(of("n_repeat_words", "n_words"), 0.02, 0.3),
        "repeated_lines": by(of("n_dup_lines", "n_lines"), 0.1, 0.5),
        "word_length": F.when(length.between(3, 9), GOOD).when((length < 2) | (length > 14), BAD).otherwise(SILENT),
        "n_words": F.when(F.col("n_words") < 5, BAD).when(F.col("n_words") > 100, GOOD).otherwise(SILENT),
    }


def trusted(patterns: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a document with each pattern of votes is good.

    ``patterns`` has a row of votes for each pattern and ``n`` its number of
    documents.  Each heuristic has, for good and for bad documents, its own
    chances of each vote.  At first any objection is believed, and an objection
    always stays at least ``FIRM`` times as likely for bad documents as for good
    ones: without this, defects that seldom occur together would pass for noise.
    """
    said = np.eye(3)[patterns]  # pattern, heuristic, vote
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        sizes = np.array([good @ n, (1 - good) @ n])
        of_good, of_bad = ((np.tensordot(belief * n, said, 1) + 1) / (belief @ n + 3) for belief in (good, 1 - good))
        of_good[:, BAD] = np.minimum(of_good[:, BAD], of_bad[:, BAD] / FIRM)
        odds = np.log((sizes[0] + 1) / (sizes[1] + 1)) + (said * np.log(of_good / of_bad)).sum((1, 2))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def hashed(text: bytes) -> np.ndarray:
    """The square roots of the shares that the buckets have of a text's runs of three bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(19)
    return np.sqrt(np.bincount(runs, minlength=BUCKETS) / len(runs)).astype(np.float32)


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    @classmethod
    def trained(cls, rows: np.ndarray, good: np.ndarray) -> Scorer:
        """Logistic regression on likelihoods, both classes weighing the same."""
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
        weight = (good / share + (1 - good) / (1 - share)) / 2 / len(rows)
        weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
        speed = np.zeros_like(weights)
        for _ in range(STEPS):
            error = (weight * (1 / (1 + np.exp(-(rows @ weights + bias))) - good)).astype(np.float32)
            speed = 0.9 * speed - RATE * (error @ rows + 1e-5 * weights)
            weights, bias = weights + speed, bias - RATE * float(error.sum())
        return cls(weights, bias)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(hashed(text) @ self.weights + self.bias))))


def score_quality(docs: DataFrame, sample: int = 3000, least: float = 0.3) -> DataFrame:
    """``docs`` with ``likelihood``, ``score`` and ``kept``.

    ``likelihood`` (that the document is good) comes from the heuristics' votes
    and ``score`` from the scorer, read from the whole text; ``kept`` is
    ``score >= least``.  The votes of all documents count.  The scorer is
    fitted on about ``sample`` documents, picked by a hash over all.  A text
    without a word, or null, scores 0.
    """
    voted = votes()
    traits = docs.select(packed(docs), "doc_id", "text", text_traits(F.col("text")).alias("t")).select("row", "doc_id", "text", "t.*")
    pattern = sum((vote * 3**i for i, vote in enumerate(voted.values())), F.lit(0))
    marked = stored(traits.select(F.xxhash64("doc_id", "text").alias("_key"), (F.col("n_words") > 0).alias("_words"), pattern.cast("int").alias("_votes")), "votes")
    counts = marked.filter("_words").groupBy("_votes").count().orderBy("_votes").collect()
    if not counts:
        return docs.withColumns({"likelihood": F.lit(0.0), "score": F.lit(0.0), "kept": F.lit(False)})
    patterns, n = np.array(counts).T
    good = trusted(patterns[:, None] // 3 ** np.arange(len(voted)) % 3, n)
    likelihood = dict(zip(patterns.tolist(), good.tolist()))
    return _scored(docs, traits, pattern.cast("int"), likelihood, sample / n.sum(), least)


def _scored(docs: DataFrame, traits: DataFrame, pattern: Column, likelihood: dict[int, float], share: float, least: float) -> DataFrame:
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    by_votes = F.create_map(*(F.lit(x) for pair in likelihood.items() for x in pair))
    luck = F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30)
    chosen = traits.filter(luck & (F.col("n_words") > 0)).select(features(F.col("text").cast("binary")), by_votes[pattern]).collect()
    chosen.sort()
    rows = np.array([np.frombuffer(r[0], np.float16) for r in chosen], np.float32).reshape(-1, BUCKETS)
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer.trained(rows, np.array([r[1] for r in chosen], np.float32)) if chosen else None)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.value.score(t or b"") for t in texts], dtype=float)

    judged = traits.withColumns({"likelihood": F.when(F.col("n_words") > 0, by_votes[pattern]).otherwise(0.0), "_score": scores(F.col("text").cast("binary"))})
    score = F.when(F.col("n_words") > 0, F.col("_score")).otherwise(0.0)
    return unpacked(judged, likelihood=F.col("likelihood"), score=score, kept=score >= least)
