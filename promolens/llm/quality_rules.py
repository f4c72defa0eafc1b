"""Quality rules whose cutoffs are set from labelled documents, at a bounded risk.

Each document gets a severity: how far its worst trait is from ordinary text.
Cutoffs are tried from lenient to strict on labelled good documents, separately
for each stratum, and only those are certified under which an exact binomial
bound keeps the share of good documents that would be rejected within the risk.
"""

from __future__ import annotations

from collections import Counter
from math import exp, isqrt, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)

# The share of a text's words, lines or characters at which each trait becomes suspect.
SUSPECT = {"n_symbols": 0.05, "n_capitals": 0.3, "n_dup_lines": 0.3, "n_repeat_words": 0.3}
LEVELS = 100  # steps of severity between ordinary (0) and twice the suspect share
MIN_WORDS = 50
MAX_REPEATED = 0.5
OTHERS = None  # stands for all strata that have no cutoff of their own

_TRAITS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    inside = np.zeros(len(words), bool)
    at = np.flatnonzero(np.fromiter((seen[r] > 1 for r in runs), bool, len(runs)))
    inside[at] = inside[at + 1] = inside[at + 2] = True
    return int(inside.sum())


def _traits(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or b""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append((
            len(words), len(b"".join(words).decode("utf-8", "replace")), sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
            len(lines), len(lines) - len(set(lines)), repeated_words(words), len(text.translate(None, _NOT_CAPITAL)),
        ))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _TRAITS.split(", ")])


def text_traits(text: Column) -> Column:
    """Counts of a text's words, lines and characters, as one struct."""
    return F.pandas_udf(_traits, _TRAITS)(text.cast("binary"))


def chance_of_as_few(rejected: int, good: int, share: float) -> float:
    """How likely at most ``rejected`` of ``good`` are, for a ``share`` of at least ``rejected / good``.

    The likeliest count comes first.  Counts further below it than
    10 standard deviations add nothing that a double could hold, so the work
    grows with the square root of ``rejected``.
    """
    if rejected >= good or share >= 1:
        return float(rejected >= good)
    last = lgamma(good + 1) - lgamma(rejected + 1) - lgamma(good - rejected + 1) + rejected * log(share) + (good - rejected) * log1p(-share)
    k = np.arange(rejected, max(0, rejected - 10 * isqrt(rejected) - 50), -1, dtype=float)
    fewer = np.cumprod(k / (good - k + 1) * ((1 - share) / share))
    return exp(last) * (1 + float(fewer.sum()))


def false_rejection_bound(rejected: int, good: int, doubt: float) -> float:
    """The exact (Clopper-Pearson) upper bound on a share of which ``rejected`` of ``good`` were seen."""
    if rejected >= good:
        return 1.0
    low, high = rejected / good, 1.0
    for _ in range(40):
        p = (low + high) / 2
        low, high = (p, high) if chance_of_as_few(rejected, good, p) > doubt else (low, p)
    return high


def certified_cutoffs(counts: dict[str, np.ndarray], risk: float, doubt: float) -> dict[str | None, int]:
    """The severity from which each stratum's documents are rejected.

    ``counts`` has, by stratum, how many labelled bad (row 0) and good (row 1)
    documents have each severity.  Cutoffs are tested from the most lenient on
    and the first that fails ends the test, which needs no correction for
    their number; ``doubt`` is shared among the strata (Bonferroni).  Of the
    certified cutoffs, the one that parts bad from good best is taken, the
    more lenient where two are alike; if none is, the cutoff is out of reach.

    Strata with too few good labels to certify any cutoff are pooled under
    ``OTHERS``, and the bound then holds for the pool, not for each of them.
    """
    def certifiable(good: np.ndarray) -> bool:
        return false_rejection_bound(0, int(good.sum()), doubt / len(counts)) <= risk

    groups: dict[str | None, np.ndarray] = {name: c for name, c in counts.items() if certifiable(c[1])}
    if len(groups) < len(counts):
        groups[OTHERS] = np.sum([c for name, c in counts.items() if name not in groups], axis=0)
    cutoffs = dict.fromkeys(groups, LEVELS + 1)
    for stratum, (bad, good) in groups.items():
        best = 0.0
        for cutoff in range(len(good) - 1, 0, -1):
            lost = int(good[cutoff:].sum())
            if false_rejection_bound(lost, int(good.sum()), doubt / len(counts)) > risk:
                break
            gain = bad[cutoff:].sum() / max(1, bad.sum()) - lost / max(1, good.sum())
            if gain > best:
                best, cutoffs[stratum] = gain, cutoff
    return cutoffs


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """``docs`` with their traits, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them inside
    repeated runs of three.  Other documents are rejected when their severity
    reaches the cutoff of their ``stratum``; with confidence ``1 - doubt`` no
    cutoff rejects more than ``risk`` of the stratum's good documents.  Strata
    with few labels or none share a cutoff, and this holds for them together.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown);
    what reaches the session is one count per stratum, label and severity.

    A null text has no words; a null stratum is a stratum; without labels
    nothing but the base rules rejects.
    """
    measured = docs.select(F.struct(*docs.columns).alias("doc"), text_traits(F.col("text")).alias("t"))
    measured = measured.select("doc", "t.*", F.coalesce(F.col(f"doc.{stratum}"), F.lit("\0")).alias("_stratum"))
    whole = {"n_symbols": "word_chars", "n_capitals": "word_chars", "n_dup_lines": "n_lines", "n_repeat_words": "n_words"}
    worst = F.greatest(*(F.col(c) / F.greatest(F.col(whole[c]), F.lit(1)) / most for c, most in SUSPECT.items()))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = measured.withColumns({
        "severity": F.least(F.floor(worst * LEVELS / 2), F.lit(LEVELS)).cast("int"), "base_failed": failed,
    })
    marks = labels.filter("quality IN (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("quality"))
    labelled = (
        measured.join(marks, F.col("doc.doc_id") == F.col("_id")).filter(~F.col("base_failed"))
        .groupBy("_stratum", "quality", "severity").count()
    )
    counts: dict[str, np.ndarray] = {}
    for name, quality, severity, n in labelled.collect():
        counts.setdefault(name, np.zeros((2, LEVELS + 1), int))[quality, severity] += n
    return measured.withColumn("kept", ~F.col("base_failed") & ~_reached(certified_cutoffs(counts, risk, doubt)))


def _reached(cutoffs: dict[str | None, int]) -> Column:
    found = F.col("severity") >= cutoffs.get(OTHERS, LEVELS + 1)
    for name in sorted(cutoffs.keys() - {OTHERS}):
        found = F.when(F.col("_stratum") == name, F.col("severity") >= cutoffs[name]).otherwise(found)
    return found


def documents_of_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged."""
    return judge_quality(docs, labels, **options).filter("kept").select("doc.*")
