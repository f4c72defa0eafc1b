"""Finding licences in files by matching statistics.

A suffix automaton holds the words of all licence texts and of the phrases
that name a licence.  The words of a file are streamed through it once; at
each word it knows the longest run ending there that some licence text also
has.  Long runs that follow one another in the file and in the same licence
text are chained, over words that were added, left out or changed.  A chain
that covers enough of the text is a span under that licence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.licence_texts import PHRASES, TEXTS
from promolens.llm.suffix_automaton import SuffixAutomaton, words_of

_FOUND = (
    "n_words long, phrases array<struct<label: string, first: long>>, "
    "spans array<struct<label: string, first: long, end: long, covered: double>>"
)


class LicenceIndex:
    def __init__(self, texts: Iterable[tuple[str, str]], phrases: Mapping[str, str], least_run: int, most_gap: int, least_covered: float):
        self.least_run, self.most_gap, self.least_covered = least_run, most_gap, least_covered
        self.texts = [(label, words_of(text.encode())) for label, text in texts]
        named = [(label, words_of(phrase.encode())) for phrase, label in phrases.items()]
        self.automaton = automaton = SuffixAutomaton([words for _, words in [*self.texts, *named]])
        # By state: the texts that have its runs, with the places where these end.
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.texts):
            for end, state in automaton.ends(words, least_run):
                while automaton.length[state] >= least_run:
                    self.places.setdefault(state, []).append((number, end))
                    state = automaton.link[state]
        # By state: the phrases that its runs end with.
        whole: dict[int, list[tuple[str, int]]] = {}
        for label, words in named:
            *_, (_, state) = automaton.ends(words)
            whole.setdefault(state, []).append((label, len(words)))
        self.named: dict[int, list[tuple[str, int]]] = {}
        for state in sorted(range(1, len(automaton.link)), key=automaton.length.__getitem__):
            found = whole.get(state, []) + self.named.get(automaton.link[state], [])
            if found:
                self.named[state] = found
        self.shortest = min([least_run, *(len(words) for _, words in named)])

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """The phrases in ``words`` with their first word, and the spans with their first word, their end and the share of the text they cover."""
        phrases: list[tuple[str, int]] = []
        runs: list[tuple[int, int, int]] = []
        for end, state, matched in self.automaton.runs(words, self.shortest):
            for label, n in self.named.get(state, ()):
                if n <= matched:
                    phrases.append((label, end - n))
            if matched >= self.least_run:
                if runs and runs[-1][0] == end - 1 and runs[-1][2] == matched - 1:
                    runs.pop()  # the same run, one word longer
                runs.append((end, state, matched))
        return phrases, self._spans(runs)

    def _spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of ``runs`` that cover enough of a licence text.

        A run joins the chain with which it covers most words of the text.
        Only chains that ended at most ``most_gap`` words ago can go on, so the
        work grows with the number of runs.  Where chains overlap, as a notice
        has much in common with its variants, the one that covers most stays.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = {}  # by text: end in the file and in the text, words covered, first word
        found = []
        for end, state, matched in runs:
            for text, place in self.places[state]:
                near = [c for c in chains.get(text, ()) if end - matched - c[0] <= self.most_gap]
                best = (end, place, matched, end - matched)
                for chain in near:
                    new = min(end - chain[0], place - chain[1], matched)
                    if new > 0 and place - matched - chain[1] <= self.most_gap and chain[2] + new > best[2]:
                        best = (end, place, chain[2] + new, chain[3])
                chains[text] = [*near, best]
                label, words = self.texts[text]
                if best[2] >= self.least_covered * len(words):
                    found.append((best[3], end, (best[2], best[2] / len(words)), label))
        kept: list[tuple[int, int, tuple[int, float], str]] = []
        for span in sorted(found):
            if not kept or span[0] >= kept[-1][1]:
                kept.append(span)
            elif span[2] > kept[-1][2]:
                kept[-1] = span
        return [(label, first, end, share) for first, end, (_, share), label in kept]


def find_licences(
    docs: DataFrame, texts: Iterable[tuple[str, str]] = TEXTS, phrases: Mapping[str, str] = PHRASES,
    least_run: int = 3, most_gap: int = 12, least_covered: float = 0.8,
) -> DataFrame:
    """``docs`` with ``licences``: what each text says about its licence.

    ``licences`` has ``n_words``; ``phrases``, every place where a phrase
    stands, with its label and first word; and ``spans``, the parts that repeat
    at least ``least_covered`` of a licence text in runs of ``least_run`` words
    or more with at most ``most_gap`` other words between them, with label,
    first word, end (not included) and the share covered.  A null text has no
    words.  A column named ``licences`` is replaced; all others stay.
    """
    given = list(texts), dict(phrases), least_run, most_gap, least_covered
    built: list[LicenceIndex] = []

    @F.pandas_udf(_FOUND)
    def scan(column: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(LicenceIndex(*given))
        rows = []
        for text in column:
            words = words_of(text)
            rows.append((len(words), *built[0].scan(words)))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "spans"])

    return docs.withColumn("licences", scan(F.col("text").cast("binary")))
