"""Suffix automata of word sequences.

A suffix automaton accepts every run of words of the texts added to it.  Each
state stands for the runs that end at the same places.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

# Letters a-z, digits and all beyond ASCII make words; A-Z counts as a-z.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class SuffixAutomaton:
    """The runs of words of all ``texts``.

    Most states have one follower, which two flat arrays hold, so a text of
    millions of words fits in a worker; only the others have a dictionary.
    """

    def __init__(self, texts: Iterable[list[bytes]]):
        self.numbers: dict[bytes, int] = {}
        self.only, self.follower = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {0: {}}
        self.link, self.length = array("i", [-1]), array("i", [0])
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))

    def _next(self, state: int, word: int) -> int | None:
        if self.only[state] == word:
            return self.follower[state]
        return self.more[state].get(word) if state in self.more else None

    def _lead(self, state: int, word: int, to: int) -> None:
        if state in self.more:
            self.more[state][word] = to
        elif self.only[state] in (-1, word):
            self.only[state], self.follower[state] = word, to
        else:
            self.more[state] = {self.only[state]: self.follower[state], word: to}
            self.only[state] = -1

    def _state(self, link: int, length: int) -> int:
        for values, value in ((self.only, -1), (self.follower, -1), (self.link, link), (self.length, length)):
            values.append(value)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        following = self._next(last, word)
        if following is not None:
            return following if self.length[following] == self.length[last] + 1 else self._split(last, word, following)
        new = self._state(0, self.length[last] + 1)
        while last >= 0 and self._next(last, word) is None:
            self._lead(last, word, new)
            last = self.link[last]
        if last >= 0:
            following = self._next(last, word)
            exact = self.length[following] == self.length[last] + 1
            self.link[new] = following if exact else self._split(last, word, following)
        return new

    def _split(self, last: int, word: int, following: int) -> int:
        """Give the shorter runs of ``following`` a state of their own."""
        new = self._state(self.link[following], self.length[last] + 1)
        self.only[new], self.follower[new] = self.only[following], self.follower[following]
        if following in self.more:
            self.more[new] = dict(self.more[following])
        self.link[following] = new
        while last >= 0 and self._next(last, word) == following:
            self._lead(last, word, new)
            last = self.link[last]
        return new

    def ends(self, words: list[bytes], least: int = 1) -> Iterator[tuple[int, int]]:
        """``end, state`` for each place of an added text where a run of ``least`` words ends: the state of the run so far."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self._next(state, self.numbers[word])
            if end >= least:
                yield end, state

    def runs(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """``end, state, matched`` wherever a run of ``least`` or more words ends that an added text has too.

        ``matched`` counts the words of the longest such run.
        """
        only, follower, more, link, length = self.only, self.follower, self.more, self.link, self.length
        state = matched = 0
        for end, word in enumerate(map(self.numbers.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            # The root knows every word, so this ends there at the latest.
            while True:
                if only[state] == word:
                    state = follower[state]
                    break
                if state in more and word in more[state]:
                    state = more[state][word]
                    break
                state = link[state]
                matched = length[state]
            matched += 1
            if matched >= least:
                yield end, state, matched
