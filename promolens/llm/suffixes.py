"""Suffix arrays by induced sorting, with queues that live on disk.

The suffixes that start at a local minimum of the text are sorted first, by
sorting the names of the stretches between them with the same method.  All
others follow by induction: a suffix's place gives that of the suffix one
symbol longer, which waits in a priority queue as a tuple of first symbol, place
and the length of the prefix that it shares with the one before it.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Tuples that a queue's run may hold in memory; longer runs are mapped files.
RUN_IN_MEMORY = 1 << 20


class SuffixQueue:
    """Tuples (key, place, shared prefix) in the order of their keys; among equal keys, first in is first out.

    A tuple is a column of a run, an array with three rows that is sorted by key.
    """

    def __init__(self):
        self.runs: list[np.ndarray] = []  # the oldest first

    def push(self, run: np.ndarray) -> None:
        while self.runs and self.runs[-1].shape[1] <= 2 * run.shape[1]:
            both = np.concatenate([self.runs.pop(), run], axis=1)
            run = both.take(_order(both[0]), axis=1)
        if run.shape[1] > RUN_IN_MEMORY:
            with tempfile.TemporaryFile() as file:
                mapped = np.memmap(file, run.dtype, "w+", shape=run.shape)
            mapped[:] = run
            run = mapped
        self.runs.append(run)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` tuples, which stay in the queue, and the run that each is from."""
        if not self.runs:
            return np.empty((3, 0), np.int32), np.empty(0, np.int64)
        heads = [run[:, :n] for run in self.runs]
        both = np.concatenate(heads, axis=1)
        order = _order(both[0])[:n]
        return both.take(order, axis=1), np.repeat(np.arange(len(heads)), [h.shape[1] for h in heads])[order]

    def drop(self, runs: np.ndarray) -> None:
        """Take away the first tuples, given the runs that they are from."""
        taken = np.bincount(runs, minlength=len(self.runs))
        self.runs = [run[:, n:] for run, n in zip(self.runs, taken) if n < run.shape[1]]


def _order(keys: np.ndarray) -> np.ndarray:
    """A stable order; keys that span little are sorted by their digits, which is much faster."""
    least = keys.min(initial=0)
    return np.argsort((keys - least).astype(np.uint16) if keys.max(initial=0) - least < 1 << 16 else keys, kind="stable")


class _Minima:
    """The smallest shared prefix between two places of a growing sorted list."""

    def __init__(self, most: int):
        self.last = np.full(most + 1, -1)  # last place with a value of at most the index
        self.last[most] = np.iinfo(np.int64).max

    def between(self, values: np.ndarray, base: int, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Minimum over the places (after, upto]; ``values`` are those from place ``base`` on."""
        start, end = np.maximum(after + 1 - base, 0), upto - base + 1
        level = np.frexp((end - start).astype(np.float32))[1] - 1
        table = np.empty((int(level.max()) + 1, len(values)), np.int16)  # row k: minima of 2**k values
        table[0] = values
        for k in range(1, len(table)):
            np.minimum(table[k - 1, :-(1 << k - 1)], table[k - 1, 1 << k - 1:], out=table[k, :-(1 << k - 1)])
        out = np.minimum(table[level, start], table[level, end - (1 << level)])
        earlier = after + 1 < base
        out[earlier] = np.minimum(out[earlier], np.searchsorted(self.last, after[earlier], side="right"))
        return out

    def add(self, values: np.ndarray, base: int) -> None:
        latest = np.full(len(self.last), -1)
        np.maximum.at(latest, values, np.arange(base, base + len(values)))
        self.last[:-1] = np.maximum(self.last[:-1], np.maximum.accumulate(latest)[:-1])


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
    """Lengths, up to ``most``, of the prefixes that suffixes a and b share, given that ``known`` symbols agree."""
    length = np.minimum(known, most)
    going = np.flatnonzero(length < most)
    while len(going):
        going = going[text[a[going] + length[going]] == text[b[going] + length[going]]]
        length[going] += 1
        going = going[length[going] < most]
    return length


def _names(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the stretches from each start up to and with the next one; equal ones share a rank."""
    ends = np.append(starts[1:], starts[-1])
    rank, going, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(going):
        symbol = symbols[starts[going] + depth]
        order = np.lexsort((symbol, rank[going]))
        going, symbol = going[order], symbol[order]
        old = rank[going]
        new_group = np.append(True, old[1:] != old[:-1])
        new_part = new_group | np.append(True, symbol[1:] != symbol[:-1])
        places = np.arange(len(going))
        part = np.maximum.accumulate(np.where(new_part, places, 0))
        rank[going] = old + part - np.maximum.accumulate(np.where(new_group, places, 0))
        alone = new_part & np.append(new_part[1:], True)
        going = going[~alone & (starts[going] + depth < ends[going])]
        depth += 1
    return np.unique(rank, return_inverse=True)[1]


def _induced(
    text: np.ndarray, wanted: np.ndarray, key: np.ndarray, seeds: np.ndarray, shared: np.ndarray, most: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ``seeds`` merged with all ``wanted`` suffixes that follow from them.

    ``key`` orders the symbols.  Returns places, shared prefixes with the one
    before, and which are seeds.
    """
    queue, minima = SuffixQueue(), _Minima(most)
    key, seeds, shared = key.astype(np.int32), seeds.astype(np.int32), shared.astype(np.int32)
    seed_keys = 2 * key[text[seeds]] + 1  # after the induced ones with the same first symbol
    never = np.iinfo(np.int32).max
    gift = np.append(never, np.where(wanted, 2 * key[text], never)[:-1]).astype(np.int32)  # key of the suffix one longer
    latest = np.full(len(key), -1)  # by key, the last place that gave a suffix
    out, done, used, n = [], 0, 0, 256
    before_at, before_key = -1, -2
    while True:
        waiting, runs = queue.first(n)
        some = slice(used, used + n)
        keys = np.concatenate([waiting[0], seed_keys[some]])
        if not len(keys):
            break
        order = _order(keys)[:n]
        keys, at = keys[order], np.concatenate([waiting[1], seeds[some]])[order]
        lcp = np.concatenate([waiting[2], shared[some]])[order]
        given = gift[at]
        # Stop before anything that a suffix given by this batch would precede.
        late = np.flatnonzero(np.minimum.accumulate(given)[:-1] < keys[1:])
        end = late[0] + 1 if len(late) else len(keys)
        keys, at, lcp, given = keys[:end], at[:end], lcp[:end], given[:end]
        is_seed = (keys & 1).astype(bool)
        previous_key, previous_at = np.append(before_key, keys[:-1]), np.append(before_at, at[:-1])
        lcp[keys >> 1 != previous_key >> 1] = 0
        seam = np.flatnonzero((keys >> 1 == previous_key >> 1) & (keys != previous_key))
        lcp[seam] = _common(text, previous_at[seam], at[seam], np.ones(len(seam), np.int64), most)
        before_key, before_at = keys[-1], at[-1]
        used += int(is_seed.sum())
        queue.drop(runs[:end - int(is_seed.sum())])

        giving = np.flatnonzero(given != never)
        if len(giving):
            giving = giving[_order(given[giving])]
            symbol, place = given[giving] >> 1, giving + done
            first = np.append(True, symbol[1:] != symbol[:-1])
            after = np.where(first, latest[symbol], np.append(-1, place[:-1]))
            latest[symbol[np.append(first[1:], True)]] = place[np.append(first[1:], True)]
            prefix = np.minimum(1 + minima.between(lcp, done, after, place), most)
            queue.push(np.stack([given[giving], at[giving] - 1, prefix]).astype(np.int32))
        minima.add(lcp, done)
        out.append((at, lcp.astype(np.int16), is_seed))
        done += end
        n = min(max(256, 2 * end), 1 << 17)
    return tuple(np.concatenate(column) for column in zip(*out))


def sorted_suffixes(text: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes of ``text`` in order, and the prefix each shares with the one before.

    Symbols are integers from 0; the last one must be 0 and occur only there.
    Shared prefixes are counted up to ``most``.  A text has fewer than 2**30 symbols.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.int16)
    # A suffix rises if it is smaller than the next one; equal symbols do as those after them.
    step = np.append(np.sign(np.diff(text.astype(np.int64))), 1)
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rises = step[turn] > 0
    minima = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    names = _names(2 * text.astype(np.int64) + rises, minima)
    if names.max() + 1 == len(names):
        order, agree = np.argsort(names), np.zeros(len(names), np.int64)
    else:
        order, agree = sorted_suffixes(names, most)
    at = minima[order]
    known = minima[np.minimum(order + agree, len(minima) - 1)] - at
    shared = np.append(0, _common(text, at[:-1], at[1:], known[1:], most))

    symbols = np.arange(int(text.max()) + 1)
    falling, lcp, is_seed = _induced(text, ~rises, symbols, at, shared, most)
    # What the next pass needs is shared by neighbours among the falling ones only; seeds between them start otherwise.
    falling, lcp = falling[~is_seed], lcp[~is_seed]
    backwards = np.append(0, lcp[:0:-1])
    places, lcp, _ = _induced(text, rises, symbols[::-1], falling[::-1], backwards, most)
    return np.append(n - 1, places[::-1]), np.concatenate([[0, 0], lcp[:0:-1]]).astype(np.int16)
