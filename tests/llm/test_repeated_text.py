import random
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from corpus import documents, rows_of

from promolens.llm import jobs, repeated_text, suffixes


def brute_removal(texts, length):
    """Runs (first, end) of each text that lie in strings of ``length`` bytes which start more than once."""
    starts = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        runs = []
        for i in range(len(t) - length + 1):
            if starts[hash(t[i:i + length])] > 1:
                if runs and i <= runs[-1][1]:
                    runs[-1][1] = i + length
                else:
                    runs.append([i, i + length])
        found.append(runs)
    return found


def rest(text, runs):
    ends = [0, *(e for _, e in runs)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in runs), len(text)]))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_repeated_passages_of_all_documents(spark, folder, request):
    root = request.getfixturevalue(folder)
    docs = rows_of(spark, root, "documents")
    texts = [(d["text"] or "").encode() for d in docs]
    expected = [
        (d["doc_id"], len(t), sum(e - s for s, e in runs), len(runs), sha256(rest(t, runs)).hexdigest())
        for d, t, runs in zip(docs, texts, brute_removal(texts, 200))
    ]
    assert sorted(map(tuple, jobs.repeated_passages(spark, root).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("most_kinds", [0, 2000])
def test_overlaps_long_texts_and_crowded_landmarks(spark, monkeypatch, most_kinds):
    monkeypatch.setattr(repeated_text, "MOST_KINDS", most_kinds)
    draw = random.Random(2)
    noise = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    shared = noise(450)
    texts = [noise(90) + shared[i * 20:i * 20 + 260] + noise(70) for i in range(9)]
    texts += ["ab" * 400, noise(70_000) + shared, shared[:150], None, ""]
    docs = documents(spark, texts).withColumnsRenamed({"note": "doc", "source": "starts"})
    encoded = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    for i, runs in enumerate(brute_removal(encoded, 200)):
        assert [[r["first"], r["end"]] for r in got[i].removed] == runs
        assert got[i].kept == rest(encoded[i], runs) and got[i].doc == "x"
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("in_memory", [8, 1 << 20])
def test_suffixes_are_sorted_with_their_shared_prefixes(monkeypatch, in_memory):
    monkeypatch.setattr(suffixes, "RUN_IN_MEMORY", in_memory)
    draw = np.random.default_rng(4)
    for n, letters in [(1, 1), (2, 1), (60, 1), (300, 2), (700, 3), (900, 200)]:
        text = np.append(draw.integers(1, letters + 1, n - 1), 0).astype(np.int16)
        whole = text.tolist()
        order, shared = suffixes.sorted_suffixes(text, 50)
        assert order.tolist() == sorted(range(n), key=lambda i: whole[i:])
        for a, b, k in zip(order, order[1:], shared[1:]):
            same = next(i for i in range(n) if whole[a + i] != whole[b + i])
            assert k == min(same, 50)


def test_only_parts_without_a_repeated_passage_are_left_out():
    draw = np.random.default_rng(6)
    noise = lambda n: bytes(draw.integers(97, 101, n, np.uint8))
    shared = [noise(n) for n in (199, 200, 201, 320)]
    texts = [noise(draw.integers(0, 300)) + shared[i % 4] + noise(draw.integers(0, 300)) for i in range(200)]
    found = {t[start:start + n + 199]: mark for t in texts for start, n, mark, _ in repeated_text.pieces_of(t, 200).T}
    pieces, marks = zip(*sorted(found.items(), key=lambda p: p[1]))
    starts = Counter(p[i:i + 200] for p in pieces for i in range(len(p) - 199))
    left = 0
    for piece, first, end in zip(pieces, *repeated_text.may_repeat(list(pieces), np.array(marks), 200)):
        repeated = [i for i in range(len(piece) - 199) if starts[piece[i:i + 200]] > 1]
        assert not repeated or first <= repeated[0] and repeated[-1] + 200 <= end <= len(piece)
        left += max(end - first - 199, 0)
    assert left < 0.5 * sum(len(piece) - 199 for piece in pieces)


def test_crowded_landmarks_are_sorted_in_arrays_of_bounded_size(monkeypatch):
    """Many pieces around one run of bytes: those that agree most are too many for one array."""
    draw = np.random.default_rng(8)
    noise = lambda n: bytes(draw.integers(97, 101, n, np.uint8))
    before, after = noise(300), noise(300)
    texts = [noise(20) + before[draw.integers(0, 250):] + after[:draw.integers(20, 300)] + noise(20) for _ in range(600)]
    found = {t[start:start + n + 199]: mark for t in texts for start, n, mark, _ in repeated_text.pieces_of(t, 200).T}
    (landmark, _), = Counter(found.values()).most_common(1)
    crowd = sorted(piece for piece, mark in found.items() if mark == landmark)
    starts = Counter(p[i:i + 200] for p in crowd for i in range(len(p) - 199))
    expected = [[i for i in range(len(p) - 199) if starts[p[i:i + 200]] > 1] for p in crowd]
    sizes, whole = [], repeated_text.repeated_in_shard
    monkeypatch.setattr(repeated_text, "repeated_in_shard", lambda texts, *a: sizes.append(sum(map(len, texts))) or whole(texts, *a))
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 5000)
    assert len(crowd) > 50 and any(expected)
    assert repeated_text.repeated_in_crowd(crowd, np.ones(len(crowd), int), landmark, 200) == expected
    assert len(sizes) > 1 and max(sizes) <= 5000


def test_hashing_many_pieces_takes_little_memory():
    draw = np.random.default_rng(9)
    text = bytes(draw.integers(97, 123, 3_000_000, np.uint8))
    start, n, marks, _ = repeated_text.pieces_of(text, 200)
    pieces = [text[a:a + b + 199] for a, b in zip(start.tolist(), n.tolist())]
    tracemalloc.start()
    try:
        repeated_text.may_repeat(pieces, marks, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * sum(map(len, pieces))


def test_a_long_repeated_stretch_is_one_run_cut_out_by_one_process(spark):
    assert [r.tolist() for r in repeated_text.ranges_of([3, 4, 5, 9, 11, 12])] == [[3, 9, 11], [5, 9, 12]]
    assert [r.tolist() for r in repeated_text.ranges_of([])] == [[], []]
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choices("abcdefgh", k=n))
    shared = noise(3000)
    texts = [noise(49 + i) + "012"[i] + shared + "345"[i] + noise(60) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(t.encode() for t in texts)), "doc long, text binary")
    starts = {r.doc: r.starts for r in repeated_text.repeated_passages(docs, 200).collect()}
    covered = {doc: sorted(i for s in runs for i in range(s["first"], s["last"] + 1)) for doc, runs in starts.items()}
    assert covered == {i: list(range(50 + i, 50 + i + 2801)) for i in range(3)}
    assert max(map(len, starts.values())) < 100
    cut = repeated_text.without_repeats(documents(spark, texts))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
