import hashlib
import random
import re

import pytest
from corpus import documents, rows_of

from promolens.llm import decontamination, jobs

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    """Hit words and items, by looking up every run of words."""
    words, windows = words_of(text), {}
    for item, t in items:
        w = words_of(t)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    hit, names = set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(words) - n + 1):
            if found := windows.get(tuple(words[i:i + n])):
                hit.update(range(i, i + n))
                names |= found
    return len(words), len(hit), names


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_overlap_with_the_benchmark(spark, folder, request):
    root = request.getfixturevalue(folder)
    items = [(r["item_id"], r["text"]) for r in rows_of(spark, root, "benchmark")]
    text = {r["doc_id"]: r["text"] for r in rows_of(spark, root, "documents")}
    got = jobs.benchmark_contamination(spark, root).collect()
    assert len(got) == len(text) and any(r.contaminated for r in got)
    for r in got:
        n, hit, names = brute(text[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n, hit, len(names), digest, hit > 0)


def test_automaton_against_every_run_of_words():
    draw = random.Random(5)
    for _ in range(300):
        letters = "ab" if draw.random() < 0.5 else "abcd"
        text = lambda n: " ".join(draw.choice(letters) for _ in range(draw.randint(0, n)))
        items = [(str(i), text(9)) for i in range(draw.randint(0, 4))]
        doc, window = text(40), draw.randint(1, 5)
        windows = decontamination.Windows([(i, t.encode()) for i, t in items], window)
        spans, names = windows.spans(doc.encode().split())
        assert (sum(spans[1::2]) - sum(spans[::2]), names) == brute(doc, items, window)[1:]


def test_benchmark_in_blocks_gives_the_same(spark, small_root, monkeypatch):
    whole = sorted(jobs.benchmark_contamination(spark, small_root).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 4000)
    assert sorted(jobs.benchmark_contamination(spark, small_root).collect()) == whole


def test_text_is_cut_and_clean_documents_stay(spark):
    item = "the quick brown fox jumps over the lazy dog again and again"
    texts = ["Before it, é! The QUICK brown fox jumps over the lazy dog, again. After " + "it all " * 9, item, "Clean.\n", "", None]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(1, item), (2, None), (3, ".")], "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.decontaminated(docs, bench).collect()}
    assert got[0].text == "Before it, é! . After " + "it all " * 9 and got[0].n_chars == len(got[0].text)
    assert 1 not in got and [got[i].text for i in (2, 3, 4)] == texts[2:]
    assert decontamination.decontaminated(docs, bench.limit(0)).count() == 5
    assert decontamination.decontaminated(docs.limit(0), bench).count() == 0


def test_items_without_an_id_count_but_are_not_listed(spark):
    bench = spark.createDataFrame([(None, "one two three"), (7, "three four")], "item_id int, text string")
    docs = documents(spark, ["so One two, three four five", "one two three", "one two"])
    got = decontamination.benchmark_overlap(docs, bench).select("doc_id", "found.*").collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 6, [1, 5], ["7"]), (1, 3, [0, 3], []), (2, 2, [], [])]
