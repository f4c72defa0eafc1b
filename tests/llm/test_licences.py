import random
import re

from corpus import documents, rows_of

from promolens.llm import jobs, licences
from promolens.llm.licence_texts import PHRASES, TEXTS
from promolens.llm.suffix_automaton import SuffixAutomaton


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_longest_runs_against_every_run():
    draw = random.Random(3)
    for _ in range(200):
        sequence = lambda n: [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, n))]
        texts, words = [sequence(8) for _ in range(3)], sequence(30) + [b"new"] + sequence(9)
        known = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [max([n for n in range(1, end + 1) if tuple(words[end - n:end]) in known], default=0) for end in range(1, len(words) + 1)]
        got = {end: matched for end, _, matched in SuffixAutomaton(texts).runs(words, 2)}
        assert got == {end: n for end, n in enumerate(longest, 1) if n >= 2}


def test_phrases_of_all_documents(spark, small_root, odd_root):
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    for root in (small_root, odd_root):
        text = {r["doc_id"]: r["text"] for r in rows_of(spark, root, "documents")}
        rows = jobs.licence_labels(spark, root).collect()
        assert len(rows) == len(text)
        for r in rows:
            words = words_of(text[r.doc_id])
            places = [(i, label) for p, label in phrases for i in range(len(words)) if words[i:i + len(p)] == p]
            at = [i for i, _ in places]
            assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
            named = {label for _, label in places}
            assert r.base_labels == ",".join(sorted(named)) and named <= set(r.labels.split(","))
            assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_spans_of_whole_and_changed_licence_texts(spark):
    notes = "some words of our own stand here first\n"
    changed = [text.replace("software", "program").replace("notice", "short notice") for _, text in TEXTS]
    docs = documents(spark, [notes + text + notes for _, text in TEXTS] + changed + [text * 3 for _, text in TEXTS])
    got = [r.spans for r in licences.find_licences(docs).orderBy("doc_id").select("licences.spans").collect()]
    n = len(TEXTS)
    for i, (label, text) in enumerate(TEXTS):
        assert [(s.label, s.first, s.end, s.covered) for s in got[i]] == [(label, 8, 8 + len(words_of(text)), 1.0)]
        assert {s.label for s in got[n + i]} == {label}
        assert [s.label for s in got[2 * n + i]] == [label] * 3


def test_texts_without_a_licence(spark):
    odd = [None, "", "...", "The license of the mit. General license, public this!", "permission is hereby granted", "the " * 200_000]
    docs = documents(spark, odd).withColumnRenamed("note", "licences")
    got = licences.find_licences(docs).orderBy("doc_id").collect()
    assert [r.licences.n_words for r in got] == [0, 0, 0, 9, 4, 200_000]
    assert all(not r.licences.spans and not r.licences.phrases for r in got) and got[0].source == "a"
    assert licences.find_licences(docs.limit(0)).count() == 0
