import re

import pytest
from corpus import DOC, documents, rows_of

from promolens.llm import jobs
from promolens.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_targets_and_words_taken(spark, folder, request):
    root = request.getfixturevalue(folder)
    docs = rows_of(spark, root, "documents")
    size = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in docs}
    by_source, longest, taken = {}, {}, {}
    for d in docs:
        by_source[d["source"]] = by_source.get(d["source"], 0) + size[d["doc_id"]]
        longest[d["source"]] = max(longest.get(d["source"], 0), size[d["doc_id"]])
    target = expected_targets(by_source)
    got = jobs.source_mix(spark, root).collect()
    assert len(got) == len(docs)
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == by_source[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - target[source]) <= 1.5 * longest[source]
    assert sorted(got) == sorted(jobs.source_mix(spark, root).collect())


def test_a_small_source_stops_at_its_limit(spark):
    rows = [(1, "a b", "en", "a", 3, ""), (2, "a " * 40, "en", "b", 80, ""), (3, None, "en", None, None, "")]
    got = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, DOC)).collect()}
    assert (got[1].target, got[1].copies) == (6, 3)
    assert got[2].target == pytest.approx(36)
    assert (got[3].source_size, got[3].target, got[3].copies) == (0, 0, 0)


def test_mixed_documents_repeat_and_keep_their_columns(spark):
    docs = documents(spark, ["one two three"] * 5 + [None, ""])
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert sorted(r.doc_id for r in mixed.collect()) == [0, 1, 2, 3, 4, 5, 6]
    assert mixed_documents(docs.limit(0)).count() == 0


def test_rows_that_are_alike_are_counted_one_by_one(spark):
    row = (1, "one two three", "en", "a", 13, "")
    docs = spark.createDataFrame([row] * 5 + [(2, "four five six", "en", "b", 13, "")] * 5, DOC)
    copies = {}
    for r in mix_sources(docs).collect():
        copies[r.source] = copies.get(r.source, 0) + r.copies
    taken = {r["source"]: r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()}
    assert taken == copies and 0 < copies["a"] < 5 < copies["b"] < 10
