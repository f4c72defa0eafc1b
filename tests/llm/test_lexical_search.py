import math
import re
from collections import Counter

import pytest
from corpus import documents, rows_of

from promolens.llm import jobs, lexical_search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k=20):
    """Every document scored for every item."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms_of(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_ranking_of_all_documents(spark, folder, request):
    root = request.getfixturevalue(folder)
    docs, items = rows_of(spark, root, "documents"), rows_of(spark, root, "benchmark")
    got = jobs.ranked_documents(spark, root).collect()
    assert sorted(map(tuple, got)) == brute([(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items])


def test_ties_odd_texts_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 3)
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", 2)
    texts = ["red fox", "Red FOX", None, "", "...", "fox " * 50_000, "é fox", "red red barn"] + ["fox red hen"] * 9
    docs = documents(spark, texts).withColumnsRenamed({"note": "item", "source": "term"})
    items = [(1, "red fox red"), (2, "É!"), (3, None), (4, "nothing here"), (5, "hen")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = lexical_search.search(docs, bench, k=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(list(enumerate(texts)), items, k=4)
    assert lexical_search.search(docs.limit(0), bench).count() == 0
    assert lexical_search.search(docs, bench.limit(0)).count() == 0
