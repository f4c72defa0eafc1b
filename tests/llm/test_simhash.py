import random
import re
from itertools import combinations

import numpy as np
import pytest
from corpus import documents, rows_of
from pyspark.sql import Row
from xxhash import xxh64_intdigest

from promolens.llm import jobs, simhash
from promolens.llm.components import connected_components


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, most_bits):
    """The smallest id that each id reaches, comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= most_bits:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_groups_of_near_duplicates(spark, folder, request):
    root = request.getfixturevalue(folder)
    prints = {r["doc_id"]: brute_print(r["text"]) for r in rows_of(spark, root, "documents")}
    groups = brute_components(prints, 4)
    got = jobs.near_duplicate_groups(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints.items())


def test_ids_that_are_missing_or_shared(spark, monkeypatch):
    """Fingerprints are given here, so that the links are known: 0 - 15 - 255 is a chain, the others are far away."""
    far, farther = 0x7FFF_0000_0000_0000, 0x0000_7FFF_0000_0000
    monkeypatch.setattr(simhash, "fingerprints", lambda text, shingle: text.cast("long"))
    rows = [(9, 0), (None, 15), (3, 255), (3, far), (7, far), (None, farther), (None, farther)]
    docs = spark.createDataFrame([(i, str(p)) for i, p in rows], "doc_id long, text string")
    got = simhash.near_duplicates(docs).collect()
    wanted = {0: 3, 15: 3, 255: 3, far: 3, farther: None}
    assert sorted(map(str, got)) == sorted(str(Row(doc_id=i, print=p, component_id=wanted[p])) for i, p in rows)
    unlike = simhash.near_duplicates(docs.filter("doc_id = 3 OR doc_id = 9").union(spark.createDataFrame([(1, str(far))], docs.schema)))
    assert {(r.doc_id, r["print"]): r.component_id for r in unlike.collect()} == {(9, 0): 9, (3, 255): 3, (3, far): 1, (1, far): 1}


@pytest.mark.parametrize("most_bits", [0, 2, 4])
def test_search_finds_every_link_however_buckets_are_split(spark, monkeypatch, most_bits):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    draw = random.Random(most_bits)
    seeds = [draw.getrandbits(64) for _ in range(12)]
    values = {0, *seeds}
    for seed in seeds:  # chains of fingerprints that drift away from a seed
        for _ in range(25):
            seed ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
            values.add(seed)
    prints = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in prints.items()], "print long, node long")
    found = {r.node: r.root for r in connected_components(simhash.similar_prints(rows, most_bits)).collect()}
    assert {i: found.get(i, i) for i in prints} == brute_components(prints, most_bits)


def test_every_close_pair_shares_a_mask():
    draw = random.Random(1)
    for n in (100, 10**6, 10**10):
        masks = simhash.bucket_masks(np.full((64, 64), n / 4) + np.eye(64) * n / 4, n, 4)
        for _ in range(300):
            differ = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not differ & m for m in masks)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(300, 300), (None, 1)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 1 for i in range(2, 201)}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, [text, "something else entirely here", text + " end", None, "", " ".join(f"v{i}" for i in range(90_000))])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_one_of_rows_that_share_or_lack_an_id_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, [text, "something else entirely here"])
    no_id = documents(spark, ["a text that no other document has", text]).selectExpr("CAST(NULL AS long) doc_id", *docs.columns[1:])
    kept = simhash.one_of_each(docs.union(docs).union(no_id).union(no_id)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text[:6]) for r in kept) == [(False, 0, "w0 w1 "), (False, 1, "someth"), (True, 0, "a text")]
