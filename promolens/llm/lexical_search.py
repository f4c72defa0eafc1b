"""Ranked search of all documents for the words of given items.

The inverted index is split twice: by blocks of documents, so that no posting
list outgrows a task, and by terms, whose owners form a pipeline from rare to
common ones.  For each block an item's bundle carries its terms and a sparse
list of document scores from owner to owner; each adds what its terms
contribute.  The last owner selects the best documents of the block, and the
best of all blocks make the result.  All scores are integers, so the result
does not depend on the order of additions.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.plan_helpers import top_k_per_group
from promolens.llm.common import stored
from promolens.llm.suffix_automaton import words_of

# A block has at most this many documents, and is closed once it has this many words.
BLOCK_DOCS, BLOCK_WORDS = 1 << 14, 1 << 22
# An owner has the terms that more than this share of the documents hold, up to the next owner's share.
OWNERS = (0.0, 1 / 64, 1 / 8)
# Terms of items are marked by hash in so many slots before documents are inverted; this bounds what each task is sent.
SLOTS = 1 << 20
# Bundles of at most about this many items meet the lists of a block in one task.
GROUP_ITEMS = 1000
# A document's count of a term adds less than this for each unit of the term's weight.
MOST_IMPACT = 1_000_000

_BUNDLE = "block long, group int, item long, terms array<binary>, weights array<long>, owners array<int>, places array<int>, scores array<long>"


def _inverter(asked: bytearray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Inverts documents into posting lists by block and term: places of documents in the block and counts of the term.

    The empty term lists all documents of the block with their ids and sizes.
    Terms whose slot in ``asked`` is 0 are in no item and have no list.
    """

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        lists: dict[bytes, tuple[array, array]] = {}
        ids: list[object] = []
        sizes = array("i")

        def closed() -> pd.DataFrame:
            rows = [(block, term, np.asarray(places), np.asarray(counts), None) for term, (places, counts) in lists.items()]
            rows.append((block, b"", np.arange(len(ids), dtype="i4"), np.asarray(sizes), ids))
            return pd.DataFrame(rows, columns=["block", "term", "places", "counts", "ids"])

        n_words = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                for term, n in Counter(words).items():
                    if asked[crc32(term) % SLOTS]:
                        if term not in lists:
                            lists[term] = array("i"), array("i")
                        places, counts = lists[term]
                        places.append(len(ids))
                        counts.append(n)
                ids.append(None if pd.isna(name) else name)
                sizes.append(len(words))
                n_words += len(words)
                if len(ids) == BLOCK_DOCS or n_words >= BLOCK_WORDS:
                    yield closed()
                    lists, ids, sizes, n_words, block = {}, [], array("i"), 0, block + 1
        if ids:
            yield closed()

    return blocks


def _owner(owner: int, n_docs: int, n_words: int, k: int, last: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What one owner does with the bundles of a block, given its posting lists there."""

    def add(bundles: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        if bundles.empty:
            return pd.DataFrame(columns=["item", "doc_id", "score"] if last else list(bundles.columns))
        held = {bytes(term): at for at, term in enumerate(lists["term"])}
        everyone = lists.iloc[held.pop(b"")]
        sizes, ids = np.asarray(everyone["counts"], "i8"), everyone["ids"]
        by_id = np.empty(len(ids), "i8")
        by_id[sorted(range(len(ids)), key=lambda at: (ids[at] is None, ids[at]))] = np.arange(len(ids))
        length = 100 - 25 + 25 * sizes * n_docs // max(n_words, 1)
        impact = {}
        for term, at in held.items():
            places, n = np.asarray(lists["places"].iat[at]), np.asarray(lists["counts"].iat[at], "i8")
            impact[term] = places, 1_000_000_000 * n // (1000 * n + 12 * length[places])
        rows = []
        for b in bundles.itertuples(index=False):
            total = np.zeros(len(sizes), "i8")
            total[np.asarray(b.places, "i8")] = b.scores
            for term, weight, owned_by in zip(b.terms, b.weights, b.owners):
                if owned_by == owner:
                    places, gain = impact[bytes(term)]
                    total[places] += weight * gain
            places = np.flatnonzero(total)
            if last:
                best = places[np.lexsort((by_id[places], -total[places]))[:k]]
                rows += [(b.item, ids[at], total[at]) for at in best]
                continue
            if len(places) > k:
                # Those that can't come near the k best any more go; the k best themselves stay.
                to_come = MOST_IMPACT * sum(weight for weight, owned_by in zip(b.weights, b.owners) if owned_by > owner)
                scores = total[places]
                places = places[scores + to_come >= np.partition(scores, -k)[-k]]
            rows.append((b.block, b.group, b.item, b.terms, b.weights, b.owners, places, total[places]))
        return pd.DataFrame(rows, columns=["item", "doc_id", "score"] if last else list(bundles.columns))

    return add


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` for each row of ``items``.

    Terms are runs of letters, digits and characters beyond ASCII, of which
    only A-Z are folded.  Rare terms weigh more; a document's further
    occurrences of a term count less and less, and so do those in a long
    document.  Only scores above 0 are listed; equal ones by ascending doc_id,
    nulls last.  Rows of ``items`` with the same id are ranked each on its own.
    A null text has no terms; columns other than ids and texts are not read.
    """
    asked = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    split = F.pandas_udf(lambda texts: texts.map(words_of), "array<binary>")
    terms = stored(
        asked.select("item", F.explode(split(F.col("text").cast("binary"))).alias("term")).groupBy("item", "term").agg(F.count("*").alias("n")),
        "item-terms",
    )
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.lit(b""))).distinct()
    asked_for = bytearray(SLOTS)
    for row in terms.select((F.crc32("term") % SLOTS).alias("slot")).distinct().toLocalIterator():
        asked_for[row.slot] = 1
    name = docs.schema["doc_id"].dataType.simpleString()
    lists = docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(
        _inverter(asked_for), f"block long, term binary, places array<int>, counts array<int>, ids array<{name}>"
    )
    index = stored(lists.join(wanted, "term", "left_semi"), "index")

    everyone = F.col("term") == F.lit(b"")
    sizes = index.filter(everyone).agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))).alias("docs"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda t, n: t + n))
    )
    n_docs, n_words = (n or 0 for n in sizes.first())
    held_by = F.sum(F.size("places"))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS[1:])
    weights = stored(
        index.filter(~everyone).groupBy("term").agg(held_by.alias("df"))
        .select("term", F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"), owner.alias("owner")),
        "weights",
    )
    groups = 1 + asked.count() // GROUP_ITEMS
    # An item has a bundle for each block that holds any of its terms.
    bundles = (
        terms.join(weights, "term").join(index.select("block", "term"), "term").groupBy("block", "item")
        .agg(F.collect_list(F.struct("term", (F.col("n") * F.col("weight")).alias("weight"), "owner")).alias("terms"))
        .select(
            "block", F.pmod("item", F.lit(groups)).cast("int"), "item", "terms.term", "terms.weight", "terms.owner",
            F.array().cast("array<int>"), F.array().cast("array<long>"),
        )
        .toDF("block", "group", "item", "terms", "weights", "owners", "places", "scores")
    )
    owned = index.join(weights.select("term", "owner"), "term", "left")
    for at in range(len(OWNERS)):
        last = at == len(OWNERS) - 1
        group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
        mine = owned.filter(everyone | (F.col("owner") == at)).select("block", group, "term", "places", "counts", "ids")
        step = _owner(at, n_docs, n_words, k, last)
        schema = f"item long, doc_id {name}, score long" if last else _BUNDLE
        bundles = bundles.groupBy("block", "group").cogroup(mine.groupBy("block", "group")).applyInPandas(step, schema)
    best = top_k_per_group(bundles, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, ["doc_id"])
    return best.join(asked, "item").select("item_id", "rank", "doc_id", "score")
