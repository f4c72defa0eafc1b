import hashlib
import random
from collections import defaultdict

import pytest

from promolens.llm import prefix_tree


def brute(chats):
    """Nodes of a tree of dictionaries: chats maps a conv_id to its (role, text) turns."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, said in chats.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
            if d:
                children[said[:d - 1]].add(said[:d])
        ends[said].append(c)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return {
        (min(members[n]), len(n)): (
            min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], digest(n),
        ) for n in members
    }


def nodes(spark, chats):
    rows = [(c, i, role, text) for c, said in chats.items() for i, (role, text) in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c, "x") for c in chats], "conv_id long, note string")
    found = prefix_tree.with_ends_digest(prefix_tree.prefix_tree(turns, ids)).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(got) == len(found)
    return got


@pytest.mark.parametrize("shard_turns,width", [(1 << 20, 32), (40, 3), (7, 2)])
def test_tree_against_dictionaries(spark, monkeypatch, shard_turns, width):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_tree, "WIDTH", width)
    draw = random.Random(shard_turns)
    turn = lambda: (draw.choice(["user", ""]), draw.choice(["a", "éé", "ccc"]))
    chats = {c: tuple(turn() for _ in range(draw.choice([0, 1, 2, 3, 8]))) for c in range(60)}
    same = tuple(turn() for _ in range(5))
    chats |= {c: same for c in range(100, 140)} | {200: same * 30, 201: same * 30, 202: ()}
    assert nodes(spark, chats) == brute(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "b", "x"), (2, 1, "", ""), (2, 7, "b", "x"), (2, 7, "b", "x"), (None, 1, "b", "x"), (3, 1, "b", "x" * 200_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("path", prefix_tree.F.lit(1))
    got = {(r.conv_id, r.depth): r for r in prefix_tree.prefix_tree(turns).nodes.collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (2, 3), (3, 1)}
    assert (got[1, 2].n_convs, got[1, 2].saved_tokens, got[1, 0].n_leaves) == (2, 1, 2)
    assert prefix_tree.prefix_tree(turns.limit(0)).nodes.count() == 0
