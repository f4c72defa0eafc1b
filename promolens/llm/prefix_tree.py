"""The prefix tree of conversations: which of them begin with the same turns.

Conversations are dealt out by the order of their turns, so that those with a
common beginning lie next to each other.  A task lays the turns of its shard
out as matrices with a row for each conversation and sorts the rows.  Where a
row first differs from the one above it, new nodes start; all nodes of the
shard are then summed up at once, as each is a stretch of one column.  Only
nodes on the path of a shard's first or last row can have members elsewhere;
their parts are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.common import lookup, stored
from promolens.session import default_parallelism

# Turns that a shard has on average, and columns that a matrix has.
SHARD_TURNS = 1 << 20
WIDTH = 32

_NODES = (
    "shard int, path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


class PrefixTree(NamedTuple):
    """``nodes`` has a row per node, known by its depth and smallest member.

    ``ends`` lists the conversations that end at a node by ascending id, in
    numbered parts, since their number has no bound.
    """

    nodes: DataFrame
    ends: DataFrame


def _matrix(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, first: int) -> np.ndarray:
    """The turns of ``rows`` from ``first`` on, ``WIDTH`` at most, padded with -1; two numbers each."""
    at = first + np.arange(WIDTH)
    inside = at < lengths[rows, None]
    return np.where(inside[..., None], ids[np.where(inside, starts[rows, None] + at, 0)], -1)


def _sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Rows in the order of their turns, equal ones by name.  Long rows are ranked by their last columns first."""
    rank = np.zeros(len(names), "i8")
    for first in reversed(range(0, lengths.max(), WIDTH)):
        rows = np.flatnonzero(lengths > first)
        matrix = _matrix(ids, starts, lengths, rows, first).reshape(len(rows), -1)
        order = np.lexsort((rank[rows], *matrix.T[::-1]))
        rows, matrix = rows[order], matrix[order]
        new = np.ones(len(rows), bool)
        new[1:] = (matrix[1:] != matrix[:-1]).any(1) | (rank[rows[1:]] != rank[rows[:-1]])
        rank[rows] = np.cumsum(new)
    return np.lexsort((names, rank))


def _new_nodes(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each turn of the sorted rows, whether it or an earlier one differs from the row above."""
    changed, new = np.zeros(len(lengths), bool), np.empty(len(ids), bool)
    for first in range(0, lengths.max(), WIDTH):
        rows = np.flatnonzero(lengths > first)
        matrix = _matrix(ids, starts, lengths, rows, first)
        differs = np.ones(matrix.shape[:2], bool)
        differs[1:] = (matrix[1:] != matrix[:-1]).any(2) | (np.diff(rows) > 1)[:, None]
        differs[:, 0] |= changed[rows]
        differs = np.logical_or.accumulate(differs, axis=1)
        changed[rows] = differs[:, -1]
        at = first + np.arange(WIDTH)
        inside = at < lengths[rows, None]
        new[(starts[rows, None] + at)[inside]] = differs[inside]
    return new


def _paths(ids: np.ndarray) -> list[bytes]:
    """A digest of each beginning of a conversation, by which its node is known in all shards."""
    digest, found = hashlib.blake2b(digest_size=16), []
    for turn in ids:
        digest.update(turn.tobytes())
        found.append(digest.copy().digest())
    return found


def _shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a shard, with the part of their members that lies in it."""
    names = shard["conv_id"].to_numpy("i8")
    lengths = shard["a"].map(len).to_numpy("i8")
    starts = np.cumsum(lengths) - lengths
    ids = np.column_stack([np.concatenate(shard[c].to_numpy()).astype("i8") for c in ("a", "b")])
    sizes = np.concatenate(shard["size"].to_numpy()).astype("i8")

    order = _sorted_rows(ids, starts, lengths, names)
    turns = np.repeat(starts[order], lengths[order])
    names, lengths = names[order], lengths[order]
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(len(ids)) - np.repeat(starts, lengths)
    ids, sizes = ids[turns + depth], sizes[turns + depth]
    row = np.repeat(np.arange(len(names)), lengths)

    # A node that the shard before has too doesn't start here, so that sums over shards count it once.
    new = _new_nodes(ids, starts, lengths)
    new[:lengths[0]] = depth[:lengths[0]] >= shard["before"].iat[0]
    last = starts + lengths - 1
    goes_on = np.append(False, depth[1:] > 0)
    child = np.append((new & goes_on)[1:], False)
    leaf = np.ones(len(names), bool)
    below = lengths[1:] >= lengths[:-1]
    leaf[:-1][below] = new[(starts[1:] + lengths[:-1] - 1)[below]]
    leaf[-1] = shard["after"].iat[0] < lengths[-1]
    repeated = np.cumsum(np.where(new, 0, sizes))
    saved = repeated[last][row] - repeated + np.where(new, 0, sizes)

    columns = np.argsort(depth, kind="stable")
    heads = np.flatnonzero((new | (row == 0))[columns])
    node = np.empty(len(ids), "i8")
    node[columns] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(ids))))
    total = lambda values: np.add.reduceat(values[columns].astype("i8"), heads)
    smallest = np.minimum.reduceat(names[row][columns], heads)
    first = columns[heads]
    parent = np.where(depth[first] > 0, node[first - 1], -1)

    paths = np.full(len(heads) + 1, None, object)
    for at in {0, len(names) - 1}:
        cells = slice(starts[at], last[at] + 1)
        paths[node[cells]] = _paths(ids[cells])
    inner = pd.isna(paths[parent]) & (parent >= 0)
    found = pd.DataFrame({
        "shard": shard["shard"].iat[0], "path": paths[:-1], "parent_path": paths[parent], "conv_id": smallest, "depth": depth[first],
        "parent_conv_id": pd.array(np.where(inner, smallest[parent], 0), "Int64"),
        "n_convs": total(np.ones(len(ids))), "n_children": total(child), "n_leaves": total(leaf[row]), "saved_tokens": total(saved),
    })
    found.loc[~inner, "parent_conv_id"] = pd.NA
    # Conversations that end at one node have the same turns and so lie together.
    ended, begins = np.unique(node[last], return_index=True)
    by_row = np.argsort(begins)
    ends = np.full(len(heads), None, object)
    ends[ended[by_row]] = np.fromiter(np.split(names, begins[by_row][1:]), object, len(ended))
    return found.assign(ends=ends)


def _common(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from the start; 0 if one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(a.isNull() | b.isNull(), 0).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of conversations.

    ``turns`` has conv_id (an integer), turn, role and text.  A conversation's
    turns are ordered by ``turn``, nulls first; those with the same ``turn`` in
    an order that depends only on what they say.  Null roles and texts count as
    empty.  ``conversations`` may list more conv_ids, which have no turns; rows
    without a conv_id are left out.  A conversation's turns, as numbers, must fit
    in the memory of a task.

    The root, of depth 0, stands for no turns, each other node for the turns that
    lead to it; conversations that begin with these are its members.  A node has
    conv_id, its smallest member; depth; parent_conv_id, its parent's smallest
    member; n_convs, its members; n_children; n_leaves, the nodes without
    children in its subtree, itself included; and saved_tokens: the characters
    of turns that would be spared in its subtree if each were kept once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = lambda *parts: F.shiftrightunsigned(F.xxhash64(*parts), 1)
    said = F.struct("turn", number(role, text).alias("a"), number(text, role, F.lit(1)).alias("b"), F.length(text).alias("size"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    root = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("size")))
    in_order = F.transform(F.sort_array(F.collect_list("said")), lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"), s["size"].alias("size")))
    paths = stored(rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.concat(root, in_order).alias("path")), "conversations")

    n_turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(1 + n_turns // SHARD_TURNS, min(default_parallelism(paths.sparkSession), 1 + n_turns // 1000))
    dealt = stored(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    in_turn = Window.orderBy("shard")  # one row for each shard
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", _common(F.lag("last").over(in_turn), F.col("first")).alias("before"), _common(F.col("last"), F.lead("first").over(in_turn)).alias("after"),
    )
    parts = stored(
        dealt.join(F.broadcast(edges), "shard").select("shard", "conv_id", "path.a", "path.b", "path.size", "before", "after")
        .groupBy("shard").applyInPandas(_shard_nodes, _NODES),
        "nodes",
    )

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = stored(
        parts.filter("path IS NOT NULL").groupBy("path", "parent_path", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)),
        "shared-nodes",
    )
    columns = ["conv_id", "depth", "parent_conv_id", *sums]
    inner = parts.filter("path IS NULL")
    above = shared.select(F.col("path").alias("parent_path"), "n_children", F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent_path IS NOT NULL").drop("parent_conv_id", "path", "shard", "ends").unionByName(shared.filter("depth > 0").drop("path"))
    spread = below.withColumnRenamed("n_children", "children")
    known = lookup(spread, above, "parent_path", "n_children", F.col("conv_id")).withColumnRenamed("children", "n_children")
    roots = shared.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = inner.filter("parent_path IS NULL").select(*columns).union(known.select(*columns)).union(roots.select(*columns))

    ended = parts.filter("ends IS NOT NULL")
    ends = ended.filter("path IS NULL").select("conv_id", "depth", F.lit(0).alias("part"), "ends").union(
        ended.filter("path IS NOT NULL").drop("conv_id", "depth").join(shared.select("path", "conv_id", "depth"), "path")
        .select("conv_id", "depth", F.col("shard").alias("part"), "ends")
    )
    return PrefixTree(nodes, ends)


def with_ends_digest(tree: PrefixTree) -> DataFrame:
    """``tree.nodes`` with ends_sha256: the SHA-256 of the ids that end at the node, ascending and comma-joined, as hex digits.

    The ids of a node pass through one hash, part by part, so a task never holds more than a part.
    """

    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ends"]):
                if node != (conv_id, depth):
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids.tolist())).encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    key = ["conv_id", "depth"]
    ends = tree.ends.repartition(*key).sortWithinPartitions(*key, "part").select(*key, "ends")
    found = ends.mapInPandas(digests, "conv_id long, depth long, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return tree.nodes.join(found, key, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
