"""The trie of beginnings that conversations share, and the tokens that sharing them saves.

Each distinct sequence of first turns is a node. Turns are replaced by digests of their role
and text, and conversations are sorted by them and cut into shards of bounded size, so
that a beginning shared by very many conversations is spread over many shards. Within a
shard, the distinct turns are numbered and the sequences go into a ternary search tree:
a turn's smaller and larger siblings hang to its sides, the turns after it below. The
median sequence is inserted first, so the sides stay balanced. As nodes are numbered in
the order of insertion, one pass backwards adds up leaves and savings without recursion.

Only the first and the last sequence of a shard can have nodes in common with other shards.
These nodes are few, a shard's depth twice, and are merged at the end.

Turns are ordered by their number, nulls first, and those of equal numbers by their digest.
Null roles and texts are empty ones; rows without a conversation are left out. Repeated
rows are repeated turns. A conversation is one sequence of 20 bytes a turn in one task.
Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import shared_dir

#: Bytes of a turn: a digest of role and text, and the number of the text's words.
TURN_BYTES = 20

#: Turns and conversations that one search tree holds.
SHARD_TURNS = 200_000

MEASURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_code(role: Column, text: Column) -> Column:
    """A turn's bytes, as hexadecimal text."""
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))


def sequences(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as one value: ``conv_id, path``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", turn_code(role, text).alias("code")).alias("one"))
    if members is not None:
        turns = turns.union(members.select("conv_id", F.lit(None)))
    grouped = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return grouped.select(F.col("conv_id").cast("bigint"), F.unhex(F.array_join("all.code", "")).alias("path"))


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middle of each half, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class SearchTree:
    """A ternary search tree of turn sequences. Node 0 is the beginning that all share."""

    def __init__(self) -> None:
        self.turn, self.smaller, self.larger, self.below = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.count, self.smallest = [-1], [0], [0], [1 << 63]

    def _new(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.smaller, -1), (self.larger, -1), (self.below, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.count, 0), (self.smallest, 1 << 63)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, sequence: list[int], times: int, smallest: int) -> list[int]:
        """Add a sequence that so many conversations have, and return its nodes."""
        node, path = 0, [0]
        for turn in sequence:
            links, at = self.below, node
            while (child := links[at]) >= 0 and self.turn[child] != turn:
                links, at = (self.smaller if turn < self.turn[child] else self.larger), child
            if child < 0:
                child = links[at] = self._new(turn, node)
            node = child
            path.append(node)
        for node in path:
            self.count[node] += times
            self.smallest[node] = min(self.smallest[node], smallest)
        return path


def shard_nodes(ids: np.ndarray, paths: list[bytes]) -> dict[str, list]:
    """The nodes of conversations that are sorted by path and id.

    Nodes of the first and the last path have a ``node`` digest, and only hold what the nodes
    below them that have none add up to. ``ends`` are the ids of conversations that end in a
    node, hashed where it has no digest. ``parent`` is the digest of the node above, if it has one.
    """
    first = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    groups = [ids[a:b].tolist() for a, b in zip(first, [*first[1:], len(paths)])]
    distinct = [paths[i] for i in first]
    values, numbers = np.unique(np.frombuffer(b"".join(distinct), f"S{TURN_BYTES}"), return_inverse=True)
    words = [int.from_bytes(v.ljust(TURN_BYTES, b"\0")[16:]) for v in values.tolist()]
    cuts = np.concatenate([[0], np.cumsum([len(d) // TURN_BYTES for d in distinct])]).tolist()
    numbers = numbers.tolist()

    tree, ends, shared = SearchTree(), {}, {}
    for i in medians(len(distinct)):
        path = tree.insert(numbers[cuts[i] : cuts[i + 1]], len(groups[i]), groups[i][0])
        ends[path[-1]] = groups[i]
        if i in (0, len(distinct) - 1):
            digest = hashlib.md5()
            for depth, node in enumerate(path):
                digest.update(distinct[i][(depth - 1) * TURN_BYTES : depth * TURN_BYTES] if depth else b"")
                shared[node] = digest.digest()

    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        if node not in shared:
            above = tree.parent[node]
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.count[node] - 1) * words[tree.turn[node]]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    told = [",".join(map(str, ends.get(node, ()))) for node in range(size)]
    return {
        "conv_id": tree.smallest, "depth": tree.depth,
        "parent_conv_id": [None if above < 0 or above in shared else tree.smallest[above] for above in tree.parent],
        "n_convs": tree.count, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "words": [words[turn] if turn >= 0 else 0 for turn in tree.turn],
        "node": [shared.get(node) for node in range(size)], "parent": [shared.get(above) for above in tree.parent],
        "first_end": [ends[node][0] if node in ends else None for node in range(size)],
        "ends": [text if node in shared else hashlib.sha256(text.encode()).hexdigest() for node, text in enumerate(told)],
    }


NODES = pa.schema(
    [(c, pa.int64()) for c in (*MEASURES, "words")] + [("node", pa.binary()), ("parent", pa.binary()), ("first_end", pa.int64()), ("ends", pa.string())]
)
NODE_TYPES = ", ".join(f"{c} bigint" for c in (*MEASURES, "words")) + ", node binary, parent binary, first_end bigint, ends string"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, paths, turns = [], [], 0
    for batch in batches:
        for one, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if turns >= SHARD_TURNS:
                yield pa.RecordBatch.from_pydict(shard_nodes(np.array(ids), paths), NODES)
                ids, paths, turns = [], [], 0
            ids.append(one)
            paths.append(path)
            turns += 1 + len(path) // TURN_BYTES
    if ids:
        yield pa.RecordBatch.from_pydict(shard_nodes(np.array(ids), paths), NODES)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that shards share, from the deepest on."""
    nodes = {r["node"]: r for batch in batches for r in batch.to_pylist()}
    for r in nodes.values():
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"] if r["depth"] else 0
        if above := nodes.get(r["parent"]):
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
            r["above"] = above
    for r in nodes.values():
        r["parent_conv_id"] = r["above"]["conv_id"] if "above" in r else None
    if nodes:
        yield pa.RecordBatch.from_pylist([{c: r[c] for c in (*MEASURES, "node")} for r in nodes.values()], pa.schema([NODES.field(c) for c in (*MEASURES, "node")]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of each node's lists of ids, which come in order; they are never held together."""
    node, digest, found = None, None, []
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        found.append((node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found])], ["node", "hash"])


def shared_beginnings(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``conv_id, turn, role, text``.

    ``conv_id`` is its smallest member, that is, conversation that begins with it, and
    ``parent_conv_id`` that of the sequence one turn shorter. ``n_convs`` counts members,
    ``n_children`` the sequences one turn longer and ``n_leaves`` the longest ones.
    ``saved_tokens`` are the words that need not be read again if each beginning is read once.
    ``ends_sha256`` is a digest of the ids of members that end there, in order.
    ``members`` may name further conversations, which count even if they have no turn.
    """
    shared_dir(conversations.sparkSession)
    ordered = sequences(conversations, members).checkpoint().repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = ordered.mapInArrow(_shards, NODE_TYPES).checkpoint()

    parts = nodes.where("node IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "parent", "words")], *sums)
    types = ", ".join(f"{c} bigint" for c in MEASURES) + ", node binary"
    merged = merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge, types).checkpoint()
    ends = parts.where("first_end IS NOT NULL").select("node", "ends", "first_end").repartition("node").sortWithinPartitions("node", "first_end")
    hashes = ends.select("node", "ends").mapInArrow(_hash_ends, "node binary, hash string")
    top = merged.join(hashes, "node", "left").select(*MEASURES, F.coalesce("hash", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

    inner = nodes.where("node IS NULL").withColumnRenamed("ends", "ends_sha256")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below_shared = inner.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    columns = [*MEASURES, "ends_sha256"]
    return top.union(inner.where("parent IS NULL").select(*columns)).union(below_shared.select(*columns))
