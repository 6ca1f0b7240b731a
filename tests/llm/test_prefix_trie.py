"""The trie of shared beginnings against one built from every prefix of every conversation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clickweave.llm import prefix_trie as P


def plain(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below), saved,
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return rows


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


def table(spark, conversations):
    # Made up for the test: turns of a few words.
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 200_000])
def test_random_conversations(spark, monkeypatch, shard_turns):
    # Shards run in Python workers, which get the limit with the function that uses it.
    monkeypatch.setattr(P, "_shards", limited(shard_turns))
    rng = random.Random(shard_turns)
    turns = [("user", "a"), ("user", "a b"), ("assistant", "a"), ("", "\tone  two\nthree ")]
    conversations = {rng.randrange(10**6): rng.choices(turns, weights=[9, 2, 2, 1], k=rng.randrange(0, 6)) for _ in range(250)}
    assert order(P.shared_beginnings(*table(spark, conversations)).collect()) == order(plain(conversations))


def limited(turns):
    def shards(batches):
        P.SHARD_TURNS = turns
        yield from original(batches)

    original = P._shards
    return shards


def test_many_copies_of_one_conversation(spark, monkeypatch):
    monkeypatch.setattr(P, "_shards", limited(100))
    conversations = {c: [("user", "hello there"), ("assistant", "hi")] for c in range(1, 900)} | {0: [], 5000: [("user", "hello there")]}
    assert order(P.shared_beginnings(*table(spark, conversations)).collect()) == order(plain(conversations))


def test_nulls_ties_and_long_conversations(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 1, "a", "y z", 0), (None, 0, "a", "y", 0), (2, 7, "", "", 0), (3, 1, "a", "q", 0), (3, 1, "a", "q", 0)]
    rows += [(4, i, "user", f"{i} " * 50, 0) for i in range(3000)]
    found = P.shared_beginnings(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")).collect()
    told = {1: [("", ""), ("a", "y z"), ("b", "x")], 2: [("", "")], 3: [("a", "q")] * 2}
    short = [r for r in plain(told | {4: [("user", "0 " * 50)]}) if r[0] != 4 and r[1]]
    assert order(r for r in found if r.conv_id != 4 and r.depth) == order(short)
    assert len([r for r in found if r.conv_id == 4]) == 3000 and {r.n_leaves for r in found if r.conv_id == 4} == {1}


def test_empty_table(spark):
    assert P.shared_beginnings(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_medians_balance_the_tree():
    assert sorted(P.medians(100)) == list(range(100))
    tree = P.SearchTree()
    for i in P.medians(1023):
        tree.insert([i], 1, i)
    deepest, level = 0, {tree.below[0]: 1}
    for node, at in level.copy().items():
        stack = [(node, at)]
        while stack:
            node, at = stack.pop()
            deepest = max(deepest, at)
            stack += [(child, at + 1) for child in (tree.smaller[node], tree.larger[node]) if child >= 0]
    assert deepest == 10
