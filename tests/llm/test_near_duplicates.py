"""Groups of near-duplicates against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import graph
from clickweave.llm import near_duplicates as N
from clickweave.llm.graph import components


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(docs):
    """Smallest reachable id of each (id, text), over links between all pairs."""
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for i, own in enumerate(sets):
        for j in {j for s in own for j in seen.get(s, ())}:
            if 100 * len(own & sets[j]) >= 75 * len(own | sets[j]):
                root[find(i)] = find(j)
        for s in own:
            seen.setdefault(s, []).append(i)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(docs)}


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def variants(rng, count, words=60):
    """Copies of one invented text with up to a fifth of its words changed."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(count):
        own = list(base)
        for _ in range(rng.randrange(0, words // 15)):
            own[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield " ".join(own)


@pytest.mark.parametrize("block", [N.BLOCK_SHINGLES, 500])
def test_chains_and_hot_groups(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", block)
    rng = random.Random(1)
    texts = [t for size in (300, 2, 3, 5) for t in variants(rng, size)]
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [f"{passage} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(40)) for _ in range(100)]
    texts += ["one two", "One  two", "one two three", "", " \n", "same " * 500, "same " * 900]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    got, expected = result(N.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))), brute(docs)
    differing = [d for d in expected if got[d] != expected[d]]
    assert len(got) == len(docs) and not differing


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    got = result(N.document_groups(spark, sf001))
    assert got == brute(docs) and sum(d != c for d, (_, c) in got.items()) > 20


def test_odd_rows(spark, odd):
    docs = [(1, None, 1), (2, "a b c d e f", 2), (2, "a b c d e f", 2), (None, "a b c d e f", 3), (None, "x", 4), (3, "", 5), (4, "A b c d e f", 6)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, component long")
    rows = sorted(map(tuple, N.near_duplicates(documents).collect()), key=str)
    assert rows == sorted([(1, 0, 1, True), (2, 2, 2, True), (2, 2, 2, True), (None, 2, 2, False), (None, 1, None, True), (3, 0, 3, True), (4, 2, 2, False)], key=str)
    left = N.one_of_each_group(documents)
    assert left.columns == documents.columns
    assert sorted(r.component for r in left.collect() if r.doc_id) == [1, 2, 5]
    assert N.near_duplicates(documents.limit(0)).count() == 0
    assert N.document_groups(spark, odd).count() == 1000


def test_linked_sets():
    sets = [np.arange(a, b, dtype=np.uint64) for a, b in ((0, 100), (10, 110), (20, 120), (300, 400), (500, 501), (310, 400))]
    root = N.linked(sets)
    assert root[0] == root[1] == root[2] and root[3] == root[5] and len(set(root)) == 3


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (200, 200), (100, 150), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 150: 100}


def test_edges_to_the_smallest_node_take_no_round(spark, monkeypatch):
    monkeypatch.delattr(graph, "join_spread")  # every round joins
    edges = spark.createDataFrame([(n, 1) for n in range(2, 50)] + [(51, 50), (50, 51), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(n, 1) for n in range(1, 50)} | {(50, 50), (51, 50)}


def test_alike_texts_are_linked_to_the_smallest():
    text = "one two three four five six seven eight nine ten eleven twelve"
    found = N._link(pa.table({"doc_id": [8, 3, 9, 5], "text": [text, text + " more", "another text of very few words", text]}))
    assert sorted(map(tuple, (r.values() for r in found.to_pylist()))) == [(3, 3), (5, 3), (8, 3), (9, 9)]
