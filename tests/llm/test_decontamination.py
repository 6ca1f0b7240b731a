"""Benchmark passages in documents, against a word-by-word search."""

import hashlib
import os
import re

import pytest

from clickweave.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = WORD.findall(lower(text)), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(str(f) for f in found if f is not None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    read = lambda t: spark.read.parquet(os.path.join(root, f"{t}.parquet"))
    docs = {r.doc_id: r.text for r in read("documents").dropDuplicates(["doc_id"]).collect()}
    expected = brute(docs.items(), [(r.item_id, r.text) for r in read("benchmark").collect()])
    rows = D.contaminated_documents(spark, root).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    for r in rows:
        if len([1 for x in rows if x.doc_id == r.doc_id]) > 1:
            continue
        n, hit, items = expected[r.doc_id]
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n, hit, len(items), digest)


def test_small_items_blocks_and_odd_rows(spark):
    items = [(1, "alpha Beta"), (2, None), (3, "..."), (None, "gamma"), (4, "a b c d e f g h i j k"), (4, "alpha beta"), (5, "b c d e f g h i j k")]
    docs = [
        (1, "Alpha, beta alpha beta! gamma"), (2, None), (3, ""), (4, "alpha"), (5, "x a b c d e f g h i j k y"),
        (6, "k j i h g f e d c b a"), (None, "beta gamma"), (7, "alpha"), (8, "beta"),
    ]
    documents = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute(docs, items)
    for block_bytes in (D.BLOCK_BYTES, 10):
        rows = D.find_passages(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        assert {r.doc_id for r in rows if r.n_near and not r.n_hit} == {6}
        clean = D.keep_clean(documents.withColumn("n_hit", documents.doc_id), benchmark, block_bytes=block_bytes)
        assert [r.doc_id for r in clean.collect()] == [d for d, _ in docs if not expected[d][1]] and clean.columns[-1] == "n_hit"


def test_no_items(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in D.find_passages(documents, benchmark).collect()] == [(2, 0)]
