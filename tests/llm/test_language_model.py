"""Likelihoods: the baseline against plain counts, the model against a slow computation."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm import language_model as L
from clickweave.llm import words
from clickweave.llm.byte_pairs import read_ranks


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check(rows, docs, held_out):
    found = {d: tokens(t) for d, t in docs}
    counts = Counter(w for d in found if not held_out(d) for w in found[d])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(docs)
    for r in rows:
        own = found[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    rows = L.document_likelihoods(spark, sf001).collect()
    held_out = lambda d: zlib.crc32(str(d).encode()) % 7 == 2
    assert all(r.held_out == held_out(r.doc_id) for r in rows)
    check(rows, docs, held_out)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) / sum(r.n_tokens for r in held) > -5  # log10; one of 100,000 words at random


def test_rare_words_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(L, "FREQUENT_WORDS", 2)
    docs = [(1, None), (2, ""), (3, "a a b c"), (4, "A a B c"), (5, "a  a b\nc"), (6, "zz b"), (None, "q a"), (7, "x" * 3000)]
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    rows = L.score_documents(documents, F.col("doc_id") == 6, read_ranks()).collect()
    check(rows, docs, lambda d: d == 6)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[3] == pytest.approx(scores[4]) == pytest.approx(scores[5]) and scores[1] == scores[2]
    assert L.score_documents(documents.limit(0), F.lit(False), read_ranks()).count() == 0


def test_words_are_taken_whole_by_their_counts_in_all_texts(spark, monkeypatch):
    """Where a word is counted, in arrays or as rows, makes no difference to its score."""
    docs = [(i, "some words come again and again") for i in range(4)] + [(9, "again some other words")]
    documents = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    scores = []
    for frequent in (L.FREQUENT_WORDS, 1):
        monkeypatch.setattr(L, "FREQUENT_WORDS", frequent)
        rows = L.score_documents(documents, F.col("doc_id") == 9, read_ranks()).collect()
        scores.append([r.score for r in sorted(rows, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1])
    monkeypatch.setattr(L, "WHOLE_WORDS", 0)
    spelt = {r.doc_id: r.score for r in L.score_documents(documents, F.col("doc_id") == 9, read_ranks()).collect()}
    assert spelt[0] < scores[0][0]


def test_windows_score_each_subword_once_with_causal_attention():
    subwords = L.Subwords([b" th", b"he", b" the", b"in"])
    texts = ["the thing in the inn " * 4, "", "a"]
    piece = L.Piece(next(words.pieces(pa.array(texts))), subwords)
    model = L.AttentionModel(L.shared_classes(piece.ids, subwords.end + 1))
    opening = np.linspace(0, 1, model.size)
    model.prepare(opening)
    rows, start, length, owner = piece.windows(model.classes, model.pad, model.begin)
    assert length.sum() == len(piece.ids) and np.bincount(owner, length).tolist() == np.diff(piece.id_bounds).tolist()
    targets = L.window_targets(model, piece, start, length)
    got, begins = (x[targets >= 0] for x in model.log_chances(rows, targets))
    w, i = model.weights, 0
    for a, b in zip(piece.id_bounds, piece.id_bounds[1:]):
        inputs = np.append(model.begin, model.classes[piece.ids[a:b]])
        for t in range(b - a):
            seen = inputs[max(0, t // L.HALF * L.HALF - L.HALF) : t + 1]
            x = w["embedding"][seen]
            score = (x[-1] @ w["query"]) @ (x @ w["key"]).T + w["distance"][np.arange(len(seen))[::-1]]
            weight = np.exp(score) / np.exp(score).sum()
            out = (x[-1] + weight @ (x @ w["value"])) @ w["out"] + w["bias"]
            assert got[i] == pytest.approx(out[inputs[t + 1]] - np.log(np.exp(out).sum()), abs=1e-4)
            assert begins[i] == pytest.approx(np.log(np.exp(out) @ opening / np.exp(out).sum()), abs=1e-4)
            i += 1


def test_every_window_of_a_training_text_is_trained_on():
    ranks = L.BytePairs(read_ranks()).ranks
    subwords = L.Subwords(sorted(ranks, key=ranks.get))
    model, frequent = L.start_model(["one two three"], subwords)
    texts = ["one two three " * n for n in (1, 40, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array([True, False, True]), pa.array(texts)], ["learn", "text"])
    rows = pa.Table.from_batches(L._gather(model, frequent, subwords)(iter([batch]))).to_pylist()
    (piece,) = (L.Piece(p, subwords) for p in words.pieces(pa.array(texts[::2])))
    windows = sum(-(-int(n) // L.HALF) for n in np.diff(piece.id_bounds))
    assert {r["n"] for r in rows if r["kind"] == L._WEIGHT} == {windows}


def test_targets_of_a_text_are_made_once(monkeypatch):
    ranks = L.BytePairs(read_ranks()).ranks
    subwords = L.Subwords(sorted(ranks, key=ranks.get))
    model, frequent = L.start_model(["one two three"], subwords)
    made, window_targets = [], L.window_targets
    monkeypatch.setattr(L, "window_targets", lambda *args: made.append(1) or window_targets(*args))
    batch = pa.RecordBatch.from_arrays([pa.array([True]), pa.array(["one two three " * 4000])], ["learn", "text"])
    list(L._gather(model, frequent, subwords)(iter([batch])))
    assert len(made) == 1
