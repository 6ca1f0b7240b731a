"""Languages of held-out documents, and odd rows."""

import os

import numpy as np

from clickweave.llm import language_id as L
from clickweave.llm.training import softmax


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = L.document_languages(spark, sf001).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and 200 < len(held) < 500
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_tables_equal_the_convolution():
    network = L.ByteNetwork(["a", "b", "c"])
    texts = [b"some bytes \xc3\xa9 here", b"", b"x" * 300, b"ab"]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    got = L.Predictor(network).probabilities(np.frombuffer(b"".join(texts), np.uint8), offsets)
    w = network.weights
    for text, own in zip(texts, got):
        total = np.zeros(3)
        for i in range(0, len(text), L.WINDOW):
            part = text[i : i + L.WINDOW]
            x = w["embedding"][list(part.ljust(L.WINDOW, b"\0"))]
            tops = [max(sum(x[t + k] @ w[f"filter{n}"][k][:, f] for k in range(n)) for t in range(L.WINDOW - 3)) for n in L.WIDTHS for f in range(L.FILTERS)]
            total += softmax(np.array(tops) @ w["out"] + w["bias"]) * len(part)
        assert np.allclose(own, total / max(1, len(text)), atol=1e-4)


def test_odd_rows(spark):
    docs = [(1, "the word and the other word", "en"), (2, "das Wort und das andere Wort", "de"), (3, None, "de"), (4, "", None), (5, "12 + 3 = ?", "en"), (None, "é", None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in L.predict(documents, L.train(documents)).collect()}
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == {3, 4, 5}
    assert rows[1].lang_pred == "en" and rows[2].lang_pred == "de"
    assert all((r.score == 0) == (r.lang_pred == "und") for r in rows.values())
    nothing = L.train(documents.where("doc_id > 2 and doc_id < 5"))
    assert nothing is None and {r.lang_pred for r in L.predict(documents, nothing).collect()} == {"und"}
