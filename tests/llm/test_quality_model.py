"""Quality of held-out labelled documents, and odd rows."""

import os

import numpy as np

from clickweave.llm import quality_model as Q


def test_held_out_labels(spark, sf001):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = Q.document_quality(spark, sf001).collect()
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(rows) == 1000 and len(held) > 80
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in held if truth[r.doc_id] == quality]) > 0.95


def test_forms():
    text = lambda s: Q.names(np.frombuffer(s.encode(), np.uint8), np.array([0, len(s.encode())]))[1].tolist()
    assert len(set(text("This Title Ends"))) == 1 and text("word!! other!!!!")[0] == text("word!! other!!!!")[1]
    assert text("word word")[0] != text("word word")[1]


def test_odd_rows(spark):
    docs = [(1, "fine words here", 0), (2, None, 0), (3, "", 0), (None, "fine words", 0), (1, "fine words here", 0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score int")
    none = spark.createDataFrame([(1, None), (None, 1), (1, 1)], "doc_id long, quality int")
    model = Q.train(documents, none)
    assert [(r.doc_id, r.score) for r in Q.score_documents(documents, model).collect()] == [(d, 0.5) for d, _, _ in docs]
    assert Q.keep_good(documents, model).collect() == documents.collect()
    assert Q.keep_good(documents, model, 0.6).count() == 0


def test_contexts_against_a_slow_sum(spark):
    long = "far into a text " * 4000 + "Lies The Fault !!"
    texts = ["The cat saw the cat", "", None, "one", "a b a b", long]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    places, signs = Q.index_entries()
    expected = np.zeros((Q.WORD_ROWS + Q.FORM_ROWS, Q.DIMENSIONS), np.int64)
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        by_letters, by_form, _ = Q.names(data, np.array([0, len(data)]))
        for i, j in [(i, i + d) for i in range(len(by_form)) for d in (-1, 1) if 0 <= i + d < len(by_form)]:
            for row in (by_letters[i], by_form[i]):
                for place, sign in zip(places[by_form[j]], signs[by_form[j]]):
                    expected[row, place] += sign
    assert (Q.sum_contexts(documents) == expected).all()
    assert not Q.sum_contexts(documents.limit(0)).any()


def test_labelled_texts_are_read_whole(spark):
    """The fault of a bad text may lie at its very end."""
    fine = "plain words in a row " * 3000
    docs = [(i, fine + ("and so on" if i % 2 else "#### $$$$ " * 300)) for i in range(60)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    scores = Q.score_documents(documents, Q.train(documents, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)
