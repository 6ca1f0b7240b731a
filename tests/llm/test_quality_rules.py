"""The rules' counts against a plain count, and their verdict on labelled documents."""

import os
import random
import re
from collections import Counter

import numpy as np

from clickweave.llm import quality_rules as Q


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def check(rows, texts):
    for r in rows:
        assert (*tuple(r)[1:6], r.base_failed) == plain(texts[r.doc_id]), r
        assert not (r.kept and r.base_failed)


def test_random_texts(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é|", " ", " ", " ", "\n", "\t\r", "\x0b", "x<y", "a b c d e f", " "]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(0, 40))) for i in range(600)} | {600: None, 601: "a " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(Q.apply_rules(docs, docs.limit(0)).collect(), texts)


def test_labelled_documents(spark, sf001):
    read = lambda t: spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).collect()
    texts, quality = {r.doc_id: r.text for r in read("documents")}, {r.doc_id: r.quality for r in read("labels")}
    rows = Q.document_rules(spark, sf001).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    judged = [r for r in rows if r.doc_id in quality and r.n_words >= 10]
    assert np.mean([r.kept for r in judged if quality[r.doc_id] == 1]) > 0.98
    assert np.mean([r.kept for r in judged if quality[r.doc_id] == 0]) < 0.05


def test_words_of_random_letters(spark, sf001):
    # Made up for the test: good texts whose small letters are replaced by random ones.
    rng = random.Random(5)
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    good = documents.join(labels.where("quality = 1"), "doc_id").orderBy("doc_id").select("text").limit(80).collect()
    good = [r.text for r in good if len(r.text.split()) >= 20]
    noise = [(-1 - i, re.sub("[a-z]", lambda _: chr(rng.randrange(97, 123)), text)) for i, text in enumerate(good)]
    untold = [(-1001 - i, text) for i, text in enumerate(good)]
    extra = spark.createDataFrame(noise + untold, "doc_id long, text string")
    rows = Q.apply_rules(documents.select("doc_id", "text").union(extra), labels.where("quality = 1")).where("doc_id < 0").collect()
    assert np.mean([r.kept for r in rows if r.doc_id > -1000]) < 0.05
    assert np.mean([r.kept for r in rows if r.doc_id < -1000]) > 0.95


def test_good_texts_that_the_counts_have_not_seen(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    told = labels.where("quality = 1 AND doc_id % 3 <> 0")
    rows = {r.doc_id: r for r in Q.apply_rules(documents, told).collect()}
    untold = {q: [rows[r.doc_id].kept for r in labels.where(f"quality = {q} AND doc_id % 3 = 0").collect() if rows[r.doc_id].n_words >= 20] for q in (0, 1)}
    assert np.mean(untold[1]) > 0.95 and np.mean(untold[0]) < 0.1


def test_bounded_sample_of_trusted_texts(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert Q.sample_of(ids.union(ids)).count() == 20_000
    assert 800 < Q.sample_of(ids, 1000).count() < 1200


def test_no_text_is_moved(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    joined = Q.marked(documents.select("doc_id", "text"), Q.sample_of(documents))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_odd_tables(spark, odd):
    assert Q.document_rules(spark, odd).count() == 1000
    nothing = spark.createDataFrame([], "doc_id long, text string, n_words int")
    assert Q.apply_rules(nothing, nothing).count() == 0


def test_no_python_in_the_plan(spark, sf001):
    texts = Q.measured(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    plan = Q.judged(texts, [0.0] * Q.BUCKETS)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
