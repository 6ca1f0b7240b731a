"""Encoding equals the tokenizer library's, and decoding gives the text back."""

import os
import random

import numpy as np
import pytest
import tiktoken

from clickweave.llm import byte_pairs
from clickweave.llm.words import Texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.BytePairs(byte_pairs.read_ranks())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def check(encoder, library, texts):
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    tokens, bounds = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    for i, text in enumerate(texts):
        own = tokens[bounds[i] : bounds[i + 1]]
        assert own.tolist() == library.encode_ordinary(text), text[:80]
        assert encoder.decode(own)[0].tobytes() == raw[i]


def test_random_strings(encoder, library):
    rng = random.Random(5)
    parts = ["'s", "'re", "'l", "'", "''", " ", "  ", "\n", "\t", " ", "a", "Zé", "don't", "12", "٣", "$%", "-", "😀", "中文", "ll", "\x1c", "the", " the"]
    check(encoder, library, ["".join(rng.choices(parts, k=rng.randrange(0, 30))) for _ in range(4000)])


def test_odd_texts(encoder, library):
    check(encoder, library, ["", " ", "\n", "'s", "", "x" * 5000, "ab" * 700 + " ", "=" * 3000, " " * 1000 + "a", "é" * 900, "end'"])


def test_documents(spark, sf001, encoder, library):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    got = byte_pairs.encode_documents(docs, byte_pairs.read_ranks()).collect()
    assert len(got) == len(texts)
    assert all(r.token_ids == library.encode_ordinary(texts[r.doc_id] or "") for r in got)


def test_null_and_empty_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "a b")], "doc_id long, text string")
    rows = {r.doc_id: r.n_tokens for r in byte_pairs.token_digests(docs, byte_pairs.read_ranks()).collect()}
    assert rows == {1: 0, 2: 0, None: 2, 3: 2}


def test_texts_return_from_their_ids(spark):
    rows = [(1, "It's 12 cafés\n", 0), (2, None, 0), (None, "一二 " * 3000, 0), (1, "It's 12 cafés\n", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ends int")
    encoded = byte_pairs.encode_documents(documents, byte_pairs.read_ranks())
    back = byte_pairs.decode_documents(encoded, byte_pairs.read_ranks()).collect()
    assert [(r.doc_id, r.text) for r in back] == [(key, text or "") for key, text, _ in rows]
    assert [len(r.token_ends) for r in back] == [len(r.token_ids) for r in encoded.collect()]
    assert all(r.token_ends[-1] == len(r.text.encode()) for r in back if r.text)
    cut = spark.createDataFrame([(1, encoded.first().token_ids[:1]), (2, None)], "doc_id long, token_ids array<int>")
    assert [r.text for r in byte_pairs.decode_documents(cut, byte_pairs.read_ranks()).collect()] == ["It", ""]
