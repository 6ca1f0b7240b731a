"""The lexicon encoder against the tokenizer library, and the automaton against a plain list of words."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickweave.llm import word_lexicon as L
from clickweave.llm import words

# Made up for the test: pieces of text that meet every rule for words, marks and letters.
PARTS = [
    "a", "'s", "'", "S", "'RE", "'ll", "é", "é", "İ", "ß", "ΑΣ", " ", "\n", " ", "　", "1", "²", "½", "一", "𝔸",
    "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|", "!", "!!", "_", "́", "ǅ", "ﬁ", "Å", "\x00", "가", "the", "don't",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], L.MODEL_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    sha = lambda data: hashlib.sha256(data).hexdigest()
    decoded = library.decode(ids, skip_special_tokens=False)
    return len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())


def test_automaton_numbers_its_words():
    rng = random.Random(4)
    entries = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randrange(0, 7))) for _ in range(700)})
    automaton = L.Automaton.of(entries)
    asked = entries + [e + b"a" for e in entries] + [b"z", b""]
    ends = np.cumsum([len(e) for e in asked])
    found = automaton.find(np.frombuffer(b"".join(asked), np.uint8), np.append(0, ends[:-1]), ends)
    assert found.tolist() == [entries.index(e) if e in entries else -1 for e in asked]


def test_automaton_shares_beginnings_and_ends():
    entries = sorted(a + b for a in (b"tal", b"wal", b"wor") for b in (b"k", b"king", b"ked"))
    assert len(L.Automaton.of(entries).final) == 11  # after: nothing, t, w, ta, wo, tal, talk, talki, talkin, talke, talked
    assert L.Automaton.of([]).find(np.frombuffer(b"a", np.uint8), np.array([0, 0]), np.array([1, 0])).tolist() == [-1, -1]


def test_random_texts(library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(0, 30))) for _ in range(5000)]
    encoder = L.WordPairs(L.read_model())
    for piece in words.pieces(pa.array(texts), 20_000):
        ids, bounds = encoder.encode(piece)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            assert ids[a:b].tolist() == library.encode(texts[piece.first + i], add_special_tokens=False).ids, texts[piece.first + i]


def test_most_frequent_rows(spark):
    counts = spark.range(1, 1001).selectExpr("id AS word", "id AS n")
    found = [r.n for r in L.most_frequent(counts, 100).collect()]
    assert 50 < len(found) <= 100 and sorted(found) == list(range(1001 - len(found), 1001))
    assert L.most_frequent(counts, 5000).count() == 1000 and L.most_frequent(counts.limit(0), 5).count() == 0


def test_document_tables(spark, sf001, odd, library):
    for root in (sf001, odd):
        texts = {(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
        rows = L.document_word_tokens(spark, root).collect()
        assert sorted(tuple(r) for r in rows if r.doc_id is not None) == sorted(
            (r.doc_id, *expected(library, r.text)) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect() if r.doc_id is not None
        )
        assert len(texts) > 100


def test_texts_and_ids_as_tables(spark, library):
    text = "The cat's 12 cafés, " + "word" * 3000 + "! " * 5000
    rows = [(1, "Don't", 0), (2, None, 0), (3, "", 0), (None, text, 0), (1, "Don't", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    model = L.read_model()
    lexicon = L.build_lexicon(documents, model, size=8)
    encoded = L.encode_documents(documents, model, lexicon)
    assert [r.token_ids for r in encoded.collect()] == [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    assert [r.text for r in L.decode_documents(encoded, model).collect()] == [
        library.decode(library.encode(r[1] or "", add_special_tokens=False).ids, skip_special_tokens=False) for r in rows
    ]
    assert L.token_digests(documents.limit(0), model, L.build_lexicon(documents.limit(0), model)).collect() == []
    damaged = spark.range(1).selectExpr("id AS doc_id", "CAST(X'61FF62' AS STRING) AS text")
    assert L.encode_documents(damaged, model).first().token_ids == library.encode("a�b", add_special_tokens=False).ids
