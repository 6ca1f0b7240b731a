"""The alignment of two tokenizers against a plain one, which links tokens by comparing all of them."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickweave.llm import token_alignment as A
from clickweave.llm.word_lexicon import byte_names

# Made up for the test: words, marks, white space and special tokens as plain text.
PARTS = ["a", "the", "The", "ing", " ", " ", "  ", "\n", " \n", "\t", "é", "é", "一", "𝔸", "12", "'s", "!!", "<s>", "<|endoftext|>", "<0x41>", "\x00", "ß", "　"]


@pytest.fixture(scope="module")
def plain():
    left, right = A.read_tokenizers()
    first, second = Tokenizer.from_str(left.decode()), SentencePieceProcessor(model_proto=right)
    first.encode_special_tokens = True
    of, names = byte_names(), first.get_vocab(with_added_tokens=False)
    spelt = {i: bytes(of[c] for c in token) for token, i in names.items()}

    def spell(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        whole = b" " + text.encode()
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if not text or b"".join(spelt[i] for i in a) != whole or b"".join(map(spell, b)) != whole:
            return [], [], [], []
        place = lambda ids, of: [(sum(of[:i]), sum(of[: i + 1])) for i in range(len(ids))]
        at, bt = place(a, [len(spelt[i]) for i in a]), place(b, [len(spell(i)) for i in b])
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if at[i][0] < bt[j][1] and bt[j][0] < at[i][1]]
        ends = sorted({e for _, e in at} & {e for _, e in bt})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, spans) if low < e <= high) for ids, spans in ((a, at), (b, bt))] for low, high in zip([0, *ends], ends)]
        return a, b, ["|".join(g) for g in groups], links

    return align


def expected(rows, plain):
    found = [(key, *plain(text or "")) for key, text in rows]
    counts = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (key, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, a, b, groups, links in found
    ]


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_random_texts(spark, tmp_path, plain):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randrange(0, 25)))) for i in range(800)]
    rows += [(900, None), (901, ""), (902, "a ▁b"), (903, "ab " * 400), (None, "the end"), (3, "the end"), (3, "the end")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", A.F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    assert order(A.document_alignment(spark, str(tmp_path)).collect()) == order(expected(rows, plain))


@pytest.mark.parametrize("frequent", [0, 40])
def test_rare_pairs_are_joined(spark, sf001, plain, frequent):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("length(text) < 300").limit(60)
    documents = documents.select("doc_id", "text").checkpoint()
    left, right = A.read_tokenizers()
    aligned = A.align_documents(documents, left, right).checkpoint()
    found = A.with_link_counts(aligned, A.Aligner(left, right).same, frequent)
    groups = A.F.when(A.F.col("groups") == "", "").otherwise(A.F.sha2("groups", 256))
    rows = found.select("doc_id", *A.COUNTS, "n_best", "count_sum", groups).collect()
    assert order(rows) == order(expected([tuple(r) for r in documents.collect()], plain))


def test_odd_and_empty_tables(spark, odd, tmp_path):
    assert A.document_alignment(spark, odd).count() == 1000
    spark.createDataFrame([], "doc_id long, text string, pairs int").write.parquet(f"{tmp_path}/documents.parquet")
    assert A.document_alignment(spark, str(tmp_path)).collect() == []


def test_bytes_that_are_not_text(spark):
    damaged = spark.range(2).selectExpr("id AS doc_id", "CASE id WHEN 0 THEN CAST(X'61FF62' AS STRING) ELSE 'a�b' END AS text")
    first, second = A.align_documents(damaged, *A.read_tokenizers()).collect()
    assert first.n_a > 0 and first[1:] == second[1:]
