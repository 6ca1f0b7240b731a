"""Personal data against the plain patterns. All names, numbers and addresses are made up."""

import os
import random
import re

from clickweave.llm import personal_data as P


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(number[::-1])]
        if 13 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def base(text):
    return [tuple(s)[:3] for s in P.find_personal_data(text) if s.kind in P.KINDS[:4]]


def test_random_texts():
    rng = random.Random(6)
    parts = ["a", "B.c", "@", "x-1.de", ".", "%", "1", "23", "256", "0007", "4111 1111 1111 1111", "4111111111111111", "+", "-", " ", "(", "+49 170 1234567", "é", "٣", "\n"]
    for _ in range(8000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 20)))
        assert base(text) == plain(text), text


def test_checksums_and_context():
    assert P.mod97("GB82 WEST 1234 5698 7654 32") and not P.mod97("GB83WEST12345698765432")
    kinds = lambda text: [s.kind for s in P.find_personal_data(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == ["iban"]
    assert kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("call 030 1234 567 today") == ["local_phone"]
    assert kinds("rows 030 1234 567 today") == []


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, "mail a.b@c.org or +1 (555) 555-0100!", "x"), (2, None, None), (3, "", "y"), (None, "clean", "z")],
        "doc_id long, text string, spans string",
    )
    rows = P.mask_documents(docs).collect()
    assert [tuple(r) for r in rows] == [(1, "mail [EMAIL] or [PHONE]!", "x"), (2, None, None), (3, "", "y"), (None, "clean", "z")]


def test_long_digit_runs():
    assert P.find_personal_data("9" * 200_000) == []
    assert P.find_personal_data("a@" * 50_000) == []


def test_tables(spark, sf001, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    for r in P.document_personal_data(spark, sf001).collect():
        kinds = [k for k, *_ in plain(texts[r.doc_id])]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(kinds.count, P.KINDS[:4]))
    assert P.document_personal_data(spark, odd).count() == 1000
