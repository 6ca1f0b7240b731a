"""Secrets against the plain patterns, and entropy windows against a full recount. All keys are made up."""

import math
import os
import random
import re

from clickweave.llm import secrets as S


def plain(text):
    out = []
    for kind, pattern, least in (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", r"AKIA[A-Z0-9]+", 16),
        ("hex", r"[0-9a-f]+", 32),
    ):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], S.KINDS.index(s[0])))


def base(text):
    return [tuple(s) for s in S.find_secrets(text) if s.kind != "entropy"]


def test_random_texts():
    rng = random.Random(3)
    parts = ["password", "Secret", "token", "api_key", "apikey", ":", "=", " ", '"', "'", "ab12cd34", "AKIA", "Z9" * 6, "0a" * 16, "f", ".", "é", "ſecret=12345678", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 20)))
        assert base(text) == plain(text), text


def test_entropy_windows():
    rng = random.Random(4)
    for size in (20, 25, 60):
        run = "".join(rng.choices("abcdefghijkXYZ0123456789", k=size))
        covered = {i for a, b in S.random_stretches(run) for i in range(a, b)}
        expected = set()
        for i in range(size - S.WINDOW + 1):
            window = run[i : i + S.WINDOW]
            bits = -sum(window.count(c) / S.WINDOW * math.log2(window.count(c) / S.WINDOW) for c in set(window))
            if bits >= S.KEY_BITS:
                expected |= set(range(i, i + S.WINDOW))
        assert covered == expected
    assert S.random_stretches("a" * 500) == []


def test_allow_list():
    key = "q8Zr2LmX0vT5bN7cJ4kW9s"
    assert [s.kind for s in S.find_secrets(f"use {key} now")] == ["entropy"]
    for harmless in ("123e4567-e89b-12d3-a456-426614174000", "Donaudampfschifffahrtsgesellschaft", "2026-03-02/2026-03-09", "example" + key):
        assert S.find_secrets(harmless) == []


def test_tables(spark, odd, sf001):
    for root in (odd, sf001):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
        rows = S.document_secrets(spark, root).collect()
        assert sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 10
        if root == sf001:
            for r in rows:
                kinds = [k for k, *_ in plain(texts[r.doc_id])]
                assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, S.KINDS[:3]))


def test_null_text(spark):
    rows = S.scan_documents(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_assign, r.spans) for r in rows] == [(1, 0, ""), (None, 0, "")]
