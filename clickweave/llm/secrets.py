"""Secrets in texts: assignments, access keys, hexadecimal keys and high-entropy strings.

The first three kinds are patterns. The fourth looks at every long run of key
characters: a window slides over the run, the counts of its characters are kept
up to date one character at a time, and with them the Shannon entropy. Windows
whose entropy is high for their character class (hexadecimal, or letters and
digits) are joined to spans, unless an allow-list explains the string: identifiers
in the form of UUIDs, words, paths, runs without a digit, and strings that say
they are examples.

Positions are code points. Null and empty texts have no secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.tables import table_path

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: Characters of a window.
WINDOW = 20

#: Bits per character from which a window counts, by character class.
HEX_BITS, KEY_BITS = 3.0, 3.7

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
HEX_ONLY = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)\Z")

#: Strings that are no secrets though they look random.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}\Z"
    r"|[^0-9]*\Z|[0-9_=+/-]*\Z"
    r"|(?:[A-Za-z]+|[0-9]+)(?:[/_=+-]+(?:[A-Za-z]+|[0-9]+))+\Z"
    r"|.*(?:example|sample|dummy|placeholder|changeme|x{6}|0{8}|1234567)",
    re.IGNORECASE | re.ASCII,
)

_PLOGP = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def random_stretches(run: str) -> list[tuple[int, int]]:
    """Stretches of ``run`` covered by windows of high entropy."""
    least = HEX_BITS if HEX_ONLY.match(run) else KEY_BITS
    counts: dict[str, int] = {}
    total, out = 0.0, []
    for end, character in enumerate(run, 1):
        n = counts.get(character, 0)
        counts[character] = n + 1
        total += _PLOGP[n + 1] - _PLOGP[n] if n < WINDOW else 0.0
        if end >= WINDOW:
            start = end - WINDOW
            if math.log2(WINDOW) - total / WINDOW >= least:
                if out and out[-1][1] >= start:
                    out[-1] = (out[-1][0], end)
                else:
                    out.append((start, end))
            n = counts[run[start]]
            counts[run[start]] = n - 1
            total -= _PLOGP[n] - _PLOGP[n - 1]
    return out


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text, by start and kind."""
    if not text:
        return []
    out = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    out += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    out += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if not ALLOWED.match(m[0]):
            out += [Span("entropy", m.start() + a, m.start() + b) for a, b in random_stretches(m[0])]
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


def joined(spans: list) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: how many secrets of each pattern, their digest, and all spans."""
    names = [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans = find_secrets(value.as_py())
                base = [s for s in spans if s.kind != "entropy"]
                counts = [sum(s.kind == kind for s in base) for kind in KINDS[:3]]
                rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, columns), types)], names)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan_documents(spark.read.parquet(table_path(root, "documents")))
