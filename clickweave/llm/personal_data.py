"""Personal data in texts: proposals by pattern, confirmed by checksums and context.

Regular expressions propose spans. Checksums confirm card numbers (Luhn) and bank
account numbers (mod 97). Every proposal has a score: its pattern's own, more when
a checksum holds, and more when a word that announces this kind of data stands
shortly before it. E-mail addresses, network addresses, valid card numbers and
international phone numbers always count; the weaker patterns (bank accounts,
national phone numbers, identity numbers) count from ``LEAST_SCORE``.

Positions are code points. Null and empty texts have no personal data.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "identity")

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.])\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9.])")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that announce a kind of data, in English, German, French and Spanish.
CONTEXT = {
    "iban": r"iban|account|konto|compte|cuenta|bank",
    "local_phone": r"phone|tel|call|fax|mobile|telefon|handy|teléfono|téléphone|llame|appelez",
    "identity": r"ssn|social security|passport|identity|ausweis|identité|identidad",
    "card": r"card|visa|mastercard|karte|carte|tarjeta",
    "phone": r"phone|tel|call|fax|mobile|telefon|handy|teléfono|téléphone|llame|appelez",
    "email": r"mail|contact|kontakt|contacto|correo",
    "ip": r"ip|address|host|server|adresse",
}
CONTEXT = {kind: re.compile(rf"(?<!\w)(?:{pattern})", re.IGNORECASE) for kind, pattern in CONTEXT.items()}

#: Characters before a span in which a context word counts.
CONTEXT_CHARS = 40

#: What a pattern alone, a valid checksum and a context word add to the score.
PATTERN_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.3, "phone": 0.6, "iban": 0.1, "local_phone": 0.3, "identity": 0.4}
CHECKSUM_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.6, 0.3, 0.6


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the digits' check digit is right: every second one from the right is doubled."""
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number leaves 1 when, turned into digits, it is divided by 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, found from their @ sign: the name before it is as long as can be."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _proposals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Kind, start, end and whether a checksum confirms it."""
    for start, end in emails(text):
        yield "email", start, end, False
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            yield "ip", *m.span(), False
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span(), True
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span(), False
    for m in IBAN.finditer(text):
        if mod97(m[0]):
            yield "iban", *m.span(), True
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("identity", IDENTITY)):
        for m in pattern.finditer(text):
            yield kind, *m.span(), False


def find_personal_data(text: str | None) -> list[Span]:
    """All personal data of a text, by kind and start. Weak kinds don't overlap stronger ones."""
    out: list[Span] = []
    strong: list[Span] = []
    for kind, start, end, valid in _proposals(text or ""):
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start) is not None
        score = min(1.0, PATTERN_SCORE[kind] + CHECKSUM_SCORE * valid + CONTEXT_SCORE * near)
        if kind in KINDS[:4]:
            strong.append(Span(kind, start, end, score))
        elif score >= LEAST_SCORE and not any(s.start < end and start < s.end for s in strong):
            out.append(Span(kind, start, end, score))
    return strong + out


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span (overlapping ones together) replaced by its kind, as in ``[EMAIL]``."""
    if not spans:
        return text
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: how much personal data of each strong kind, its digest, and all spans."""
    names = [key, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans = find_personal_data(value.as_py())
                base = [s for s in spans if s.kind in KINDS[:4]]
                counts = [sum(s.kind == kind for s in base) for kind in KINDS[:4]]
                rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, columns), types)], names)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run,
        f"`{key}` {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    )


def mask_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with the personal data in ``text`` masked."""
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            new = [masked(value, find_personal_data(value)) for value in map(pa.StringScalar.as_py, column)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, column.type))

    return documents.mapInArrow(run, documents.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return scan_documents(spark.read.parquet(table_path(root, "documents")))
