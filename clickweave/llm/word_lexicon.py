"""Byte-pair encoding of lower-cased words through a lexicon automaton, and decoding.

For tokenizers that lower texts, drop white space and mark a word's last token. The
corpus' most frequent words are encoded once and compiled into a minimal acyclic
automaton whose paths share both beginnings and ends. Each arc carries how many words
come before those it leads to, so a word's arcs add up to its number, and the number
leads to its token ids. The automaton is a file in the shared folder, which Spark copies
to each executor once and all its Python workers map into memory. Words outside of it
are merged pair by pair, and cached.

Texts are processed whole, a piece of many texts or one long text at a time. Null and
empty texts have no tokens. Bytes that are not UTF-8 are read as U+FFFD. Special tokens
written out in a text are encoded as such.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.llm.byte_pairs import BytePairs, ragged, valid
from clickweave.session import shared_dir, workspace
from clickweave.sources.tables import table_path

MODEL_FILE = "word_bpe_49k.json"

#: Words in the automaton. They only decide how fast words are encoded, not how.
LEXICON_WORDS = 1 << 16

#: Other words that each Python worker keeps with their tokens.
CACHED_WORDS = 400_000

#: Stands for the end of a word while pairs are merged; no UTF-8 text has this byte.
WORD_END = b"\xff"

OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)

#: Special tokens stand in a text as characters from here on, which no valid text has.
FIRST_SPECIAL = 0xD800


class Automaton:
    """A minimal acyclic automaton that numbers a sorted set of words.

    ``arcs`` holds ``state * 256 + byte`` in order, with each arc's ``target`` and the
    number of words ``before`` those it leads to. State 0 is the start.
    """

    def __init__(self, arcs: np.ndarray, target: np.ndarray, before: np.ndarray, final: np.ndarray):
        self.arcs, self.target, self.before, self.final = arcs, target, before, final

    @classmethod
    def of(cls, entries: list[bytes]) -> Automaton:
        """Compile distinct words in byte order. States that lead to the same endings become one."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        path: list[tuple[list, bool]] = [([], False)]  # arcs so far and whether a word ends here

        def close(depth: int) -> None:
            while len(path) > depth:
                arcs, final = path.pop()
                state = (final, *arcs)
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                if path:
                    path[-1][0][-1] = (path[-1][0][-1], known[state])

        last = b""
        for word in entries:
            common = len(os.path.commonprefix([last, word]))
            close(common + 1)
            for byte in word[common:]:
                path[-1][0].append(byte)
                path.append(([], False))
            path[-1] = (path[-1][0], True)
            last = word
        close(1)
        arcs, final = path.pop()
        states.append((final, *arcs))  # the start, which nothing leads to

        count, rows = [], []
        for number, (final, *arcs) in enumerate(states):
            total = int(final)
            for byte, to in arcs:
                rows.append(((len(states) - 1 - number) << 8 | byte, len(states) - 1 - to, total))
                total += count[to]
            count.append(total)
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return cls(*table.T.copy(), np.array([s[0] for s in reversed(states)], np.int64))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1. All words take a step at a time together."""
        state, number = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        at, going = starts.copy(), np.flatnonzero(ends > starts)
        while len(going) and len(self.arcs):
            key = state[going] << 8 | data[at[going]]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            state[going[~found]] = -1
            going, arc = going[found], arc[found]
            state[going], at[going] = self.target[arc], at[going] + 1
            number[going] += self.before[arc]
            going = going[at[going] < ends[going]]
        known = (state >= 0) & (at == ends) & (self.final[state] == 1)
        return np.where(known, number, -1)


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Arrays of integers as one file: how many, their lengths, then their values."""
    arrays = [np.asarray(a, np.int64) for a in arrays]
    return np.concatenate([[len(arrays)], [len(a) for a in arrays], *arrays]).astype("<i8").tobytes()


def unpack(flat: np.ndarray) -> list[np.ndarray]:
    n = int(flat[0])
    return np.split(flat[n + 1 :], np.cumsum(flat[1 : n + 1])[:-1])


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in the files of byte-level tokenizers."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Every code point's kind and small letter, by the tokenizer library's Unicode tables."""
    from tokenizers import Regex, normalizers

    points = np.setdiff1d(np.arange(1, 0x110000, dtype=np.uint32), [*range(0xD800, 0xE000), 0x130])
    every = points.tobytes().decode("utf-32-le")
    kinds, small = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = normalizers.Replace(Regex(pattern), "\0").normalize_str(every)
        kinds[points[np.frombuffer(found.encode("utf-32-le"), np.uint32) == 0]] = kind
    small[points] = np.frombuffer(normalizers.Lowercase().normalize_str(every).encode("utf-32-le"), np.uint32)
    kinds[FIRST_SPECIAL : FIRST_SPECIAL + 0x100] = SPECIAL
    return kinds, small


class WordPairs:
    """An encoder for a tokenizer file with word ends, and a lexicon of words encoded before."""

    def __init__(self, model: bytes, lexicon: np.ndarray | None = None):
        described = json.loads(model)
        ids: dict[str, int] = described["model"]["vocab"]
        byte_of = byte_names()
        suffix = described["model"]["end_of_word_suffix"]
        spelt = {}
        for token, number in ids.items():
            stem = token.removesuffix(suffix)
            spelt[bytes(byte_of[c] for c in stem) + WORD_END * (stem != token)] = number
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        unused = max([*ids.values(), *self.special.values()]) + 1
        spelt[WORD_END] = unused
        self.pairs = BytePairs(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in spelt.items()))
        names = dict.fromkeys(range(unused), b" ") | {i: t.encode() + b" " for t, i in [*ids.items(), *self.special.items()]}
        self.names = np.frombuffer(b"".join(names.values()), np.uint8)
        self.name_sizes = np.array([len(n) for n in names.values()])
        self.name_starts = np.cumsum(self.name_sizes) - self.name_sizes
        self.known = {chr(FIRST_SPECIAL + k).encode(errors="surrogatepass"): i.to_bytes(4, "little") for k, i in enumerate(self.special.values())}
        self.cache: dict[bytes, bytes] = dict(self.known)
        if lexicon is None:
            lexicon = np.frombuffer(pack([[], [], [], [0], [], []]), "<i8")
        *automaton, self.lexicon_ids, self.lexicon_starts = unpack(lexicon)
        self.automaton = Automaton(*automaton)

    def characters(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The texts' characters in composed form and small letters, and where each text's start and end."""
        text = texts.data.tobytes().decode()
        if "<|" not in text and "İ" not in text and unicodedata.is_normalized("NFC", text):
            place = np.flatnonzero((texts.data & 0xC0) != 0x80)
            bounds = np.searchsorted(place, texts.offsets)
        else:
            cuts = texts.offsets.tolist()
            clean = [self._composed(texts.data[a:b].tobytes().decode()) for a, b in zip(cuts, cuts[1:])]
            text, bounds = "".join(clean), np.concatenate([[0], np.cumsum([len(c) for c in clean])]).astype(np.int64)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return _characters()[1][points], bounds

    def _composed(self, text: str) -> str:
        from tokenizers import normalizers

        for k, token in enumerate(self.special):
            text = text.replace(token, chr(FIRST_SPECIAL + k))
        runs, run = [], []
        for part in text if any(chr(FIRST_SPECIAL + k) in text for k in range(len(self.special))) else [text]:
            if len(part) == 1 and FIRST_SPECIAL <= ord(part) < FIRST_SPECIAL + len(self.special):
                runs += [normalizers.NFC().normalize_str("".join(run)), part]
                run = []
            else:
                run.append(part)
        runs.append(normalizers.NFC().normalize_str("".join(run)))
        return "".join(runs).replace("İ", "i̇")

    def split(self, texts: words.Texts) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' normal form as UTF-8, the bounds of every word in it, and of every text's words.

        Words are runs of letters, single digits, runs of other marks, and short endings
        after an apostrophe that follows no other mark.
        """
        points, bounds = self.characters(texts)
        kind = _characters()[0][points]
        begins = np.append(True, kind[1:] != kind[:-1]) | (kind == NUMBER) | (kind == SPECIAL)
        begins = np.append(begins[: len(points)], True)
        begins[bounds] = True
        limit = np.repeat(bounds[1:], np.diff(bounds))
        at = np.flatnonzero((points == 0x27) & begins[:-1])
        padded = np.append(points, [0, 0])
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (at + 2 <= limit[at])
        long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0) & (at + 3 <= limit[at])
        begins[at[short] + 1] = begins[at[long] + 1] = begins[at[long] + 2] = False
        begins[at[short] + 2] = begins[at[long] + 3] = True
        edges = np.flatnonzero(begins)
        size = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        place = np.concatenate([[0], np.cumsum(size)])
        word = kind[edges[:-1]] != SPACE
        starts, ends = edges[:-1][word], edges[1:][word]
        data = points.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        return data, place[starts], place[ends], np.searchsorted(starts, bounds)

    def distinct(self, texts: words.Texts) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``split``, for the distinct words, with which of them every word is."""
        data, starts, ends, bounds = self.split(texts)
        hashed = words.hashes(np.frombuffer(data, np.uint8), starts, ends)
        _, sample, which = np.unique(hashed, return_index=True, return_inverse=True)
        return data, starts[sample], ends[sample], which, bounds

    def merge(self, entries: list[bytes]) -> list[bytes]:
        """The token ids of each word as 32-bit integers, merged pair by pair or from the cache."""
        new = [w for w in entries if w not in self.cache]
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache = dict(self.known)
            new = [w for w in entries if w not in self.cache]
        self.cache.update(zip(new, self.pairs.merge([w + WORD_END for w in new])))
        return [self.cache[w] for w in entries]

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and where each text's ids start and end."""
        if not len(texts.data):
            return np.empty(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        data, starts, ends, which, bounds = self.distinct(texts)
        number = self.automaton.find(np.frombuffer(data, np.uint8), starts, ends)
        other = np.flatnonzero(number < 0)
        merged = self.merge([data[a:b] for a, b in zip(starts[other].tolist(), ends[other].tolist())])
        first, sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        known = np.flatnonzero(number >= 0)
        first[known] = self.lexicon_starts[number[known]]
        sizes[known] = self.lexicon_starts[number[known] + 1] - first[known]
        sizes[other] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        first[other] = len(self.lexicon_ids) + np.cumsum(sizes[other]) - sizes[other]
        ids = np.concatenate([self.lexicon_ids.astype("<u4"), np.frombuffer(b"".join(merged), "<u4")])
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        return ragged(ids, first, sizes, which), total[bounds]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names of the tokens in UTF-8, each followed by a space, and where each one ends."""
        return ragged(self.names, self.name_starts, self.name_sizes, ids), np.cumsum(self.name_sizes[ids])


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes, lexicon: str | None) -> WordPairs:
    """One encoder for each tokenizer, lexicon and Python worker, so that its cache outlives a task."""
    return WordPairs(model, None if lexicon is None else np.memmap(SparkFiles.get(lexicon), "<i8", "r"))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The tokenizer file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _map_pieces(rows: DataFrame, each: Callable[[words.Texts], list[pa.Array]], names: list[str], schema: str, keyed: bool = True) -> DataFrame:
    """Apply ``each`` to the texts in the second column, a piece at a time, and put the first column before its results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in map(valid, words.pieces(batch.column(1))):
                key = [batch.column(0).slice(piece.first, len(piece.offsets) - 1)] if keyed else []
                yield pa.RecordBatch.from_arrays([*key, *each(piece)], names)

    return rows.mapInArrow(run, schema)


def word_counts(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts, in UTF-8: ``word, n``."""

    def count(piece: words.Texts) -> list[pa.Array]:
        if not len(piece.data):
            return [pa.array([], pa.binary()), pa.array([], pa.int64())]
        data, starts, ends, which, _ = _encoder(model, None).distinct(piece)
        found = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        return [pa.array(found, pa.binary()), pa.array(np.bincount(which, minlength=len(found)), pa.int64())]

    rows = documents.select(F.lit(0), text)
    return _map_pieces(rows, count, ["word", "n"], "word binary, n bigint", keyed=False).groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of ``counts``, those with the largest ``n``, found without sorting them.

    Rows are kept from a least count on, so that rows with nearly equal counts stay or go together.
    """
    shared_dir(counts.sparkSession)
    counts = counts.checkpoint()
    step = F.floor(F.log2(F.col("n")) * 16).cast("int")
    least, kept = 1 << 30, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        kept += r["count"]
        if kept > size:
            break
        least = r.step
    return counts.where(step >= least)


def build_lexicon(documents: DataFrame, model: bytes, size: int = LEXICON_WORDS, text: str = "text") -> str:
    """Compile the ``size`` most frequent words of all texts into an automaton with their token ids.

    Returns the name under which the executors find its file.
    """
    spark = documents.sparkSession
    frequent = most_frequent(word_counts(documents, model, text), size)
    entries = sorted(bytes(r.word) for r in frequent.select("word").collect())
    encoder = WordPairs(model)
    ids = encoder.merge(entries)
    automaton = Automaton.of(entries)
    starts = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])])
    flat = np.frombuffer(b"".join(ids), "<u4")
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    write_file(spark, f"{workspace(spark, 'lexicon')}/{name}", pack([automaton.arcs, automaton.target, automaton.before, automaton.final, flat, starts]))
    return name


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file to the shared folder, and have Spark copy it to each executor."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path)


def encode_documents(documents: DataFrame, model: bytes, lexicon: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` of each row's whole text."""

    def encode(piece: words.Texts) -> list[pa.Array]:
        ids, bounds = _encoder(model, lexicon).encode(piece)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))]

    kind = documents.schema[key].dataType.simpleString()
    return _map_pieces(documents.select(key, text), encode, [key, "token_ids"], f"`{key}` {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key`` and ``text``: the names of each row's tokens, with a space between them. Null has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [_encoder(model, None).decode(np.array(row or [], np.int64))[0].tobytes()[:-1].decode() for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {kind}, text string")


def token_digests(documents: DataFrame, model: bytes, lexicon: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text; return the token count and digests of the ids and of the decoded text."""

    def digest(piece: words.Texts) -> list[pa.Array]:
        encoder = _encoder(model, lexicon)
        ids, bounds = encoder.encode(piece)
        names, ends = encoder.decode(ids)
        cuts, places = bounds.tolist(), np.concatenate([[0], ends])[bounds].tolist()
        return [
            pa.array(np.diff(bounds), pa.int64()),
            pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
            pa.array([hashlib.sha256(names[a : max(a, b - 1)]).hexdigest() for a, b in zip(places, places[1:])], pa.string()),
        ]

    kind = documents.schema[key].dataType.simpleString()
    names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
    return _map_pieces(documents.select(key, text), digest, names, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its tokens and of the text they decode to."""
    documents, model = spark.read.parquet(table_path(root, "documents")), read_model()
    return token_digests(documents, model, build_lexicon(documents, model))
