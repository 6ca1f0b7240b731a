"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut into slices (contractions, words, numbers, symbols, white space)
before pairs are merged. The cuts are found without a regular expression: every
character becomes one symbol of a small automaton, and because the automaton's
steps are functions on states, which compose associatively, many blocks of text
are scanned at once. Each distinct slice is merged once and then cached.

Empty and null texts have no tokens. Bytes that are not valid UTF-8 are
replaced by U+FFFD before encoding.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickweave.llm import words
from clickweave.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Slices kept with their tokens by each Python worker.
CACHED_SLICES = 400_000

#: Longer slices are merged through a heap.
LONG_SLICE = 256

#: The rank of a pair that does not merge.
NO_PAIR = 1 << 30

# Symbols. Contractions are apostrophes followed by letters that belong to them.
OTHER, LETTER, NUMBER, SPACES, LAST_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)

# States: what the slice so far is, or how many letters of a contraction are left.
FRESH, IN_OTHER, IN_LETTERS, IN_NUMBER, IN_SPACES, JOINS, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a slice begins, for ``symbol * 8 + state``.

    Symbols from 8 on are those of a text's first character, which always begins a slice.
    """
    after = np.zeros((16, 8), np.uint8)
    begins = np.ones((16, 8), bool)
    runs = {OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SPACES: IN_SPACES,
            LAST_SPACE: JOINS, LAST_BLANK: FRESH, SHORT_CONTRACTION: ONE_LEFT, LONG_CONTRACTION: TWO_LEFT}
    for symbol, state in runs.items():
        after[symbol] = after[symbol + 8] = state
    for symbol in (OTHER, LETTER, NUMBER):
        begins[symbol, [runs[symbol], JOINS]] = False
    begins[SPACES, IN_SPACES] = False
    for symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        after[symbol, [IN_OTHER, JOINS]] = IN_OTHER
        begins[symbol, [IN_OTHER, JOINS]] = False
    after[LETTER, TWO_LEFT], after[LETTER, ONE_LEFT] = ONE_LEFT, FRESH
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _automaton()


@functools.cache
def character_classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACES for every code point, by the tokenizer library's Unicode tables."""
    import tiktoken

    single = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        found = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each character; ``first`` are the texts' first characters."""
    out = character_classes()[points]
    ends = np.zeros(len(points) + 1, bool)
    ends[first] = ends[-1] = True
    blank = out == SPACES
    last = blank & ~np.append(blank[1:], True) & ~ends[1:]
    out[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    at = np.flatnonzero(points == 0x27)
    padded = np.append(points, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    inside = ~ends[np.minimum(at + 1, len(points))]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    long = inside & ~ends[np.minimum(at + 2, len(points))] & np.any([(one == a) & (two == b) for a, b in pairs], axis=0)
    out[at[short]], out[at[long]] = SHORT_CONTRACTION, LONG_CONTRACTION
    out[first] += 8
    return out


def scan(symbol: np.ndarray) -> np.ndarray:
    """Whether a slice begins at each character.

    The text is laid out in rows. One pass composes every row's steps into a
    function on states, the rows' functions give each row's first state, and a
    second pass over all rows marks the cuts.
    """
    length = max(64, int(len(symbol) ** 0.5) // 2)
    rows = -(-len(symbol) // length)
    steps = np.full(rows * length, OTHER + 8, np.uint8)
    steps[: len(symbol)] = symbol
    steps = np.ascontiguousarray(steps.reshape(rows, length).T).astype(np.int16) * 8
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        whole = AFTER[step[:, None] + whole]
    state, states = FRESH, []
    for row in whole.tolist():
        states.append(state)
        state = row[state]
    now = np.array(states, np.uint8)
    cuts = np.empty((length, rows), bool)
    for i, step in enumerate(steps):
        step = step + now
        cuts[i], now = BEGINS[step], AFTER[step]
    return cuts.T.ravel()[: len(symbol)]


class BytePairs:
    """An encoder for the merge ranks of one rank file (lines of base64 bytes and rank)."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.sizes = np.diff(self.ends, prepend=0)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_values = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.cache: dict[bytes, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each slice, as 32-bit integers: the pair of lowest rank merges first,
        the leftmost of equals. All slices take a step at a time together.
        """
        out = [b""] * len(pieces)
        short = []
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_SLICE:
                out[i] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                short.append(i)
        if short:
            for i, ids in zip(short, self._merge_short([pieces[i] for i in short])):
                out[i] = ids
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_values[at], NO_PAIR)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        last = np.append(owner[1:] != owner[:-1], True)
        pair = np.where(last, NO_PAIR, self._pair_ranks(ids, np.append(ids[1:], 0)))
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(pair << 32 | np.arange(len(pair)), first)
            ended = best >> 32 == NO_PAIR
            if ended.any():
                stays = np.repeat(~ended, np.diff(np.append(first, len(ids))))
                done_ids.append(ids[~stays])
                done_owner.append(owner[~stays])
                ids, owner, pair = ids[stays], owner[stays], pair[stays]
                continue
            at = best & 0xFFFFFFFF
            ids[at] = pair[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, pair = ids[keep], owner[keep], pair[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(ids) - 1)
            joined = (owner[after] == owner[changed]) & (after > changed)
            pair[changed] = np.where(joined, self._pair_ranks(ids[changed], ids[after]), NO_PAIR)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        ids = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, piece: bytes) -> list[int]:
        """As ``merge``, in n log n steps."""
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> tuple[int, int, int] | None:
            middle = end[i]
            if middle >= n:
                return None
            rank = self.ranks.get(piece[i : end[middle]])
            return None if rank is None else (rank, i, end[middle])

        heap = [p for p in map(pair, range(n - 1)) if p]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle < 0 or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
            for changed in (i, before[i]):
                if changed >= 0 and (p := pair(changed)):
                    heapq.heappush(heap, p)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, and where each text's tokens start and end."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.searchsorted(place, np.unique(offsets[offsets < len(data)]))
        starts = place[scan(symbols(points, first))]
        ends = np.append(starts[1:], len(data))
        _, sample, which = np.unique(words.hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.cache) + len(sample) > CACHED_SLICES:
            self.cache.clear()
        slices = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        new = [s for s in slices if s not in self.cache]
        self.cache.update(zip(new, self.merge(new)))
        merged = [self.cache[s] for s in slices]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        tokens = ragged(np.frombuffer(b"".join(merged), "<u4"), np.cumsum(sizes) - sizes, sizes, which)
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        return tokens, total[np.searchsorted(starts, offsets)]

    def decode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the tokens, and where each token's bytes end."""
        return ragged(self.flat, self.ends - self.sizes, self.sizes, tokens), np.cumsum(self.sizes[tokens])


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """``values[starts[w]:starts[w] + sizes[w]]`` for every w of ``which``, end to end."""
    size = sizes[which]
    ends = np.cumsum(size)
    shift = np.repeat(starts[which] - (ends - size), size)
    shift += np.arange(len(shift))
    return values[shift]


@functools.lru_cache(maxsize=2)
def _encoder(lines: bytes) -> BytePairs:
    """One encoder for each rank file and Python worker, so that its cache outlives a task."""
    return BytePairs(lines)


def valid(texts: words.Texts) -> words.Texts:
    """The same texts with bytes that are not UTF-8 replaced."""
    try:
        texts.data.tobytes().decode()
        return texts
    except UnicodeDecodeError:
        cuts = texts.offsets.tolist()
        clean = [texts.data[a:b].tobytes().decode(errors="replace").encode() for a, b in zip(cuts, cuts[1:])]
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in clean])])
        return words.Texts(texts.first, np.frombuffer(b"".join(clean), np.uint8), offsets)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, lines: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines)
        for batch in batches:
            for piece in map(valid, words.pieces(batch.column(1))):
                tokens, bounds = encoder.encode(piece.data, piece.offsets)
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, len(ids)), ids], [key, "token_ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, lines: bytes, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key``, ``text`` and ``token_ends`` of each row's tokens: the text that they spell, and where each one ends in its
    UTF-8 bytes. Null has no tokens. Tokens cut off inside a character leave U+FFFD in its place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines)
        for batch in batches:
            spelt = [encoder.decode(np.array(row or [], np.int64)) for row in batch.column(1).to_pylist()]
            texts = pa.array([data.tobytes().decode(errors="replace") for data, _ in spelt], pa.string())
            ends = pa.array([e for _, e in spelt], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, ends], [key, "text", "token_ends"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {kind}, text string, token_ends array<int>")


def token_digests(documents: DataFrame, lines: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text; return the token count and digests of tokens and decoded bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines)
        for batch in batches:
            for piece in map(valid, words.pieces(batch.column(1))):
                tokens, bounds = encoder.encode(piece.data, piece.offsets)
                back, ends = encoder.decode(tokens)
                places = np.concatenate([[0], ends])[bounds].tolist()
                cuts = bounds.tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(piece.first, len(cuts) - 1),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array([hashlib.sha256(tokens[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                        pa.array([hashlib.sha256(back[a:b]).hexdigest() for a, b in zip(places, places[1:])], pa.string()),
                    ],
                    [key, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its tokens and of the bytes they decode to."""
    return token_digests(spark.read.parquet(table_path(root, "documents")), read_ranks())
