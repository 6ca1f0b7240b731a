"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer with document offsets, as Arrow stores it.
Words are maximal runs of word bytes inside one document; every word gets a
64-bit hash of its bytes. Work per batch is a few array passes, without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text handled in one set of arrays; a longer text is handled alone.
PIECE_BYTES = 1 << 20

#: Longer words are hashed one by one.
LONG_WORD = 512

_BYTES = np.arange(256)

#: Words are what lies between spaces and the control characters \t to \r.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


class Texts(NamedTuple):
    """``data[offsets[i]:offsets[i + 1]]`` are the bytes of row ``first + i``; a null is empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of the words; those of document i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of rows of up to ``limit`` bytes (one text at least)."""
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other bytes as they are."""
    return _LOWER[data]


def split(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``word_byte`` bytes that stay inside one document."""
    inside = word_byte[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    at = np.flatnonzero(starts)
    return Words(at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets))


def mix(value: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    value = (value ^ (value >> np.uint64(32))) * _ODD
    value = (value ^ (value >> np.uint64(29))) * _ODD2
    return value ^ (value >> np.uint64(32))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    out = mix(eight[starts] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64)
    more = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    done = 8
    while len(more):
        left = size[more] - done
        out[more] = mix(out[more] ^ (eight[starts[more] + done] & _KEEP[np.minimum(left, 8)]) * _ODD2)
        more, done = more[left > 8], done + 8
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` word hashes of a document, and the runs' own bounds.

    A document of fewer words, but not none, has one run of all its words.
    """
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.repeat(np.minimum(count, size).astype(np.uint64), runs)
    short = np.repeat(count < size, runs)
    length = np.repeat(count, runs)
    for k in range(size):
        step = mix(out * _ODD + padded[first + k])
        out = np.where(short & (length <= k), out, step) if short.any() else step
    return out, out_bounds
