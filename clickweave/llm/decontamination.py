"""Finding benchmark passages in documents through a positional inverted index.

Each task indexes its documents a block at a time: for every word that occurs in
the benchmark, the sorted list of its positions. A window of benchmark words is
looked up from its rarest word: that word's postings, moved back by its place in
the window, are intersected with the moved postings of the next rarer word, and
so on, until the list is empty or the phrase is confirmed. Proximity matches come
from the same lists with a tolerance instead of an exact distance.

The index is split by document, so nothing is shuffled. The benchmark is sent to
the tasks in blocks of bounded size; every block passes over the documents in the
same stage, and what it finds is added to what earlier blocks found.

Null or empty texts have no words. An item without words never occurs. Items with
equal ids count as one; items without an id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.sources.tables import table_path

#: Consecutive item words that make a passage.
WINDOW_WORDS = 10

#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20


class Windows:
    """The distinct word windows of some benchmark items, as rows of term numbers (-1 past the end)."""

    def __init__(self, ids: list[str | None], texts: list[str | None], size: int = WINDOW_WORDS):
        self.ids, self.size = ids, size
        rows, owners = [np.empty((0, size), np.uint64)], [np.empty(0, np.int64)]
        lengths = [np.empty(0, np.int64)]
        for piece in words.pieces(pa.array(texts, pa.string())):
            data = words.lower(piece.data)
            found = words.split(data, piece.offsets, words.ALPHANUMERIC)
            hashed = words.hashes(data, found.starts, found.ends)
            for i, (a, b) in enumerate(zip(found.bounds, found.bounds[1:])):
                own = np.concatenate([hashed[a:b], np.zeros(max(0, size - (b - a)), np.uint64)])
                if b > a:
                    own = np.lib.stride_tricks.sliding_window_view(own, size)
                    rows.append(own)
                    owners.append(np.full(len(own), piece.first + i))
                    lengths.append(np.full(len(own), min(size, b - a)))
        table = np.concatenate([np.concatenate(rows), np.concatenate(lengths).astype(np.uint64)[:, None]], axis=1)
        table, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = table[:, size].astype(np.int64)
        inside = np.arange(size) < self.lengths[:, None]
        self.terms = np.unique(table[:, :size][inside])
        self.rows = np.where(inside, np.searchsorted(self.terms, table[:, :size]), -1)
        order = np.argsort(which.ravel(), kind="stable")
        self.items = np.concatenate(owners)[order]
        self.item_bounds = np.searchsorted(which.ravel()[order], np.arange(len(table) + 1))

    def items_of(self, window: np.ndarray) -> set[int]:
        return {i for w in window.tolist() for i in self.items[self.item_bounds[w] : self.item_bounds[w + 1]].tolist()}


class Postings:
    """Positions of the benchmark's terms in a block of documents, sorted by term and position."""

    def __init__(self, hashed: np.ndarray, terms: np.ndarray):
        at = np.minimum(np.searchsorted(terms, hashed), len(terms) - 1)
        position = np.flatnonzero(terms[at] == hashed)
        self.keys = np.sort(at[position] << 32 | position)
        self.counts = np.bincount(at[position], minlength=len(terms))
        self.first = np.cumsum(self.counts) - self.counts

    def near(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether ``term`` occurs at a position from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, term << 32 | np.maximum(low, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= (term << 32 | np.maximum(high, 0))) & (high >= 0)


def find(postings: Postings, windows: Windows, bounds: np.ndarray, slack: int | None = None):
    """Windows that occur, with the position of their first word.

    With ``slack``, windows whose words all occur within that many words around
    their rarest word, in any order; the position is that of the rarest word.
    ``bounds`` are the documents' first word positions: no match crosses them.
    """
    count = np.where(windows.rows >= 0, postings.counts[windows.rows], np.iinfo(np.int64).max)
    window = np.flatnonzero(count.min(axis=1) > 0)
    order = np.argsort(count[window], axis=1, kind="stable")
    rarest = order[:, 0]
    term = windows.rows[window, rarest]
    size = postings.counts[term]
    which = np.repeat(np.arange(len(window)), size)
    listed = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + postings.first[term][which]
    place = postings.keys[listed] & 0xFFFFFFFF
    document = np.searchsorted(bounds, place, "right") - 1
    low, high = bounds[document], bounds[document + 1] - 1
    if slack is None:
        place = place - rarest[which]
        keep = (place >= low) & (place + windows.lengths[window[which]] - 1 <= high)
        which, place, low, high = which[keep], place[keep], low[keep], high[keep]
    for step in range(1, windows.size):
        offset = order[which, step]
        term = windows.rows[window[which], offset]
        if slack is None:
            hit = postings.near(term, place + offset, place + offset)
        else:
            hit = postings.near(term, np.maximum(place - slack, low), np.minimum(place + slack, high))
        keep = (term < 0) | hit
        which, place, low, high = which[keep], place[keep], low[keep], high[keep]
    return window[which], place


def _search(ids: list, texts: list, last: bool, size: int, slack: int):
    """A pass over the documents that adds what one block of items finds to the rows' columns.

    The last pass has no more need of the texts and returns none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(ids, texts, size)
        for batch in batches:
            for piece in words.pieces(batch.column("text")):
                data = words.lower(piece.data)
                found = words.split(data, piece.offsets, words.ALPHANUMERIC)
                rows = len(piece.offsets) - 1
                earlier = batch.slice(piece.first, rows)
                spans, items = [[]] * rows, [[]] * rows
                near = np.zeros(rows, np.int64)
                if len(found.starts) and len(windows.terms):
                    postings = Postings(words.hashes(data, found.starts, found.ends), windows.terms)
                    if len(postings.keys):
                        window, place = find(postings, windows, found.bounds)
                        document = np.searchsorted(found.bounds, place, "right") - 1
                        for d in np.unique(document).tolist():
                            own = document == d
                            start = place[own] - found.bounds[d]
                            spans[d] = np.stack([start, start + windows.lengths[window[own]]], 1).ravel().tolist()
                            items[d] = [ids[i] for i in windows.items_of(np.unique(window[own])) if ids[i] is not None]
                        window, place = find(postings, windows, found.bounds, slack)
                        document = np.searchsorted(found.bounds, place, "right") - 1
                        near = np.bincount(np.unique(document * len(windows.rows) + window) // len(windows.rows), minlength=rows)
                if "spans" in batch.schema.names:
                    spans = [a + b for a, b in zip(earlier["spans"].to_pylist(), spans)]
                    items = [a + b for a, b in zip(earlier["items"].to_pylist(), items)]
                    near = near + earlier["n_near"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        earlier["doc_id"],
                        pa.nulls(rows, pa.string()) if last else earlier["text"],
                        pa.array(np.diff(found.bounds), pa.int64()),
                        pa.array(spans, pa.list_(pa.int64())),
                        pa.array(items, pa.list_(pa.string())),
                        pa.array(near, pa.int64()),
                    ],
                    ["doc_id", "text", "n_words", "spans", "items", "n_near"],
                )

    return run


def _covered(spans):
    """How many words the spans cover: each adds what lies beyond the furthest end so far."""
    pairs = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), (F.size(spans) / 2).cast("int") - 1),
            lambda i: F.struct(spans[2 * i].alias("start"), spans[2 * i + 1].alias("end")),
        )
    )
    state = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("end"))
    return F.when(F.size(spans) == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(
            pairs,
            state,
            lambda s, p: F.struct(
                (s["total"] + F.greatest(F.lit(0).cast("bigint"), p["end"] - F.greatest(p["start"], s["end"]))).alias("total"),
                F.greatest(s["end"], p["end"]).alias("end"),
            ),
            lambda s: s["total"],
        )
    )


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[list, list, bool]]:
    """The items' ids (as text) and texts in blocks of about ``block_bytes``, and whether it is the last."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [r.item_id for r in own], [r.text for r in own], block == blocks - 1


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 2 * WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each document's words that lie in benchmark passages, and the items they come from.

    Returns ``doc_id, n_words, n_hit, items`` (sorted distinct item ids) and
    ``n_near``, the windows whose words all occur close together in any order.
    """
    found = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words bigint, spans array<bigint>, items array<string>, n_near bigint"
    for block in item_blocks(benchmark, block_bytes):
        found = found.mapInArrow(_search(*block, window, slack), schema)
    return found.select(
        "doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "n_near"
    )


def keep_clean(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark passage."""
    at = documents.columns.index("text")

    def without(ids: list, texts: list, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = Windows(ids, texts, window)
            for batch in batches:
                for piece in words.pieces(batch.column(at)):
                    data = words.lower(piece.data)
                    found = words.split(data, piece.offsets, words.ALPHANUMERIC)
                    clean = np.ones(len(piece.offsets) - 1, bool)
                    if len(found.starts) and len(windows.terms):
                        postings = Postings(words.hashes(data, found.starts, found.ends), windows.terms)
                        if len(postings.keys):
                            _, place = find(postings, windows, found.bounds)
                            clean[np.searchsorted(found.bounds, place, "right") - 1] = False
                    yield batch.slice(piece.first, len(clean)).filter(pa.array(clean))

        return run

    for block in item_blocks(benchmark, block_bytes):
        documents = documents.mapInArrow(without(*block), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and a digest of the items found."""
    found = find_passages(
        spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark"))
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
