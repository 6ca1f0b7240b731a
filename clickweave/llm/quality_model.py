"""Quality of whole texts, by random-indexing word vectors and a small network.

Every word has two names: its letters, and its form (runs of small letters,
capitals, digits and each mark, and whether it repeats the word before). Names
are hashed to a fixed number of rows. A row's index vector is sparse and random;
its word vector is the sum of the index vectors of the words found around it in
all documents, labelled or not: each task adds up a table of fixed size, and the
tables are summed row by row. A text is the mean of its words' vectors. A two-layer
network, trained on a bounded number of labelled texts, turns it into a probability,
and a temperature fitted on texts that the network has not seen calibrates it.

Texts are read whole, however long. Null and empty texts are scored as a text of no
words. Without labelled texts of both classes every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.llm.training import Adam, fold, sample_rows
from clickweave.sources.tables import table_path

#: Rows of the table for words' letters and for their forms.
WORD_ROWS, FORM_ROWS = 1 << 14, 1 << 12
DIMENSIONS = 32
HIDDEN = 24

#: Non-zero entries of an index vector.
ENTRIES = 4

#: Labelled texts that the network is trained on, in equal shares of the classes.
TRAINING_TEXTS = 6000

_BYTES = np.arange(256)
_CLASS = np.select(
    [(_BYTES >= 0x61) & (_BYTES <= 0x7A), (_BYTES >= 0x41) & (_BYTES <= 0x5A), (_BYTES >= 0x30) & (_BYTES <= 0x39), _BYTES >= 0x80],
    [ord("a"), ord("A"), ord("0"), 0],
    _BYTES,
).astype(np.uint8)


def names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its row by letters and its row by form; and the texts' bounds in them."""
    found = words.split(data, offsets)
    hashed = words.hashes(words.lower(data), found.starts, found.ends)
    repeats = np.append(False, hashed[1:] == hashed[:-1])[: len(hashed)]
    kind = _CLASS[data]
    first = np.zeros(len(data) + 1, bool)
    first[found.starts] = True
    keep = np.append(True, kind[1:] != kind[:-1])[: len(kind)] & (kind > 0) | first[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    forms = words.hashes(kind[keep], place[found.starts], place[found.ends])
    forms = words.mix(forms + repeats.astype(np.uint64))
    by_letters = (hashed % np.uint64(WORD_ROWS)).astype(np.int64)
    return by_letters, (forms % np.uint64(FORM_ROWS)).astype(np.int64) + WORD_ROWS, found.bounds


def index_entries(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the few entries in the index vector of each row of the table."""
    rng = np.random.default_rng(seed)
    rows = WORD_ROWS + FORM_ROWS
    drawn = [(rng.integers(0, DIMENSIONS, rows), rng.choice([-1, 1], rows)) for _ in range(ENTRIES)]
    return np.stack([place for place, _ in drawn], 1), np.stack([sign for _, sign in drawn], 1)


def contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row of the table, the sum of the index vectors of its words' neighbours in the same text."""
    places, signs = index_entries()
    by_letters, by_form, bounds = names(data, offsets)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    near = np.flatnonzero(owner[1:] == owner[:-1])
    out = np.zeros(len(places) * DIMENSIONS)
    for own in (by_letters, by_form):
        for here, there in ((near, near + 1), (near + 1, near)):
            for k in range(ENTRIES):
                out += np.bincount(own[here] * DIMENSIONS + places[by_form[there], k], signs[by_form[there], k], len(out))
    return out.astype(np.int64).reshape(-1, DIMENSIONS)


class QualityModel:
    """Word vectors, network and temperature. ``probability`` needs no labels."""

    def __init__(self):
        self.learn_vectors(np.zeros((WORD_ROWS + FORM_ROWS, DIMENSIONS)))
        rng = np.random.default_rng(8)
        self.weights = {
            "in": rng.normal(0, 0.3, (2 * DIMENSIONS + 1, HIDDEN)), "in_bias": np.zeros(HIDDEN),
            "out": np.zeros(HIDDEN), "out_bias": np.zeros(1),
        }
        self.centre, self.spread, self.temperature = 0.0, 1.0, 1.0

    def learn_vectors(self, context: np.ndarray) -> None:
        """Word vectors: each row's own index vector and the direction of its summed ``context``."""
        places, signs = index_entries()
        index = np.zeros_like(context, np.float32)
        for place, sign in zip(places.T, signs.T):
            index[np.arange(len(index)), place] += sign
        size = np.linalg.norm(context, axis=1, keepdims=True)
        self.vectors = index / np.float32(ENTRIES**0.5) + (context / np.maximum(size, 1)).astype(np.float32)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The mean vector of each text's words by letters and by form, and the number of words (log)."""
        by_letters, by_form, bounds = names(data, offsets)
        count = np.diff(bounds)
        out = np.zeros((len(count), 2 * DIMENSIONS + 1))
        full = np.flatnonzero(count)
        if len(full):
            for k, own in enumerate((by_letters, by_form)):
                out[full, k * DIMENSIONS : (k + 1) * DIMENSIONS] = np.add.reduceat(self.vectors[own], bounds[full]) / count[full, None]
        out[:, -1] = np.log1p(count)
        return out

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.maximum(x @ w["in"] + w["in_bias"], 0) @ w["out"] + w["out_bias"]

    def fit(self, features: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 64) -> None:
        """Train on four fifths of the rows; fit the temperature on the rest. Both classes weigh the same."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, rng, w = (features - self.centre) / self.spread, np.random.default_rng(9), self.weights
        held = np.arange(len(x)) % 5 == 4
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        adam, seen = Adam(w, 0.005), np.flatnonzero(~held)
        for _ in range(epochs):
            for own in np.array_split(rng.permutation(seen), max(1, len(seen) // batch)):
                hidden = np.maximum(x[own] @ w["in"] + w["in_bias"], 0)
                error = (1 / (1 + np.exp(-(hidden @ w["out"] + w["out_bias"]))) - labels[own]) * weight[own] / len(own)
                back = np.outer(error, w["out"]) * (hidden > 0)
                adam.step({"out": hidden.T @ error + 1e-4 * w["out"], "out_bias": error.sum(keepdims=True),
                           "in": x[own].T @ back + 1e-4 * w["in"], "in_bias": back.sum(axis=0)})
        if held.any():
            logits, sign = self._logits(x[held]), 2 * labels[held] - 1
            choices = np.geomspace(0.25, 8, 41)
            loss = [np.mean(np.logaddexp(0, -sign * logits / t) * weight[held]) for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits = self._logits((self.pooled(data, offsets) - self.centre) / self.spread) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def sum_contexts(documents: DataFrame) -> np.ndarray:
    """The contexts of all documents' whole texts, summed: a table whose size does not depend on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORD_ROWS + FORM_ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for piece in words.pieces(batch.column(0)):
                total += contexts(piece.data, piece.offsets)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], ["row", *columns])

    columns = [f"c{k}" for k in range(DIMENSIONS)]
    parts = documents.select("text").mapInArrow(run, ", ".join(f"{c} bigint" for c in ["row", *columns]))
    out = np.zeros((WORD_ROWS + FORM_ROWS, DIMENSIONS), np.int64)
    for r in parts.groupBy("row").agg(*(F.sum(c) for c in columns)).collect():
        out[r[0]] = r[1:]
    return out


def pool_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, quality`` and ``features``, the pooled word vectors of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch.column(2)):
                pooled = pa.array(list(model.pooled(piece.data, piece.offsets)), pa.list_(pa.float64()))
                own = batch.slice(piece.first, len(pooled))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pooled], ["doc_id", "quality", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(
        run, f"doc_id {kind}, quality int, features array<double>"
    )


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> QualityModel:
    """A model from all ``documents`` and those that ``labels`` (``doc_id, quality``) marks 0 or 1."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    sample = F.broadcast(sample_rows(marked, "doc_id", "quality", limit))
    model = QualityModel()
    model.learn_vectors(sum_contexts(documents))
    found = sorted(pool_documents(documents.select("doc_id", "text").join(sample, "doc_id"), model).collect())
    if len({r.quality for r in found}) == 2:
        order = np.random.default_rng(10).permutation(len(found))
        model.fit(np.array([r.features for r in found])[order], np.array([r.quality for r in found], float)[order])
    return model


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch.column(1)):
                scores = pa.array(model.probability(piece.data, piece.offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, len(scores)), scores], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores ``least`` or more."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch.column(at)):
                good = model.probability(piece.data, piece.offsets) >= least
                yield batch.slice(piece.first, len(good)).filter(pa.array(good))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out from training."""
    documents, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    model = train(documents, labels.where(fold("doc_id", 3) != 1))
    scored = score_documents(documents, model)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
