"""Language of whole texts, by a convolutional network over their bytes.

Filters of several widths run over the byte embeddings of fixed-length windows;
the maximum of each filter over a window goes to a softmax over the languages. A
text's probabilities are the mean over its windows, weighted by their bytes.

The network is trained with NumPy on windows of a bounded sample of labelled
texts. For prediction, the embeddings and filters are multiplied out to tables
over byte pairs, so that a filter of width four costs two look-ups a byte.

Texts without a letter, null texts, and all texts if no labelled one was given,
are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.llm.training import Adam, fold, sample_rows, softmax
from clickweave.sources.tables import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8

#: Labelled texts used for training, in equal shares of the languages; one window of each.
TRAINING_TEXTS = 8000

#: Windows convolved at once.
BATCH = 128

UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"embedding": normal(256, EMBEDDING, scale=0.5), "out": normal(len(WIDTHS) * FILTERS, len(languages), scale=0.2),
                        "bias": np.zeros(len(languages), np.float32)}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = normal(width, EMBEDDING, FILTERS, scale=0.3)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 1) -> None:
        """``rows``: windows of bytes, filled up with zeros; ``labels``: numbers of languages."""
        w, rng = self.weights, np.random.default_rng(seed)
        adam = Adam(w, 0.01)
        for epoch in range(epochs):
            adam.rate = 0.01 * (1 - epoch / epochs)
            for own in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                x, n = rows[own], len(own)
                embedded = w["embedding"][x]
                tops, places = [], []
                for width in WIDTHS:
                    span = x.shape[1] - width + 1
                    conv = sum(embedded[:, k : k + span] @ w[f"filter{width}"][k] for k in range(width))
                    places.append(conv.argmax(axis=1))
                    tops.append(np.take_along_axis(conv, places[-1][:, None], 1)[:, 0])
                features = np.concatenate(tops, axis=1)
                error = softmax(features @ w["out"] + w["bias"])
                error[np.arange(n), labels[own]] -= 1
                error /= n
                gradients = {"out": features.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros_like(w["embedding"])}
                back = np.split(error @ w["out"].T, len(WIDTHS), axis=1)
                for width, place, grad in zip(WIDTHS, places, back):
                    seen = x[np.arange(n)[:, None, None], place[:, :, None] + np.arange(width)]
                    gradients[f"filter{width}"] = np.einsum("nf,nfke->kef", grad, w["embedding"][seen], optimize=True)
                    np.add.at(gradients["embedding"], seen, np.einsum("nf,kef->nfke", grad, w[f"filter{width}"]))
                adam.step(gradients)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What the byte pairs at a position and two bytes on add to each filter, by ``first + 256 * second``."""
        single = {width: np.einsum("be,kef->kbf", self.weights["embedding"], self.weights[f"filter{width}"]) for width in WIDTHS}
        pair = lambda width, k: (single[width][k][None, :] + (single[width][k + 1][:, None] if k + 1 < width else 0) + np.zeros((256, 1, 1), np.float32))
        here = np.concatenate([pair(width, 0) for width in WIDTHS], axis=2)
        ahead = np.concatenate([pair(width, 2) for width in WIDTHS if width > 2], axis=2)
        return here.reshape(65536, -1), ahead.reshape(65536, -1)


def layout(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' windows as rows of bytes (zeros past the end), each one's text and number of bytes."""
    size = np.diff(offsets)
    count = -(-size // window)
    owner = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[owner] + nth * window
    length = np.minimum(window, offsets[owner + 1] - start)
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, window)[start]
    short = np.flatnonzero(length < window)
    rows[short] *= np.arange(window) < length[short, None]
    return rows, owner, length


class Predictor:
    """Applies a trained network to batches of texts."""

    def __init__(self, network: ByteNetwork):
        self.here, self.ahead = network.tables()
        self.languages, self.out, self.bias = network.languages, network.weights["out"], network.weights["bias"]

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of probabilities for each text; zeros for empty texts."""
        rows, owner, length = layout(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        edge = self.here.shape[1] - self.ahead.shape[1]
        for i in range(0, len(rows), BATCH):
            own = rows[i : i + BATCH].astype(np.uint16)
            pairs = own[:, :-1] | own[:, 1:] << 8
            conv = self.here[pairs[:, :-2]]
            conv[:, :, edge:] += self.ahead[pairs[:, 2:]]
            chance = softmax(conv.max(axis=1) @ self.out + self.bias)
            np.add.at(total, owner[i : i + BATCH], chance * length[i : i + BATCH, None])
        return total / np.maximum(1, np.diff(offsets))[:, None]


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    seen = np.concatenate([[0], np.cumsum(_LETTER[data])])[offsets]
    out = np.diff(seen) > 0
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace"))
    return out


def train(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """A network from rows of ``doc_id, text, lang``; None if no row has both text and language."""
    labelled = labelled.where("lang is not null and length(text) > 0")
    start = F.pmod(F.xxhash64("doc_id", F.lit("window")), F.greatest(F.lit(1), F.char_length("text") - WINDOW)).cast("int") + 1
    sample = sample_rows(labelled, "doc_id", "lang", limit).select("lang", F.substring("text", start, F.lit(WINDOW)).alias("text"))
    found = sorted((r.lang, r.text.encode()) for r in sample.collect())
    if not found:
        return None
    languages = sorted({lang for lang, _ in found})
    rng = np.random.default_rng(2)
    rows, labels = np.zeros((2 * len(found), WINDOW), np.uint8), np.zeros(2 * len(found), np.int64)
    for i, (lang, text) in enumerate(found):
        for k, size in ((0, WINDOW), (1, int(rng.integers(12, WINDOW)))):  # short texts are learnt from short pieces
            rows[2 * i + k, : len(text[:size])] = np.frombuffer(text[:size], np.uint8)
            labels[2 * i + k] = languages.index(lang)
    network = ByteNetwork(languages)
    network.fit(rows, labels)
    return network


def predict(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(network) if network else None
        for batch in batches:
            for piece in words.pieces(batch.column(1)):
                rows = len(piece.offsets) - 1
                names, scores = [UNKNOWN] * rows, np.zeros(rows)
                if predictor:
                    chance = predictor.probabilities(piece.data, piece.offsets)
                    known = has_letter(piece.data, piece.offsets)
                    names = [predictor.languages[k] if ok else UNKNOWN for k, ok in zip(chance.argmax(axis=1), known)]
                    scores = np.where(known, np.minimum(chance.max(axis=1), 1.0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, rows), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    documents = spark.read.parquet(table_path(root, "documents"))
    network = train(documents.where(fold("doc_id", 3) != 1))
    return predict(documents, network).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
