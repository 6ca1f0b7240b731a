"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers cut a text into tokens. Places where both cut divide the text into
groups, and two tokens are linked where their bytes overlap. A pair of token ids counts
as often as its tokens are linked in all texts.

Most groups hold one token of each tokenizer with the same bytes. Which id has the same
bytes in the other vocabulary is known beforehand, so these links are counted in one
vector as long as the vocabulary. Only the pairs of the other groups are shuffled to be
counted. The counts return to the texts the same way: the vectors and a table of the
most frequent pairs, of bounded size, go to every task, and rarer pairs are joined.

Texts are processed whole. A text has no tokens if it is null or empty, or if the bytes of
either tokenizer's tokens are not those of a space and the text. Bytes that are not UTF-8
are read as U+FFFD. Special tokens written out in a text are plain text.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.llm import words
from clickweave.llm.byte_pairs import BytePairs, ragged, valid
from clickweave.llm.word_lexicon import byte_names, most_frequent
from clickweave.session import shared_dir
from clickweave.sources.tables import table_path

LEFT_FILE, RIGHT_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Pairs whose counts go to every task, 17 bytes each; rarer ones are joined.
FREQUENT_PAIRS = 1 << 18

#: Runs of text that each Python worker keeps with the second tokenizer's tokens.
CACHED_RUNS = 400_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Pieces:
    """The second tokenizer: pieces of words that begin with their space, other characters by their bytes.

    No piece of several characters continues with a space after another character or with
    a line's end, so a text is cut there, and each distinct run is encoded once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        names = [self.processor.id_to_piece(i) for i in range(size)]
        self.tokens = [bytes([int(n[1:-1], 16)]) if self.processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes = np.array([len(t) for t in self.tokens])
        self.space = self.processor.piece_to_id("▁")
        self.cache: dict[bytes, bytes] = {}

    def encode_run(self, run: bytes, ids: list[int]) -> bytes:
        """A run's ids, given those of the run without its space; empty if they don't spell the run."""
        if run == b" ":
            ids = [self.space]
        elif run[:1] != b" ":
            ids = ids[1:]  # a space was put before it
        return np.array(ids, "<u4").tobytes() if b"".join([self.tokens[i] for i in ids]) == run else b""

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, each beginning with a space, and which texts they don't spell."""
        space = data == 0x20
        cut = (space & ~np.append(False, space[:-1])) | (data == 0x0A)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, sample, which = np.unique(words.hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        runs = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        if len(self.cache) + len(runs) > CACHED_RUNS:
            self.cache.clear()
        new = [r for r in runs if r not in self.cache]
        encoded = self.processor.encode([r.removeprefix(b" ").decode() for r in new], num_threads=1) if new else []
        self.cache.update((r, self.encode_run(r, ids)) for r, ids in zip(new, encoded))
        found = [self.cache[r] for r in runs]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        wrong = np.searchsorted(offsets, starts[sizes[which] == 0], "right") - 1
        return ragged(np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes, sizes, which), np.unique(wrong)


class Aligner:
    """Both tokenizers, and for each token of the first the one of the second with the same bytes."""

    def __init__(self, left: bytes, right: bytes):
        byte_of = byte_names()
        vocabulary = json.loads(left)["model"]["vocab"]
        spelt = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
        self.left, self.right = BytePairs(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in spelt.items())), Pieces(right)
        numbers = {t: i for i, t in reversed(list(enumerate(self.right.tokens))) if not self.right.processor.is_control(i)}
        self.same = np.full(max(spelt.values()) + 1, -1)
        for token, i in spelt.items():
            self.same[i] = numbers.get(token, -1)
        names = [b"%d%s" % (i, mark) for i in range(max(len(self.same), len(self.right.tokens))) for mark in (b",", b"|", b";")]
        self.names, self.name_sizes = np.frombuffer(b"".join(names), np.uint8), np.array([len(n) for n in names])

    def align(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Counts for each text, its groups as text, and the links of all texts.

        Tokens of both kinds cover the texts without gaps, so every stretch between two
        neighbouring cuts of either lies in one token of each: it is their link.
        """
        right, wrong = self.right.encode(data, offsets)
        if len(wrong):  # without the texts that the tokens don't spell
            size = np.diff(offsets)
            stays = np.ones(len(size), bool)
            stays[wrong] = False
            return self.align(data[np.repeat(stays, size)], np.concatenate([[0], np.cumsum(size * stays)]))
        left, _ = self.left.encode(data, offsets)
        left = left.astype(np.int64)
        left_ends, right_ends = np.cumsum(self.left.sizes[left]), np.cumsum(self.right.sizes[right])
        by_left, by_right = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        by_left[left_ends] = by_right[right_ends] = True
        cuts = np.flatnonzero(by_left | by_right)
        in_left, in_right = by_left[cuts], by_right[cuts]
        a, b = left[np.cumsum(in_left) - in_left], right[np.cumsum(in_right) - in_right].astype(np.int64)
        both = in_left & in_right
        same = both & np.append(True, both[:-1])[: len(both)] & (self.same[a] == b)
        count = lambda ends: np.diff(np.searchsorted(ends, offsets, "right"))
        out = dict(zip(COUNTS, (count(left_ends), count(right_ends), count(cuts[both]), count(cuts))))
        groups, bounds = self._groups(left, right, by_right[left_ends], by_left[right_ends])
        tokens = np.concatenate([[0], np.cumsum(out["n_a"] + out["n_b"])])
        text = np.repeat(np.arange(len(offsets) - 1), out["n_links"])
        return out | {"groups": groups, "group_bounds": bounds[tokens], "text": text, "a": a, "b": b, "same": same}

    def _groups(self, left: np.ndarray, right: np.ndarray, left_last: np.ndarray, right_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``a1,a2|b1;a3|b2;`` for all groups, and where each token's number starts and ends; ``last`` ones end a group."""
        until_left, until_right = np.flatnonzero(left_last) + 1, np.append(0, np.flatnonzero(right_last) + 1)
        at_left = np.arange(len(left)) + until_right[np.cumsum(left_last) - left_last]
        at_right = np.arange(len(right)) + until_left[np.cumsum(right_last) - right_last]
        names = np.empty(len(left) + len(right), np.int64)
        names[at_left] = left * 3 + left_last
        names[at_right] = right.astype(np.int64) * 3 + 2 * right_last
        text = ragged(self.names, np.cumsum(self.name_sizes) - self.name_sizes, self.name_sizes, names)
        return text, np.concatenate([[0], np.cumsum(self.name_sizes[names])])


@functools.lru_cache(maxsize=2)
def _aligner(left: bytes, right: bytes) -> Aligner:
    """One aligner for each pair of tokenizers and Python worker, so that its caches outlive a task."""
    return Aligner(left, right)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The content of both tokenizer files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (LEFT_FILE, RIGHT_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            contents.append(f.read())
    return contents[0], contents[1]


def _with_spaces(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each one that isn't empty."""
    full = np.diff(texts.offsets) > 0
    return np.insert(texts.data, texts.offsets[:-1][full], 0x20), texts.offsets + np.concatenate([[0], np.cumsum(full)])


def _counted(text: np.ndarray, value: np.ndarray, texts: int) -> list[pa.Array]:
    """For each text its distinct values in order, and how often each occurs."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[: len(text)])
    bounds = pa.array(np.searchsorted(text[first], np.arange(texts + 1)), pa.int32())
    times = np.diff(np.append(first, len(text)))
    return [pa.ListArray.from_arrays(bounds, pa.array(value[first], pa.int64())), pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))]


def align_documents(documents: DataFrame, left: bytes, right: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key``, counts of tokens, groups and links, and its ``groups`` as ``a1,a2|b1;a3|b2,b3``.

    ``same`` holds the distinct tokens of the first tokenizer that are groups with the token of
    the same bytes, ``pairs`` the distinct pairs of all other links as ``a << 32 | b``, and
    ``same_times`` and ``pair_times`` how often each occurs.
    """
    names = [key, *COUNTS, "groups", "same", "same_times", "pairs", "pair_times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(left, right)
        for batch in batches:
            for piece in map(valid, words.pieces(batch.column(1))):
                found, n = aligner.align(*_with_spaces(piece)), len(piece.offsets) - 1
                raw, cuts = found["groups"].tobytes(), found["group_bounds"].tolist()
                same, other = np.flatnonzero(found["same"]), np.flatnonzero(~found["same"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(piece.first, n),
                        *[pa.array(found[c], pa.int64()) for c in COUNTS],
                        pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])], pa.string()),
                        *_counted(found["text"][same], found["a"][same], n),
                        *_counted(found["text"][other], found["a"][other] << 32 | found["b"][other], n),
                    ],
                    names,
                )

    kind = documents.schema[key].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    lists = ", ".join(f"{c} array<bigint>" for c in names[-4:])
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, {counts}, groups string, {lists}")


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How often each ``pair`` is linked in all texts, ``n``, and whether no pair of its second token has more, ``best``.

    ``same`` is the second tokenizer's id for each of the first one's, as ``Aligner.same``.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            np.add.at(total, *(column.flatten().to_numpy(zero_copy_only=False) for column in batch.columns))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found << 32 | same[found], pa.int64()), pa.array(total[found])], ["pair", "n"])

    regular = aligned.select("same", "same_times").mapInArrow(totals, "pair bigint, n bigint")
    others = aligned.select(F.inline(F.arrays_zip("pairs", "pair_times"))).toDF("pair", "n")
    counts = regular.union(others).groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    shared_dir(aligned.sparkSession)
    counts = counts.checkpoint()
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))


class Lookup:
    """Counts of sorted pairs."""

    def __init__(self, counts: DataFrame):
        table = counts.select("pair", "n", "best").toArrow()
        order = np.argsort(table.column("pair").to_numpy())
        self.pair, self.n, self.best = (table.column(c).to_numpy()[order] for c in ("pair", "n", "best"))

    def add(self, row: np.ndarray, pair: np.ndarray, times: np.ndarray, n_best: np.ndarray, count_sum: np.ndarray) -> np.ndarray:
        """Add to each row's sums what its pairs count, and return which pairs are not in the table."""
        if not len(self.pair):
            return np.ones(len(pair), bool)
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        known = self.pair[at] == pair
        np.add.at(n_best, row[known], self.best[at[known]] * times[known])
        np.add.at(count_sum, row[known], self.n[at[known]] * times[known])
        return ~known


def with_link_counts(aligned: DataFrame, same: np.ndarray, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """The rows of ``align_documents`` with ``n_best``, their links that are the most frequent one of its second
    token, and ``count_sum``, the sum of all links' counts, in place of the lists of links.

    ``aligned`` is read three times, so it should be a stored table.
    """
    spark = aligned.sparkSession
    shared_dir(spark)
    counts = pair_counts(aligned, same).checkpoint()
    ids = np.flatnonzero(same >= 0)
    regular = spark.createDataFrame(pa.table({"pair": ids << 32 | same[ids]}))
    of_same, of_others = Lookup(counts.join(F.broadcast(regular), "pair")), Lookup(most_frequent(counts, frequent))
    told = [f for f in aligned.schema if f.name not in ("same", "same_times", "pairs", "pair_times")]
    names = [*[f.name for f in told], "row", "n_best", "count_sum", "rare", "rare_times"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, count_sum = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)

            def flat(values: str, times: str) -> tuple[np.ndarray, ...]:
                sizes = np.diff(batch.column(values).offsets.to_numpy())
                lists = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (values, times))
                return np.repeat(np.arange(len(batch)), sizes), *lists

            row, a, times = flat("same", "same_times")
            of_same.add(row, a << 32 | same[a], times, n_best, count_sum)
            row, pair, times = flat("pairs", "pair_times")
            rare = of_others.add(row, pair, times, n_best, count_sum)
            bounds = pa.array(np.searchsorted(row[rare], np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x[rare], pa.int64())) for x in (pair, times)]
            kept = [batch.column(name) for name in names[: len(told) + 1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n_best), pa.array(count_sum), *lists], names)

    schema = T.StructType([*told, *[T.StructField(c, T.LongType()) for c in names[-5:-2]], *[T.StructField(c, T.ArrayType(T.LongType())) for c in names[-2:]]])
    found = aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(look_up, schema)
    if counts.count() > len(of_others.pair):
        found = found.checkpoint()
        rare = found.select("row", F.inline(F.arrays_zip("rare", "rare_times"))).toDF("row", "pair", "times").join(counts, "pair")
        sums = rare.groupBy("row").agg(F.sum(F.col("best") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more"))
        found = found.join(sums, "row", "left")
        for c, more in (("n_best", "more_best"), ("count_sum", "more")):
            found = found.withColumn(c, F.col(c) + F.coalesce(more, F.lit(0)))
    return found.select(*names[: len(told)], "n_best", "count_sum")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, with a digest of their groups."""
    left, right = read_tokenizers()
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_documents(spark.read.parquet(table_path(root, "documents")), left, right)
    shared_dir(spark)
    aligned = aligned.withColumn("groups_sha256", groups).drop("groups").checkpoint()
    found = with_link_counts(aligned, Aligner(left, right).same)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
