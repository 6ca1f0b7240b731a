"""Likelihood of whole texts: a causal self-attention model and a word-count baseline.

The model reads a text as words separated by single spaces, A-Z in lower case,
then an end. Words are cut greedily into the subwords of a public vocabulary. The
frequent subwords are classes of their own, the others share classes of similar
company; the attention model gives the next class, and the counts of all training
texts give the subword within its class. A word is either spelt, subword by subword
until the model expects a new word, or, if it is among the most frequent words of all
training texts, taken whole from the words that begin with a subword of the next class;
its probability sums both ways. Texts are
scored in overlapping windows: each scores its second half, with the first half as
context, so that every subword is scored once.

The model starts from a small sample, which also groups the subwords into classes. Then
each task goes on training with every window of its training texts; the tasks' weights
are averaged.

The baseline needs the count of every word in all training texts. The most frequent
words of the sample are counted in arrays; all others are rows that are grouped by
word and summed by text, so that no task holds a frequent word's texts.

Null and empty texts are an end alone. Equal texts have equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.llm.byte_pairs import BytePairs, ragged, read_ranks
from clickweave.llm.training import Adam, fold, softmax
from clickweave.llm.word_lexicon import most_frequent
from clickweave.session import workspace
from clickweave.sources.tables import table_path

#: Subwords scored in a window, after as many of context.
HALF = 16
DIMENSIONS = 16

#: Subwords with a class of their own, and classes for the rest.
HEAD, SHARED = 200, 40

#: Training texts that the driver reads, and characters of each; words counted in arrays.
SAMPLE_TEXTS, SAMPLE_CHARS, FREQUENT_WORDS = 6000, 1 << 14, 1 << 17

#: Words that the model can take whole: those seen most often in all training texts, twice at least.
WHOLE_WORDS = 1 << 19

#: Windows scored, or trained on, at once.
BATCH = 64

_SLOTS = 1 << 20
_SEEN, _SUBWORD, _WEIGHT, _RARE = range(4)


class Subwords:
    """Greedy cuts of words into the vocabulary's tokens of up to eight bytes."""

    def __init__(self, tokens: list[bytes]):
        tokens = [t for t in tokens if 1 < len(t) <= 8]
        self.end = 256 + len(tokens)
        self.keys = np.array([int.from_bytes(t, "little") for t in tokens], np.uint64)
        self.sizes = np.concatenate([np.ones(256, np.int64), [len(t) for t in tokens], [0]])
        self.table = np.full(_SLOTS, -1, np.int32)
        slots = (words.mix(self.keys) % np.uint64(_SLOTS)).astype(np.int64)
        self.table[slots[::-1]] = np.arange(len(tokens))[::-1]  # of two in a slot the lower rank stays
        #: Whether a subword begins a word (by its space) or is the end.
        self.opens = np.concatenate([np.arange(256) == 0x20, self.keys & np.uint64(0xFF) == 0x20, [True]])

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of each word with a space before it, end to end, and how many each has."""
        size = ends - starts + 1
        at = np.cumsum(size) - size
        zeros = np.zeros(8, np.uint8)
        text = np.concatenate([ragged(np.concatenate([data, zeros]), starts - 1, size, np.arange(len(size))), zeros])
        text[at] = 0x20
        eight = np.ndarray((len(text) - 7,), "<u8", buffer=text, strides=(1,))
        stop, which, out, owner = at + size, np.arange(len(size)), [], []
        while len(which):
            value, left = eight[at], stop - at
            found, length = text[at].astype(np.int64), np.ones(len(at), np.int64)
            open_ = np.arange(len(at))
            for n in range(8, 1, -1):
                own = open_[left[open_] >= n]
                key = value[own] & words._KEEP[n]
                token = self.table[(words.mix(key) % np.uint64(_SLOTS)).astype(np.int64)]
                hit = (token >= 0) & (self.keys[token] == key)
                found[own[hit]], length[own[hit]] = token[hit] + 256, n
                open_ = open_[length[open_] == 1]
            out.append(found)
            owner.append(which)
            at = at + length
            more = at < stop
            at, stop, which = at[more], stop[more], which[more]
        if not out:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        owner = np.concatenate(owner)
        return np.concatenate(out)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))


class Piece:
    """A run of texts: its distinct words with their counts by text, and its subwords."""

    def __init__(self, texts: words.Texts, subwords: Subwords):
        data = words.lower(texts.data)
        found = words.split(data, texts.offsets)
        hashed = words.hashes(data, found.starts, found.ends)
        self.words, sample, self.which = np.unique(hashed, return_index=True, return_inverse=True)
        self.bounds, self.rows = found.bounds, len(texts.offsets) - 1
        self.n_tokens = np.diff(found.bounds) + 1
        ids, sizes = subwords.cut(data, found.starts[sample], found.ends[sample])
        ids, sizes = np.append(ids, subwords.end), np.append(sizes, 1)
        order = self.order = np.insert(self.which, found.bounds[1:], len(self.words))
        self.per_word = sizes[order]
        self.ids = ragged(ids, np.cumsum(sizes) - sizes, sizes, order)
        self.id_bounds = np.concatenate([[0], np.cumsum(sizes[order])])[np.arange(self.rows + 1) + found.bounds]
        mixed = words.mix(hashed + np.arange(len(hashed), dtype=np.uint64) - np.repeat(found.bounds[:-1], np.diff(found.bounds)).astype(np.uint64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        #: A hash of each text's words in their order.
        self.keys = words.mix(total[found.bounds[1:]] - total[found.bounds[:-1]] + self.n_tokens.astype(np.uint64)).view(np.int64)

    def windows(self, classes: np.ndarray, pad: int, begin: int):
        """Inputs of every window, and the place, number and text of the subwords it scores."""
        size = np.diff(self.id_bounds)
        count = -(-size // HALF)
        owner = np.repeat(np.arange(self.rows), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        start = self.id_bounds[owner] + nth * HALF
        inputs = np.full(len(self.ids) + 2 * HALF, pad, np.int16)
        inputs[HALF + 1 : HALF + 1 + len(self.ids)] = classes[self.ids]
        inputs[HALF + self.id_bounds[:-1]] = begin
        rows = np.lib.stride_tricks.sliding_window_view(inputs, 2 * HALF)[start]
        rows[nth == 0, :HALF] = pad
        return rows, start, np.minimum(HALF, self.id_bounds[owner + 1] - start), owner


class AttentionModel:
    """One head of causal self-attention over classes, with a bias for each distance."""

    def __init__(self, classes: np.ndarray, seed: int = 3):
        self.classes = classes.astype(np.int16)
        self.size = HEAD + SHARED + 1
        self.begin, self.pad = self.size, self.size + 1
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "embedding": normal(self.size + 2, DIMENSIONS, scale=0.3),
            **{k: normal(DIMENSIONS, DIMENSIONS, scale=0.25) for k in ("query", "key", "value")},
            "distance": np.zeros(2 * HALF, np.float32),
            "out": normal(DIMENSIONS, self.size, scale=0.1), "bias": np.zeros(self.size, np.float32),
        }
        back = np.arange(HALF, 2 * HALF)[:, None] - np.arange(2 * HALF)
        self.back, self.masked = np.maximum(back, 0), np.where(back < 0, -np.inf, 0).astype(np.float32)

    def fit(self, rows: np.ndarray, targets: np.ndarray, adam: Adam) -> None:
        """One step on windows; a target of -1 is not scored."""
        w = self.weights
        flat = lambda a: a.reshape(-1, a.shape[-1])
        x = w["embedding"].take(rows, axis=0)
        last = np.ascontiguousarray(x[:, HALF:])
        query, key, value = ((flat(a) @ w[k]).reshape(a.shape) for a, k in ((last, "query"), (x, "key"), (x, "value")))
        weight = query @ key.transpose(0, 2, 1)
        weight += w["distance"][self.back] + self.masked
        weight += np.where(rows == self.pad, np.float32(-np.inf), np.float32(0))[:, None]
        weight = softmax(weight)
        attended = weight @ value
        hidden = np.ones((targets.size, DIMENSIONS + 1), np.float32)  # the last column meets the bias
        hidden[:, :-1] = flat(last + attended)
        error = hidden @ np.concatenate([w["out"], w["bias"][None]])
        np.exp(error, out=error)
        total = error @ np.ones(self.size, np.float32)
        target = targets.ravel()
        scored = np.flatnonzero(target >= 0)
        error[scored, target[scored]] -= total[scored]
        share = np.where(target >= 0, np.float32(1 / max(1, len(scored))) / total, np.float32(0))[:, None]
        d_hidden = (error @ w["out"].T * share).reshape(last.shape)
        d_out = (hidden * share).T @ error
        d_score = d_hidden @ value.transpose(0, 2, 1)
        d_score -= (d_hidden * attended).sum(axis=2, keepdims=True)
        d_score *= weight
        d_query, d_key, d_value = d_score @ key, d_score.transpose(0, 2, 1) @ query, weight.transpose(0, 2, 1) @ d_hidden
        d_x = (flat(d_key) @ w["key"].T + flat(d_value) @ w["value"].T).reshape(x.shape)
        d_x[:, HALF:] += d_hidden + (flat(d_query) @ w["query"].T).reshape(last.shape)
        places, by_dimension = rows.ravel(), flat(d_x).T.astype(float)
        adam.step({
            "embedding": np.stack([np.bincount(places, d, self.size + 2) for d in by_dimension], 1),
            "query": flat(last).T @ flat(d_query), "key": flat(x).T @ flat(d_key), "value": flat(x).T @ flat(d_value),
            "distance": np.bincount(self.back.ravel(), d_score.sum(axis=0).ravel(), 2 * HALF),
            "out": d_out[:-1], "bias": d_out[-1],
        })

    def prepare(self, opening: np.ndarray) -> None:
        """Multiply the weights out to tables by class; ``opening`` is each class's share of subwords that begin a word."""
        w = self.weights
        self.sums = np.stack([np.ones(self.size), opening], axis=1).astype(np.float32)
        self.pairs = np.clip((w["embedding"] @ w["query"]) @ (w["embedding"] @ w["key"]).T, -30, 30)
        self.pairs[:, self.pad] = -np.inf
        self.values = w["embedding"] @ w["value"]
        self.out = np.concatenate([w["out"], w["bias"][None]])
        self.distances = np.clip(w["distance"], -30, 30)[self.back] + self.masked

    def log_chances(self, rows: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probabilities at each place that a window scores: of the target class, and that a word begins."""
        rows = rows.astype(np.int64)
        weight = self.pairs.take(rows[:, HALF:, None] * len(self.pairs) + rows[:, None, :])
        weight += self.distances
        np.exp(weight, out=weight)
        hidden = np.ones((len(rows), HALF, DIMENSIONS + 1), np.float32)
        np.divide(weight @ self.values.take(rows, axis=0), weight.sum(axis=2, keepdims=True), out=hidden[:, :, :-1])
        hidden[:, :, :-1] += self.weights["embedding"].take(rows[:, HALF:], axis=0)
        scores = hidden.reshape(-1, DIMENSIONS + 1) @ self.out
        own = scores[np.arange(len(scores)), np.maximum(targets, 0).ravel()]
        np.exp(scores, out=scores)
        total, opening = np.log(scores @ self.sums).T
        return (own - total).reshape(targets.shape), (opening - total).reshape(targets.shape)


def window_targets(model: AttentionModel, piece: Piece, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The classes that each window scores, -1 past the text's end."""
    classes = np.concatenate([model.classes[piece.ids], np.full(HALF, -1, np.int16)])
    targets = np.lib.stride_tricks.sliding_window_view(classes, HALF)[start]
    targets[length < HALF] = np.where(np.arange(HALF) < length[length < HALF, None], targets[length < HALF], -1)
    return targets


def shared_classes(ids: np.ndarray, size: int) -> np.ndarray:
    """A class for every subword: the frequent ones alone, the rest by the frequent ones before and after them."""
    counts = np.bincount(ids[ids < size - 1], minlength=size)
    head = np.argsort(-counts, kind="stable")[:HEAD]
    classes = np.full(size, HEAD, np.int64)
    classes[head] = np.arange(HEAD)
    classes[size - 1] = HEAD + SHARED
    rest = np.flatnonzero((counts > 0) & (classes == HEAD))
    if len(rest) <= SHARED:
        return classes
    company, row = np.zeros((len(rest), 2 * HEAD)), np.zeros(size, np.int64)
    row[rest] = np.arange(len(rest))
    for side, (own, near) in enumerate(((ids[1:], ids[:-1]), (ids[:-1], ids[1:]))):
        use = (classes[near] < HEAD) & (classes[own] == HEAD)
        np.add.at(company, (row[own[use]], classes[near[use]] + side * HEAD), 1)
    company = np.sqrt(company)
    company /= np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    centres = company[np.argsort(-counts[rest], kind="stable")[:SHARED]]
    for _ in range(15):
        nearest = (company @ centres.T).argmax(axis=1)
        for k in range(SHARED):
            if (own := nearest == k).any():
                centres[k] = (company[own] * counts[rest][own, None]).sum(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    classes[rest] = HEAD + nearest
    return classes


def start_model(texts: list[str], subwords: Subwords, epochs: int = 2) -> tuple[AttentionModel, np.ndarray]:
    """A model trained on some texts, and their most frequent words' hashes, sorted."""
    found = [Piece(p, subwords) for p in words.pieces(pa.array(texts, pa.string()))]
    ids = np.concatenate([np.empty(0, np.int64), *(p.ids for p in found)])
    model = AttentionModel(shared_classes(ids, subwords.end + 1))
    counted: dict[int, int] = {}
    for p in found:
        for word, n in zip(p.words.tolist(), np.bincount(p.which, minlength=len(p.words)).tolist()):
            counted[word] = counted.get(word, 0) + n
    frequent = sorted(sorted(counted, key=lambda w: (-counted[w], w))[:FREQUENT_WORDS])
    if found:
        parts = []
        for p in found:
            rows, start, length, _ = p.windows(model.classes, model.pad, model.begin)
            parts.append((rows[::4], window_targets(model, p, start, length)[::4]))
        rows, targets = (np.concatenate(x) for x in zip(*parts))
        adam, rng = Adam(model.weights), np.random.default_rng(4)
        steps = max(1, len(rows) // 64)
        for epoch in range(epochs):
            for step, own in enumerate(np.array_split(rng.permutation(len(rows)), steps)):
                adam.rate = 0.02 * (1 - (epoch + step / steps) / epochs)
                model.fit(rows[own], targets[own], adam)
    return model, np.array(frequent, np.uint64)


def _place(hashed: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's number among the frequent ones, or -1."""
    if not len(frequent):
        return np.full(len(hashed), -1)
    at = np.minimum(np.searchsorted(frequent, hashed), len(frequent) - 1)
    return np.where(frequent[at] == hashed, at, -1)


def _gather(model: AttentionModel, frequent: np.ndarray, subwords: Subwords):
    """Read all texts (``learn, text``): count words and subwords of those to learn from, and train on them.

    Rows are ``kind, id, text_key, n, learnt, value``: for each frequent word, subword and
    weight the task's sum, and for each other word one row in every text.
    """
    names = ["kind", "id", "text_key", "n", "learnt", "value"]

    def rows(kind, ids, keys=None, n=None, learnt=None, value=None):
        size = len(ids)
        zeros = np.zeros(size, np.int64)
        columns = [np.full(size, kind, np.int32), ids, *(zeros if c is None else c for c in (keys, n, learnt)),
                   np.zeros(size) if value is None else value]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel(model.classes)
        own.weights = {k: w.copy() for k, w in model.weights.items()}
        adam, trained = Adam(own.weights, 0.002), 0
        word_counts, subword_counts = np.zeros(len(frequent) + 1, np.int64), np.zeros(subwords.end + 1, np.int64)
        tokens = 0
        for batch in batches:
            learn_all = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in words.pieces(batch.column(1)):
                piece = Piece(texts, subwords)
                learn = learn_all[texts.first : texts.first + piece.rows]
                owner = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
                place = _place(piece.words, frequent)[piece.which]
                learnt = learn[owner]
                word_counts[:-1] += np.bincount(place[learnt & (place >= 0)], minlength=len(frequent))[: len(frequent)]
                word_counts[-1] += learn.sum()
                tokens += int(piece.n_tokens[learn].sum())
                subword_counts += np.bincount(piece.ids[np.repeat(learn, np.diff(piece.id_bounds))], minlength=len(subword_counts))
                rare = np.flatnonzero(place < 0)
                pair, n = np.unique(owner[rare] << 32 | piece.which[rare], return_counts=True)
                text, word = pair >> 32, pair & 0xFFFFFFFF
                yield rows(_RARE, piece.words[word].view(np.int64), piece.keys[text], n, n * learn[text])
                inputs, start, length, of = piece.windows(own.classes, own.pad, own.begin)
                use = np.flatnonzero(learn[of])
                if len(use):
                    targets = window_targets(own, piece, start, length)
                    for part in np.array_split(use, max(1, len(use) // BATCH)):
                        own.fit(inputs[part], targets[part], adam)
                    trained += len(use)
        yield rows(_SEEN, np.arange(len(word_counts) + 1), n=np.append(word_counts, tokens))
        seen = np.flatnonzero(subword_counts)
        yield rows(_SUBWORD, seen, n=subword_counts[seen])
        flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float)
        yield rows(_WEIGHT, np.arange(len(flat)), n=np.full(len(flat), trained), value=flat * trained)

    return run


def word_chances(piece: Piece, classes: np.ndarray, chances: np.ndarray, opening: np.ndarray, subword_counts: np.ndarray,
                 word_counts: np.ndarray, whole: float) -> np.ndarray:
    """The natural log probability of each word and end of a piece, given all before it.

    ``chances`` and ``opening`` are the model's, by subword; ``word_counts`` are those of the piece's
    distinct words and of the end, 0 for words that can only be spelt; ``whole`` is the chance that a
    word is taken whole.
    """
    in_class = np.log(np.bincount(classes, subword_counts))
    first = np.cumsum(piece.per_word) - piece.per_word
    begins = opening[first]
    stops = np.append(begins[1:], 0)
    stops[piece.bounds[1:] + np.arange(piece.rows)] = 0  # nothing follows an end
    own = classes[piece.ids]
    spelt = np.add.reduceat(chances + np.log(subword_counts)[piece.ids] - in_class[own], first) + stops
    taken = chances[first] - in_class[own[first]] + np.log(word_counts)[piece.order]
    return np.logaddexp(spelt + math.log(1 - whole), taken + math.log(whole)) - begins


def _score(model: AttentionModel, subword_counts: np.ndarray, frequent: np.ndarray, counts: np.ndarray, common: np.ndarray,
           common_counts: np.ndarray, whole: float, subwords: Subwords):
    """Each text's key, number of tokens, what its frequent words and end give the baseline, and the model's score.

    ``common`` are further words that can be taken whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_class = np.bincount(model.classes, subword_counts, model.size)
        model.prepare(np.bincount(model.classes, subword_counts * subwords.opens, model.size) / np.maximum(in_class, 1))
        np.seterr(invalid="ignore")  # what lies past a text's end is computed but not used
        np.seterr(divide="ignore")  # a word that is not among these cannot be taken whole
        logs, known = np.log10(counts + 1.0), counts > 0
        for batch in batches:
            for texts in words.pieces(batch.column(1)):
                piece = Piece(texts, subwords)
                places = _place(piece.words, frequent)
                place = places[piece.which]
                owner = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
                hot = place >= 0
                base = np.bincount(owner[hot], logs[place[hot]], piece.rows) + logs[-1]
                n_known = np.bincount(owner[hot], known[place[hot]], piece.rows).astype(np.int64) + known[-1]
                inputs, start, length, _ = piece.windows(model.classes, model.pad, model.begin)
                targets = window_targets(model, piece, start, length)
                chances, opening = np.zeros((2, *targets.shape), np.float32)
                for i in range(0, len(inputs), BATCH):
                    part = slice(i, i + BATCH)
                    chances[part], opening[part] = model.log_chances(inputs[part], targets[part])
                scored = targets >= 0
                others = _place(piece.words, common)
                word_counts = np.where(places >= 0, counts[places], np.where(others >= 0, np.append(common_counts, 0)[others], 0))
                word_counts = np.append(word_counts, counts[-1])
                word = word_chances(piece, model.classes, chances[scored], opening[scored], subword_counts, word_counts, whole)
                score = np.add.reduceat(word, piece.bounds[:-1] + np.arange(piece.rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, piece.rows), pa.array(piece.keys), pa.array(piece.n_tokens),
                     pa.array(np.bincount(owner[~hot], minlength=piece.rows)),
                     pa.array(n_known), pa.array(base), pa.array(score / math.log(10))],
                    ["doc_id", "text_key", "n_tokens", "n_rare", "n_known", "base", "score"],
                )

    return run


def score_documents(documents: DataFrame, held_out: Column, lines: bytes) -> DataFrame:
    """Score every row's whole text; learn from the rows where ``held_out`` is not true.

    ``lines`` is the content of a rank file, whose tokens are the subwords. Returns
    ``doc_id, n_tokens, n_known, train_tokens``, the baseline's ``base_score``
    and the model's ``score``, both log10 probabilities.
    """
    spark = documents.sparkSession
    ranks = BytePairs(lines).ranks
    subwords = Subwords(sorted(ranks, key=ranks.get))
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    rate = min(1.0, SAMPLE_TEXTS / max(1, documents.select("doc_id").count()))
    sample = texts.where(~F.col("held_out") & (chance < rate)).select(F.substring("text", 1, SAMPLE_CHARS)).collect()
    model, frequent = start_model(sorted(r[0] or "" for r in sample), subwords)

    schema = "kind int, id bigint, text_key bigint, n bigint, learnt bigint, value double"
    folder = workspace(spark, "word-counts")
    learn = texts.select((~F.col("held_out")).alias("learn"), "text")
    learn.mapInArrow(_gather(model, frequent, subwords), schema).write.parquet(folder)
    gathered = spark.read.schema(schema).parquet(folder)

    sums = gathered.where(F.col("kind") != _RARE).groupBy("kind", "id").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    counts, subword_counts, flat = np.zeros(len(frequent) + 2), np.ones(subwords.end + 1), {}
    for r in sums.collect():
        if r.kind == _SEEN:
            counts[r.id] = r.n
        elif r.kind == _SUBWORD:
            subword_counts[r.id] += r.n
        elif r.n:
            flat[r.id] = r.value / r.n
    counts, n_train = counts[:-1], int(counts[-1])
    if flat:
        average = np.array([flat[i] for i in range(len(flat))], np.float32)
        ends = np.cumsum([w.size for w in model.weights.values()])
        model.weights = {k: part.reshape(w.shape) for (k, w), part in zip(model.weights.items(), np.split(average, ends[:-1]))}

    rare = gathered.where(F.col("kind") == _RARE).select("id", "text_key", "n", "learnt").repartition("id")
    by_word = rare.groupBy("id").agg(F.sum("learnt").alias("count")).checkpoint()
    distinct, once = by_word.where("count > 0").agg(F.count("*"), F.count_if(F.col("count") == 1)).first()
    common = most_frequent(by_word.where("count > 1").withColumnRenamed("count", "n"), WHOLE_WORDS).toArrow()
    common, common_counts = common["id"].to_numpy().view(np.uint64), common["n"].to_numpy().astype(float)
    order = np.argsort(common)
    common, common_counts = common[order], common_counts[order]
    distinct, once = distinct + int((counts > 0).sum()), once + int((counts == 1).sum())
    # New words come about as often as words that were seen once.
    whole = (max(0, counts.sum() + common_counts.sum() - once) + 1) / (n_train + 2)
    by_text = rare.join(by_word, "id").groupBy("text_key").agg(
        F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_base"),
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum("n").alias("all_rare"),  # in all copies of the text
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = texts.select("doc_id", "text").mapInArrow(
        _score(model, subword_counts, frequent, counts, common, common_counts, whole, subwords),
        f"doc_id {kind}, text_key bigint, n_tokens bigint, n_rare bigint, n_known bigint, base double, score double",
    )
    copy = F.coalesce(F.col("n_rare") / F.col("all_rare"), F.lit(0.0))
    return scored.join(by_text, "text_key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.round(F.col("rare_known") * copy), F.lit(0))).cast("bigint").alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (
            F.col("base") + F.coalesce(F.col("rare_base") * copy, F.lit(0.0)) - F.col("n_tokens") * math.log10(n_train + distinct + 1)
        ).alias("base_score"),
        "score",
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The likelihood of every document; a seventh of them is held out from training."""
    documents = spark.read.parquet(table_path(root, "documents"))
    held_out = fold("doc_id", 7) == 2
    scored = score_documents(documents, held_out, read_ranks())
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
