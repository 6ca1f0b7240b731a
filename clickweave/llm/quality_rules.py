"""Rules for the quality of texts, in Spark's own functions.

Counting rules come first: too few words, or too many words in five-word windows
that occur again in the same text. Texts that pass are judged by a log-likelihood
ratio: how much likelier the text is among trusted texts than in the raw corpus.
Counts over all documents stand for the corpus, those over the trusted ones for the
target. There are two ratios, and the lower one decides:

- of the words: every word in small letters, every pair of neighbouring words and
  every word's first letters, hashed, as often as they occur. First letters are few,
  so they tell letters in disorder from rare words in a corpus of any size.
- of their forms: pairs of neighbouring words with runs of small letters, capitals and
  digits shortened to one character and marks kept, each counted once a text.

Each is a mean, so that long and short texts compare, and texts under ``LEAST_RATIO``
are not kept.

The texts are read twice: to count words, and to measure each text. Measures and form
pairs are small, and are written to the checkpoint folder for the passes that follow.
Of the trusted texts, up to about ``TRUSTED_TEXTS`` stand for the target, so that their
ids fit into every task and no text is moved to find them.

Null and empty texts have no words and fail. Without trusted texts all ratios are 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.session import shared_dir
from clickweave.sources.tables import table_path

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Rows of the hashed table of form pairs.
BUCKETS = 4096

#: Rows for words, for word pairs and for first letters in the hashed table of words, powers of two.
#: Most pairs occur once, which proves nothing, so that many share a row.
WORD_BUCKETS = (1 << 16, 1 << 13, 1 << 16)

FIRST_LETTERS = 3

#: Trusted texts that stand for the target, chosen by a hash of their ids; 8 bytes each in every task.
TRUSTED_TEXTS = 50_000

#: Added to every count, so that no feature is impossible.
SMOOTHING = 1.0

#: Pairs (and words) at ratio 0 that every text has besides its own; few pairs prove little.
PRIOR_PAIRS = 4

#: Mean log ratio from which a text is kept.
LEAST_RATIO = -0.25

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_list(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda word: word != "")


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur more than once: each such window adds
    the words up to the next one's start, at most its own.
    """
    placed = F.array_sort(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    again = bind(
        placed,
        lambda all_: F.filter(
            all_,
            lambda one, i: (F.get(all_, i - 1)["window"] == one["window"]) | (F.get(all_, i + 1)["window"] == one["window"]),
        ),
    )
    starts = F.array_sort(F.transform(again, lambda one: one["at"]))
    state = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
    covered = F.aggregate(
        starts,
        state,
        lambda s, at: F.struct((s["total"] + F.least(F.lit(WINDOW_WORDS), at - s["last"])).alias("total"), at.alias("last")),
        lambda s: s["total"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def form_pairs(text: Column) -> Column:
    """The distinct buckets of every word's form together with the form before it."""
    forms = text
    for run, short in ((r"\p{Ll}+", "a"), (r"\p{Lu}{2,}", "AA"), (r"\p{Nd}+", "0")):
        forms = F.regexp_replace(forms, run, short)
    pairs = bind(
        word_list(forms),
        lambda all_: F.transform(all_, lambda form, i: F.pmod(F.xxhash64(F.get(all_, i - 1), form), F.lit(BUCKETS)).cast("int")),
    )
    return F.array_distinct(pairs)


def word_buckets(before: Column, word: Column) -> list[Column]:
    """The buckets of a word in small letters, of its pair with the word before it, and of its first letters."""
    hashed = F.xxhash64(word), F.xxhash64(before, word), F.xxhash64(F.substring(word, 1, FIRST_LETTERS))
    starts = (sum(WORD_BUCKETS[:i]) for i in range(len(WORD_BUCKETS)))
    return [h.bitwiseAND(F.lit(size - 1).cast("bigint")) + F.lit(start).cast("bigint") for h, size, start in zip(hashed, WORD_BUCKETS, starts)]


def table_of(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(f"{r:.4g}" for r in ratios)), ",").cast("array<double>")


def word_ratio(words: Column, ratios: list[float]) -> Column:
    """The mean log ratio of a text's words."""
    table = table_of(ratios)

    def of_word(all_: Column) -> Callable[[Column, Column], Column]:
        return lambda word, i: sum((F.get(table, b) for b in word_buckets(F.get(all_, i - 1), word)), F.lit(0.0))

    each = bind(F.transform(words, F.lower), lambda all_: F.transform(all_, of_word(all_)))
    total = F.aggregate(each, F.lit(0.0), lambda total, one: total + one)
    return total / (len(WORD_BUCKETS) * (F.size(words) + PRIOR_PAIRS))


def measured(documents: DataFrame, word_ratios: list[float] | None = None) -> DataFrame:
    """Every row's ``doc_id``, counts, ``word_ratio`` (0 without ``word_ratios``) and ``pairs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = documents.select(
        "doc_id",
        word_list(text).alias("words"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        bind(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))).cast("bigint").alias("n_dup_lines"),
        form_pairs(text).alias("pairs"),
    )
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS), window)
    return split.withColumn("windows", F.when(F.size("words") > WINDOW_WORDS, windows).otherwise(F.array().cast("array<bigint>"))).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words(F.col("windows")).cast("bigint").alias("n_repeat_words"),
        (word_ratio(F.col("words"), word_ratios) if word_ratios else F.lit(0.0)).alias("word_ratio"),
        "pairs",
    )


def sample_of(trusted: DataFrame, limit: int = TRUSTED_TEXTS) -> DataFrame:
    """About ``limit`` of the ``doc_id`` values in ``trusted``, the same ones on any cluster; all if there are fewer."""
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    share = min(1.0, limit / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id", F.lit("trusted")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))


def marked(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``texts`` with 1 as ``trusted`` where ``trusted``, a ``sample_of`` ids, has their ``doc_id``, and 0 elsewhere."""
    known = F.broadcast(trusted.withColumn("trusted", F.lit(1)))
    return texts.join(known, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(0)))


def log_ratios(features: DataFrame, size: int) -> list[float]:
    """For each ``bucket``, the log of its probability in ``trusted`` texts over that in all.

    What is smoothed in has ratio 0, so that features no trusted text has count against a text.
    """
    raw, target = [0] * size, [0] * size
    for r in features.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("target")).collect():
        raw[r.bucket], target[r.bucket] = r.n, r.target
    if not sum(target):
        return [0.0] * size
    share = sum(target) / sum(raw)
    return [math.log((t / share + SMOOTHING) / (n + SMOOTHING)) for t, n in zip(target, raw)]


def word_log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """The log ratio of each of the ``word_buckets``, which count as often as they occur."""
    words = marked(documents.select("doc_id", "text"), trusted).select("trusted", word_list(F.lower("text")).alias("words"))
    before = F.concat(F.array(F.lit(None).cast("string")), "words")
    pairs = words.select("trusted", F.inline(F.arrays_zip(before.alias("before"), F.col("words").alias("word")))).toDF("trusted", "before", "word")
    buckets = F.explode(F.array(*word_buckets(F.col("before"), F.col("word"))))
    return log_ratios(pairs.where("word IS NOT NULL").select("trusted", buckets.alias("bucket")), sum(WORD_BUCKETS))


def judged(texts: DataFrame, ratios: list[float]) -> DataFrame:
    """Counts, mean log ratio and verdicts for every ``measured`` row; ``ratios`` are those of form pairs."""
    table = table_of(ratios)
    total = F.aggregate("pairs", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        texts.withColumn("log_ratio", F.least("word_ratio", total / (F.size("pairs") + PRIOR_PAIRS)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_RATIO))
        .drop("pairs", "word_ratio")
    )


def apply_rules(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts, mean log ratio and verdicts for every row; ``trusted`` holds the ``doc_id`` of good texts."""
    shared_dir(documents.sparkSession)
    trusted = sample_of(trusted).checkpoint()
    texts = measured(documents, word_log_ratios(documents, trusted)).checkpoint()
    forms = marked(texts.select("doc_id", "pairs"), trusted).select("trusted", F.explode("pairs").alias("bucket"))
    return judged(texts, log_ratios(forms, BUCKETS))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rules' verdict on every document; those labelled as good are the trusted ones."""
    documents, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return apply_rules(documents, labels.where("quality = 1"))
