"""Near-duplicate documents: groups of texts that share most of their five-word shingles.

1. Every text gets a signature: for each of ``COORDINATES`` hash functions, the
   smallest value over its shingles. Texts with equal shingle sets are one from here on.
2. An inverted index posts the texts under each coordinate's value. Two texts as
   alike as ``SIMILARITY`` agree in at least ``LEAST_MATCHES`` coordinates (all but
   about 3 in 100,000 pairs at the limit itself, fewer above it). So a text with
   fewer posted collisions has no partner, and two partners share one of the
   *rarest* values of each: only this prefix of a text's posting lists is merged,
   and the long lists of common passages are skipped.
3. Texts that share a prefix value, directly or through others, form a family. In
   each family the links are confirmed on the full shingle sets, from one text to all
   that are not linked yet. What is linked needs no further comparison, so a family
   of thousands of copies takes about one pass over it.

Families beyond ``BLOCK_SHINGLES`` are cut into blocks, and every pair of blocks is
compared by a task of its own; nothing is capped.

Texts without words are linked to nothing. Repeated rows are copies of each other.
Rows without a ``doc_id`` can be copies of others but name no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import words
from clickweave.llm.graph import components
from clickweave.llm.spread import join_spread
from clickweave.session import shared_dir
from clickweave.sources.tables import table_path

SHINGLE_WORDS = 5
COORDINATES = 32
LEAST_MATCHES = 12

#: Texts are linked if 100 * (shingles in both) >= SIMILARITY * (shingles in either).
SIMILARITY = 75

#: Shingles of a family that one task compares.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The distinct shingle hashes of each text, in runs of rows with the first row's number."""
    for piece in words.pieces(column):
        data = words.lower(piece.data)
        found = words.split(data, piece.offsets)
        shingles, bounds = words.windows(words.hashes(data, found.starts, found.ends), found.bounds, SHINGLE_WORDS)
        yield piece.first, [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            flat = np.concatenate(sets)
            signature = np.zeros((len(sets), COORDINATES), np.uint64)
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                at = (np.cumsum(sizes) - sizes)[full]
                for k, factor in enumerate(_FACTORS):
                    signature[full, k] = words.mix(np.minimum.reduceat(flat * factor, at) + np.uint64(k))
                digest[full, 0] = np.add.reduceat(words.mix(flat), at)
                digest[full, 1] = np.bitwise_xor.reduceat(words.mix(flat + np.uint64(1)), at)
            flat_signature = pa.array(signature[full].ravel().view(np.int64))
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sets)),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[:, 0].view(np.int64)),
                    pa.array(digest[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat_signature),
                ],
                ["doc_id", "n_shingles", "digest", "digest2", "signature"],
            )


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, the size and two digests of the shingle set, and its signature (empty without words)."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _sign, f"doc_id {kind}, n_shingles bigint, digest bigint, digest2 bigint, signature array<bigint>"
    )


def families(texts: DataFrame) -> DataFrame:
    """``node, component``: texts (``doc_id, signature``) that may be linked, by family."""
    postings = texts.select("doc_id", F.explode("signature").alias("value")).repartition("value")
    frequency = postings.groupBy("value").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first")).where("texts > 1")
    colliding = postings.join(frequency.drop("first"), "value").groupBy("doc_id")
    lists = colliding.agg(F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("lists"))
    lists = lists.where(F.size("lists") >= LEAST_MATCHES)
    prefix = lists.select("doc_id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - LEAST_MATCHES + 1)).alias("list"))
    prefix = prefix.select("doc_id", F.col("list.value").alias("value"))
    first = prefix.groupBy("value").agg(F.min("doc_id").alias("first"))
    return components(prefix.join(first, "value").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set, the number of one set of its group: groups are what links connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    flat = np.concatenate([flat[bounds[i] : bounds[i + 1]] for i in order])
    left, size = order, np.diff(bounds)[order]
    own_shingles = {int(i): part for i, part in zip(order, np.split(flat, np.cumsum(size)[:-1]))}
    root, marked = np.arange(len(sets)), np.zeros(flat.max() + 1, bool)
    while len(left):
        group = int(left[0])
        reached, left, flat, size = [group], left[1:], flat[size[0] :], size[1:]
        while reached and len(left):
            own = own_shingles[reached.pop()]
            low = np.searchsorted(size, SIMILARITY * len(own) / 100)
            high = np.searchsorted(size, 100 * len(own) / SIMILARITY, "right")
            if low == high:
                continue
            ends = np.cumsum(size)
            start = ends[low] - size[low]
            marked[own] = True
            common = np.add.reduceat(marked[flat[start : ends[high - 1]]], ends[low:high] - size[low:high] - start, dtype=np.int64)
            marked[own] = False
            hit = np.zeros(len(left), bool)
            hit[low:high] = 100 * common >= SIMILARITY * (size[low:high] + len(own) - common)
            if hit.any():
                root[left[hit]] = group
                reached += left[hit].tolist()
                flat, left, size = flat[np.repeat(~hit, size)], left[~hit], size[~hit]
    return root


def _link(group: pa.Table) -> pa.Table:
    column = group["text"].combine_chunks()
    sets = [s for _, part in shingle_sets(column) for s in part]
    ids = group["doc_id"]
    order = pc.sort_indices(ids).to_numpy()
    _, first, own = np.unique(linked(sets)[order], return_index=True, return_inverse=True)
    return pa.table({"a": ids.take(pa.array(order)), "b": ids.take(pa.array(order[first[own]]))})


def links(documents: DataFrame, texts: DataFrame, family: DataFrame) -> DataFrame:
    """``a, b``: all texts of a family that are alike with the smallest of them, confirmed on full shingle sets."""
    members = family.join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.select(F.col("node").alias("doc_id"), "component", "blocks", "own").distinct()
    found = documents.select("doc_id", "text").join(members.hint("shuffle_hash"), "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    units = found.select("doc_id", "text", "component", "own", other)
    units = units.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return units.select("doc_id", "text", "component", "low", "high").groupBy("component", "low", "high").applyInArrow(_link, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id, n_shingles``, the smallest ``doc_id`` of its group, and whether it is that one."""
    shared_dir(documents.sparkSession)
    signed = signatures(documents).checkpoint()
    full = signed.where("n_shingles > 0")
    key = ["digest", "digest2", "n_shingles"]
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "signature"))
    texts = full.groupBy(*key).agg(F.min(named).alias("least"), F.count("*").alias("n")).select(*key, "n", "least.*")
    texts = texts.where("doc_id is not null").checkpoint()
    found = components(links(documents, texts, families(texts)))
    groups = texts.select(*key, "n", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = groups.select(*key, "n", F.coalesce("component", "doc_id").alias("component"))
    copies = texts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grouped = join_spread(full.select("doc_id", *key), groups, key, "doc_id", copies, "left")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.lit(None).alias("component"))
    return grouped.select("doc_id", "n_shingles", "component").union(alone).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.col("component").isNull()).alias("kept"),
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, that are the first of their group; repeated rows once."""
    extra = near_duplicates(documents).where("not kept").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns).dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
