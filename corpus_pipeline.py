"""The corpus pipeline: raw documents to token ids for training.

Each stage takes what the one before it kept, as a table, and returns the documents
that it keeps, with their columns. The last one returns their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import byte_pairs, decontamination, near_duplicates, personal_data, quality_model
from clickweave.session import workspace
from clickweave.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    model = quality_model.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality_model.keep_good(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.keep_clean(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_documents(docs)
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.char_length("text").cast(kind))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id, token_ids``."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each writes its table to the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = workspace(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
