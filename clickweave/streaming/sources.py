"""Streaming readers of the feeds: files landing in a folder, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.sources.schemas import FEED_SCHEMAS


def feed_stream(spark: SparkSession, path: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``feed`` arriving under ``path`` with its fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def topic_feed(topic: DataFrame, feed: str) -> DataFrame:
    """The records of ``feed`` in a topic's messages (``clickweave.sources.kafka.topic_stream``).

    A message's value is a log line as it is, or a JSON object with the feed's other fields.
    Position and arrival time are the topic's.
    """
    place = ["log_partition", "log_offset", "ingest_ts"]
    if feed == "access_lines":
        return topic.select(*place, F.col("value").alias("line"))
    fields = T.StructType([f for f in FEED_SCHEMAS[feed] if f.name not in place])
    return topic.select(*place, F.from_json("value", fields).alias("_fields")).select(*place, "_fields.*")
