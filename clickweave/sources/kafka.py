"""Kafka topics: read string messages, publish raw lines.

The Kafka connector jar (``spark-sql-kafka``) must be on the classpath for
the ``kafka`` format; the projections below are the same whatever the
transport, and are what the file-folder stand-in uses too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to ``topic``; rows are ``log_partition, log_offset, ingest_ts, value`` (value as string).

    Offsets count within a partition, so a message's key is both columns.

    Reader progress is kept by the query's checkpoint, so a restart resumes
    where the last committed micro-batch ended.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"),
    )


def line_records(lines: DataFrame) -> DataFrame:
    """One message per distinct log line: key is the log_offset in decimal, value the line as is."""
    once = lines.select("log_offset", "line").dropDuplicates(["log_offset"])
    return once.select(F.col("log_offset").cast("string").alias("key"), F.col("line").alias("value"))


def publish(records: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write ``key, value`` records to ``topic`` from every task (a distributed sink)."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
