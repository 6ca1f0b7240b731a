"""Small sinks: console printing and a name-keyed upsert per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickweave.plans.people import latest_age_per_name


def print_stream(stream: DataFrame, label: str | None = None, mode: str = "append"):
    """Print a result stream to the console, optionally under ``label``."""
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if label:
        writer = writer.queryName(label)
    return writer.start()


def name_upsert_batches(write: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: reduce a micro-batch of person events to the latest
    age per name (by arrival) and hand it to ``write`` (for example
    :func:`clickweave.sources.jdbc.upsert_jdbc`). Batches arrive in order, so
    applying them one by one leaves the same table as one pass over all input.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(latest_age_per_name(batch.select("log_offset", "ingest_ts", "name", "age")))

    return handle
