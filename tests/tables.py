"""Writing small invented feed tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clickweave.sources.schemas import schema_of

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def arrival(i: int) -> dt.datetime:
    """Arrival time of the i-th record: one millisecond apart."""
    return EPOCH + dt.timedelta(milliseconds=i)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows (in schema order) as ``<root>/<name>.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def feed_rows(rows: list[tuple], start: int = 0) -> list[tuple]:
    """Prefix rows with log_offset and ingest_ts in listed order."""
    return [(start + i, arrival(start + i), *r) for i, r in enumerate(rows)]
