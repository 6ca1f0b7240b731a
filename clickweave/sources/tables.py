"""Reading the feeds from Parquet, and dropping repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a feed or lookup with its fixed schema, keeping only ``columns``.

    Selecting early lets the scan read just those columns.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def once_per_offset(df: DataFrame) -> DataFrame:
    """Keep one row per ``log_offset``: a repeated delivery is an identical copy.

    ``df`` holds ``log_offset`` and columns derived from the record alone, so
    copies agree on every column and a distinct over all of them keeps one row
    per offset. Unlike keeping the first row per offset, a distinct runs as a
    hash aggregate with map-side combine (string columns included), and a
    partitioning on any of its columns already satisfies it.
    """
    return df.distinct()
