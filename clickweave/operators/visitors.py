"""Unique-visitor counts per window: exact, bit-map, sketch and running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.hashing import VISITOR_MAP_BITS, visitor_position
from clickweave.operators.lateness import OFFSETS_PER_BUCKET, offset_bucket
from clickweave.operators.prefix import bucketed_row_number


def exact_visitors(views: DataFrame, window_col: str = "_end") -> DataFrame:
    """Distinct ``user_id`` per window. Repeated deliveries cannot change it."""
    return views.groupBy(window_col).agg(F.count_distinct("user_id").alias("uv_count"))


def bitmap_visitors(views: DataFrame, window_col: str = "_end", cap: int = VISITOR_MAP_BITS) -> DataFrame:
    """Distinct visitor-map positions per window, in bounded memory.

    Positions are gathered into Spark's 32,768-bit bitmap chunks per window and
    chunk number; partial bitmaps are OR-ed map-side, so the state per window
    is at most ``cap`` bits however many visitors there are.
    """
    pos = visitor_position("user_id", cap)
    chunks = (
        views.select(window_col, pos.alias("_pos"))
        .groupBy(window_col, F.bitmap_bucket_number("_pos").alias("_chunk"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_pos"))).alias("_bits"))
    )
    return chunks.groupBy(window_col).agg(F.sum("_bits").cast("long").alias("uv_estimate"))


def approx_visitors(views: DataFrame, window_col: str = "_end", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per window.

    ``rsd = 0.01`` uses 2^14 registers (about 16 KB per window), fixed however
    many visitors arrive.
    """
    return views.groupBy(window_col).agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("uv_approx")
    )


def running_visitors(
    views: DataFrame, window_col: str = "_end", offsets_per_bucket: int = OFFSETS_PER_BUCKET
) -> DataFrame:
    """One row per (window, visitor) at the visitor's first arrival in the window,
    numbered 1..n in arrival order ``(ingest_ts, log_offset)``.

    First arrivals are found by aggregation (combined map-side, so a busy
    visitor costs one row per task). The numbering is a prefix count split by
    buckets of stream positions (which follow arrival order), so no single
    task sorts more than one bucket's first arrivals, even in a busy window.
    """
    first = views.groupBy(window_col, "user_id").agg(
        F.min(F.struct("ingest_ts", "log_offset")).alias("_first")
    )
    first = first.select(
        window_col,
        "user_id",
        F.col("_first.ingest_ts").alias("_ingest"),
        F.col("_first.log_offset").alias("first_offset"),
        offset_bucket(offsets_per_bucket, "_first.log_offset").alias("_abucket"),
    )
    return bucketed_row_number(
        first, [window_col], [F.col("_ingest"), F.col("first_offset")], "_abucket", "running_uv"
    )
