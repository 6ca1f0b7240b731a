"""Per-row watermarks in arrival order, allowed lateness and late-data diversion.

A row's watermark is the largest event time among rows that arrived before
it, minus a disorder bound. That is a running maximum over the whole feed in
arrival order ``(ingest_ts, log_offset)``. It is computed without an
unpartitioned window over the events: rows are cut into buckets of
consecutive stream positions, each bucket's maximum goes into a small table
(one row per bucket), the prefix maxima of that table give each bucket's
carried-in maximum, and the rest is a running maximum inside each bucket.

Within a feed, ``ingest_ts`` never decreases as ``log_offset`` grows, so
position buckets follow arrival order. A bucket holds at most its width in
records however bursty the arrivals, so a burst never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stream positions per arrival bucket: the most records one task orders.
OFFSETS_PER_BUCKET = 1 << 18


def offset_bucket(offsets_per_bucket: int = OFFSETS_PER_BUCKET, offset: str = "log_offset") -> Column:
    """Arrival bucket of a record: its stream position divided into fixed-width ranges."""
    return F.floor(F.col(offset) / F.lit(offsets_per_bucket)).cast("long")


def arrival_watermarks(
    rows: DataFrame, epoch: str, delay: int, offsets_per_bucket: int = OFFSETS_PER_BUCKET
) -> DataFrame:
    """Add ``watermark_epoch``: max ``epoch`` of earlier arrivals minus ``delay``.

    ``rows`` holds one row per record with ``ingest_ts``, ``log_offset`` and
    ``epoch`` (seconds). The first arrival has a NULL watermark. Rows with
    equal ``(ingest_ts, log_offset)`` must not occur (de-duplicate first).
    """
    tagged = rows.withColumn("_abucket", offset_bucket(offsets_per_bucket))
    maxima = tagged.groupBy("_abucket").agg(F.max(epoch).alias("_bmax"))
    # One row per arrival bucket: small and bounded by the arrival time span.
    earlier = Window.orderBy("_abucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_abucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_abucket").orderBy("ingest_ts", "log_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = tagged.withColumn("_local", F.max(epoch).over(inside))
    out = local.join(carried, "_abucket")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return out.withColumn("watermark_epoch", best - F.lit(delay)).drop("_abucket", "_local", "_carry")
