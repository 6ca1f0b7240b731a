"""Ordered-sequence operators per key: consecutive runs, followed-by, daily cap.

Each key's events are ordered by ``(ts, log_offset)``. A plain window per key
would send a hot key (one attacked account, one busy age group) to a single
task, so the operators split every key into event-time buckets:

* **Halo buckets** (runs, followed-by): a match spans at most ``within``
  seconds, so copying the rows that lie within ``within`` of a bucket edge
  into the neighbouring bucket makes every bucket self-contained. Copies are
  marked and never produce output themselves.
* **Rank limits** (daily cap): only the first ``limit + 1`` clicks of a group
  matter, and Spark's partial group limit cuts each group to that many rows
  per task before the shuffle.

Repeated deliveries are removed after the shuffle, inside each bucket: copies
agree on every column, so they land in the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import utc8_day, window_start

BUCKET = "_bucket"
HALO = "_halo"


def halo_buckets(
    df: DataFrame, epoch: str, width: int, reach: int, forward: bool = False, eligible: Column | None = None
) -> DataFrame:
    """Assign each row its bucket ``floor(epoch / width)`` and copy edge rows.

    Backward reach (default): rows at most ``reach`` before the next bucket's
    start also go to the next bucket. Forward reach: rows less than ``reach``
    after their bucket's start also go to the previous bucket. ``eligible``
    limits which rows are copied. ``width`` must be at least ``reach``.
    """
    if width < reach:
        raise ValueError("bucket width must cover the reach")
    e = F.col(epoch)
    b = F.floor(e / F.lit(width)).cast("long")
    start = window_start(e, width)
    if forward:
        near, other = (e - start) < F.lit(reach), b - 1
    else:
        near, other = e >= start + F.lit(width - reach), b + 1
    if eligible is not None:
        near = near & eligible
    buckets = F.when(near, F.array(b, other)).otherwise(F.array(b))
    out = df.withColumn(BUCKET, F.explode(buckets))
    return out.withColumn(HALO, F.col(BUCKET) != b)


def _by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by (keys, bucket) and drop repeated deliveries there."""
    return df.repartition(*keys, BUCKET).dropDuplicates([*keys, BUCKET, "log_offset"])


def consecutive_runs(
    events: DataFrame,
    key: str,
    hit: Column,
    n: int,
    within: int,
    inclusive: bool,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Every ``n`` adjacent hits of a key whose span is within ``within`` seconds.

    ``events`` has ``key``, ``log_offset`` and ``event_time`` (epoch seconds).
    Any non-hit between two hits breaks a run; matches overlap. The span test
    is ``last - first <= within`` when ``inclusive``, else ``< within``.
    Returns ``key, first_offset, first_fail_ts, last_offset, last_fail_ts``.
    """
    rows = events.select(key, "log_offset", "event_time", hit.alias("_hit"))
    rows = _by_bucket(halo_buckets(rows, "event_time", max(bucket_seconds, within), within), [key])
    w = Window.partitionBy(key, BUCKET).orderBy("event_time", "log_offset")
    frame = w.rowsBetween(-(n - 1), 0)
    first = F.lag(F.struct("event_time", "log_offset"), n - 1).over(w)
    span = F.col("event_time") - F.col("_first.event_time")
    close = span <= within if inclusive else span < within
    tagged = rows.select(
        key, "log_offset", "event_time", HALO, "_hit",
        F.sum(F.col("_hit").cast("int")).over(frame).alias("_hits"),
        first.alias("_first"),
    )
    found = tagged.where(~F.col(HALO) & F.col("_hit") & (F.col("_hits") == n) & close)
    return found.select(
        key,
        F.col("_first.log_offset").alias("first_offset"),
        F.timestamp_seconds(F.col("_first.event_time")).alias("first_fail_ts"),
        F.col("log_offset").alias("last_offset"),
        F.timestamp_seconds("event_time").alias("last_fail_ts"),
    )


def first_following(
    events: DataFrame,
    key: str,
    is_start: Column,
    is_close: Column,
    within: int,
    bucket_seconds: int = 3600,
    carry: Sequence[str] = (),
) -> DataFrame:
    """For each start row, the first close row of the same key after it.

    Only a close less than ``within`` seconds after the start can matter, so
    buckets need a forward reach of ``within`` and only close rows are copied.
    Returns start rows with ``start_offset, start_epoch, close_offset,
    close_epoch, closed`` where ``closed`` means ``close - start < within``,
    plus ``close_<c>`` for each column ``c`` of ``carry`` taken from the close row.
    """
    rows = events.select(
        key, "log_offset", "event_time", *carry,
        is_start.alias("_start"), is_close.alias("_close"),
    ).where(F.col("_start") | F.col("_close"))
    rows = halo_buckets(
        rows, "event_time", max(bucket_seconds, within), within, forward=True, eligible=F.col("_close")
    )
    rows = _by_bucket(rows, [key])
    later = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col("event_time").desc(), F.col("log_offset").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nxt = F.last(F.when(F.col("_close"), F.struct("event_time", "log_offset", *carry)), ignorenulls=True).over(later)
    tagged = rows.select(key, "log_offset", "event_time", "_start", HALO, nxt.alias("_next"))
    starts = tagged.where(F.col("_start") & ~F.col(HALO))
    return starts.select(
        key,
        F.col("log_offset").alias("start_offset"),
        F.col("event_time").alias("start_epoch"),
        F.col("_next.log_offset").alias("close_offset"),
        F.col("_next.event_time").alias("close_epoch"),
        F.coalesce(F.col("_next.event_time") - F.col("event_time") < within, F.lit(False)).alias("closed"),
        *[F.col(f"_next.{c}").alias(f"close_{c}") for c in carry],
    )


def daily_click_rank(clicks: DataFrame, limit: int) -> DataFrame:
    """Number each (user_id, ad_id, UTC+8 day) group's clicks by ``(ts, log_offset)``,
    keeping ranks up to ``limit + 1``: the passing clicks and the one that warns.

    Adds ``click_day`` and ``click_rank``. Repeated deliveries share a rank and
    are removed after the rank, inside the group's partition.
    """
    keys = ["user_id", "ad_id", "click_day"]
    rows = clicks.withColumn("click_day", utc8_day("event_time"))
    w = Window.partitionBy(*keys).orderBy("event_time", "log_offset")
    ranked = rows.withColumn("click_rank", F.dense_rank().over(w)).where(F.col("click_rank") <= limit + 1)
    return ranked.dropDuplicates([*keys, "log_offset"])
