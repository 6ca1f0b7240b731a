"""Positions inside linked segments of a key's ordered events, split by bucket.

Consecutive events of a key are *linked* when a caller-given predicate holds
between them (for example "less than 15 s apart"); a segment is a maximal run
of linked events. Each event gets its previous and next event and its
1-based position in its segment.

A key's events are cut into event-time buckets so a hot key spreads over
many tasks. Inside a bucket, a window gives local neighbours, local breaks
and local positions. A small summary per (key, bucket) - first and last
event, row count, last local break - is scanned in bucket order to find each
bucket's neighbouring events and the position carried in from the buckets
before it. Events further apart than ``reach`` are never linked, so only buckets
with an event that near to one of their edges can continue a segment, and only
these are in the summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Bucket of seed rows: before every real bucket.
SEED_BUCKET = -(1 << 62)

Link = Callable[[Column, Column], Column]


def segment_positions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    link: Link,
    bucket_seconds: int,
    reach: int,
    epoch: str = "event_time",
    identity: Sequence[str] = ("log_offset",),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add ``_prev`` and ``_next`` (structs of ``fields``, NULL if there is none within ``reach`` seconds
    in another bucket), ``_linked`` (this event links to ``_prev``) and ``_pos`` (position in segment).

    ``order`` must be unique per event and start with ``epoch``; ``fields`` must
    contain every column ``link`` reads. Repeated deliveries (equal
    ``identity`` columns) are removed inside each bucket.

    ``seed`` optionally gives, per key, the event just before ``df`` begins
    (columns of ``df`` plus ``_seed_pos``, its known position): positions then
    continue from it, so a long sequence can be processed in consecutive
    slices. Seed rows are not returned.
    """
    rows = df.withColumn(BUCKET, F.floor(F.col(epoch) / F.lit(bucket_seconds)).cast("long"))
    rows = rows.withColumn("_seed_pos", F.lit(None).cast("long"))
    if seed is not None:
        rows = rows.unionByName(
            seed.select(*df.columns, F.col("_seed_pos").cast("long")).withColumn(BUCKET, F.lit(SEED_BUCKET))
        )
    rows = rows.repartition(key, BUCKET).dropDuplicates([key, BUCKET, *identity])
    me = F.struct(*fields)
    ordkey = F.struct(*order)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*",
        me.alias("_r"),
        F.lag(me).over(w).alias("_lp"),
        F.lead(me).over(w).alias("_ln"),
        F.row_number().over(w).alias("_rn"),
    )
    rows = rows.withColumn(
        "_ibrk", F.col("_lp").isNotNull() & ~F.coalesce(link(F.col("_lp"), F.col("_r")), F.lit(False))
    )
    rows = rows.withColumn("_ibrk_rn", F.max(F.when(F.col("_ibrk"), F.col("_rn"))).over(running))

    summary = rows.groupBy(key, BUCKET).agg(
        F.min_by("_r", ordkey).alias("_first"),
        F.max_by("_r", ordkey).alias("_last"),
        F.sum(F.coalesce(F.col("_seed_pos"), F.lit(1))).alias("_n"),
        F.max(F.when(F.col("_ibrk"), F.col("_rn"))).alias("_last_ibrk"),
    )
    into = lambda event: F.pmod(F.col(f"{event}.{epoch}"), F.lit(bucket_seconds))
    near = (into("_first") <= reach) | (F.lit(bucket_seconds) - into("_last") <= reach)
    summary = summary.where(near | (F.col(BUCKET) == F.lit(SEED_BUCKET)))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    wb_run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = summary.select(
        "*", F.lag("_last").over(wb).alias("_pl"), F.lead("_first").over(wb).alias("_nf")
    )
    s = s.withColumn("_flink", F.coalesce(link(F.col("_pl"), F.col("_first")), F.lit(False)))
    reset = (~F.col("_flink")) | F.col("_last_ibrk").isNotNull()
    tail = F.when(F.col("_last_ibrk").isNotNull(), F.col("_n") - F.col("_last_ibrk") + 1).otherwise(F.col("_n"))
    s = s.withColumn("_grp", F.sum(reset.cast("long")).over(wb_run)).withColumn("_v", tail)
    s = s.withColumn(
        "_cend",
        F.sum("_v").over(Window.partitionBy(key, "_grp").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)),
    )
    s = s.select(key, BUCKET, "_pl", "_nf", "_flink", F.lag("_cend").over(wb).alias("_carry"))

    out = rows.join(s, [key, BUCKET], "left").where(F.col(BUCKET) != F.lit(SEED_BUCKET))
    out = out.withColumn("_flink", F.coalesce("_flink", F.lit(False)))
    first_row = F.col("_rn") == 1
    pos = F.when(
        F.col("_ibrk_rn").isNull(),
        F.when(F.col("_flink"), F.coalesce(F.col("_carry"), F.lit(0))).otherwise(F.lit(0)) + F.col("_rn"),
    ).otherwise(F.col("_rn") - F.col("_ibrk_rn") + 1)
    return out.select(
        *[c for c in df.columns],
        F.when(first_row, F.col("_pl")).otherwise(F.col("_lp")).alias("_prev"),
        F.coalesce(F.col("_ln"), F.col("_nf")).alias("_next"),
        F.when(first_row, F.col("_flink")).otherwise(~F.col("_ibrk")).alias("_linked"),
        pos.cast("long").alias("_pos"),
    )


def idle_reset_counts(
    events: DataFrame,
    key: str,
    idle_seconds: int = 15,
    bucket_seconds: int = 600,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Running count per key that restarts when the gap to the key's previous
    event is ``idle_seconds`` or more. One row per event: key, log_offset,
    event_time, running_count. ``seed`` (key, log_offset, event_time,
    _seed_pos) continues the counts of an earlier slice.
    """
    def link(prev: Column, cur: Column) -> Column:
        return cur["event_time"] - prev["event_time"] < idle_seconds

    pos = segment_positions(
        events.select(key, "log_offset", "event_time"),
        key,
        ["event_time", "log_offset"],
        ["event_time", "log_offset"],
        link,
        bucket_seconds,
        idle_seconds,
        seed=seed,
    )
    return pos.select(key, "log_offset", "event_time", F.col("_pos").alias("running_count"))
