"""Event-time windows over epoch integers.

Sliding windows are computed from panes: rows are first counted per key and
pane (a slice of width gcd(size, slide)), with map-side partial aggregation,
so a row is never copied ``size / slide`` times. Window counts are running sums
of what panes add and take away.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import window_start


def end_timestamp(epoch_end: Column | str, unit: str = "s") -> Column:
    """Epoch window end (seconds or milliseconds) as a timestamp."""
    c = F.col(epoch_end) if isinstance(epoch_end, str) else epoch_end
    return F.timestamp_millis(c) if unit == "ms" else F.timestamp_seconds(c)


def tumbling_end(epoch: Column | str, size: int) -> Column:
    """Exclusive end of the epoch-aligned tumbling window of ``size`` holding ``epoch``."""
    return window_start(epoch, size) + F.lit(size).cast("long")


def sliding_counts(
    rows: DataFrame,
    keys: Sequence[str],
    epoch: str,
    size: int,
    slide: int,
    count_name: str = "count",
    unit: str = "s",
    block: int | None = None,
) -> DataFrame:
    """Count rows per key in half-open sliding windows ``[end - size, end)``.

    ``rows`` holds one row per record (de-duplicate first). Windows are aligned
    to the epoch, ends are multiples of ``slide`` plus ``size``, and windows
    without rows give no row. Returns ``keys..., window_end (timestamp), count``.
    """
    pane = gcd(size, slide)
    counts = (
        rows.select(*keys, window_start(epoch, pane).alias("_t"))
        .groupBy(*keys, "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return window_counts(counts, keys, "_t", "_n", size, slide, count_name, unit, block=block)


def window_counts(
    counts: DataFrame,
    keys: Sequence[str],
    pane_col: str,
    n_col: str,
    size: int,
    slide: int,
    count_name: str,
    unit: str = "s",
    first_end: Column | None = None,
    block: int | None = None,
) -> DataFrame:
    """Window counts from pane counts, by what changes from one window to the next.

    A pane adds its count at the first window that holds it and takes it away after
    the last one. A running sum over these changes is the count of every window up
    to the next change. Changes are summed within time blocks, and a pane counts in
    each block that its windows start in, so a key's whole history, or a series
    without keys, never lies in one task.

    ``first_end``, when given, is a per-row lower bound on the window ends to keep.
    """
    step = F.lit(slide).cast("long")
    block = max(slide, (block or 8 * size) // slide * slide)
    p = F.col(pane_col).cast("long")
    low = p - F.lit(size) - F.pmod(p - F.lit(size), step) + step
    high = p - F.pmod(p, step)
    if first_end is not None:
        low = F.greatest(low, first_end - F.lit(size))
    blocks = F.sequence(F.floor(low / F.lit(block)), F.floor(high / F.lit(block)))
    spread = counts.where(low <= high).select(
        *keys, low.alias("_low"), (high + step).alias("_stop"), F.col(n_col).alias("_n"), F.explode(blocks).alias("_block")
    )
    edge = F.col("_block") * F.lit(block)
    change = F.explode(
        F.array(
            F.struct(F.greatest("_low", edge).alias("at"), F.col("_n").alias("n")),
            F.struct(F.least("_stop", edge + F.lit(block)).alias("at"), (-F.col("_n")).alias("n")),
        )
    )
    # A few bytes of panes become many windows, so tasks are not made fewer by the size of what is shuffled.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = spread.repartition(tasks, *keys, "_block").select(*keys, "_block", change.alias("_c"))
    changes = changes.groupBy(*keys, "_block", F.col("_c.at").alias("_at")).agg(F.sum("_c.n").alias("_n"))
    order = Window.partitionBy(*keys, "_block").orderBy("_at")
    running = changes.select(
        *keys, "_at", F.lead("_at").over(order).alias("_next"), F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(count_name)
    )
    starts = F.explode(F.sequence(F.col("_at"), F.col("_next") - step, step)).alias("_start")
    ended = running.where(F.col(count_name) > 0).select(*keys, starts, count_name)
    return ended.select(*keys, end_timestamp(F.col("_start") + F.lit(size), unit).alias("window_end"), count_name)


def tumbling_counts(
    rows: DataFrame, keys: Sequence[str], epoch: str, size: int, count_name: str, unit: str = "s"
) -> DataFrame:
    """Count rows per key in epoch-aligned tumbling windows of ``size``."""
    return (
        rows.select(*keys, tumbling_end(epoch, size).alias("_end"))
        .groupBy("_end", *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(end_timestamp("_end", unit).alias("window_end"), *keys, count_name)
    )
