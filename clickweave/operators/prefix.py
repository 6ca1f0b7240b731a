"""Prefix computations that stay parallel when one group is huge.

A row number or running total over a whole group would put that group in one
task. Here the group is cut into buckets that follow the order (for example
an arrival-time bucket): each bucket is numbered locally, the per-bucket
counts (one small row per bucket) are summed in order, and the sum of the
earlier buckets is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: str,
    out: str,
) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order``, computed per bucket.

    ``bucket`` must not decrease along ``order`` within a group.
    """
    keys = [*group, bucket]
    local = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base"))
    return (
        local.join(offsets, keys)
        .withColumn(out, (F.col("_rn") + F.col("_base")).cast("long"))
        .drop("_rn", "_base", bucket)
    )
