"""Lookup snapshots: the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the largest ``order``; a later duplicate wins.

    Uses ``max_by`` so the reduction is combined map-side and never depends on
    the read order of the table.
    """
    ordkey = F.struct(*order)
    best = F.max_by(F.struct(*keep), ordkey)
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])
