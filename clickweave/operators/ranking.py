"""Top-N per group and leaderboard texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.time import utc_text


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..min(n, rows)`` per group by ``order``.

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def leaderboard(
    ranked: DataFrame,
    window_col: str,
    rank_col: str,
    key_col: str,
    count_col: str,
    header: str = "window end: ",
    label: str = "url",
) -> DataFrame:
    """One text per window: a header line with the window end (UTC), then one
    ``No<rank>: <label>=<key> count=<count>`` line per rank, joined by newlines.

    Each window holds at most N ranked rows, so the per-window list is bounded.
    """
    line = F.concat(
        F.lit("No"), F.col(rank_col).cast("string"),
        F.lit(f": {label}="), F.col(key_col).cast("string"),
        F.lit(" count="), F.col(count_col).cast("string"),
    )
    grouped = ranked.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines")
    )
    report = F.array_join(
        F.concat(
            F.array(F.concat(F.lit(header), utc_text(window_col))),
            F.transform("_lines", lambda x: x["l"]),
        ),
        "\n",
    )
    return grouped.select(window_col, report.alias("report"))
