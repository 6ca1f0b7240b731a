"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One task gets about one in ``SHARES`` of the rows of a key that has more than that.
SHARES = 1000


def join_spread(rows: DataFrame, each: DataFrame, keys: list[str], by: str, total: int, how: str = "inner") -> DataFrame:
    """``rows.join(each, keys, how)``, with the rows of a frequent key dealt over tasks by the hash of column ``by``.

    ``each`` has one row for each key, and its column ``n`` says how many of the ``total`` rows have that key.
    Fewer than ``SHARES`` keys can be frequent, so every task gets to know them, and their rows in ``each``
    are copied fewer than ``2 * SHARES`` times in all. The result has no column ``n``.
    """
    share = max(1, -(-total // SHARES))
    parts = F.ceil(F.col("n") / F.lit(share)).cast("int")
    frequent = each.where(F.col("n") > share).select(*keys, parts.alias("_parts"))
    part = F.pmod(F.xxhash64(by), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn("_part", part).drop("_parts")
    copies = each.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
