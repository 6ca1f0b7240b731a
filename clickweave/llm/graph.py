"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.spread import join_spread
from clickweave.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is its smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then its
    smaller neighbours too, until all nodes hang on their component directly. Rounds
    grow with the logarithm of the largest component; edges that name the components
    already take none. A node with very many neighbours costs one row for each; these
    are spread over tasks, and no row holds a list of them. Edges with a null end are
    ignored.
    """
    shared_dir(edges.sparkSession)
    hangs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    hangs, size, unsettled = _kept(hangs)
    least, count = F.min("b").alias("low"), F.count("*").alias("n")
    while unsettled:
        # What is used more than once is kept, else every use computes all that came before it again.
        both = hangs.union(hangs.select("b", "a"))
        lows = both.groupBy("a").agg(least, count).select("a", F.least("a", "low").alias("low"), "n").checkpoint()
        larger = join_spread(both, lows, ["a"], "b", 2 * size).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        lows = larger.groupBy("a").agg(least, count).checkpoint()
        after = join_spread(larger, lows, ["a"], "b", 2 * size).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        hangs, size, unsettled = _kept(after.union(lows.select("a", "low")).distinct())
    roots = hangs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hangs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _kept(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """The edges, written to the shared checkpoint folder, their number, and how many nodes don't hang on a root alone."""
    edges = edges.checkpoint()
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    unsettled = F.count_if((F.col("ups") > 1) | (F.col("ups") > F.col("least")))
    return edges, *nodes.agg(F.coalesce(F.sum("ups"), F.lit(0)), unsettled).first()
