"""A join that deals the rows of frequent keys over tasks gives what a plain join gives."""

import pytest
from pyspark.sql import functions as F

from clickweave.llm.graph import components
from clickweave.llm.spread import join_spread


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_keys_lose_nothing(spark, how):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 2000).alias("k"), F.col("id").alias("v"))
    rows = rows.union(spark.createDataFrame([(None, 1), (-1, None), (-1, None)], "k long, v long"))
    each = rows.where("k IS NULL OR k < 1500").groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("most"))
    found = join_spread(rows, each, ["k"], "v", rows.count(), how)
    expected = rows.join(each.drop("n"), ["k"], how)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_components_around_hubs(spark):
    # The smallest, the largest and a middle node have thousands of neighbours each; two chains stay apart.
    ends = [(0, n) for n in range(10, 2000)] + [(9999, n) for n in range(3000, 5000)] + [(6000, n) for n in range(5001, 7000)]
    ends += [(1500, 9999), (8000, 8001), (8001, 8002), (None, 3), (4, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(ends, "a long, b long")).collect()}
    expected = {n: 0 for pair in ends[:3990] for n in pair} | {n: 5001 for pair in ends[3990:5989] for n in pair} | {8000: 8000, 8001: 8000, 8002: 8000}
    assert found == expected
