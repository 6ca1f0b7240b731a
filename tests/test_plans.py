"""Physical-plan checks: no Python UDFs, no Cartesian products, pushed filters, pruned scans."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators.windows import sliding_counts
from clickweave.plans import enrich, login, marketing, orders, people, traffic

BATCH = [
    traffic.pv_hourly, traffic.uv_hourly, traffic.uv_bitmap, traffic.uv_running, traffic.hot_pages_topn,
    traffic.hot_items_topn, traffic.allowed_lateness_counts, marketing.marketing_total_sliding,
    marketing.ad_clicks_by_province, login.login_fail_runs, orders.order_paid, orders.tx_reconcile,
    orders.tx_interval_join, people.ttl_running_count, enrich.broadcast_enrich,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_or_cartesian(spark, sf001, query):
    p = plan(query(spark, sf001))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in p


@pytest.mark.parametrize("query", [q for q in BATCH if q is not traffic.allowed_lateness_counts])
def test_no_single_partition_exchange(spark, sf001, query):
    assert "SinglePartition" not in plan(query(spark, sf001))


def test_filter_reaches_scan(spark, sf001):
    p = plan(traffic.filter_page_views(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in p
    assert "ingest_ts" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_sequence_operators_shuffle_once(spark, sf001):
    for q in (login.login_fail_pairs, login.login_fail_runs, orders.order_paid, marketing.ad_click_cap):
        assert plan(q(spark, sf001)).count("Exchange") == 1


def test_top_n_limits_before_shuffle(spark, sf001):
    p = plan(traffic.hot_pages_topn(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_sliding_counts_use_panes(spark, sf001):
    # Rows are counted per pane before the expansion to windows, never copied per window.
    p = plan(marketing.marketing_total_sliding(spark, sf001))
    assert "Expand" not in p and "Generate explode" in p


def test_window_counts_are_spread_over_all_tasks(spark):
    rows = spark.range(400).select("id", (F.col("id") * 60).alias("at"))
    counts = sliding_counts(rows, ["id"], "at", 3600, 300)
    assert counts.select(F.spark_partition_id()).distinct().count() > 1
