"""Laws between queries on the real tables."""

from pyspark.sql import functions as F

from clickweave.plans import marketing, orders, traffic
from clickweave.sources.tables import read_table


def test_salted_partials_sum_to_hourly(spark, sf001):
    parts = traffic.pv_salted_partials(spark, sf001)
    assert parts.groupBy("window_end").count().agg(F.max("count")).first()[0] <= 10
    summed = {r.window_end: r.pv_count for r in traffic.pv_from_partials(parts).collect()}
    assert summed == {r.window_end: r.pv_count for r in traffic.pv_hourly(spark, sf001).collect()}


def test_bitmap_never_exceeds_exact(spark, sf001):
    joined = traffic.uv_bitmap(spark, sf001).join(traffic.uv_hourly(spark, sf001), "window_end")
    assert joined.where(F.col("uv_estimate") > F.col("uv_count")).count() == 0


def test_approx_visitors_within_bound(spark, sf001):
    joined = traffic.uv_approx_hourly(spark, sf001).join(traffic.uv_hourly(spark, sf001), "window_end")
    off = joined.where(F.abs(F.col("uv_approx") - F.col("uv_count")) > F.col("uv_count") * 0.05 + 2)
    assert off.count() == 0 and joined.where(F.col("uv_approx") < 1).count() == 0


def test_each_creation_paid_or_timed_out(spark, sf001):
    paid = orders.order_paid(spark, sf001).select("create_offset")
    late = orders.order_timeout(spark, sf001).select("create_offset")
    creations = read_table(spark, sf001, "order_events").where(F.col("event_type") == "create")
    assert paid.intersect(late).count() == 0
    assert paid.union(late).count() == creations.select("log_offset").distinct().count()


def test_reconciliation_covers_every_event_once(spark, sf001):
    pairs = orders.tx_reconcile(spark, sf001)
    pays = orders.tx_unmatched_pays(spark, sf001)
    recs = orders.tx_unmatched_receipts(spark, sf001)
    all_pays = pairs.select("pay_offset").union(pays.select("pay_offset"))
    all_recs = pairs.select("receipt_offset").union(recs.select("receipt_offset"))
    n_pays = orders.pay_rows(spark, sf001).select("log_offset").distinct().count()
    n_recs = orders.receipt_rows(spark, sf001).select("log_offset").distinct().count()
    assert all_pays.count() == all_pays.distinct().count() == n_pays
    assert all_recs.count() == all_recs.distinct().count() == n_recs


def test_page_counts_are_120_per_request(spark, sf001):
    counts = traffic.page_counts_sliding(spark, sf001).groupBy("url").agg(F.sum("request_count").alias("s"))
    reqs = traffic.page_request_rows(spark, sf001).groupBy("url").agg((F.count("*") * 120).alias("s"))
    assert {r.url: r.s for r in counts.collect()} == {r.url: r.s for r in reqs.collect()}


def test_ranks_have_no_gaps(spark, sf001):
    ranked = traffic.hot_pages_topn(spark, sf001)
    per = ranked.groupBy("window_end").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per.where(F.col("m") != F.col("n")).count() == 0


def test_lateness_partition(spark, sf001):
    # A request is late exactly when it adds to no window's count.
    marked = traffic.lateness_rows(spark, sf001).persist()
    late = traffic.too_late(marked).select("log_offset")
    on_time = marked.join(late, "log_offset", "left_anti")
    assert 0 < late.count() < marked.count()
    counts = lambda rows: traffic.counts_of_panes(traffic.lateness_panes(rows))
    assert counts(marked.join(late, "log_offset")).count() == 0
    alone = on_time.withColumn("url", F.col("log_offset"))
    assert counts(alone).select("url").distinct().count() == on_time.count()


def test_cap_law(spark, sf001):
    capped = marketing.ad_click_cap(spark, sf001)
    from clickweave.functions.time import utc8_day

    per = capped.groupBy("user_id", "ad_id", utc8_day(F.unix_seconds("ts")).alias("d")).count()
    assert per.where(F.col("count") > 10).count() == 0


def test_arrival_buckets_do_not_change_results(spark, sf001):
    from clickweave.operators.lateness import arrival_watermarks
    from clickweave.operators.visitors import running_visitors
    from clickweave.sources.tables import once_per_offset

    parsed = once_per_offset(traffic.requests(spark, sf001)).select("log_offset", "ingest_ts", "event_time")
    wide = arrival_watermarks(parsed, "event_time", 60)
    narrow = arrival_watermarks(parsed, "event_time", 60, offsets_per_bucket=97)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0

    v = once_per_offset(traffic.hourly_views(spark, sf001, ["log_offset", "ingest_ts", "user_id"]))
    wide = running_visitors(v)
    narrow = running_visitors(v, offsets_per_bucket=97)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_log_ingest_and_quarantine_partition_the_log(spark, sf001):
    from clickweave.sources import access_log

    clean = access_log.ingest_access_log(spark, sf001).select("log_offset")
    bad = access_log.access_log_quarantine(spark, sf001).select("log_offset")
    every = read_table(spark, sf001, "access_lines", ["log_offset"]).distinct()
    assert clean.intersect(bad).count() == 0
    both = clean.union(bad)
    assert both.count() == every.count() and both.exceptAll(every).count() == 0
