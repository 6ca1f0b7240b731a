"""Boundary cases of each operator on small invented tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.functions.hashing import visitor_position
from clickweave.plans import login, marketing, orders, people, traffic
from tests.tables import arrival, feed_rows, write_tables


def ts(sec: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


LOGINS = [  # (user, ip, state, second)
    (1, "ip", "fail", 0), (1, "ip", "fail", 2), (1, "ip", "fail", 4), (1, "ip", "fail", 5),
    (1, "ip", "success", 6), (1, "ip", "fail", 7), (1, "ip", "fail", 10),
    (2, "ip", "fail", 0), (2, "ip", "fail", 3), (2, "ip", "fail", 5),
]


def _seconds(df, *cols):
    return sorted(tuple(int(r[c].replace(tzinfo=None).timestamp()) if hasattr(r[c], "timestamp") else r[c]
                        for c in cols) for r in df.collect())


def test_login_pairs_and_runs(spark, root):
    write_tables(spark, root, {"login_events": feed_rows(LOGINS)})
    pairs = login.login_fail_pairs(spark, root)
    got = sorted((r.user_id, r.first_fail_ts, r.last_fail_ts) for r in pairs.collect())
    assert got == [(1, ts(0), ts(2)), (1, ts(2), ts(4)), (1, ts(4), ts(5)), (2, ts(3), ts(5))]
    runs = login.login_fail_runs(spark, root)
    got = sorted((r.user_id, r.first_fail_ts, r.last_fail_ts, r.fail_count) for r in runs.collect())
    assert got == [(1, ts(0), ts(4), 3), (1, ts(2), ts(5), 3)]


def test_login_runs_across_bucket_edges(spark, root):
    # Failures straddling a 600-second bucket edge still pair up.
    rows = [(7, "ip", "fail", 598), (7, "ip", "fail", 599), (7, "ip", "fail", 600), (7, "ip", "fail", 601)]
    write_tables(spark, root, {"login_events": feed_rows(rows)})
    assert login.login_fail_pairs(spark, root).count() == 3
    assert login.login_fail_runs(spark, root).count() == 2


def test_repeated_delivery_counts_once(spark, root):
    rows = feed_rows([(3, "ip", "fail", 0), (3, "ip", "fail", 1)])
    write_tables(spark, root, {"login_events": rows + [rows[0]]})
    assert login.login_fail_pairs(spark, root).count() == 1


ORDERS = [  # (order, type, tx, second)
    (1, "create", "", 0), (1, "pay", "t1", 899),
    (2, "create", "", 0), (2, "pay", "t2", 900),
    (3, "create", "", 0),
    (4, "pay", "t4", 5),
    (5, "create", "", 0), (5, "modify", "", 10), (5, "pay", "t5", 20), (5, "pay", "t6", 30),
]


def test_order_paid_and_timeout(spark, root):
    write_tables(spark, root, {"order_events": feed_rows(ORDERS)})
    paid = sorted((r.order_id, r.pay_ts) for r in orders.order_paid(spark, root).collect())
    assert paid == [(1, ts(899)), (5, ts(20))]
    late = sorted((r.order_id, r.deadline_ts) for r in orders.order_timeout(spark, root).collect())
    assert late == [(2, ts(900)), (3, ts(900))]


def test_order_paid_across_bucket_edge(spark, root):
    rows = [(9, "create", "", 3500), (9, "pay", "t9", 3700)]
    write_tables(spark, root, {"order_events": feed_rows(rows)})
    assert orders.order_paid(spark, root).count() == 1


def _tx_tables(spark, root):
    pays = [("a", 10), ("b", 10), ("c", 10), ("d", 10), ("e", 10), ("e", 11)]
    recs = [("a", 7), ("b", 6), ("c", 15), ("d", 16), ("e", 12), ("e", 13)]
    order_rows = feed_rows([(i, "pay", tx, t) for i, (tx, t) in enumerate(pays)])
    receipt_rows = feed_rows([(tx, "wechat", t) for tx, t in recs], start=100)
    write_tables(spark, root, {"order_events": order_rows, "receipts": receipt_rows})


def test_interval_join(spark, root):
    _tx_tables(spark, root)
    got = sorted((r.tx_id, int(r.pay_ts.timestamp()), int(r.receipt_ts.timestamp()))
                 for r in orders.tx_interval_join(spark, root).collect())
    assert got == [("a", 10, 7), ("c", 10, 15), ("e", 10, 12), ("e", 10, 13), ("e", 11, 12), ("e", 11, 13)]


def test_reconcile(spark, root):
    _tx_tables(spark, root)
    got = sorted((r.tx_id, int(r.pay_ts.timestamp()), int(r.receipt_ts.timestamp()))
                 for r in orders.tx_reconcile(spark, root).collect())
    assert got == [("a", 10, 7), ("b", 10, 6), ("c", 10, 15), ("e", 11, 12)]
    pays = sorted((r.tx_id, int(r.pay_ts.timestamp())) for r in orders.tx_unmatched_pays(spark, root).collect())
    assert pays == [("d", 10), ("e", 10)]
    recs = sorted((r.tx_id, int(r.receipt_ts.timestamp())) for r in orders.tx_unmatched_receipts(spark, root).collect())
    assert recs == [("d", 16), ("e", 13)]


def test_reconcile_chain_across_buckets(spark, root):
    # An alternating chain p r p r crossing an hour edge pairs 1-2 and 3-4.
    order_rows = feed_rows([(1, "pay", "z", 3598), (2, "pay", "z", 3602)])
    receipt_rows = feed_rows([("z", "w", 3600), ("z", "w", 3604)], start=10)
    write_tables(spark, root, {"order_events": order_rows, "receipts": receipt_rows})
    got = sorted((int(r.pay_ts.timestamp()), int(r.receipt_ts.timestamp())) for r in orders.tx_reconcile(spark, root).collect())
    assert got == [(3598, 3600), (3602, 3604)]


def test_daily_cap_and_warning(spark, root):
    start = int(dt.datetime(2017, 11, 26, 15, 59, 48, tzinfo=dt.timezone.utc).timestamp())
    clicks = feed_rows([(1, 1715, "beijing", "beijing", start + i) for i in range(13)])
    write_tables(spark, root, {"ad_clicks": clicks})
    assert marketing.ad_click_cap(spark, root).count() == 11
    warn = marketing.ad_blacklist(spark, root).collect()
    assert [(int(w.warn_ts.timestamp()) - start, w.message) for w in warn] == [(10, "click over10")]


def test_idle_reset_count(spark, root):
    write_tables(spark, root, {"person_events": feed_rows([(30, "n", t) for t in (0, 14, 28, 43, 44)])})
    got = [r.running_count for r in people.ttl_running_count(spark, root).orderBy("ts").collect()]
    assert got == [1, 2, 3, 1, 2]


def test_idle_reset_count_across_buckets(spark, root):
    times = list(range(0, 1800, 10))  # one run of 180 events across three 600-second buckets
    write_tables(spark, root, {"person_events": feed_rows([(5, "n", t) for t in times])})
    got = [r.running_count for r in people.ttl_running_count(spark, root).orderBy("ts").collect()]
    assert got == list(range(1, 181))


def test_static_asset_filter(spark, root):
    urls = ["/a.css", ".ico", "/a.CSS", "/a.js?v=1", "/a.json", "/a.jpg", "/x.png/y", ""]
    lines = feed_rows([(f"1.2.3.4,-,-,02/03/2026:10:00:00,+0000,GET,{u}",) for u in urls])
    write_tables(spark, root, {"access_lines": lines})
    kept = sorted(r.url for r in traffic.filter_page_requests(spark, root).collect())
    assert kept == sorted(urls[2:])


def test_malformed_lines(spark, root):
    lines = feed_rows([
        ("1.2.3.4,-,-,31/02/2026:10:00:00,+0000,GET,/a",),
        ("1.2.3.4,-,-,2026-03-02T10:00:00,+0000,GET,/a",),
        ("1.2.3.4,-,-,02/03/2026:10:00:00,+0000,GET",),
        ("",),
        ("1.2.3.4,7,-,02/03/2026:10:00:00,+0000,GET,/a,200,512,agent",),
    ])
    write_tables(spark, root, {"access_lines": lines})
    from clickweave.sources.access_log import ingest_access_log

    got = ingest_access_log(spark, root).collect()
    assert [(r.user_id, r.url) for r in got] == [("7", "/a")]


def test_visitor_positions(spark):
    ids = [0, 7, 543462, -5, (1 << 63) - 1]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = [r.p for r in df.select(visitor_position("user_id").alias("p")).collect()]
    assert got == [48, 55, 398203944, 2798, 206843804]


def test_hourly_views_visitors_running(spark, root):
    rows = feed_rows([(1, 1, 1, "pv", 0), (1, 1, 1, "pv", 10), (2, 1, 1, "pv", 3599), (1, 1, 1, "pv", 3600)])
    write_tables(spark, root, {"user_behavior": rows})
    pv = {int(r.window_end.timestamp()): r.pv_count for r in traffic.pv_hourly(spark, root).collect()}
    uv = {int(r.window_end.timestamp()): r.uv_count for r in traffic.uv_hourly(spark, root).collect()}
    assert pv == {3600: 3, 7200: 1} and uv == {3600: 2, 7200: 1}
    run = sorted((int(r.window_end.timestamp()), r.running_uv, r.user_id) for r in traffic.uv_running(spark, root).collect())
    assert run == [(3600, 1, 1), (3600, 2, 2), (7200, 1, 1)]


def test_top_n_ties(spark):
    counts = spark.createDataFrame(
        [("/a", ts(600), 2), ("/c", ts(600), 1), ("/b", ts(600), 1)], "url string, window_end timestamp, request_count long"
    )
    got = [r.url for r in traffic.rank_pages(counts, 2).orderBy("rank").collect()]
    assert got == ["/a", "/b"]


def test_allowed_lateness(spark, root):
    def line(sec):
        return (f"1.2.3.4,-,-,{dt.datetime.fromtimestamp(sec, dt.timezone.utc):%d/%m/%Y:%H:%M:%S},+0000,GET,/p",)

    write_tables(spark, root, {"access_lines": feed_rows([line(s) for s in (1000, 900, 290, 280)])})
    counts = traffic.allowed_lateness_counts(spark, root)
    per_end = {int(r.window_end.timestamp()): r.request_count for r in counts.collect()}
    assert sum(per_end.values()) == 120 + 120 + 2
    assert per_end[885] == 1 and per_end[890] == 1
    late = traffic.late_events(spark, root).collect()
    assert [(int(r.ts.timestamp()), int(r.watermark.timestamp())) for r in late] == [(280, 940)]


def test_upsert_merge(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "name string, age int")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "name string, age int")
    merged = people.merge_by_key(target, batch, "name")
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 3), ("c", 4)]
    again = people.merge_by_key(merged, batch, "name")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_enrich_payload(spark, root):
    msgs = feed_rows([("usr-1",), ("USR-1",), (" usr-1",), ("usr-2",), ("",)])
    profiles = [(1, "usr-1", "Ann", 30, arrival(0)), (2, "usr-1", "Ann B", None, arrival(1)), (3, "usr-2", None, 41, arrival(2))]
    write_tables(spark, root, {"key_messages": msgs, "user_profiles": profiles})
    from clickweave.plans.enrich import broadcast_enrich
    import json

    got = {r.value: r.payload for r in broadcast_enrich(spark, root).collect()}
    assert json.loads(got["usr-1"]) == {"name": "Ann B", "age": None}
    assert json.loads(got["usr-2"]) == {"name": None, "age": 41}
    assert got["USR-1"] is None and got[" usr-1"] is None and got[""] is None


@pytest.mark.parametrize("block", [None, 5, 15, 100])
def test_sliding_plans_match_brute_force(spark, block):
    from clickweave.operators.windows import sliding_counts

    # A dense key, a sparse key, a key with one row, repeated seconds and negative epochs.
    rows = [("d", t) for t in range(-20, 40)] + [("d", 5)] * 3
    rows += [("s", t) for t in (-31, 0, 29, 30, 31, 95, 200)] + [("o", 14)]
    df = spark.createDataFrame(rows, "k string, t long")
    size, slide = 15, 5
    got = {
        (r.k, int(r.window_end.timestamp())): r.c
        for r in sliding_counts(df, ["k"], "t", size, slide, "c", block=block).collect()
    }
    want = {}
    for k, t in rows:
        first_end = (t // slide) * slide + slide
        for end in range(first_end, t + size + 1, slide):
            if end - size <= t < end:
                want[(k, end)] = want.get((k, end), 0) + 1
    assert got == want
    total = sliding_counts(df.select("t"), [], "t", size, slide, "c", block=block)
    totals = {int(r.window_end.timestamp()): r.c for r in total.collect()}
    want_total = {}
    for (_, end), n in want.items():
        want_total[end] = want_total.get(end, 0) + n
    assert totals == want_total
