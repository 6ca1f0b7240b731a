"""Streamed results: several micro-batches with disorder, late rows, copies and a restart
give the same rows as the batch query."""

import pytest

from clickweave.plans import login, marketing, orders, people, traffic
from clickweave.sources.schemas import schema_of
from clickweave.streaming import jobs
from clickweave.streaming.counts import CappedClicks, HotPages
from clickweave.streaming.ordered import IdleCounts, LoginAlerts, OrderOutcomes, TxMatches
from clickweave.streaming.pairs import tx_rows
from clickweave.testing import diff_rows
from tests.tables import feed_rows, write_tables


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


def _stream(spark, results, batches):
    """Process the batches in order; each but the first is run twice, as after a stop."""
    for number, rows in enumerate(batches):
        for _ in range(2 if number else 1):
            results.sink.process(_frame(spark, results.feed, rows), number)
    return results


def _cut(rows, sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return [rows[end - size : end] for size, end in zip(sizes, ends)]


# Invented login attempts: quick failure bursts, a late failure that arrives
# after later events, a late success between two failures, and a repeated delivery.
LOGIN_ROWS = [
    (1, "ip", "fail", 100), (1, "ip", "fail", 101), (2, "ip", "fail", 3599), (1, "ip", "success", 3000),
    (2, "ip", "fail", 3601), (2, "ip", "fail", 3602), (1, "ip", "fail", 102), (3, "ip", "fail", 7200),
    (3, "ip", "fail", 7202), (1, "ip", "fail", 99), (3, "ip", "success", 7201), (2, "ip", "success", 3600),
]


@pytest.mark.parametrize("sizes", [[13], [5, 4, 4], [8, 1, 1, 3]])
def test_login_stream_matches_batch(spark, tmp_path, sizes):
    rows = feed_rows(LOGIN_ROWS)
    rows = rows + [rows[1]]
    alerts = _stream(spark, LoginAlerts(spark, str(tmp_path / "ws")), _cut(rows, sizes))
    root = write_tables(spark, str(tmp_path / "tables"), {"login_events": rows})
    assert diff_rows(alerts.pairs(ended=True).toPandas(), login.login_fail_pairs(spark, root).toPandas()) == ""
    assert diff_rows(alerts.runs(ended=True).toPandas(), login.login_fail_runs(spark, root).toPandas()) == ""


@pytest.mark.parametrize("sizes", [[12], [4, 4, 4], [9, 1, 2]])
def test_idle_count_stream_matches_batch(spark, tmp_path, sizes):
    times = [0, 14, 28, 3590, 3600, 3610, 3624, 40, 7300, 3625]
    rows = feed_rows([(7, "n", t) for t in times] + [(8, "m", t) for t in (3599, 3605)])
    counts = _stream(spark, IdleCounts(spark, str(tmp_path / "ws")), _cut(rows, sizes))
    root = write_tables(spark, str(tmp_path / "tables"), {"person_events": rows})
    assert diff_rows(counts.counts().toPandas(), people.ttl_running_count(spark, root).toPandas()) == ""


def test_order_stream_matches_batch(spark, tmp_path):
    # Invented orders: payments that arrive before the creation, late, across an hour, and twice.
    rows = feed_rows([
        (1, "create", "", 3500), (2, "pay", "b", 3700), (1, "pay", "a", 3650), (2, "create", "", 3690), (3, "create", "", 7190),
        (1, "pay", "c", 3550), (3, "pay", "d", 8090), (3, "pay", "e", 8089), (4, "create", "", 10),
    ])
    outcomes = _stream(spark, OrderOutcomes(spark, str(tmp_path / "ws")), _cut(rows, [3, 2, 2, 2]))
    root = write_tables(spark, str(tmp_path / "tables"), {"order_events": rows})
    assert diff_rows(outcomes.paid().toPandas(), orders.order_paid(spark, root).toPandas()) == ""
    assert diff_rows(outcomes.timed_out(ended=True).toPandas(), orders.order_timeout(spark, root).toPandas()) == ""


def test_reconcile_stream_matches_batch(spark, tmp_path):
    # Invented payments and receipts: a late receipt changes who matches whom in a chain over an hour's edge.
    pays = feed_rows([(1, "pay", "a", 10), (2, "pay", "b", 3598), (3, "pay", "b", 3602), (4, "pay", "c", 20), (5, "pay", "b", 3606)])
    recs = feed_rows([("a", "w", 12), ("b", "w", 3604), ("c", "w", 40), ("b", "w", 3600), ("b", "w", 3595)], start=50)
    matches = TxMatches(spark, str(tmp_path / "ws"))
    for number, (p, r) in enumerate([(pays[:2], recs[:1]), (pays[2:4], recs[1:3]), (pays[4:], recs[3:4]), ([], recs[4:])]):
        for _ in range(2):
            matches.sink.process(tx_rows(_frame(spark, "order_events", p), _frame(spark, "receipts", r)), number)
    root = write_tables(spark, str(tmp_path / "t"), {"order_events": pays, "receipts": recs})
    assert diff_rows(matches.matched().toPandas(), orders.tx_reconcile(spark, root).toPandas()) == ""
    assert diff_rows(matches.unmatched_pays(ended=True).toPandas(), orders.tx_unmatched_pays(spark, root).toPandas()) == ""
    assert diff_rows(matches.unmatched_receipts(ended=True).toPandas(), orders.tx_unmatched_receipts(spark, root).toPandas()) == ""


def test_click_stream_matches_batch(spark, tmp_path):
    # Invented clicks on one ad around a UTC+8 midnight, the earliest ones last.
    start = 1_511_711_988
    times = [*range(20, 33), *range(13)]
    clicks = feed_rows([(1, 1715, "beijing", "beijing", start + i) for i in times] + [(2, 1715, "shanghai", "shanghai", start - 4000)])
    capped = _stream(spark, CappedClicks(spark, str(tmp_path / "ws")), _cut(clicks, [13, 6, 8]))
    root = write_tables(spark, str(tmp_path / "t"), {"ad_clicks": clicks})
    assert diff_rows(capped.warnings().toPandas(), marketing.ad_blacklist(spark, root).toPandas()) == ""
    assert diff_rows(capped.by_province().toPandas(), marketing.ad_clicks_by_province(spark, root).toPandas()) == ""


def test_page_stream_matches_batch(spark, tmp_path):
    # Made-up log lines: one too late for some of its windows, one for all, one malformed, one delivered twice.
    line = lambda time, url="/a": (f"1.2.3.4,-,-,02/03/2026:{time},+0000,GET,{url}",)
    lines = feed_rows([line("10:00:01"), line("10:00:07", "/b"), line("10:09:00"), line("10:03:00"), ("broken",), line("11:00:00", "/x.css"), line("10:52:00"), line("10:01:00")])
    pages = _stream(spark, HotPages(spark, str(tmp_path / "ws")), _cut([*lines, lines[2]], [2, 1, 3, 3]))
    root = write_tables(spark, str(tmp_path / "t"), {"access_lines": lines})
    assert diff_rows(pages.counts().toPandas(), traffic.allowed_lateness_counts(spark, root).toPandas()) == ""
    assert diff_rows(pages.late().toPandas(), traffic.late_events(spark, root).toPandas()) == ""
    assert pages.late().count() == 1 and [r.line for r in pages.sink.read("quarantine").collect()] == ["broken"]


def test_job_goes_on_after_a_stop(spark, tmp_path):
    # Invented orders: the payment of order 1 arrives after the job has stopped once.
    folder, ws, seen = str(tmp_path / "in"), str(tmp_path / "ws"), []
    for n, rows in enumerate(([(1, "create", "", 1000)], [(1, "pay", "t", 1010)], [(2, "create", "", 5000)])):
        _frame(spark, "order_events", feed_rows(rows, 10 * n)).write.parquet(f"{folder}/file={n}")
        outcomes = jobs.run_feed(spark, OrderOutcomes, folder, ws)
        seen.append([r.order_id for r in outcomes.timed_out().collect()])
    assert seen == [[], [], []] and [r.order_id for r in outcomes.paid().collect()] == [1]
    assert [r.order_id for r in outcomes.timed_out(ended=True).collect()] == [2]


def test_outcomes_show_once_they_are_certain(spark, tmp_path):
    # Invented orders and receipts: order 1 is paid in a later batch, order 2 never.
    outcomes, timed_out = OrderOutcomes(spark, str(tmp_path / "orders")), []
    batches = [[(1, "create", "", 1000), (2, "create", "", 1005)], [(1, "pay", "t1", 1010)], [(3, "create", "", 1906)]]
    for n, rows in enumerate(batches):
        outcomes.sink.process(_frame(spark, "order_events", feed_rows(rows, 10 * n)), n)
        timed_out.append([r.order_id for r in outcomes.timed_out().collect()])
    assert timed_out == [[], [], [2]]
    assert sorted(r.order_id for r in outcomes.timed_out(ended=True).collect()) == [2, 3]

    matches = TxMatches(spark, str(tmp_path / "tx"))
    pays = _frame(spark, "order_events", feed_rows([(1, "pay", "t1", 1000), (2, "pay", "t2", 1100)]))
    matches.sink.process(tx_rows(pays, _frame(spark, "receipts", [])), 0)
    assert matches.unmatched_pays().isEmpty()
    matches.sink.process(tx_rows(_frame(spark, "order_events", []), _frame(spark, "receipts", feed_rows([("t9", "card", 1050)]))), 1)
    assert [r.tx_id for r in matches.unmatched_pays().collect()] == ["t1"]


def test_nothing_is_left_in_memory(spark, tmp_path):
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    line = "1.2.3.4 - - 17/05/2015:10:05:03 +0000 GET /page"  # made up for the test
    HotPages(spark, str(tmp_path)).sink.process(_frame(spark, "access_lines", feed_rows([(line,)])), 0)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before
