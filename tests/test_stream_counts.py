"""Counts kept by adding: the same as batch counts, whatever the split, and reads that don't grow with history."""

import pytest
from pyspark.sql import functions as F

from clickweave.operators.visitors import running_visitors
from clickweave.plans import traffic
from clickweave.sources.schemas import schema_of
from clickweave.streaming import jobs
from clickweave.streaming.counts import Channels, HotItems, MappedVisitors, PageViews, Visitors, Visits, _is_set
from clickweave.testing import diff_rows
from tests.tables import feed_rows, write_tables

# Invented page views of few users over three hours, with one late view and other behaviour in between.
VIEWS = [(u, 10 + u % 3, 1, b, t) for u, b, t in (
    (1, "pv", 10), (2, "pv", 20), (1, "pv", 30), (3, "buy", 40), (3, "pv", 3700), (1, "pv", 3800), (2, "pv", 50), (4, "pv", 60), (1, "pv", 7300), (4, "pv", 70),
)]


def chunks(spark, folder, feed, rows, sizes):
    for n, size in enumerate(sizes):
        spark.createDataFrame(rows[:size], schema_of(feed)).coalesce(1).write.parquet(f"{folder}/chunk={n:04d}")
        rows = rows[size:]


@pytest.mark.parametrize("sizes", [[11], [2, 4, 5]])
def test_any_split_gives_the_batch_counts(spark, tmp_path, sizes):
    rows = feed_rows(VIEWS)
    rows.append(rows[1])
    chunks(spark, str(tmp_path / "in"), "user_behavior", rows, sizes)
    root = write_tables(spark, str(tmp_path / "tables"), {"user_behavior": rows})
    run = lambda counts: jobs.run_feed(spark, counts, str(tmp_path / "in"), str(tmp_path / counts.__name__), 1)
    for visitors in (run(Visitors), run(MappedVisitors)):
        assert diff_rows(visitors.running().toPandas(), traffic.uv_running(spark, root).toPandas()) == ""
        assert diff_rows(visitors.hourly().toPandas(), traffic.uv_hourly(spark, root).toPandas()) == ""
    assert diff_rows(run(PageViews).hourly().toPandas(), traffic.pv_hourly(spark, root).toPandas()) == ""
    assert diff_rows(run(HotItems).ranked().toPandas(), traffic.hot_items_topn(spark, root).toPandas()) == ""


def test_a_batch_reads_no_earlier_hours(spark, tmp_path, monkeypatch):
    views = PageViews(spark, str(tmp_path / "views"))
    visitors = Visitors(spark, str(tmp_path / "visitors"))
    asked = []
    monkeypatch.setattr(PageViews, "partials", lambda self: asked.append("views"))
    original = visitors.sink._earlier
    monkeypatch.setattr(visitors.sink, "_earlier", lambda table, hours: asked.append(sorted(r[0].hour for r in hours.distinct().collect())) or original(table, hours))
    for n, hour in enumerate((1, 2, 3, 4, 1)):
        batch = spark.createDataFrame(feed_rows([(n, 1, 1, "pv", hour * 3600)], start=n), schema_of("user_behavior"))
        views.sink.process(batch, n)
        visitors.sink.process(batch, n)
    assert asked == [[2], [3], [4], [5], [2]]
    assert {r.running_uv for r in visitors.running().where(F.hour("window_end") == 2).collect()} == {1, 2}


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    visitors = MappedVisitors(spark, str(tmp_path))
    batches = [spark.createDataFrame(feed_rows(VIEWS)[a:b], schema_of("user_behavior")) for a, b in ((0, 4), (4, 10))]
    for number in (0, 0, 1, 1):
        visitors.sink.process(batches[number], number)
    expected = running_visitors(traffic.page_views(batches[0].union(batches[1])).withColumn("_end", F.floor(F.col("event_time") / 3600)))
    assert visitors.running().count() == expected.count()
    assert visitors.running().select("window_end", "running_uv").distinct().count() == expected.count()


def test_new_records_are_found_once_for_all_tables(spark, tmp_path):
    """A write to the stored positions would make Spark look for a batch's new records again."""
    views, stored = PageViews(spark, str(tmp_path)), []
    original = views.sink.split
    views.sink.split = lambda new: stored.append(len(list(tmp_path.glob("tables/_positions/*/_batch=1")))) or original(new)
    for number in (0, 1):
        views.sink.process(spark.createDataFrame(feed_rows([(1, 1, 1, "pv", number)], start=number), schema_of("user_behavior")), number)
    assert stored == [0, 0]
    assert len(list(tmp_path.glob("tables/_positions/*/_batch=1"))) == 1


def test_a_late_event_joins_two_visits(spark, tmp_path):
    visits = Visits(spark, str(tmp_path))
    process = lambda times, n: visits.sink.process(spark.createDataFrame(feed_rows([(1, t, 1, "pv", t) for t in times], 10 * n), schema_of("user_behavior")), n)
    told = lambda: sorted((int(r.visit_start.timestamp()), int(r.visit_end.timestamp()), r.event_count, r.item_count) for r in visits.visits().collect())
    process([0, 1799, 3599, 3600], 0)
    assert told() == [(0, 1799, 2, 2), (3599, 3600, 2, 2)]
    process([1800, 9000], 1)
    assert told() == [(0, 3600, 5, 5), (9000, 9000, 1, 1)]


def test_a_late_click_takes_over_a_purchase(spark, tmp_path):
    from clickweave.streaming.conversions import Conversions

    found = Conversions(spark, str(tmp_path))
    clicks = lambda rows, n: found.clicks.process(spark.createDataFrame(feed_rows([(1, ad, "p", "c", t) for ad, t in rows], 10 * n), schema_of("ad_clicks")), n)
    bought = [(1, None, None, "buy", 200_000), (1, 5, 5, "buy", 90), (2, 5, 5, "buy", 200_000)]
    found.purchases.process(spark.createDataFrame(feed_rows(bought), schema_of("user_behavior")), 0)
    clicks([(7, 100)], 0)
    assert [tuple(r) for r in found.by_ad().collect()] == [(7, 1, 1, 1, 1)]
    clicks([(8, 200_000), (9, 90)], 1)
    assert sorted(map(tuple, found.by_ad().collect())) == [(7, 1, 1, 0, 0), (8, 1, 1, 1, 1), (9, 1, 1, 1, 1)]


def test_channel_windows_show_once_they_have_passed(spark, tmp_path):
    channels = Channels(spark, str(tmp_path))
    rows = spark.createDataFrame(feed_rows([(1, "CLICK", "x", 5), (1, "UNINSTALL", "x", 5)]), schema_of("marketing_events"))
    channels.sink.process(rows, 0)
    assert channels.counts().collect() == [] and channels.counts(ended=True).first().event_count == 1
    later = rows.limit(1).withColumn("log_offset", F.lit(9).cast("long")).withColumn("ingest_ts", F.col("ingest_ts") + F.expr("INTERVAL 20 SECONDS"))
    channels.sink.process(later, 1)
    assert [r.event_count for r in channels.counts().collect()] == [1]


def test_bits_of_a_map(spark):
    bits = [0, 7, 8, 300, 32767]
    maps = spark.createDataFrame([(b,) for b in bits], "bit long").agg(F.bitmap_construct_agg("bit").alias("bits"))
    asked = spark.createDataFrame([(b,) for b in (*bits, 1, 6, 9, 301, 32766)], "bit long")
    found = asked.join(maps).where(_is_set("bits", "bit"))
    assert sorted(r.bit for r in found.collect()) == bits


def test_earlier_records_are_not_sent_to_every_task(spark, tmp_path):
    chunks(spark, str(tmp_path / "in"), "user_behavior", feed_rows(VIEWS), [5, 5])
    plans = []

    class Watched(Visitors):
        def __init__(self, *args):
            super().__init__(*args)
            split = self.sink.split
            self.sink.split = lambda new: {name: plans.append(plan(table)) or table for name, table in split(new).items()}

    plan = lambda table: table._jdf.queryExecution().executedPlan().toString()
    assert jobs.run_feed(spark, Watched, str(tmp_path / "in"), str(tmp_path / "job"), 1).running().count() == 6
    joins = [line for line in plans[1].splitlines() if "LeftAnti" in line]
    assert len(plans) == 2 and any("log_offset" in j for j in joins) and any("who" in j for j in joins)
    assert not [j for j in joins if "Broadcast" in j]
