"""Lookups that change while a stream runs: reloads, failed reloads, replays, and settlement across restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.plans import enrich, orders
from clickweave.sources.jdbc import Snapshot
from clickweave.sources.schemas import schema_of
from clickweave.streaming import lookups as L
from clickweave.streaming import settlement as S
from clickweave.streaming.ordered import IdleCounts
from clickweave.streaming.pairs import TxPairs, tx_rows
from clickweave.testing import diff_rows, duckdb_frame
from tests.tables import EPOCH, feed_rows, write_tables

MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("job,sql", [
    (L.score_events_job, L.SCORE_EVENTS_SQL), (L.profile_refresh_job, L.PROFILE_REFRESH_SQL), (S.payment_settlement_job, S.PAYMENT_SETTLEMENT_SQL),
])
def test_jobs_match_reference_sql(spark, odd, job, sql):
    assert diff_rows(job(spark, odd).toPandas(), duckdb_frame(sql, odd)) == ""


def messages(spark, *rows):
    """Invented messages: offset, minutes after the start, key."""
    return spark.createDataFrame([(o, EPOCH + m * MINUTE, v) for o, m, v in rows], schema_of("key_messages"))


def profiles(spark, name, *rows):
    return spark.createDataFrame([(i, k, n, 30, EPOCH + m * MINUTE) for i, k, n, m in rows], schema_of(name))


def test_reloads_on_the_half_hour(spark, tmp_path):
    first, calls = profiles(spark, "user_profiles", (9, "a", "first", 500), (3, "b", "b", 0)), []
    updates = profiles(spark, "profile_updates", (1, "a", "at 10", 10), (2, "a", "at 30", 30), (4, "c", "at 95", 95))

    def load(at):
        calls.append(int((at - EPOCH) / MINUTE))
        if len(calls) == 3:
            raise ConnectionError("database unavailable")
        return L.profile_versions(first, updates.where(F.col("updated_at") <= F.lit(at)))

    profiled = L.ProfiledMessages(spark, str(tmp_path), load)
    told = lambda: {r.log_offset: (int((r.loaded_at.astimezone(dt.timezone.utc) - EPOCH) / MINUTE), r.name) for r in profiled.sink.read("messages").collect()}
    profiled.sink.process(messages(spark, (0, 29, "a"), (1, 12, "A"), (2, 5, "b")), 0)
    assert told() == {0: (0, "first"), 1: (0, None), 2: (0, "b")}
    batch = messages(spark, (3, 30, "a"), (4, 59, "a"), (5, 1, "a"), (0, 29, "a"))
    for _ in range(2):  # once more after a stop
        profiled.sink.process(batch, 1)
    assert told()[3] == told()[4] == (30, "at 30") and told()[5] == (0, "first") and calls == [0, 30]
    profiled.sink.process(messages(spark, (6, 121, "c")), 2)  # this reload fails, and the one before it serves
    assert told()[6] == (30, None) and calls == [0, 30, 120]
    profiled.sink.process(messages(spark, (7, 150, "c"), (8, 119, "c"), (9, 120, "c")), 3)
    assert told()[7] == (150, "at 95") and told()[8] == (90, None) and told()[9] == (120, "at 95")
    assert len(told()) == 10


def test_scores_are_counted_once_whatever_is_reloaded(spark, tmp_path):
    scores, now = {"r": 5}, {"t": 0.0}
    load = lambda: enrich.score_snapshot(spark.createDataFrame([(1, n, s, 0) for n, s in scores.items()], schema_of("score_rules")))
    scored = L.ScoredEvents(spark, str(tmp_path), Snapshot(load, L.RELOAD_SECONDS, clock=lambda: now["t"]))
    events = lambda rows, start: spark.createDataFrame(feed_rows(rows, start), schema_of("score_events"))
    scored.sink.process(events([(1, "r", 0), (1, "R", 0), (2, None, 0)], 0), 0)
    assert sorted(map(tuple, scored.totals().collect())) == [(1, 2, 1, 5), (2, 1, 0, 0)]
    for when, score in ((10.0, 7), (1800.0, -1)):  # the batch is written, stopped before it counts, and run again after a reload
        now["t"], scores["r"] = when, score
        scored.sink.process(events([(1, "r", 0)], 3), 1)
    assert sorted(map(tuple, scored.totals().collect())) == [(1, 3, 2, 4), (2, 1, 0, 0)]
    assert scored.sink.read("events").where("log_offset = 3").first().score == -1


def test_receipts_that_confirm_nothing(spark, tmp_path):
    settlement = S.Settlement(spark, str(tmp_path))
    settlement.orders.process(spark.createDataFrame(feed_rows([(1, "pay", "t1", 5), (1, "modify", "t2", 9), (2, "pay", "", 5)]), schema_of("order_events")), 0)
    settlement.receipts.process(spark.createDataFrame(feed_rows([("t1", "w", 5000), ("t9", "w", 5)]), schema_of("receipts")), 0)
    assert [tuple(r)[2:] for r in settlement.settled().collect()] == [(2, 1, 1)]
    assert [r.tx_id for r in settlement.unknown_receipts().collect()] == ["t9"]
    settlement.orders.process(spark.createDataFrame(feed_rows([(3, "pay", "t9", 7)], 10), schema_of("order_events")), 1)
    assert settlement.unknown_receipts().isEmpty() and settlement.settled().count() == 2


def test_pairs_are_found_whichever_side_comes_first(spark, tmp_path):
    # Invented payments and receipts around the edge of an hour; a receipt comes again, and one payment hours late.
    tables = {"order_events": feed_rows([(1, "pay", "a", 3598), (2, "pay", "b", 7200), (3, "pay", "a", 3601), (4, "create", "", 5)]),
              "receipts": feed_rows([("a", "w", 3600), ("b", "w", 7197), ("a", "v", 3606), ("c", "w", 9)])}
    arrivals = [([0, 3], [0]), ([1], [2, 0]), ([], [1, 3]), ([2], [])]
    pairs = TxPairs(spark, str(tmp_path / "job"))
    for number, places in enumerate(arrivals):
        frames = [spark.createDataFrame([tables[f][i] for i in at], schema_of(f)) for f, at in zip(tables, places)]
        for _ in range(2 if number == 1 else 1):  # one batch is run again after a stop
            pairs.sink.process(tx_rows(*frames), number)
    root = write_tables(spark, str(tmp_path / "tables"), tables)
    assert diff_rows(pairs.read().toPandas(), orders.tx_interval_join(spark, root).toPandas()) == ""


def test_idle_keys_are_looked_at_no_more(spark, tmp_path):
    counts, seeds = IdleCounts(spark, str(tmp_path)), []
    number = counts._number
    counts._number = lambda events, seed: seeds.append(seed) or number(events, seed)
    for n, rows in enumerate([[(7, "n", 3590), (8, "n", 3560), (9, "n", 10)], [(7, "n", 3616), (8, "n", 3600)], [(7, "n", 7300)]]):
        counts.sink.process(spark.createDataFrame(feed_rows(rows, 5 * n), schema_of("person_events")), n)
    assert [seed and seed.count() for seed in seeds] == [None, 1, 0]
    assert {(r.log_offset, r.running_count) for r in counts.counts().collect()} == {(0, 1), (1, 1), (2, 1), (5, 1), (6, 1), (10, 1)}


def test_results_are_printed_under_a_label(spark, tmp_path):
    from clickweave.streaming.sinks import print_stream

    messages(spark, (0, 1, "a")).write.parquet(str(tmp_path / "in"))
    query = print_stream(spark.readStream.schema(schema_of("key_messages")).parquet(str(tmp_path / "in")), "messages")
    query.processAllAvailable()
    assert query.name == "messages" and query.lastProgress["sink"]["numOutputRows"] in (0, 1)
    query.stop()
