"""The ingest of all feeds in one job: its account, its stops and restarts, and topics as input."""

import json

from pyspark.sql import functions as F

from clickweave.sources.schemas import schema_of
from clickweave.streaming.ingest import FEED_INGEST_SQL, POSITION, FeedIngest, feed_ingest_job
from clickweave.streaming.sources import feed_stream, topic_feed
from clickweave.testing import diff_rows, duckdb_frame
from tests.tables import arrival, feed_rows


def test_account_of_every_delivered_row(spark, odd):
    assert diff_rows(feed_ingest_job(spark, odd).toPandas(), duckdb_frame(FEED_INGEST_SQL, odd)) == ""


def test_job_runs_on_and_resumes(spark, tmp_path):
    # Invented logins and log lines; records 1 and 0 come again later, and record 5 hours late.
    logins = feed_rows([(1, "ip", "fail", 100), (1, None, "fail", 101), (2, "ip", "success", 3599)])
    late = (5, arrival(9 * 3_600_000), 3, "ip", "fail", 7)
    lines = feed_rows([("1.1.1.1,-,-,02/03/2026:00:00:00,+0000,GET,/",), ("broken",)])
    folders = {feed: str(tmp_path / feed) for feed in ("login_events", "access_lines")}

    def arrive(feed, name, rows):
        spark.createDataFrame(rows, schema_of(feed)).coalesce(1).write.parquet(f"{folders[feed]}/file={name}")

    def ingest():
        return FeedIngest(spark, {feed: feed_stream(spark, path, feed) for feed, path in folders.items()}, str(tmp_path / "job"))

    arrive("login_events", 0, logins[:2])
    arrive("access_lines", 0, lines)
    with ingest().start("0 seconds") as job:
        job.catch_up()
        arrive("login_events", 1, [logins[1], logins[2]])
        job.catch_up()
    arrive("login_events", 2, [late, logins[0], late])
    again = ingest()
    with again.start("0 seconds") as job:
        job.catch_up()

    assert sorted(r.log_offset for r in again.sinks["login_events"].read().collect()) == [0, 2, 5]
    bad = {(r.feed, r.log_offset, r.reason) for r in again.quarantine().collect()}
    assert bad == {("login_events", 1, "null field: ip"), ("access_lines", 1, "fewer than 7 fields")}
    sums = {(r.feed, r.window_end.hour): tuple(r)[2:] for r in again.account().collect()}
    assert sums == {("login_events", 1): (5, 2, 2, 1), ("login_events", 10): (2, 1, 1, 0), ("access_lines", 1): (2, 0, 1, 1)}


def test_topic_partitions_have_offsets_of_their_own(spark, tmp_path):
    # Invented messages as a topic's reader gives them.
    message = lambda user: json.dumps({"user_id": user, "ip": "ip", "login_state": "fail", "event_time": 100})
    rows = [(p, o, arrival(o), message(10 * p + o)) for p, o in ((0, 0), (1, 0), (1, 1), (1, 1))] + [(0, 1, arrival(1), "not json")]
    schema = "log_partition int, log_offset long, ingest_ts timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "topic"))
    topic = spark.readStream.schema(schema).parquet(str(tmp_path / "topic"))
    ingest = FeedIngest(spark, {"login_events": topic_feed(topic, "login_events")}, str(tmp_path / "job"))
    with ingest.start("0 seconds") as job:
        job.catch_up()
    assert sorted(r.user_id for r in ingest.sinks["login_events"].read().collect()) == [0, 10, 11]
    assert [tuple(r) for r in ingest.quarantine().select(*POSITION).collect()] == [(0, 1)]
    lines = topic_feed(spark.createDataFrame(rows, schema), "access_lines")
    assert lines.where(F.col("line") == "not json").count() == 1


def test_a_late_record_reads_one_bucket(spark, tmp_path, monkeypatch):
    from clickweave.streaming import ingest as I

    monkeypatch.setattr(I, "OFFSETS_PER_BUCKET", 10)
    rows = spark.range(100).select(F.col("id").alias("log_offset"), F.lit("v").alias("value"))
    sink = I.TableSink(spark, str(tmp_path), rows.limit(0), lambda new: {"values": new})
    sink.process(rows.where("log_offset <> 7"), 0)
    read = []
    monkeypatch.setattr(I, "exists", lambda spark, path: read.append(path) or True)
    sink.process(rows.where("log_offset in (7, 8, 99)"), 1)
    assert sorted(p.rpartition("=")[2] for p in read) == ["0", "9"]
    assert sink.read("values").count() == 100
