"""Ingest streams, snapshots, topic records and upsert batches."""

import pytest
from pyspark.sql import functions as F

from clickweave.sources.jdbc import Snapshot
from clickweave.sources.kafka import line_records
from clickweave.streaming.ingest import run_ingest
from clickweave.streaming.sinks import name_upsert_batches
from tests.tables import arrival, feed_rows, write_tables


def test_ingest_stream_dedups_and_quarantines(spark, tmp_path):
    from clickweave.sources.schemas import schema_of

    rows = feed_rows([(1, 10, 1, "pv", 100), (2, None, None, "pv", 101), (3, 30, 3, "", 102)])
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows[:2], schema_of("user_behavior")).write.parquet(f"{folder}/chunk=0")
    spark.createDataFrame(rows[1:] + rows[:1], schema_of("user_behavior")).write.parquet(f"{folder}/chunk=1")
    sink = run_ingest(spark, "user_behavior", folder, str(tmp_path / "ws"), files_per_trigger=1)
    clean = sink.read("clean")
    assert sorted(r.log_offset for r in clean.collect()) == [0, 2]
    bad = sink.read("quarantine").collect()
    assert [(r.log_offset, r.reason) for r in bad] == [(1, "null field: item_id,category_id")]


def test_snapshot_keeps_previous_on_failure(spark):
    calls = {"n": 0}
    now = {"t": 0.0}

    def load():
        calls["n"] += 1
        if calls["n"] == 2:
            raise ConnectionError("database unavailable")
        return spark.createDataFrame([("k", calls["n"])], "user_key string, age int")

    snap = Snapshot(load, interval_seconds=1800, clock=lambda: now["t"])
    assert snap.get().first().age == 1
    now["t"] = 1000.0
    assert snap.get().first().age == 1 and calls["n"] == 1
    now["t"] = 2000.0
    assert snap.get().first().age == 1 and calls["n"] == 2
    now["t"] = 4000.0
    assert snap.get().first().age == 3


def test_topic_records_one_per_line(spark, tmp_path):
    lines = feed_rows([("a,b",), ("",), ("x" * 2000,)])
    root = write_tables(spark, str(tmp_path), {"access_lines": lines + [lines[1]]})
    recs = line_records(spark.read.parquet(f"{root}/access_lines.parquet"))
    assert sorted((r.key, r.value) for r in recs.collect()) == [("0", "a,b"), ("1", ""), ("2", "x" * 2000)]


def test_upsert_batches_in_order(spark):
    from clickweave.plans.people import merge_by_key

    table = {"t": spark.createDataFrame([("a", 1)], "name string, age int")}

    def write(rows):
        table["t"] = merge_by_key(table["t"], rows, "name").persist()

    handle = name_upsert_batches(write)
    schema = "log_offset long, ingest_ts timestamp, name string, age int"
    b1 = spark.createDataFrame([(1, None, "b", 2), (2, None, "b", 5)], schema).withColumn("ingest_ts", F.current_timestamp())
    b2 = spark.createDataFrame([(3, None, "b", None), (4, None, None, 9)], schema).withColumn("ingest_ts", F.current_timestamp())
    handle(b1, 0)
    handle(b2, 1)
    assert sorted(tuple(r) for r in table["t"].collect()) == [("a", 1), ("b", None)]


def test_late_originals_and_equal_offsets_survive_a_restart(spark, tmp_path):
    from clickweave.sources.schemas import schema_of
    from clickweave.streaming.ingest import TableSink, run_once

    hours = [0, 9, 1, 9]  # the third file holds an original that arrives hours late
    rows = [(o, arrival(3_600_000 * h), 1, 10, 1, "pv", 100) for o, h in zip((5, 6, 1, 6), hours)]
    folder, ws = str(tmp_path / "in"), str(tmp_path / "ws")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema_of("user_behavior")).write.parquet(f"{folder}/chunk={i}")
        sink = run_ingest(spark, "user_behavior", folder, ws)
    assert sorted(r.log_offset for r in sink.read().collect()) == [1, 5, 6]

    schema = "log_partition int, log_offset long, value string"
    key = ["log_partition", "log_offset"]
    source = str(tmp_path / "topic")
    for i, part in enumerate([[(0, 0, "a"), (1, 0, "b")], [(1, 0, "b"), (1, 1, "c")]]):
        spark.createDataFrame(part, schema).write.parquet(f"{source}/file={i}")
        stream = spark.readStream.schema(schema).parquet(source)
        topic = TableSink(spark, f"{ws}/topic", spark.createDataFrame([], schema), lambda r: {"messages": r.distinct()}, key)
        run_once(stream, topic, f"{ws}/topic-checkpoint")
    assert sorted(r.value for r in topic.read("messages").collect()) == ["a", "b", "c"]


def test_ingest_starts_over_an_interrupted_first_write(spark, tmp_path):
    from clickweave.sources.schemas import schema_of

    folder, ws = str(tmp_path / "in"), str(tmp_path / "ws")
    spark.createDataFrame(feed_rows([(1, 10, 1, "pv", 100)]), schema_of("user_behavior")).write.parquet(f"{folder}/chunk=0")
    (tmp_path / "ws/tables/clean/_batch=0/_temporary/0").mkdir(parents=True)
    assert run_ingest(spark, "user_behavior", folder, ws).read().count() == 1
