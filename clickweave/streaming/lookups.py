"""Streams that look records up in database tables which change while the stream runs.

A table is reloaded whole every half hour. If a reload fails, the copy before it goes on serving.
Every micro-batch writes to folders of its own, so a batch that is run again after a stop
replaces its rows, whatever was reloaded in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.plans.enrich import score_snapshot
from clickweave.session import workspace as new_workspace
from clickweave.sources.jdbc import Snapshot
from clickweave.sources.schemas import schema_of
from clickweave.sources.tables import read_table, table_path
from clickweave.streaming.ingest import TableSink
from clickweave.streaming.running import RunningJob, start
from clickweave.streaming.sources import feed_stream

RELOAD_SECONDS = 1800


class ScoredEvents:
    """Events with the score of the rule that they name, and each user's totals.

    ``rules`` holds ``name`` and ``score``. Totals are appended per batch and added up when read.
    """

    def __init__(self, spark: SparkSession, workspace: str, rules: Snapshot):
        self.workspace, self.rules = workspace, rules
        self.sink = TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of("score_events")), self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        rules = self.rules.get().select(F.col("name").alias("rule_name"), "score")
        scored = new.select("log_offset", "user_id", "rule_name").join(rules, "rule_name", "left")
        totals = scored.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("event_count"), F.count("score").alias("scored_count"), F.sum("score").alias("total_score")
        )
        return {"events": scored.select("log_offset", "user_id", "rule_name", "score"), "totals": totals}

    def start(self, stream: DataFrame, interval: str = "10 seconds") -> RunningJob:
        return start({"events": (stream, self.sink.process)}, self.workspace, interval)

    def totals(self) -> DataFrame:
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("event_count", "scored_count", "total_score")]
        return self.sink.read("totals").groupBy("user_id").agg(*sums)


def score_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's events, how many of them name a live rule with a score, and the sum of these scores."""
    rules = Snapshot(lambda: score_snapshot(read_table(spark, root, "score_rules")), RELOAD_SECONDS)
    scored = ScoredEvents(spark, new_workspace(spark, "score-events"), rules)
    with scored.start(feed_stream(spark, table_path(root, "score_events")[:-1] + "[t]", "score_events"), "0 seconds") as job:
        job.catch_up()
    return scored.totals()


def half_hour(ts: str, up: bool = False) -> Column:
    """The half hour at or before ``ts``, or with ``up`` the one at or after it."""
    width = F.lit(RELOAD_SECONDS * 1_000_000).cast("long")
    us = F.unix_micros(ts) + (width - 1 if up else F.lit(0))
    return F.timestamp_micros(us - F.pmod(us, width))


def profile_versions(first: DataFrame, updates: DataFrame) -> DataFrame:
    """What every reload sees: each ``user_key`` with its profile from ``since`` until before ``until``.

    Rows of ``first`` are there from the beginning (``since`` is null), and one of ``updates`` from the
    first reload at or after its ``updated_at``. An update beats any first row; then the largest row_id wins.
    """
    row = lambda updated: F.struct(F.lit(updated).alias("updated"), "row_id", "name", "age").alias("row")
    rows = first.select("user_key", F.lit(None).cast("timestamp").alias("since"), row(False))
    rows = rows.union(updates.select("user_key", half_hour("updated_at", up=True), row(True)))
    best = rows.groupBy("user_key", "since").agg(F.max("row").alias("row"))
    order = Window.partitionBy("user_key").orderBy(F.asc_nulls_first("since"))
    so_far = F.max("row").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return best.select("user_key", "since", F.lead("since").over(order).alias("until"), so_far.alias("row"))


class ProfiledMessages:
    """Messages with the profile that the latest reload before their arrival had seen.

    ``load(at)`` gives the ``profile_versions`` that are known at a time. One reload serves all messages
    of a batch, as versions tell what earlier reloads saw; so later updates never change a message's row.
    """

    def __init__(self, spark: SparkSession, workspace: str, load: Callable[[dt.datetime], DataFrame]):
        self.workspace, self.moment = workspace, dt.datetime.fromtimestamp(0, dt.timezone.utc)
        self.loaded = self.moment
        self.versions = Snapshot(lambda: load(self.moment), RELOAD_SECONDS, clock=lambda: self.moment.timestamp())
        self.sink = TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of("key_messages")), self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        asked = new.select(F.max(F.unix_seconds(half_hour("ingest_ts")))).first()[0]
        if asked is None:
            nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("loaded_at", "timestamp"), ("row_id", "long"), ("name", "string"), ("age", "int"))]
            return {"messages": new.select("log_offset", "value", *nothing)}
        self.moment = max(self.moment, dt.datetime.fromtimestamp(asked, dt.timezone.utc))
        before, versions = self.versions.current, self.versions.get()
        if versions is not before:
            self.loaded = self.moment
        messages = new.select("log_offset", "value", F.least(half_hour("ingest_ts"), F.lit(self.loaded)).alias("loaded_at"))
        seen = (F.col("since").isNull() | (F.col("since") <= F.col("loaded_at"))) & (F.col("until").isNull() | (F.col("loaded_at") < F.col("until")))
        found = messages.join(versions, (F.col("value") == F.col("user_key")) & seen, "left")
        return {"messages": found.select("log_offset", "value", "loaded_at", "row.row_id", "row.name", "row.age")}

    def start(self, stream: DataFrame, interval: str = "10 seconds") -> RunningJob:
        return start({"messages": (stream, self.sink.process)}, self.workspace, interval)


def profile_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup message with the profile that the latest half-hourly reload before its arrival had seen."""

    def load(at: dt.datetime) -> DataFrame:
        updates = read_table(spark, root, "profile_updates").where(F.col("updated_at") <= F.lit(at))
        return profile_versions(read_table(spark, root, "user_profiles"), updates)

    profiled = ProfiledMessages(spark, new_workspace(spark, "profile-refresh"), load)
    with profiled.start(feed_stream(spark, table_path(root, "key_messages")[:-1] + "[t]", "key_messages"), "0 seconds") as job:
        job.catch_up()
    return profiled.sink.read("messages")


# Reference SQL (DuckDB dialect).

SCORE_EVENTS_SQL = """
WITH rules AS (
  SELECT name, score FROM score_rules WHERE is_delete = 0 AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1)
SELECT user_id, count(*) AS event_count, count(score) AS scored_count, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM (SELECT DISTINCT log_offset, user_id, rule_name FROM score_events) LEFT JOIN rules ON name = rule_name
GROUP BY user_id
"""

PROFILE_REFRESH_SQL = """
WITH m AS (SELECT DISTINCT log_offset, value, make_timestamp((epoch_us(ingest_ts) // 1800000000) * 1800000000) AS loaded_at FROM key_messages),
p AS (SELECT 0 AS updated, row_id, user_key, name, age, NULL AS seen FROM user_profiles
      UNION ALL SELECT 1, row_id, user_key, name, age, make_timestamp(epoch_us(updated_at)) FROM profile_updates)
SELECT log_offset, value, loaded_at, row_id, name, age
FROM m LEFT JOIN p ON user_key = value AND (seen IS NULL OR seen <= loaded_at)
QUALIFY row_number() OVER (PARTITION BY log_offset ORDER BY updated DESC, row_id DESC) = 1
"""
