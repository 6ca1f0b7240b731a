"""Person-feed queries: idle-reset running counts and the latest age per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import epoch_seconds_ts
from clickweave.operators.lookups import latest_per_key
from clickweave.operators.segments import idle_reset_counts
from clickweave.sources.tables import once_per_offset, read_table

IDLE_SECONDS = 15


def running_counts(events: DataFrame, idle: int = IDLE_SECONDS) -> DataFrame:
    """Per age, a running count restarting after ``idle`` seconds without events."""
    counts = idle_reset_counts(events.where(F.col("age").isNotNull()), "age", idle)
    return counts.select("log_offset", "age", epoch_seconds_ts("event_time").alias("ts"), "running_count")


def ttl_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Running count per age key that restarts after 15 seconds without an event."""
    return running_counts(read_table(spark, root, "person_events", ["log_offset", "age", "event_time"]))


def latest_age_per_name(events: DataFrame) -> DataFrame:
    """For each non-NULL name, the age of the record that arrived last."""
    rows = once_per_offset(events.where(F.col("name").isNotNull()))
    return latest_per_key(rows, "name", ["ingest_ts", "log_offset"], ["age"])


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``: updated keys take the new row, other keys keep theirs."""
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def jdbc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest age per person name, as upserted into the name-keyed target table."""
    events = read_table(spark, root, "person_events", ["log_offset", "ingest_ts", "name", "age"])
    return latest_age_per_name(events).select("name", "age")


# Reference SQL (DuckDB dialect): sessions by gap flag and running sum.

TTL_RUNNING_COUNT_SQL = """
WITH ev AS (SELECT DISTINCT log_offset, age, event_time FROM person_events WHERE age IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= 15 THEN 1 ELSE 0 END AS brk
      FROM ev WINDOW w AS (PARTITION BY age ORDER BY event_time, log_offset)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY age ORDER BY event_time, log_offset ROWS UNBOUNDED PRECEDING) AS sess FROM g)
SELECT log_offset, age, make_timestamp(event_time * 1000000) AS ts,
       row_number() OVER (PARTITION BY age, sess ORDER BY event_time, log_offset) AS running_count
FROM s
"""

JDBC_UPSERT_SQL = """
SELECT name, age FROM (SELECT DISTINCT log_offset, ingest_ts, name, age FROM person_events WHERE name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, log_offset DESC) = 1
"""
