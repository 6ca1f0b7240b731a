"""Typed ingest with a quarantine, for every event feed.

A record is valid when none of its fields is NULL. Strings are kept exactly as
stored. Valid records get a typed event time ``ts``; invalid ones go to the
quarantine with the names of their missing fields. Each ``log_offset`` appears
once, in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import epoch_millis_ts, epoch_seconds_ts
from clickweave.sources.access_log import parse_lines
from clickweave.sources.schemas import EVENT_TIME, FEED_SCHEMAS
from clickweave.sources.tables import once_per_offset, read_table

# Output columns per feed, after log_offset, before ts.
INGEST_FIELDS: dict[str, list[str]] = {
    "user_behavior": ["user_id", "item_id", "category_id", "behavior"],
    "login_events": ["user_id", "ip", "login_state"],
    "ad_clicks": ["user_id", "ad_id", "province", "city"],
    "marketing_events": ["user_id", "behavior", "channel"],
    "order_events": ["order_id", "event_type", "tx_id"],
    "receipts": ["tx_id", "pay_channel"],
    "person_events": ["age", "name"],
    "access_lines": ["ip", "user_id", "method", "url"],
}


def _missing_fields(columns: list[str]) -> Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def event_ts(feed: str) -> Column:
    """Typed event time of a feed, from its epoch column."""
    col, unit = EVENT_TIME[feed]
    return epoch_millis_ts(col) if unit == "ms" else epoch_seconds_ts(col)


def grade(rows: DataFrame, feed: str) -> DataFrame:
    """Every row of ``feed`` with its typed time ``ts`` and a ``reason`` to quarantine it, NULL if it is clean."""
    if feed == "access_lines":
        return parse_lines(rows)
    missing = _missing_fields([f.name for f in FEED_SCHEMAS[feed].fields])
    reason = F.when(missing != "", F.concat(F.lit("null field: "), missing))
    return rows.withColumn("ts", event_ts(feed)).withColumn("reason", reason)


def split_valid(df: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split raw feed rows into (clean, quarantine); repeated deliveries kept once.

    Both outputs derive from one de-duplicated input, so a caller that writes
    both should persist or checkpoint it first.
    """
    all_fields = [f.name for f in FEED_SCHEMAS[feed].fields]
    rows = once_per_offset(df.select(*all_fields)).withColumn(
        "_missing", _missing_fields(all_fields)
    )
    clean = rows.where(F.col("_missing") == "").select(
        "log_offset", *INGEST_FIELDS[feed], event_ts(feed).alias("ts")
    )
    quarantine = rows.where(F.col("_missing") != "").select(
        "log_offset",
        F.concat(F.lit("null field: "), F.col("_missing")).alias("reason"),
    )
    return clean, quarantine


def ingest_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Clean typed rows of ``feed`` under ``root``."""
    return split_valid(read_table(spark, root, feed), feed)[0]


def quarantine_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Quarantined records of ``feed`` under ``root``: log_offset and reason."""
    return split_valid(read_table(spark, root, feed), feed)[1]


def ingest_user_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Shop behaviour events as a clean typed table."""
    return ingest_feed(spark, root, "user_behavior")


def ingest_login_events(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts as a clean typed table."""
    return ingest_feed(spark, root, "login_events")


def ingest_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks as a clean typed table."""
    return ingest_feed(spark, root, "ad_clicks")


def ingest_marketing_events(spark: SparkSession, root: str) -> DataFrame:
    """App promotion events as a clean typed table, timed to the millisecond."""
    return ingest_feed(spark, root, "marketing_events")


def ingest_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order lifecycle events as a clean typed table."""
    return ingest_feed(spark, root, "order_events")


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Payment-provider receipts as a clean typed table."""
    return ingest_feed(spark, root, "receipts")


def ingest_person_events(spark: SparkSession, root: str) -> DataFrame:
    """Keyed person events as a clean typed table."""
    return ingest_feed(spark, root, "person_events")


# Reference SQL (DuckDB dialect) for the clean output of each feed.

def _ingest_sql(feed: str, ts: str) -> str:
    fields = INGEST_FIELDS[feed]
    every = [f.name for f in FEED_SCHEMAS[feed].fields]
    cond = " AND ".join(f"{c} IS NOT NULL" for c in every)
    return f"SELECT DISTINCT log_offset, {', '.join(fields)}, {ts} AS ts FROM {feed} WHERE {cond}"


_SEC = "make_timestamp(event_time * 1000000)"
INGEST_USER_BEHAVIOR_SQL = _ingest_sql("user_behavior", _SEC)
INGEST_LOGIN_EVENTS_SQL = _ingest_sql("login_events", _SEC)
INGEST_AD_CLICKS_SQL = _ingest_sql("ad_clicks", _SEC)
INGEST_MARKETING_EVENTS_SQL = _ingest_sql("marketing_events", "make_timestamp(event_time_ms * 1000)")
INGEST_ORDER_EVENTS_SQL = _ingest_sql("order_events", _SEC)
INGEST_RECEIPTS_SQL = _ingest_sql("receipts", _SEC)
INGEST_PERSON_EVENTS_SQL = _ingest_sql("person_events", _SEC)
