"""Runnable jobs: a feed stream, the results kept from it, a checkpoint, output tables.

Each ``run_*`` function starts (or resumes) a Structured Streaming query that
reads the feed files arriving under the given folder, keeps the results up to
date, and stops when the input available now is processed.
Calling it again with the same ``workspace`` resumes from the checkpoint.
The ``*_job`` functions run a job over the tables under ``root`` in a fresh
workspace and return its main output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import workspace as new_workspace
from clickweave.sources.tables import table_path
from clickweave.streaming.counts import (
    CappedClicks, Channels, HotItems, HotPages, MappedVisitors, PageViews, PromotionTotals, Retention, Visitors, Visits,
)
from clickweave.streaming.ingest import run_once
from clickweave.streaming.ordered import IdleCounts, LoginAlerts, OrderOutcomes, TxMatches
from clickweave.streaming.pairs import TxPairs
from clickweave.streaming.sources import feed_stream

Results = (
    PageViews | HotItems | HotPages | Channels | PromotionTotals | CappedClicks | Retention | Visitors | Visits | LoginAlerts | OrderOutcomes | IdleCounts
)


def table_glob(root: str, name: str) -> str:
    """A stream path matching only the dataset of table ``name`` under ``root``."""
    return table_path(root, name)[:-1] + "[t]"


def run_feed(spark: SparkSession, results: type[Results], path: str, workspace: str, files_per_trigger: int | None = None) -> Results:
    """Add what has arrived under ``path`` to the results in ``workspace``; a later call goes on from there."""
    found = results(spark, workspace)
    run_once(feed_stream(spark, path, found.feed, files_per_trigger), found.sink, f"{workspace}/checkpoint")
    return found


def _table_job(spark: SparkSession, root: str, results: type[Results]) -> Results:
    return run_feed(spark, results, table_glob(root, results.feed), new_workspace(spark, results.__name__))


def page_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views through ten salted partials; partials kept as a side table."""
    return _table_job(spark, root, PageViews).hourly()


def visitor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Of each day's new visitors, how many viewed pages on that day and on every later one."""
    return _table_job(spark, root, Retention).by_first_day()


def shop_visit_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits to the shop: how long they lasted, what was viewed and whether anything was bought."""
    return _table_job(spark, root, Visits).visits()


def unique_visitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly visitors by 2^29-bit map; running counts per new visitor in a side table."""
    return _table_job(spark, root, MappedVisitors).hourly("uv_estimate")


def hot_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 items per sliding 1-hour window."""
    return _table_job(spark, root, HotItems).ranked()


def hot_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 pages per sliding 10-minute window under lateness rules, with side outputs."""
    return _table_job(spark, root, HotPages).ranked()


def login_fail_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on two failures in a row within 2 seconds."""
    return _table_job(spark, root, LoginAlerts).pairs(ended=True)


def login_fail_cep_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on three failures in a row within less than 5 seconds."""
    return _table_job(spark, root, LoginAlerts).runs(ended=True)


def order_timeout_job(spark: SparkSession, root: str) -> DataFrame:
    """Each creation paid within 15 minutes or timed out with its deadline."""
    return _table_job(spark, root, OrderOutcomes).results(ended=True)


def tx_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment-receipt pairs within -3 s to +5 s."""
    streams = (feed_stream(spark, table_glob(root, feed), feed) for feed in ("order_events", "receipts"))
    return TxPairs(spark, new_workspace(spark, "tx_join_job")).run(*streams).read()


def tx_match_job(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one reconciliation; unmatched payments and receipts as side tables."""
    streams = (feed_stream(spark, table_glob(root, feed), feed) for feed in ("order_events", "receipts"))
    return TxMatches(spark, new_workspace(spark, "tx_match_job")).run(*streams).matched()


def idle_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Running count per age with a 15-second idle reset."""
    return _table_job(spark, root, IdleCounts).counts()


def ad_province_job(spark: SparkSession, root: str) -> DataFrame:
    """Capped clicks per province in sliding windows; warnings as a side table."""
    return _table_job(spark, root, CappedClicks).by_province()


def marketing_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Promotion events per channel and behaviour in 20-second arrival windows."""
    return _table_job(spark, root, Channels).counts(ended=True)


def marketing_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Promotion totals in 1-hour windows sliding by 5 seconds."""
    return _table_job(spark, root, PromotionTotals).sliding()


def profile_loader(spark: SparkSession, root: str):
    """Loader of the profile snapshot from the ``user_profiles`` table under ``root``."""
    from clickweave.plans.enrich import profile_snapshot
    from clickweave.sources.tables import read_table

    return lambda: profile_snapshot(read_table(spark, root, "user_profiles", ["user_key", "name", "age", "row_id"]))


def run_user_enrich(
    spark: SparkSession, messages_path: str, load, workspace: str, refresh_seconds: float = 1800,
    files_per_trigger: int | None = None,
):
    """Enrich the message files under ``messages_path`` continuously; the snapshot is
    reloaded every ``refresh_seconds`` without restarting the stream."""
    from clickweave.sources.jdbc import Snapshot
    from clickweave.streaming.enrich import run_enrich

    messages = feed_stream(spark, messages_path, "key_messages", files_per_trigger)
    return run_enrich(spark, messages, Snapshot(load, refresh_seconds), workspace)


def user_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup message with its profile as JSON, from a refreshed snapshot."""
    workspace = new_workspace(spark, "user_enrich_job")
    rows = run_user_enrich(spark, table_glob(root, "key_messages"), profile_loader(spark, root), workspace)
    return rows.select("log_offset", "value", "payload")


def kafka_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every distinct log line as one message (key: log_offset), and read the topic back.

    Without a broker, the topic is a folder of Parquet records written by the
    same distributed write; :func:`clickweave.sources.kafka.publish` sends the
    same records to Kafka.
    """
    from clickweave.sources.kafka import line_records
    from clickweave.sources.tables import read_table

    topic = f"{new_workspace(spark, 'kafka_publish')}/topic"
    line_records(read_table(spark, root, "access_lines", ["log_offset", "line"])).write.parquet(topic)
    return spark.read.parquet(topic)


# Reference SQL (DuckDB dialect).

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(DATE '1970-01-01' + CAST(floor((event_time + 28800) / 86400.0) AS INTEGER) AS DATE) AS day
           FROM user_behavior WHERE behavior = 'pv')
SELECT first_day, day AS active_day, count(*) AS visitor_count
FROM d JOIN (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id) USING (user_id) GROUP BY first_day, day
"""

SHOP_VISIT_SQL = """
WITH e AS (SELECT DISTINCT log_offset, user_id, item_id, behavior, event_time FROM user_behavior),
g AS (SELECT *, coalesce(event_time - lag(event_time) OVER w >= 1800, true) AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_offset)),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time, log_offset ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, make_timestamp(min(event_time) * 1000000) AS visit_start, make_timestamp(max(event_time) * 1000000) AS visit_end,
       count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS view_count, count(*) FILTER (behavior = 'buy') AS buy_count,
       count(DISTINCT item_id) AS item_count
FROM v GROUP BY user_id, visit
"""
