"""Marketing queries: promotion funnel counts and ad-click statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import epoch_millis_ts, epoch_seconds_ts, utc8_day
from clickweave.operators.filters import promotion_events
from clickweave.operators.sequences import daily_click_rank
from clickweave.operators.windows import sliding_counts
from clickweave.sources.tables import once_per_offset, read_table

CHANNEL_WINDOW_US = 20 * 1_000_000
TOTAL_WINDOW_MS, TOTAL_SLIDE_MS = 3_600_000, 5_000
CLICK_LIMIT = 10
PROVINCE_WINDOW, PROVINCE_SLIDE = 3_600, 300
WARNING = "click over10"


def promotions(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Promotion events except exact UNINSTALL, one row per record."""
    me = read_table(spark, root, "marketing_events", list(dict.fromkeys([*columns, "log_offset", "behavior"])))
    return once_per_offset(promotion_events(me)).select(*columns)


def filter_promotion_events(spark: SparkSession, root: str) -> DataFrame:
    """Promotion events with uninstalls dropped."""
    rows = promotions(spark, root, ["log_offset", "user_id", "behavior", "channel", "event_time_ms"])
    return rows.select("log_offset", "user_id", "behavior", "channel", epoch_millis_ts("event_time_ms").alias("ts"))


def channel_counts(rows: DataFrame) -> DataFrame:
    """Events per (20-second arrival-time window, channel, behaviour)."""
    us = F.unix_micros("ingest_ts")
    end = us - F.pmod(us, F.lit(CHANNEL_WINDOW_US)) + F.lit(CHANNEL_WINDOW_US)
    return (
        rows.withColumn("_end", end)
        .groupBy("_end", "channel", "behavior")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.timestamp_micros("_end").alias("window_end"), "channel", "behavior", "event_count")
    )


def marketing_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Promotion events per channel and behaviour in 20-second arrival-time windows."""
    return channel_counts(promotions(spark, root, ["log_offset", "ingest_ts", "channel", "behavior"]))


def marketing_total_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Promotion events in 1-hour windows sliding by 5 seconds, labelled total/total."""
    rows = promotions(spark, root, ["log_offset", "event_time_ms"])
    counts = sliding_counts(rows, [], "event_time_ms", TOTAL_WINDOW_MS, TOTAL_SLIDE_MS, "event_count", unit="ms")
    return counts.select(
        F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "event_count"
    )


def marketing_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Users per channel and UTC+8 day of their first click, and how many went on to download and then install.

    Each stage is the first event at or after the one before it. Only first times are kept, which tasks find
    before rows are moved, so a user with very many events is no burden, and repeats change nothing.
    """
    events = read_table(spark, root, "marketing_events", ["user_id", "channel", "behavior", "event_time_ms"])

    def stage(behavior: str) -> DataFrame:
        return events.where(F.col("behavior") == behavior).select("user_id", "channel", F.col("event_time_ms").alias("at"))

    reached = stage("CLICK").groupBy("user_id", "channel").agg(F.min("at").alias("clicked"))
    for behavior, before, name in (("DOWNLOAD", "clicked", "downloaded"), ("INSTALL", "downloaded", "installed")):
        u, e = reached.alias("u"), stage(behavior).alias("e")
        same = (F.col("u.user_id") == F.col("e.user_id")) & F.col("u.channel").eqNullSafe(F.col("e.channel"))
        later = u.join(e, same & (F.col("e.at") >= F.col(f"u.{before}")), "left")
        reached = later.groupBy(*[F.col(f"u.{c}") for c in reached.columns]).agg(F.min("e.at").alias(name))
    day = utc8_day(F.floor(F.col("clicked") / F.lit(1000)))
    counts = [F.count(c).alias(f"{c}_users") for c in ("clicked", "downloaded", "installed")]
    return reached.groupBy("channel", day.alias("click_day")).agg(*counts)


def ranked_clicks(spark: SparkSession, root: str) -> DataFrame:
    clicks = read_table(
        spark, root, "ad_clicks", ["log_offset", "user_id", "ad_id", "province", "city", "event_time"]
    )
    return daily_click_rank(clicks, CLICK_LIMIT)


def passing_clicks(ranked: DataFrame) -> DataFrame:
    """Clicks within the daily cap."""
    return ranked.where(F.col("click_rank") <= CLICK_LIMIT)


def blacklist_warnings(ranked: DataFrame) -> DataFrame:
    """One warning per group, raised by the first click over the cap."""
    return ranked.where(F.col("click_rank") == CLICK_LIMIT + 1).select(
        "user_id", "ad_id", "click_day",
        F.col("log_offset").alias("warn_offset"),
        epoch_seconds_ts("event_time").alias("warn_ts"),
        F.lit(WARNING).alias("message"),
    )


def province_counts(passing: DataFrame) -> DataFrame:
    """Passing clicks per province in 1-hour windows sliding by 5 minutes."""
    return sliding_counts(
        passing.select("province", "event_time"), ["province"], "event_time",
        PROVINCE_WINDOW, PROVINCE_SLIDE, "click_count",
    )


def ad_click_cap(spark: SparkSession, root: str) -> DataFrame:
    """Only the first 10 clicks per user, ad and UTC+8 day."""
    return passing_clicks(ranked_clicks(spark, root)).select(
        "log_offset", "user_id", "ad_id", "province", "city", epoch_seconds_ts("event_time").alias("ts")
    )


def ad_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """One warning per user, ad and UTC+8 day with more than 10 clicks."""
    return blacklist_warnings(ranked_clicks(spark, root))


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Capped ad clicks per province in sliding 1-hour windows."""
    return province_counts(passing_clicks(ranked_clicks(spark, root)))


# Reference SQL (DuckDB dialect), written independently of the Spark plans.

_PROMO = """
SELECT DISTINCT * FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
"""

FILTER_PROMOTION_EVENTS_SQL = f"""
SELECT log_offset, user_id, behavior, channel, make_timestamp(event_time_ms * 1000) AS ts FROM ({_PROMO})
"""

MARKETING_BY_CHANNEL_SQL = f"""
SELECT make_timestamp(e) AS window_end, channel, behavior, count(*) AS event_count
FROM (SELECT channel, behavior, CAST(floor(epoch_us(ingest_ts) / 20000000.0) AS BIGINT) * 20000000 + 20000000 AS e
      FROM ({_PROMO}))
GROUP BY e, channel, behavior
"""

MARKETING_TOTAL_SLIDING_SQL = f"""
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(e * 1000) AS window_end, count(*) AS event_count
FROM (SELECT unnest(generate_series(CAST(floor(event_time_ms / 5000.0) AS BIGINT) * 5000 + 5000,
                                    CAST(floor(event_time_ms / 5000.0) AS BIGINT) * 5000 + 3600000, 5000)) AS e
      FROM ({_PROMO}))
GROUP BY e
"""

MARKETING_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, coalesce('=' || channel, '') AS k, channel, behavior, event_time_ms AS t FROM marketing_events),
c AS (SELECT user_id, k, any_value(channel) AS channel, min(t) AS t FROM e WHERE behavior = 'CLICK' GROUP BY user_id, k),
d AS (SELECT c.user_id, c.k, min(e.t) AS t FROM c JOIN e USING (user_id, k) WHERE behavior = 'DOWNLOAD' AND e.t >= c.t GROUP BY ALL),
i AS (SELECT d.user_id, d.k, min(e.t) AS t FROM d JOIN e USING (user_id, k) WHERE behavior = 'INSTALL' AND e.t >= d.t GROUP BY ALL)
SELECT c.channel, CAST(DATE '1970-01-01' + CAST(floor((c.t + 28800000) / 86400000.0) AS INTEGER) AS DATE) AS click_day,
       count(*) AS clicked_users, count(d.t) AS downloaded_users, count(i.t) AS installed_users
FROM c LEFT JOIN d USING (user_id, k) LEFT JOIN i USING (user_id, k) GROUP BY c.channel, click_day
"""

_RANKED_CLICKS = """
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY event_time, log_offset) AS n
FROM (SELECT DISTINCT log_offset, user_id, ad_id, province, city, event_time,
             CAST(DATE '1970-01-01' + CAST(floor((event_time + 28800) / 86400.0) AS INTEGER) AS DATE) AS click_day
      FROM ad_clicks)
"""

AD_CLICK_CAP_SQL = f"""
SELECT log_offset, user_id, ad_id, province, city, make_timestamp(event_time * 1000000) AS ts
FROM ({_RANKED_CLICKS}) WHERE n <= 10
"""

AD_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, click_day, log_offset AS warn_offset, make_timestamp(event_time * 1000000) AS warn_ts,
       'click over10' AS message
FROM ({_RANKED_CLICKS}) WHERE n = 11
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT province, make_timestamp(e * 1000000) AS window_end, count(*) AS click_count
FROM (SELECT province, unnest(generate_series(CAST(floor(event_time / 300.0) AS BIGINT) * 300 + 300,
                                              CAST(floor(event_time / 300.0) AS BIGINT) * 300 + 3600, 300)) AS e
      FROM ({_RANKED_CLICKS}) WHERE n <= 10)
GROUP BY province, e
"""
