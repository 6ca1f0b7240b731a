"""Traffic queries: page views, unique visitors, hot pages and hot items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import epoch_seconds_ts, window_start
from clickweave.operators.filters import page_requests, page_views
from clickweave.operators.lateness import arrival_watermarks
from clickweave.operators.ranking import leaderboard, top_n
from clickweave.operators.visitors import (
    approx_visitors,
    bitmap_visitors,
    exact_visitors,
    running_visitors,
)
from clickweave.operators.windows import end_timestamp, sliding_counts, tumbling_counts, tumbling_end, window_counts
from clickweave.sources.access_log import requests
from clickweave.sources.tables import once_per_offset, read_table

HOUR = 3_600
SALTS = 10
PAGE_WINDOW, PAGE_SLIDE = 600, 5
PAGE_DELAY, PAGE_LATENESS = 60, 60
ITEM_WINDOW, ITEM_SLIDE = 3_600, 300
TOP_N = 10


def views(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Page views (behaviour exactly 'pv') with ``columns``; copies not yet removed."""
    ub = read_table(spark, root, "user_behavior", [*columns, "behavior"])
    return page_views(ub).drop("behavior")


def hourly_views(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Page views with their hour's exclusive end ``_end`` (epoch seconds)."""
    return views(spark, root, [*columns, "event_time"]).withColumn("_end", tumbling_end("event_time", HOUR))


def filter_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page-view events of the shop behaviour feed, one row per record."""
    v = views(spark, root, ["log_offset", "user_id", "item_id", "category_id", "event_time"])
    return once_per_offset(v).select(
        "log_offset", "user_id", "item_id", "category_id", epoch_seconds_ts("event_time").alias("ts")
    )


def pv_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Total page views per hour of event time."""
    v = once_per_offset(views(spark, root, ["log_offset", "event_time"]))
    return tumbling_counts(v, [], "event_time", HOUR, "pv_count")


def pv_salted_partials(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views split over ten salt buckets (by log_offset), one row per hour and salt."""
    v = once_per_offset(views(spark, root, ["log_offset", "event_time"]))
    salted = v.withColumn("salt", F.pmod(F.col("log_offset"), F.lit(SALTS)).cast("int"))
    return tumbling_counts(salted, ["salt"], "event_time", HOUR, "partial_count")


def pv_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly totals as the sum of the salted partial counts."""
    return partials.groupBy("window_end").agg(F.sum("partial_count").cast("long").alias("pv_count"))


def uv_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact unique visitors per hour: distinct users with a page view in the hour."""
    counts = exact_visitors(hourly_views(spark, root, ["user_id"]))
    return counts.select(end_timestamp("_end").alias("window_end"), "uv_count")


def uv_bitmap(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct positions of visitors in a 2^29-bit map (may undercount)."""
    counts = bitmap_visitors(hourly_views(spark, root, ["user_id"]))
    return counts.select(end_timestamp("_end").alias("window_end"), "uv_estimate")


def uv_approx_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unique visitors per hour in fixed memory per window."""
    counts = approx_visitors(hourly_views(spark, root, ["user_id"]))
    return counts.select(end_timestamp("_end").alias("window_end"), "uv_approx")


def uv_running(spark: SparkSession, root: str) -> DataFrame:
    """Running unique-visitor count per hour, one row per visitor's first arrival."""
    v = hourly_views(spark, root, ["log_offset", "ingest_ts", "user_id"])
    out = running_visitors(v)
    return out.select(end_timestamp("_end").alias("window_end"), "user_id", "first_offset", "running_uv")


def traffic_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Page views and exact unique visitors side by side per hour."""
    v = once_per_offset(hourly_views(spark, root, ["log_offset", "user_id"]))
    agg = v.groupBy("_end").agg(
        F.count(F.lit(1)).alias("pv_count"), F.count_distinct("user_id").alias("uv_count")
    )
    return agg.select(end_timestamp("_end").alias("window_end"), "pv_count", "uv_count")


def filter_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """GET requests for pages (static assets dropped by URL suffix), one row per record."""
    rows = once_per_offset(page_requests(requests(spark, root)))
    return rows.select("log_offset", "ip", "user_id", "ts", "url")


def page_request_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counted page requests (GET, not static), one row per record."""
    return once_per_offset(page_requests(requests(spark, root)).select("log_offset", "url", "event_time"))


def page_counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Requests per URL in 10-minute windows sliding by 5 seconds."""
    return sliding_counts(page_request_rows(spark, root), ["url"], "event_time", PAGE_WINDOW, PAGE_SLIDE, "request_count")


def rank_pages(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` URLs per window end by count, ties by URL ascending."""
    ranked = top_n(counts, ["window_end"], [F.col("request_count").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "request_count")


def hot_pages_topn(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 URLs per sliding 10-minute window by request count."""
    return rank_pages(page_counts_sliding(spark, root))


def hot_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """One leaderboard text per window of the top 10 URLs."""
    return leaderboard(hot_pages_topn(spark, root), "window_end", "rank", "url", "request_count")


def item_counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Page views per item in 1-hour windows sliding by 5 minutes."""
    v = views(spark, root, ["log_offset", "item_id", "event_time"]).where(F.col("item_id").isNotNull())
    return sliding_counts(once_per_offset(v), ["item_id"], "event_time", ITEM_WINDOW, ITEM_SLIDE, "view_count")


def rank_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items per window end by views, ties by item id ascending."""
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count")


def hot_items_topn(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 items per sliding window by page views."""
    return rank_items(item_counts_sliding(spark, root))


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    """One leaderboard text per window of the top 10 items."""
    return leaderboard(hot_items_topn(spark, root), "window_end", "rank", "item_id", "view_count", label="item")


def watermarked_requests(parsed: DataFrame, delay: int = PAGE_DELAY) -> DataFrame:
    """Page requests with the watermark of their arrival.

    ``parsed`` holds every well-formed request (de-duplicated): filtered-out
    requests still advance the watermark, so the filter comes after.
    """
    marked = arrival_watermarks(parsed.select("log_offset", "ingest_ts", "url", "method", "event_time"), "event_time", delay)
    return page_requests(marked)


def lateness_rows(spark: SparkSession, root: str) -> DataFrame:
    parsed = once_per_offset(requests(spark, root))
    return watermarked_requests(parsed)


def lateness_panes(marked: DataFrame, slide: int = PAGE_SLIDE, lateness: int = PAGE_LATENESS) -> DataFrame:
    """Requests per URL, pane and first window that they do not miss.

    A request misses window end ``e`` when ``e + lateness <= watermark``, so
    only ends after ``watermark - lateness`` are kept for it.
    """
    cut = F.col("watermark_epoch") - F.lit(lateness)
    first_end = cut - F.pmod(cut, F.lit(slide)) + F.lit(slide)
    return (
        marked.select("url", window_start("event_time", slide).alias("_pane"), first_end.alias("_first_end"))
        .groupBy("url", "_pane", "_first_end")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def counts_of_panes(panes: DataFrame, size: int = PAGE_WINDOW, slide: int = PAGE_SLIDE) -> DataFrame:
    """Requests per (url, window_end) from :func:`lateness_panes`."""
    return window_counts(panes, ["url"], "_pane", "_n", size, slide, "request_count", first_end=F.col("_first_end"))


def too_late(
    marked: DataFrame, size: int = PAGE_WINDOW, slide: int = PAGE_SLIDE, lateness: int = PAGE_LATENESS
) -> DataFrame:
    """Requests that miss every window they belong to."""
    last_end = window_start("event_time", slide) + F.lit(size)
    late = marked.where(last_end + F.lit(lateness) <= F.col("watermark_epoch"))
    return late.select(
        "log_offset", "url", epoch_seconds_ts("event_time").alias("ts"),
        epoch_seconds_ts("watermark_epoch").alias("watermark"),
    )


def allowed_lateness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per URL in sliding 10-minute windows under a 1-minute disorder
    bound plus 1 minute of allowed lateness, judged in arrival order."""
    return counts_of_panes(lateness_panes(lateness_rows(spark, root)))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Page requests too late for every window they belong to."""
    return too_late(lateness_rows(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names), written
# independently of the Spark plans: unpartitioned windows instead of
# bucketed prefixes, per-row window expansion instead of panes.

_HOUR_END = "CAST(floor(event_time / 3600.0) AS BIGINT) * 3600 + 3600"

FILTER_PAGE_VIEWS_SQL = """
SELECT DISTINCT log_offset, user_id, item_id, category_id, make_timestamp(event_time * 1000000) AS ts
FROM user_behavior WHERE behavior = 'pv'
"""

PV_HOURLY_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS pv_count
FROM (SELECT DISTINCT log_offset, {_HOUR_END} AS e FROM user_behavior WHERE behavior = 'pv')
GROUP BY e
"""

PV_SALTED_PARTIALS_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, CAST(log_offset % 10 AS INTEGER) AS salt, count(*) AS partial_count
FROM (SELECT DISTINCT log_offset, {_HOUR_END} AS e FROM user_behavior WHERE behavior = 'pv')
GROUP BY e, salt
"""

UV_HOURLY_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(DISTINCT user_id) AS uv_count
FROM (SELECT user_id, {_HOUR_END} AS e FROM user_behavior WHERE behavior = 'pv')
GROUP BY e
"""

UV_BITMAP_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(DISTINCT pos) AS uv_estimate
FROM (
  SELECT {_HOUR_END} AS e,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS pos
  FROM user_behavior WHERE behavior = 'pv')
GROUP BY e
"""

UV_RUNNING_SQL = f"""
WITH v AS (SELECT DISTINCT log_offset, ingest_ts, user_id, {_HOUR_END} AS e FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY e, user_id ORDER BY ingest_ts, log_offset) = 1)
SELECT make_timestamp(e * 1000000) AS window_end, user_id, log_offset AS first_offset,
       row_number() OVER (PARTITION BY e ORDER BY ingest_ts, log_offset) AS running_uv
FROM f
"""

TRAFFIC_HOURLY_SUMMARY_SQL = f"""
SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS pv_count, count(DISTINCT user_id) AS uv_count
FROM (SELECT DISTINCT log_offset, user_id, {_HOUR_END} AS e FROM user_behavior WHERE behavior = 'pv')
GROUP BY e
"""

_PARSED = """
SELECT DISTINCT log_offset, ingest_ts, ip, user_id, ts, method, url, epoch(ts)::BIGINT AS event_time
FROM (
  SELECT log_offset, ingest_ts, p[1] AS ip, p[2] AS user_id, p[6] AS method, p[7] AS url,
         CASE WHEN regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (SELECT log_offset, ingest_ts, string_split(line, ',') AS p FROM access_lines)
  WHERE len(p) >= 7)
WHERE ts IS NOT NULL
"""

_PAGE_REQ = f"""
SELECT * FROM ({_PARSED})
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
"""

PAGE_COUNTS_SLIDING_SQL = f"""
SELECT url, make_timestamp(e * 1000000) AS window_end, count(*) AS request_count
FROM (SELECT url, unnest(generate_series(CAST(floor(event_time / 5.0) AS BIGINT) * 5 + 5,
                                         CAST(floor(event_time / 5.0) AS BIGINT) * 5 + 600, 5)) AS e
      FROM ({_PAGE_REQ}))
GROUP BY url, e
"""

HOT_PAGES_TOPN_SQL = f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY request_count DESC, url) AS rank
  FROM ({PAGE_COUNTS_SLIDING_SQL})) WHERE rank <= 10
"""

HOT_PAGES_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': url=' || url || ' count=' || request_count, chr(10) ORDER BY rank) AS report
FROM ({HOT_PAGES_TOPN_SQL}) GROUP BY window_end
"""

ITEM_COUNTS_SLIDING_SQL = """
SELECT item_id, make_timestamp(e * 1000000) AS window_end, count(*) AS view_count
FROM (SELECT item_id, unnest(generate_series(CAST(floor(event_time / 300.0) AS BIGINT) * 300 + 300,
                                             CAST(floor(event_time / 300.0) AS BIGINT) * 300 + 3600, 300)) AS e
      FROM (SELECT DISTINCT log_offset, item_id, event_time FROM user_behavior
            WHERE behavior = 'pv' AND item_id IS NOT NULL))
GROUP BY item_id, e
"""

HOT_ITEMS_TOPN_SQL = f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM ({ITEM_COUNTS_SLIDING_SQL})) WHERE rank <= 10
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': item=' || item_id || ' count=' || view_count, chr(10) ORDER BY rank) AS report
FROM ({HOT_ITEMS_TOPN_SQL}) GROUP BY window_end
"""

_MARKED = f"""
SELECT *, max(event_time) OVER (ORDER BY ingest_ts, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
FROM ({_PARSED})
"""

_MARKED_PAGES = f"""
SELECT * FROM ({_MARKED})
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
SELECT url, make_timestamp(e * 1000000) AS window_end, count(*) AS request_count
FROM (SELECT url, wm, unnest(generate_series(CAST(floor(event_time / 5.0) AS BIGINT) * 5 + 5,
                                             CAST(floor(event_time / 5.0) AS BIGINT) * 5 + 600, 5)) AS e
      FROM ({_MARKED_PAGES}))
WHERE wm IS NULL OR e + 60 > wm
GROUP BY url, e
"""

LATE_EVENTS_SQL = f"""
SELECT log_offset, url, make_timestamp(event_time * 1000000) AS ts, make_timestamp(wm * 1000000) AS watermark
FROM ({_MARKED_PAGES})
WHERE CAST(floor(event_time / 5.0) AS BIGINT) * 5 + 600 + 60 <= wm
"""

HOT_PAGES_JOB_SQL = f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY request_count DESC, url) AS rank
  FROM ({ALLOWED_LATENESS_COUNTS_SQL})) WHERE rank <= 10
"""
