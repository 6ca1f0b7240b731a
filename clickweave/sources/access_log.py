"""Raw web-server log lines: scan and parse.

A line is ``ip,user,-,dd/MM/yyyy:HH:mm:ss,+0000,METHOD,url``: comma separated,
no quoting, times in UTC. Fields are kept as stored, without trimming; fields
past the seventh are ignored. A line is malformed when it has fewer than seven
fields or its time is not a real calendar time in that exact pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import once_per_offset, read_table

LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
MIN_FIELDS = 7


def parse_log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` read as UTC; NULL unless it is a real calendar time.

    The explicit ``+0000`` offset makes the parse independent of the session zone.
    """
    return F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_PATTERN + " Z")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` of each row into request fields.

    Adds ip, user_id, ts, method, url and ``reason`` (NULL for well-formed
    lines). Rows are neither dropped nor de-duplicated here.
    """
    fields = F.split(F.col("line"), ",", -1)
    parsed = lines.select(
        "*",
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("ip"),
        F.get(fields, 1).alias("user_id"),
        parse_log_time(F.get(fields, 3)).alias("ts"),
        F.get(fields, 5).alias("method"),
        F.get(fields, 6).alias("url"),
    )
    reason = (
        F.when(F.col("_n") < MIN_FIELDS, F.lit("fewer than 7 fields"))
        .when(F.col("ts").isNull(), F.lit("bad time"))
    )
    return parsed.withColumn("reason", reason).drop("_n")


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines, one row per distinct log_offset, kept byte for byte."""
    return once_per_offset(read_table(spark, root, "access_lines", ["log_offset", "ingest_ts", "line"]))


def well_formed(lines: DataFrame) -> DataFrame:
    """Requests parsed from well-formed lines, with ``event_time`` in epoch seconds.

    Repeated deliveries are not removed here.
    """
    ok = parse_lines(lines).where(F.col("reason").isNull())
    return ok.select(
        "log_offset", "ingest_ts", "ip", "user_id", "ts", "method", "url",
        F.unix_seconds("ts").alias("event_time"),
    )


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed requests of the log under ``root``, repeated deliveries not yet removed."""
    return well_formed(read_table(spark, root, "access_lines", ["log_offset", "ingest_ts", "line"]))


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan raw log text line by line with its stream position and arrival time."""
    return scan_lines(spark, root)


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests with event time, one row per well-formed distinct line."""
    return once_per_offset(requests(spark, root)).select(
        "log_offset", "ip", "user_id", "ts", "method", "url"
    )


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed log lines: log_offset, line and reason."""
    parsed = parse_lines(read_table(spark, root, "access_lines", ["log_offset", "ingest_ts", "line"]))
    return once_per_offset(parsed.where(F.col("reason").isNotNull()).select("log_offset", "line", "reason"))


# Reference SQL (DuckDB dialect).

TEXT_SCAN_SQL = """
SELECT DISTINCT log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, line FROM access_lines
"""

_PARSED_LINES = """
SELECT DISTINCT log_offset, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url
FROM (
  SELECT log_offset, p,
         CASE WHEN regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (SELECT log_offset, string_split(line, ',') AS p FROM access_lines)
  WHERE len(p) >= 7)
WHERE ts IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = _PARSED_LINES

FILTER_PAGE_REQUESTS_SQL = f"""
SELECT log_offset, ip, user_id, ts, url FROM ({_PARSED_LINES})
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
"""

ACCESS_LOG_QUARANTINE_SQL = """
SELECT DISTINCT log_offset, line,
       CASE WHEN len(p) < 7 THEN 'fewer than 7 fields' ELSE 'bad time' END AS reason
FROM (SELECT log_offset, line, string_split(line, ',') AS p FROM access_lines)
WHERE len(p) < 7
   OR NOT coalesce(regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL, false)
"""

KAFKA_PUBLISH_SQL = """
SELECT DISTINCT CAST(log_offset AS VARCHAR) AS key, line AS value FROM access_lines
"""
