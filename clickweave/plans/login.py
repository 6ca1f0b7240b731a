"""Login-failure detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.sequences import consecutive_runs
from clickweave.sources.tables import read_table


def is_failure(state: str = "login_state") -> Column:
    """A failure is login_state exactly 'fail'; anything else, NULL included, is not."""
    return F.coalesce(F.col(state) == "fail", F.lit(False))


def logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events", ["log_offset", "user_id", "login_state", "event_time"])


def fail_pairs(events: DataFrame, within: int = 2) -> DataFrame:
    """Two adjacent failures of a user at most ``within`` seconds apart."""
    return consecutive_runs(events, "user_id", is_failure(), 2, within, inclusive=True)


def fail_runs(events: DataFrame, n: int = 3, within: int = 5) -> DataFrame:
    """``n`` adjacent failures of a user spanning less than ``within`` seconds."""
    runs = consecutive_runs(events, "user_id", is_failure(), n, within, inclusive=False)
    return runs.withColumn("fail_count", F.lit(n).cast("int"))


def login_fail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every two consecutive login failures of a user at most 2 seconds apart."""
    return fail_pairs(logins(spark, root))


def login_fail_runs(spark: SparkSession, root: str) -> DataFrame:
    """Three consecutive login failures of a user within less than 5 seconds."""
    return fail_runs(logins(spark, root))


# Reference SQL (DuckDB dialect): neighbours by window over the whole user.

_SEQ = """
SELECT user_id, log_offset, event_time, coalesce(login_state = 'fail', false) AS hit,
       lag(log_offset, 1) OVER w AS o1, lag(event_time, 1) OVER w AS t1, lag(coalesce(login_state = 'fail', false), 1) OVER w AS h1,
       lag(log_offset, 2) OVER w AS o2, lag(event_time, 2) OVER w AS t2, lag(coalesce(login_state = 'fail', false), 2) OVER w AS h2
FROM (SELECT DISTINCT log_offset, user_id, login_state, event_time FROM login_events)
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_offset)
"""

LOGIN_FAIL_PAIRS_SQL = f"""
SELECT user_id, o1 AS first_offset, make_timestamp(t1 * 1000000) AS first_fail_ts,
       log_offset AS last_offset, make_timestamp(event_time * 1000000) AS last_fail_ts
FROM ({_SEQ}) WHERE hit AND h1 AND event_time - t1 <= 2
"""

LOGIN_FAIL_RUNS_SQL = f"""
SELECT user_id, o2 AS first_offset, make_timestamp(t2 * 1000000) AS first_fail_ts,
       log_offset AS last_offset, make_timestamp(event_time * 1000000) AS last_fail_ts, CAST(3 AS INTEGER) AS fail_count
FROM ({_SEQ}) WHERE hit AND h1 AND h2 AND event_time - t2 < 5
"""
