"""Accounts to review: login failures and ad-click fraud side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.plans.login import LOGIN_FAIL_PAIRS_SQL, login_fail_pairs
from clickweave.plans.marketing import AD_BLACKLIST_SQL, ad_blacklist
from clickweave.sources.tables import read_table


def account_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user with a login alert or an ad warning: how many of each, from how many addresses, and when."""
    alerts, warnings = login_fail_pairs(spark, root), ad_blacklist(spark, root)
    none = F.lit(None)
    failures = alerts.select(F.explode(F.array("first_offset", "last_offset")).alias("log_offset")).distinct()
    addresses = read_table(spark, root, "login_events", ["log_offset", "user_id", "ip"]).join(failures, "log_offset")
    evidence = (
        alerts.select("user_id", F.lit(1).alias("login"), F.lit(0).alias("ad"), none.cast("string").alias("ip"), F.col("last_fail_ts").alias("ts"))
        .union(warnings.select("user_id", F.lit(0), F.lit(1), none, "warn_ts"))
        .union(addresses.select("user_id", F.lit(0), F.lit(0), "ip", none))
    )
    return evidence.groupBy("user_id").agg(
        F.sum("login").alias("login_alerts"), F.count_distinct("ip").alias("ip_count"), F.sum("ad").alias("ad_warnings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


# Reference SQL (DuckDB dialect).

ACCOUNT_RISK_SQL = f"""
WITH a AS ({LOGIN_FAIL_PAIRS_SQL}), w AS ({AD_BLACKLIST_SQL}),
ips AS (SELECT a.user_id, count(DISTINCT ip) AS n FROM a JOIN login_events e ON e.log_offset IN (a.first_offset, a.last_offset) GROUP BY a.user_id),
al AS (SELECT user_id, count(*) AS n, min(last_fail_ts) AS lo, max(last_fail_ts) AS hi FROM a GROUP BY user_id),
ws AS (SELECT user_id, count(*) AS n, min(warn_ts) AS lo, max(warn_ts) AS hi FROM w GROUP BY user_id)
SELECT user_id, coalesce(al.n, 0) AS login_alerts, coalesce(ips.n, 0) AS ip_count, coalesce(ws.n, 0) AS ad_warnings,
       least(al.lo, ws.lo) AS first_ts, greatest(al.hi, ws.hi) AS last_ts
FROM al FULL JOIN ws USING (user_id) LEFT JOIN ips USING (user_id)
"""
