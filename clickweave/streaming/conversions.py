"""Which ads lead to purchases: each purchase goes to the buyer's last click before it.

Clicks and purchases are stored as they arrive. Totals are made from the stored records, as a late click
can change which clicks pass the daily cap and which of them was the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.operators.sequences import daily_click_rank
from clickweave.plans.marketing import AD_CLICK_CAP_SQL, CLICK_LIMIT, passing_clicks
from clickweave.session import workspace as new_workspace
from clickweave.sources.schemas import schema_of
from clickweave.sources.tables import table_path
from clickweave.streaming.ingest import TableSink
from clickweave.streaming.running import RunningJob, start
from clickweave.streaming.sources import feed_stream

DAY = 86_400


def last_clicks(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each purchase's ``user_id`` and the ``ad_id`` of the user's latest click at or before it, or null.

    A user's records are cut into days. Within a day the last click is carried from record to record; what a
    day begins with comes from its users' last clicks of earlier days, one row for each user and day.
    """
    click = F.struct("event_time", "log_offset", "ad_id").alias("click")
    rows = clicks.select("user_id", "event_time", F.lit(0).alias("side"), "log_offset", click)
    rows = rows.union(purchases.select("user_id", "event_time", F.lit(1), "log_offset", F.lit(None)))
    rows = rows.withColumn("day", F.floor(F.col("event_time") / F.lit(DAY)))
    inside = Window.partitionBy("user_id", "day").orderBy("event_time", "side", "log_offset")
    days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("user_id", "day").agg(F.max("click").alias("latest"))
    before = latest.select("user_id", "day", F.max("latest").over(days).alias("before"))
    found = rows.withColumn("last", F.last("click", ignorenulls=True).over(inside)).where("side = 1").join(before, ["user_id", "day"])
    return found.select("user_id", F.coalesce("last", "before")["ad_id"].alias("ad_id"))


class Conversions:
    """Keeps clicks and purchases, and totals them per ad."""

    def __init__(self, spark: SparkSession, workspace: str):
        sink = lambda feed, parts: TableSink(spark, f"{workspace}/{feed}", spark.createDataFrame([], schema_of(feed)), parts)
        self.workspace = workspace
        self.clicks = sink("ad_clicks", lambda new: {"clicks": new.select("log_offset", "user_id", "ad_id", "event_time")})
        bought = lambda new: {"purchases": new.where("behavior = 'buy'").select("log_offset", "user_id", "event_time")}
        self.purchases = sink("user_behavior", bought)

    def start(self, clicks: DataFrame, behavior: DataFrame, interval: str = "10 seconds") -> RunningJob:
        return start({"clicks": (clicks, self.clicks.process), "behavior": (behavior, self.purchases.process)}, self.workspace, interval)

    def by_ad(self) -> DataFrame:
        clicks = passing_clicks(daily_click_rank(self.clicks.read("clicks"), CLICK_LIMIT))
        credited = last_clicks(clicks, self.purchases.read("purchases")).where("ad_id IS NOT NULL")
        count = lambda rows, n, users: rows.groupBy("ad_id").agg(F.count(F.lit(1)).alias(n), F.count_distinct("user_id").alias(users))
        totals = count(clicks, "click_count", "clicker_count").join(count(credited, "purchase_count", "buyer_count"), "ad_id", "left")
        return totals.fillna(0, ["purchase_count", "buyer_count"])


def ad_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Per ad its clicks, without those over the daily cap, and the purchases that followed them."""
    conversions = Conversions(spark, new_workspace(spark, "ad-conversion"))
    streams = (feed_stream(spark, table_path(root, feed)[:-1] + "[t]", feed) for feed in ("ad_clicks", "user_behavior"))
    with conversions.start(*streams, "0 seconds") as job:
        job.catch_up()
    return conversions.by_ad()


# Reference SQL (DuckDB dialect).

AD_CONVERSION_SQL = f"""
WITH c AS (SELECT log_offset, user_id, ad_id, epoch(ts)::BIGINT AS t FROM ({AD_CLICK_CAP_SQL})),
p AS (SELECT DISTINCT log_offset, user_id, event_time AS t FROM user_behavior WHERE behavior = 'buy'),
credited AS (SELECT p.user_id, c.ad_id FROM p JOIN c ON c.user_id = p.user_id AND c.t <= p.t
             QUALIFY row_number() OVER (PARTITION BY p.log_offset ORDER BY c.t DESC, c.log_offset DESC) = 1),
b AS (SELECT ad_id, count(*) AS n, count(DISTINCT user_id) AS users FROM credited GROUP BY ad_id)
SELECT ad_id, count(*) AS click_count, count(DISTINCT user_id) AS clicker_count,
       coalesce(any_value(b.n), 0) AS purchase_count, coalesce(any_value(b.users), 0) AS buyer_count
FROM c LEFT JOIN b USING (ad_id) GROUP BY ad_id
"""
