"""Settlement of orders against the provider's receipts, however far apart payments and receipts arrive.

Both feeds are reduced per micro-batch: payments to an order's charges, receipts to a count for each
transaction. The parts are added up and joined when an order's row is read, so a late receipt or payment
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.filters import payments
from clickweave.session import workspace as new_workspace
from clickweave.sources.schemas import schema_of
from clickweave.sources.tables import table_path
from clickweave.streaming.ingest import TableSink
from clickweave.streaming.running import RunningJob, start
from clickweave.streaming.sources import feed_stream


def _charges(new: DataFrame) -> dict[str, DataFrame]:
    return {"charges": payments(new).groupBy("order_id", "tx_id").agg(F.min("event_time").alias("first"))}


def _receipts(new: DataFrame) -> dict[str, DataFrame]:
    return {"receipts": new.select("log_offset", "tx_id", "pay_channel", F.timestamp_seconds("event_time").alias("ts"))}


class Settlement:
    """Keeps what orders were charged and what the provider confirmed."""

    def __init__(self, spark: SparkSession, workspace: str):
        sink = lambda feed, parts: TableSink(spark, f"{workspace}/{feed}", spark.createDataFrame([], schema_of(feed)), parts)
        self.workspace, self.orders, self.receipts = workspace, sink("order_events", _charges), sink("receipts", _receipts)

    def start(self, orders: DataFrame, receipts: DataFrame, interval: str = "10 seconds") -> RunningJob:
        return start({"orders": (orders, self.orders.process), "receipts": (receipts, self.receipts.process)}, self.workspace, interval)

    def settled(self) -> DataFrame:
        """One row for each order with a payment: its charges, how many were confirmed, and all their receipts."""
        charges = self.orders.read("charges").groupBy("order_id", "tx_id").agg(F.min("first").alias("first"))
        counts = self.receipts.read("receipts").groupBy("tx_id").agg(F.count(F.lit(1)).alias("n"))
        return charges.join(counts, "tx_id", "left").groupBy("order_id").agg(
            F.timestamp_seconds(F.min("first")).alias("first_pay_ts"),
            F.count(F.lit(1)).alias("charge_count"),
            F.count("n").alias("confirmed_count"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("receipt_count"),
        )

    def unknown_receipts(self) -> DataFrame:
        """Receipts that confirm no payment."""
        return self.receipts.read("receipts").join(self.orders.read("charges").select("tx_id"), "tx_id", "left_anti")


def payment_settlement_job(spark: SparkSession, root: str) -> DataFrame:
    """Each paid order's charges, those that the provider confirmed, and the receipts for them."""
    settlement = Settlement(spark, new_workspace(spark, "settlement"))
    orders, receipts = (feed_stream(spark, table_path(root, feed)[:-1] + "[t]", feed) for feed in ("order_events", "receipts"))
    with settlement.start(orders, receipts, "0 seconds") as job:
        job.catch_up()
    return settlement.settled()


# Reference SQL (DuckDB dialect).

PAYMENT_SETTLEMENT_SQL = """
WITH r AS (SELECT tx_id, count(DISTINCT log_offset) AS n FROM receipts GROUP BY tx_id),
p AS (SELECT order_id, tx_id, min(event_time) AS t FROM order_events WHERE tx_id <> '' GROUP BY order_id, tx_id)
SELECT order_id, make_timestamp(min(t) * 1000000) AS first_pay_ts, count(*) AS charge_count, count(n) AS confirmed_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS receipt_count
FROM p LEFT JOIN r USING (tx_id) GROUP BY order_id
"""
