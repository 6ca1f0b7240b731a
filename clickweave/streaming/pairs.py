"""Pairs of payments and receipts, found as either of them arrives.

A batch's new payments and receipts are joined with each other, and with the earlier ones of the hours
around them, however late they come. Each pair is written once. Nothing of other hours is needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.filters import payments
from clickweave.operators.joins import interval_join
from clickweave.plans.orders import JOIN_LOWER, JOIN_UPPER
from clickweave.sources.schemas import schema_of
from clickweave.streaming.ingest import BATCH, TableSink, run_once

HOUR = 3_600
PAY_FEED, RECEIPT_FEED = "pay", "receipt"


def tx_rows(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts of two streams as one tagged stream."""
    p = payments(orders).select(
        F.lit(PAY_FEED).alias("_feed"), "log_offset", "ingest_ts", "tx_id", "order_id",
        F.lit(None).cast("string").alias("pay_channel"), "event_time",
    )
    r = receipts.select(
        F.lit(RECEIPT_FEED).alias("_feed"), "log_offset", "ingest_ts", "tx_id",
        F.lit(None).cast("long").alias("order_id"), "pay_channel", "event_time",
    )
    return p.unionByName(r)


def split_tx_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    pays = rows.where(F.col("_feed") == PAY_FEED).select("tx_id", "order_id", "log_offset", "event_time")
    recs = rows.where(F.col("_feed") == RECEIPT_FEED).select("tx_id", "pay_channel", "log_offset", "event_time")
    return pays, recs


class TxPairs:
    """Every payment and receipt of one transaction that lie close in time."""

    def __init__(self, spark: SparkSession, workspace: str):
        empty = tx_rows(*(spark.createDataFrame([], schema_of(feed)) for feed in ("order_events", "receipts")))
        self.workspace, self.sink = workspace, None
        self.sink = TableSink(spark, f"{workspace}/tables", empty, self._parts, ("_feed", "log_offset"))

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        new = new.withColumn("hour", F.floor(F.col("event_time") / F.lit(HOUR)))
        join = lambda pays, receipts: interval_join(pays, receipts, JOIN_LOWER, JOIN_UPPER)
        pays, receipts = split_tx_rows(new)
        pairs = join(pays, receipts)
        if self.sink is not None and self.sink.batch_id:
            around = sorted({r.hour + d for r in new.select("hour").distinct().collect() for d in (-1, 0, 1)})
            earlier = self.sink.rows("events").where(F.col("hour").isin(around) & (F.col(BATCH) < self.sink.batch_id))
            earlier_pays, earlier_receipts = split_tx_rows(earlier)
            pairs = pairs.union(join(pays, earlier_receipts)).union(join(earlier_pays, receipts))
        return {"pairs": pairs, "events": new}

    def run(self, orders: DataFrame, receipts: DataFrame) -> TxPairs:
        """Take in what both streams have now; a later call goes on from there."""
        run_once(tx_rows(orders, receipts), self.sink, f"{self.workspace}/checkpoint")
        return self

    def read(self) -> DataFrame:
        return self.sink.read("pairs")
