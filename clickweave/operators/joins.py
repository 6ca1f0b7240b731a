"""Payment/receipt joins and lookup enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.segments import segment_positions

PAY, RECEIPT = 0, 1


def interval_join(
    pays: DataFrame,
    receipts: DataFrame,
    lower: int = -3,
    upper: int = 5,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Every (payment, receipt) pair with equal ``tx_id`` and
    ``pay + lower <= receipt <= pay + upper`` (seconds, both ends inclusive).

    ``pays`` has tx_id, order_id, log_offset, event_time; ``receipts`` has
    tx_id, pay_channel, log_offset, event_time. The equi-join key is
    (tx_id, time bucket of the payment); each receipt is copied to the one or
    two buckets its matching payments can lie in, so a transaction id with
    many events is split by time and the join never pairs rows far apart.
    """
    width = max(bucket_seconds, upper - lower)
    p = pays.select(
        "tx_id", "order_id",
        F.col("log_offset").alias("pay_offset"), F.col("event_time").alias("pay_epoch"),
        F.floor(F.col("event_time") / F.lit(width)).cast("long").alias("_bucket"),
    )
    r_lo = F.floor((F.col("event_time") - F.lit(upper)) / F.lit(width)).cast("long")
    r_hi = F.floor((F.col("event_time") - F.lit(lower)) / F.lit(width)).cast("long")
    r = receipts.select(
        "tx_id", "pay_channel",
        F.col("log_offset").alias("receipt_offset"), F.col("event_time").alias("receipt_epoch"),
        F.explode(F.sequence(r_lo, r_hi)).alias("_bucket"),
    )
    p = p.repartition("tx_id", "_bucket").dropDuplicates(["tx_id", "_bucket", "pay_offset"])
    r = r.repartition("tx_id", "_bucket").dropDuplicates(["tx_id", "_bucket", "receipt_offset"])
    joined = p.join(r, ["tx_id", "_bucket"]).where(
        F.col("receipt_epoch").between(F.col("pay_epoch") + F.lit(lower), F.col("pay_epoch") + F.lit(upper))
    )
    return joined.select(
        "tx_id", "order_id", "pay_offset",
        F.timestamp_seconds("pay_epoch").alias("pay_ts"),
        "receipt_offset",
        F.timestamp_seconds("receipt_epoch").alias("receipt_ts"),
        "pay_channel",
    )


def reconcile(
    pays: DataFrame,
    receipts: DataFrame,
    within: int = 5,
    bucket_seconds: int = 3600,
    seed: DataFrame | None = None,
) -> DataFrame:
    """One-to-one reconciliation per ``tx_id``.

    Both sides are merged in ``(ts, payments first, log_offset)`` order and
    walked holding at most one pending event: an opposite-side event at most
    ``within`` seconds after the pending one matches it; any other event makes
    the pending one unmatched and takes its place.

    Equivalently: consecutive events are *linked* when they are of opposite
    sides and at most ``within`` apart; in each maximal linked segment the
    events pair up 1-2, 3-4, ...; an odd last event is unmatched. Returns every
    event with ``status`` ('matched' or 'unmatched') and, on the second event
    of each pair, ``_prev``, the first. ``seed`` (tx_id, the event fields and
    ``_seed_pos``) continues the walk from an earlier slice.
    """
    fields = ["event_time", "side", "log_offset", "order_id", "pay_channel"]
    events = pays.select(
        "tx_id", "log_offset", "event_time", F.lit(PAY).alias("side"), "order_id",
        F.lit(None).cast("string").alias("pay_channel"),
    ).unionByName(
        receipts.select(
            "tx_id", "log_offset", "event_time", F.lit(RECEIPT).alias("side"),
            F.lit(None).cast("long").alias("order_id"), "pay_channel",
        )
    )

    def link(prev: Column, cur: Column) -> Column:
        return (prev["side"] != cur["side"]) & (cur["event_time"] - prev["event_time"] <= within)

    # Payments and receipts have separate offset ranges, so an event is
    # identified by (side, log_offset).
    pos = segment_positions(
        events,
        "tx_id",
        ["event_time", "side", "log_offset"],
        fields,
        link,
        bucket_seconds,
        within,
        identity=("side", "log_offset"),
        seed=seed,
    )
    even = F.col("_pos") % 2 == 0
    nxt_links = F.coalesce(link(F.struct(*[F.col(c) for c in ["event_time", "side"]]), F.col("_next")), F.lit(False))
    status = F.when(even | nxt_links, F.lit("matched")).otherwise(F.lit("unmatched"))
    return pos.select("tx_id", *fields, "_prev", "_pos", status.alias("status"), even.alias("_second"))


def matched_pairs(recon: DataFrame) -> DataFrame:
    """Matched (payment, receipt) pairs from :func:`reconcile`, one row each."""
    second = recon.where(F.col("_second"))
    cur_is_pay = F.col("side") == PAY
    prev = F.col("_prev")
    return second.select(
        "tx_id",
        F.when(cur_is_pay, F.col("order_id")).otherwise(prev["order_id"]).alias("order_id"),
        F.when(cur_is_pay, F.col("log_offset")).otherwise(prev["log_offset"]).alias("pay_offset"),
        F.timestamp_seconds(F.when(cur_is_pay, F.col("event_time")).otherwise(prev["event_time"])).alias("pay_ts"),
        F.when(cur_is_pay, prev["log_offset"]).otherwise(F.col("log_offset")).alias("receipt_offset"),
        F.timestamp_seconds(F.when(cur_is_pay, prev["event_time"]).otherwise(F.col("event_time"))).alias("receipt_ts"),
        F.when(cur_is_pay, prev["pay_channel"]).otherwise(F.col("pay_channel")).alias("pay_channel"),
    )


def unmatched_pays(recon: DataFrame) -> DataFrame:
    """Payments left unmatched by :func:`reconcile`."""
    rows = recon.where((F.col("status") == "unmatched") & (F.col("side") == PAY))
    return rows.select(
        "tx_id", "order_id", F.col("log_offset").alias("pay_offset"),
        F.timestamp_seconds("event_time").alias("pay_ts"),
    )


def unmatched_receipts(recon: DataFrame) -> DataFrame:
    """Receipts left unmatched by :func:`reconcile`."""
    rows = recon.where((F.col("status") == "unmatched") & (F.col("side") == RECEIPT))
    return rows.select(
        "tx_id", F.col("log_offset").alias("receipt_offset"),
        F.timestamp_seconds("event_time").alias("receipt_ts"), "pay_channel",
    )
