"""Order timeouts and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.time import epoch_seconds_ts
from clickweave.operators.filters import payments
from clickweave.operators.joins import (
    interval_join,
    matched_pairs,
    reconcile,
    unmatched_pays,
    unmatched_receipts,
)
from clickweave.operators.sequences import first_following
from clickweave.sources.tables import once_per_offset, read_table

PAY_WITHIN = 900
JOIN_LOWER, JOIN_UPPER = -3, 5
MATCH_WITHIN = 5


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_events", ["log_offset", "order_id", "event_type", "tx_id", "event_time"])


def pay_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payments: order events carrying a transaction id; copies not yet removed."""
    return payments(order_events(spark, root)).select("tx_id", "order_id", "log_offset", "event_time")


def receipt_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipts", ["tx_id", "pay_channel", "log_offset", "event_time"])


def filter_payments(spark: SparkSession, root: str) -> DataFrame:
    """Order events that carry a transaction id."""
    rows = once_per_offset(payments(order_events(spark, root)))
    return rows.select("log_offset", "order_id", "event_type", "tx_id", epoch_seconds_ts("event_time").alias("ts"))


def order_outcomes(events: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    """Each creation with its closing payment (first later 'pay' of the order)."""
    return first_following(
        events, "order_id", F.col("event_type") == "create", F.col("event_type") == "pay", within,
        carry=["tx_id"],
    )


def paid(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("closed").select(
        "order_id",
        F.col("start_offset").alias("create_offset"),
        epoch_seconds_ts("start_epoch").alias("create_ts"),
        F.col("close_offset").alias("pay_offset"),
        epoch_seconds_ts("close_epoch").alias("pay_ts"),
        F.lit("payed").alias("result_state"),
    )


def timed_out(outcomes: DataFrame, within: int = PAY_WITHIN) -> DataFrame:
    return outcomes.where(~F.col("closed")).select(
        "order_id",
        F.col("start_offset").alias("create_offset"),
        epoch_seconds_ts("start_epoch").alias("create_ts"),
        epoch_seconds_ts(F.col("start_epoch") + F.lit(within)).alias("deadline_ts"),
        F.lit("timeout").alias("result_state"),
    )


def order_paid(spark: SparkSession, root: str) -> DataFrame:
    """Creations paid within 15 minutes, with the payment that closed them."""
    return paid(order_outcomes(order_events(spark, root)))


def order_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Creations not paid within 15 minutes, with their deadline."""
    return timed_out(order_outcomes(order_events(spark, root)))


def tx_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Every payment/receipt pair of a transaction within -3 s to +5 s."""
    return interval_join(pay_rows(spark, root), receipt_rows(spark, root), JOIN_LOWER, JOIN_UPPER)


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(pay_rows(spark, root), receipt_rows(spark, root), MATCH_WITHIN)


def tx_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one matches of payments and receipts within 5 seconds."""
    return matched_pairs(reconciliation(spark, root))


def tx_unmatched_pays(spark: SparkSession, root: str) -> DataFrame:
    """Payments no receipt confirmed under the reconciliation rule."""
    return unmatched_pays(reconciliation(spark, root))


def tx_unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts that matched no payment under the reconciliation rule."""
    return unmatched_receipts(reconciliation(spark, root))


def payment_audit(outcomes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each creation's outcome and the receipt matched to its closing payment."""
    o = outcomes.select(
        "order_id",
        F.col("start_offset").alias("create_offset"),
        F.when(F.col("closed"), F.lit("payed")).otherwise(F.lit("timeout")).alias("result_state"),
        F.when(F.col("closed"), F.col("close_offset")).alias("pay_offset"),
        F.when(F.col("closed"), F.col("close_tx_id")).alias("tx_id"),
    )
    names = ["order_id", "create_offset", "result_state", "pay_offset", "tx_id", "receipt_offset"]
    paid = o.where("pay_offset IS NOT NULL").join(pairs.select("pay_offset", "receipt_offset"), "pay_offset", "left")
    # Timed-out creations have no payment to join: their NULL keys would all meet in one task.
    timed_out = o.where("pay_offset IS NULL").withColumn("receipt_offset", F.lit(None).cast("long"))
    return paid.select(*names).union(timed_out.select(*names))


def order_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per creation: paid in time or timed out, and the receipt confirming the payment."""
    return payment_audit(order_outcomes(order_events(spark, root)), tx_reconcile(spark, root))


# Reference SQL (DuckDB dialect), written independently of the Spark plans:
# a correlated first-payment lookup for timeouts and a literal walk of the
# reconciliation state machine as a recursive query.

FILTER_PAYMENTS_SQL = """
SELECT DISTINCT log_offset, order_id, event_type, tx_id, make_timestamp(event_time * 1000000) AS ts
FROM order_events WHERE tx_id <> ''
"""

_OUTCOMES = """
WITH ev AS (SELECT DISTINCT log_offset, order_id, event_type, tx_id, event_time FROM order_events),
c AS (SELECT * FROM ev WHERE event_type = 'create'),
p AS (SELECT * FROM ev WHERE event_type = 'pay'),
firstpay AS (
  SELECT c.order_id, c.log_offset AS create_offset, c.event_time AS create_t,
         p.log_offset AS pay_offset, p.event_time AS pay_t, p.tx_id
  FROM c JOIN p ON p.order_id = c.order_id
   AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.log_offset > c.log_offset))
  QUALIFY row_number() OVER (PARTITION BY c.log_offset ORDER BY p.event_time, p.log_offset) = 1)
SELECT c.order_id, c.log_offset AS create_offset, c.event_time AS create_t, f.pay_offset, f.pay_t, f.tx_id,
       coalesce(f.pay_t - c.event_time < 900, false) AS closed
FROM c LEFT JOIN firstpay f ON f.create_offset = c.log_offset
"""

ORDER_PAID_SQL = f"""
SELECT order_id, create_offset, make_timestamp(create_t * 1000000) AS create_ts, pay_offset,
       make_timestamp(pay_t * 1000000) AS pay_ts, 'payed' AS result_state
FROM ({_OUTCOMES}) WHERE closed
"""

ORDER_TIMEOUT_SQL = f"""
SELECT order_id, create_offset, make_timestamp(create_t * 1000000) AS create_ts,
       make_timestamp((create_t + 900) * 1000000) AS deadline_ts, 'timeout' AS result_state
FROM ({_OUTCOMES}) WHERE NOT closed
"""

TX_INTERVAL_JOIN_SQL = """
SELECT p.tx_id, p.order_id, p.log_offset AS pay_offset, make_timestamp(p.event_time * 1000000) AS pay_ts,
       r.log_offset AS receipt_offset, make_timestamp(r.event_time * 1000000) AS receipt_ts, r.pay_channel
FROM (SELECT DISTINCT log_offset, order_id, tx_id, event_time FROM order_events WHERE tx_id <> '') p
JOIN (SELECT DISTINCT log_offset, tx_id, pay_channel, event_time FROM receipts) r
  ON r.tx_id = p.tx_id AND r.event_time BETWEEN p.event_time - 3 AND p.event_time + 5
"""

_WALK = """
WITH RECURSIVE ev AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY event_time, side, log_offset) AS i FROM (
    SELECT DISTINCT tx_id, 0 AS side, log_offset, event_time, order_id, CAST(NULL AS VARCHAR) AS pay_channel
    FROM order_events WHERE tx_id <> ''
    UNION ALL
    SELECT DISTINCT tx_id, 1 AS side, log_offset, event_time, CAST(NULL AS BIGINT) AS order_id, pay_channel
    FROM receipts)),
walk(tx_id, i, pend, partner) AS (
  SELECT tx_id, i, i, CAST(NULL AS BIGINT) FROM ev WHERE i = 1
  UNION ALL
  SELECT w.tx_id, e.i,
         CASE WHEN p.i IS NOT NULL AND p.side <> e.side AND e.event_time - p.event_time <= 5 THEN NULL ELSE e.i END,
         CASE WHEN p.i IS NOT NULL AND p.side <> e.side AND e.event_time - p.event_time <= 5 THEN p.i END
  FROM walk w JOIN ev e ON e.tx_id = w.tx_id AND e.i = w.i + 1
  LEFT JOIN ev p ON p.tx_id = w.tx_id AND p.i = w.pend),
pairs AS (
  SELECT a.tx_id, a.i AS ai, b.i AS bi,
         CASE WHEN a.side = 0 THEN a.order_id ELSE b.order_id END AS order_id,
         CASE WHEN a.side = 0 THEN a.log_offset ELSE b.log_offset END AS pay_offset,
         CASE WHEN a.side = 0 THEN a.event_time ELSE b.event_time END AS pay_t,
         CASE WHEN a.side = 0 THEN b.log_offset ELSE a.log_offset END AS receipt_offset,
         CASE WHEN a.side = 0 THEN b.event_time ELSE a.event_time END AS receipt_t,
         CASE WHEN a.side = 0 THEN b.pay_channel ELSE a.pay_channel END AS pay_channel
  FROM walk w JOIN ev a ON a.tx_id = w.tx_id AND a.i = w.partner JOIN ev b ON b.tx_id = w.tx_id AND b.i = w.i),
left_over AS (
  SELECT ev.* FROM ev WHERE NOT EXISTS (
    SELECT 1 FROM pairs q WHERE q.tx_id = ev.tx_id AND (q.ai = ev.i OR q.bi = ev.i)))
"""

TX_RECONCILE_SQL = _WALK + """
SELECT tx_id, order_id, pay_offset, make_timestamp(pay_t * 1000000) AS pay_ts, receipt_offset,
       make_timestamp(receipt_t * 1000000) AS receipt_ts, pay_channel FROM pairs
"""

TX_UNMATCHED_PAYS_SQL = _WALK + """
SELECT tx_id, order_id, log_offset AS pay_offset, make_timestamp(event_time * 1000000) AS pay_ts
FROM left_over WHERE side = 0
"""

TX_UNMATCHED_RECEIPTS_SQL = _WALK + """
SELECT tx_id, log_offset AS receipt_offset, make_timestamp(event_time * 1000000) AS receipt_ts, pay_channel
FROM left_over WHERE side = 1
"""

ORDER_PAYMENT_AUDIT_SQL = _WALK.replace("WITH RECURSIVE ev AS", "WITH RECURSIVE ev AS", 1) + f"""
, outcomes AS ({_OUTCOMES.replace("WITH ev AS", "SELECT * FROM (WITH ev AS", 1)}))
SELECT o.order_id, o.create_offset, CASE WHEN o.closed THEN 'payed' ELSE 'timeout' END AS result_state,
       CASE WHEN o.closed THEN o.pay_offset END AS pay_offset, CASE WHEN o.closed THEN o.tx_id END AS tx_id,
       CASE WHEN o.closed THEN q.receipt_offset END AS receipt_offset
FROM outcomes o LEFT JOIN pairs q ON q.pay_offset = o.pay_offset
"""

ORDER_TIMEOUT_JOB_SQL = f"""
SELECT order_id, create_offset, CASE WHEN closed THEN 'payed' ELSE 'timeout' END AS result_state,
       make_timestamp((CASE WHEN closed THEN pay_t ELSE create_t + 900 END) * 1000000) AS result_ts
FROM ({_OUTCOMES})
"""
