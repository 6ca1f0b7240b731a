"""Results that depend on the order of a key's events: login alerts, order timeouts, idle-reset counts, reconciliation.

A late event can change the results of events around it. So each micro-batch judges again, with the batch
operators, the events that its new ones can affect: those of the same keys and near in time. It appends
what it finds, and an event's newest result counts. Some results become certain only with time, such as that
an order was never paid; they show once the feeds have passed that time, or once the input has ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.joins import PAY, matched_pairs, reconcile, unmatched_pays, unmatched_receipts
from clickweave.operators.segments import idle_reset_counts
from clickweave.plans import login, orders
from clickweave.plans.people import IDLE_SECONDS
from clickweave.sources.schemas import schema_of
from clickweave.streaming.ingest import BATCH, TableSink, run_once
from clickweave.streaming.pairs import HOUR, PAY_FEED, tx_rows

#: Logins arrive at most this many seconds out of order, but for the odd late one.
LOGIN_DISORDER = 3


def newest(rows: DataFrame, event: tuple[str, ...]) -> DataFrame:
    """The result of each event that the latest batch found."""
    rest = [c for c in rows.columns if c not in (*event, BATCH)]
    found = rows.groupBy(*event).agg(F.max_by(F.struct(*rest), BATCH).alias("_result"))
    return found.select(*event, *[F.col(f"_result.{c}").alias(c) for c in rest])


def _certain(rows: DataFrame, after: Column, passed: int | None, ended: bool) -> DataFrame:
    return rows if ended else rows.where(after < F.lit(passed))


class _NearbyEvents:
    """Keeps results that depend on events of the same key in the same hour and one next to it.

    ``columns`` are those that results are made of. ``other`` is -1 if a new event can change results of
    the hour before, 1 if it can change those of the hour after.
    """

    feed: str
    key: str
    columns: tuple[str, ...]
    other: int

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = None
        self.sink = TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of(self.feed)), self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        new = new.select("log_offset", *self.columns, "event_time", F.floor(F.col("event_time") / F.lit(HOUR)).alias("hour"))
        hours = {r.hour for r in new.select("hour").distinct().collect()}
        events = new
        if self.sink is not None and self.sink.batch_id:
            around = sorted({h + d for h in hours for d in (-1, 0, 1)})
            earlier = self.sink.rows("events").where(F.col("hour").isin(around) & (F.col(BATCH) < self.sink.batch_id))
            events = new.union(earlier.join(new.select(self.key).distinct(), self.key, "left_semi").select(*new.columns))
        affected = events.where(F.col("hour").isin(sorted({h + d for h in hours for d in (0, self.other)})))
        return {"events": new, "clock": new.agg(F.max("event_time").alias("passed"))} | self._results(events, affected.select(*new.columns))

    def _results(self, events: DataFrame, affected: DataFrame) -> dict[str, DataFrame]:
        """Tables with a result for each of the ``affected`` events, named by its ``log_offset``."""
        raise NotImplementedError

    def _passed(self) -> int | None:
        return self.sink.read("clock").agg(F.max("passed")).first()[0]


class LoginAlerts(_NearbyEvents):
    """Failures in a row. An alert shows once logins that may still lie between its failures have arrived."""

    feed, key, columns, other = "login_events", "user_id", ("user_id", "login_state"), 1

    def _results(self, events: DataFrame, affected: DataFrame) -> dict[str, DataFrame]:
        # A failure without an alert has a row too: it replaces an alert that a late login has broken.
        failures = affected.where(login.is_failure()).select("log_offset")
        found = {"pairs": login.fail_pairs(events), "runs": login.fail_runs(events)}
        return {name: failures.join(alerts, F.col("log_offset") == F.col("last_offset"), "left") for name, alerts in found.items()}

    def _alerts(self, name: str, ended: bool) -> DataFrame:
        alerts = newest(self.sink.rows(name), ("log_offset",)).where("last_offset IS NOT NULL").drop("log_offset")
        return _certain(alerts, F.unix_seconds("last_fail_ts") + F.lit(LOGIN_DISORDER), self._passed(), ended)

    def pairs(self, ended: bool = False) -> DataFrame:
        return self._alerts("pairs", ended)

    def runs(self, ended: bool = False) -> DataFrame:
        return self._alerts("runs", ended)


class OrderOutcomes(_NearbyEvents):
    """Whether each created order was paid in time. It has timed out once its deadline has passed."""

    feed, key, columns, other = "order_events", "order_id", ("order_id", "event_type", "tx_id"), -1

    def _results(self, events: DataFrame, affected: DataFrame) -> dict[str, DataFrame]:
        outcomes = orders.order_outcomes(events).withColumnRenamed("start_offset", "log_offset")
        return {"outcomes": outcomes.join(affected.select("log_offset"), "log_offset", "left_semi")}

    def _outcomes(self) -> DataFrame:
        return newest(self.sink.rows("outcomes"), ("log_offset",)).withColumnRenamed("log_offset", "start_offset")

    def paid(self) -> DataFrame:
        return orders.paid(self._outcomes())

    def timed_out(self, ended: bool = False) -> DataFrame:
        return _certain(orders.timed_out(self._outcomes()), F.unix_seconds("deadline_ts"), self._passed(), ended)

    def results(self, ended: bool = False) -> DataFrame:
        """Paid and timed-out orders in one table; ``result_ts`` is the payment or the deadline."""
        columns = lambda rows, ts: rows.select("order_id", "create_offset", "result_state", F.col(ts).alias("result_ts"))
        return columns(self.paid(), "pay_ts").union(columns(self.timed_out(ended), "deadline_ts"))


class _Runs:
    """Numbers the events of each key's runs, where a gap of more than ``reach`` seconds ends a run.

    A batch numbers a key's events again from the hour of its first new one on. The numbers go on from the key's
    last event in the ``reach`` seconds before that hour; a key without one starts anew, whatever came earlier.
    """

    key: str
    event: tuple[str, ...]
    reach: int
    number: str
    sink: TableSink | None = None

    def _renumbered(self, new: DataFrame) -> DataFrame:
        """Results of the new events, and of stored ones that they can affect."""
        if self.sink is None or not self.sink.batch_id:
            return self._number(new, None)
        hour = F.floor((F.min("event_time") - F.lit(self.reach)) / F.lit(HOUR)) * F.lit(HOUR)
        starts = new.groupBy(self.key).agg(hour.alias("_from"))
        first = starts.agg(F.min("_from")).first()[0]
        near = F.col("event_time") >= F.lit(first) - F.lit(self.reach)
        stored = self.sink.rows("results").where(near & (F.col(BATCH) < self.sink.batch_id)).join(starts, self.key)
        stored = newest(stored.where(F.col("event_time") >= F.col("_from") - F.lit(self.reach)), self.event)
        before = stored.where(F.col("event_time") < F.col("_from")).withColumn("_seed_pos", F.col(self.number))
        order = F.struct("event_time", *self.event)
        last = before.groupBy(self.key).agg(F.max_by(F.struct(*[c for c in before.columns if c != self.key]), order).alias("_last"))
        return self._number(new.unionByName(stored.where("event_time >= _from").select(*new.columns)), last.select(self.key, "_last.*"))

    def _number(self, events: DataFrame, seed: DataFrame | None) -> DataFrame:
        raise NotImplementedError


class IdleCounts(_Runs):
    """Running counts per age that restart after 15 seconds without an event."""

    feed, key, event, reach, number = "person_events", "age", ("log_offset",), IDLE_SECONDS, "running_count"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of(self.feed)), self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        return {"results": self._renumbered(new.where("age IS NOT NULL").select("age", "log_offset", "event_time"))}

    def _number(self, events: DataFrame, seed: DataFrame | None) -> DataFrame:
        return idle_reset_counts(events, "age", self.reach, seed=seed)

    def counts(self) -> DataFrame:
        found = newest(self.sink.rows("results"), self.event)
        return found.select("log_offset", "age", F.timestamp_seconds("event_time").alias("ts"), "running_count")


class TxMatches(_Runs):
    """One-to-one reconciliation of payments and receipts.

    An event is unmatched once both feeds have passed the time in which its partner could come.
    """

    key, event, reach, number = "tx_id", ("side", "log_offset"), orders.MATCH_WITHIN, "_pos"

    def __init__(self, spark: SparkSession, workspace: str):
        self.workspace = workspace
        empty = tx_rows(*(spark.createDataFrame([], schema_of(feed)) for feed in ("order_events", "receipts")))
        self.sink = TableSink(spark, f"{workspace}/tables", empty, self._parts, ("_feed", "log_offset"))

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        side = F.when(F.col("_feed") == PAY_FEED, F.lit(PAY)).otherwise(F.lit(1 - PAY)).alias("side")
        events = new.select("tx_id", "log_offset", "event_time", side, "order_id", "pay_channel")
        return {"results": self._renumbered(events), "clock": new.groupBy("_feed").agg(F.max("event_time").alias("passed"))}

    def _number(self, events: DataFrame, seed: DataFrame | None) -> DataFrame:
        pays, receipts = events.where(F.col("side") == PAY), events.where(F.col("side") != PAY)
        return reconcile(pays, receipts, self.reach, seed=seed)

    def run(self, order_events: DataFrame, receipts: DataFrame) -> TxMatches:
        """Take in what both streams have now; a later call goes on from there."""
        run_once(tx_rows(order_events, receipts), self.sink, f"{self.workspace}/checkpoint")
        return self

    def _results(self) -> DataFrame:
        return newest(self.sink.rows("results"), self.event)

    def _unmatched(self, rows: DataFrame, ts: str, ended: bool) -> DataFrame:
        feeds = [r.passed for r in self.sink.read("clock").groupBy("_feed").agg(F.max("passed").alias("passed")).collect()]
        return _certain(rows, F.unix_seconds(ts) + F.lit(self.reach), min(feeds) if len(feeds) == 2 else None, ended)

    def matched(self) -> DataFrame:
        return matched_pairs(self._results())

    def unmatched_pays(self, ended: bool = False) -> DataFrame:
        return self._unmatched(unmatched_pays(self._results()), "pay_ts", ended)

    def unmatched_receipts(self, ended: bool = False) -> DataFrame:
        return self._unmatched(unmatched_receipts(self._results()), "receipt_ts", ended)
