"""Streaming ingest of feeds: each record is taken in once, however often and late it is delivered.

Each micro-batch writes what it makes of its new records to folders of its own, so a
replayed batch replaces what it wrote before. The positions of stored records are kept
apart, in buckets of neighbouring positions. A batch reads only the buckets that its own
records fall into, so a late record costs one bucket more, whatever lies in between.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.operators.windows import end_timestamp, tumbling_end
from clickweave.session import exists
from clickweave.session import workspace as new_workspace
from clickweave.sources.access_log import INGEST_ACCESS_LOG_SQL
from clickweave.sources.ingest import INGEST_FIELDS, grade
from clickweave.sources.schemas import schema_of
from clickweave.sources.tables import table_path
from clickweave.streaming.running import RunningJob, start
from clickweave.streaming.sources import feed_stream

BATCH, BUCKET = "_batch", "_bucket"

#: Stream positions in a bucket.
OFFSETS_PER_BUCKET = 1 << 20

#: A record's position: offsets repeat between a topic's partitions. Files have one partition, 0.
POSITION = ("log_partition", "log_offset")

#: The feeds that are ingested together.
EVENT_FEEDS = ("user_behavior", "access_lines", "login_events", "ad_clicks", "marketing_events", "order_events", "receipts", "person_events")

Split = Callable[[DataFrame], dict[str, DataFrame]]


def split_feed(feed: str, key: Sequence[str] = ("log_offset",)) -> Split:
    """The clean and the quarantined records of ``feed``."""
    fields = ["ip", "user_id", "ts", "method", "url"] if feed == "access_lines" else [*INGEST_FIELDS[feed], "ts"]
    line = ["line"] if feed == "access_lines" else []

    def split(rows: DataFrame) -> dict[str, DataFrame]:
        graded = grade(rows, feed)
        return {
            "clean": graded.where("reason IS NULL").select(*key, *fields),
            "quarantine": graded.where("reason IS NOT NULL").select(*key, *line, "reason"),
        }

    return split


class TableSink:
    """foreachBatch sink that adds what ``split`` makes of each batch's new records to tables.

    ``key`` names the columns of a record's position. ``ledger``, if given, makes one more
    table from all rows that a batch delivered and from the new records among them.
    """

    def __init__(
        self, spark: SparkSession, out: str, rows: DataFrame, split: Split, key: Sequence[str] = ("log_offset",),
        ledger: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.out, self.split, self.key, self.ledger = spark, out.rstrip("/"), split, list(key), ledger
        self.batch_id = 0
        self.positions = rows.select(*self.key).schema.add(BUCKET, "long").add(BATCH, "long")
        self.schemas = {name: table.schema for name, table in self._tables(rows, rows).items()}

    def _tables(self, delivered: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
        return self.split(new) | ({"ledger": self.ledger(delivered, new)} if self.ledger else {})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.batch_id = batch_id
        seen = f"{self.out}/_positions"
        delivered = batch.withColumn(BUCKET, F.floor(F.col("log_offset") / F.lit(OFFSETS_PER_BUCKET)))
        new = delivered.repartition(*self.key).distinct()
        buckets = [f"{seen}/{BUCKET}={r[0]}" for r in delivered.select(BUCKET).distinct().collect()]
        if known := [path for path in buckets if exists(self.spark, path)]:
            stored = self.spark.read.schema(self.positions).option("basePath", seen).parquet(*known)
            # Positions take a few bits in a file and many bytes in memory, so they are never sent whole to every task.
            new = new.join(stored.where(F.col(BATCH) != batch_id).hint("merge"), self.key, "left_anti")
        new = new.persist()
        try:
            for name, table in self._tables(delivered.drop(BUCKET), new.drop(BUCKET)).items():
                table.write.mode("overwrite").parquet(f"{self.out}/{name}/{BATCH}={batch_id}")
            # Last, since a write to these files makes Spark forget the new records, which were found with them.
            positions = new.select(*self.key, BUCKET, F.lit(batch_id).alias(BATCH)).repartition(BUCKET)
            positions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, BATCH).parquet(seen)
        finally:
            new.unpersist()

    def rows(self, table: str) -> DataFrame:
        """All rows of a table so far, with the batch that wrote them; none before the first batch."""
        schema = T.StructType([*self.schemas[table], T.StructField(BATCH, T.LongType())])
        path = f"{self.out}/{table}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def read(self, table: str = "clean") -> DataFrame:
        """All rows of a table so far."""
        return self.rows(table).drop(BATCH)


def run_once(stream: DataFrame, sink: TableSink, checkpoint: str) -> TableSink:
    """Write what ``stream`` has available now; a later call goes on from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return sink


def run_ingest(
    spark: SparkSession, feed: str, path: str, workspace: str, files_per_trigger: int | None = None
) -> TableSink:
    """Ingest the ``feed`` files arriving under ``path`` until the available input is done."""
    empty = spark.createDataFrame([], schema_of(feed))
    sink = TableSink(spark, f"{workspace}/tables", empty, split_feed(feed))
    return run_once(feed_stream(spark, path, feed, files_per_trigger), sink, f"{workspace}/checkpoint")


def hourly_account(delivered: DataFrame, new: DataFrame, feed: str) -> DataFrame:
    """Rows that were delivered in each hour of arrival, and how many records among them were clean or quarantined."""
    end = end_timestamp(tumbling_end(F.unix_seconds("ingest_ts"), 3600)).alias("window_end")
    reason = F.col("reason").isNull().cast("long")
    rows = delivered.select(end, F.lit(1).alias("delivered"), F.lit(0).alias("clean"), F.lit(0).alias("quarantined"))
    records = grade(new, feed).select(end, F.lit(0), reason, 1 - reason)
    return rows.union(records).groupBy("window_end").agg(*[F.sum(c).alias(c) for c in ("delivered", "clean", "quarantined")])


class FeedIngest:
    """One job that ingests several feeds until it is stopped.

    ``streams`` holds a stream of each feed: ``feed_stream`` for files, ``topic_feed`` for a topic.
    Each feed has a table of its clean records, one of quarantined ones and an account of its deliveries.
    """

    def __init__(self, spark: SparkSession, streams: dict[str, DataFrame], workspace: str):
        self.spark, self.workspace, self.streams, self.sinks = spark, workspace, {}, {}
        for feed, stream in streams.items():
            if "log_partition" not in stream.columns:
                stream = stream.withColumn("log_partition", F.lit(0))
            self.streams[feed] = stream
            account = lambda delivered, new, feed=feed: hourly_account(delivered, new, feed)
            empty = spark.createDataFrame([], stream.schema)
            self.sinks[feed] = TableSink(spark, f"{workspace}/{feed}", empty, split_feed(feed, POSITION), POSITION, account)

    def start(self, interval: str = "10 seconds") -> RunningJob:
        """Take in what has arrived and what goes on arriving; goes on where the job last stopped."""
        return start({feed: (stream, self.sinks[feed].process) for feed, stream in self.streams.items()}, self.workspace, interval)

    def quarantine(self) -> DataFrame:
        """Every feed's bad records: ``feed, log_partition, log_offset, reason``."""
        tables = [s.read("quarantine").select(F.lit(feed).alias("feed"), *POSITION, "reason") for feed, s in self.sinks.items()]
        return reduce(DataFrame.union, tables)

    def account(self) -> DataFrame:
        """For each feed and hour of arrival, all delivered rows: repeated, clean and quarantined ones."""
        sums = [F.sum(c).alias(f"{c}_count") for c in ("delivered", "clean", "quarantined")]
        tables = [s.read("ledger").groupBy("window_end").agg(*sums).withColumn("feed", F.lit(feed)) for feed, s in self.sinks.items()]
        repeated = (F.col("delivered_count") - F.col("clean_count") - F.col("quarantined_count")).alias("repeated_count")
        return reduce(DataFrame.union, tables).select("feed", "window_end", "delivered_count", repeated, "clean_count", "quarantined_count")


def feed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all event feeds in one running job, and account for every delivered row by feed and hour."""
    streams = {feed: feed_stream(spark, table_path(root, feed)[:-1] + "[t]", feed) for feed in EVENT_FEEDS}
    ingest = FeedIngest(spark, streams, new_workspace(spark, "feed-ingest"))
    with ingest.start("0 seconds") as job:
        job.catch_up()
    return ingest.account()


def _ingested(spark: SparkSession, root: str, feed: str, table: str = "clean") -> DataFrame:
    """Ingest the table of ``feed`` under ``root`` in a fresh workspace and read one of the tables written."""
    path = table_path(root, feed)[:-1] + "[t]"  # a pattern, so that a single file can be a stream's source
    return run_ingest(spark, feed, path, new_workspace(spark, f"ingest-{feed}")).read(table)


def ingest_user_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Shop behaviour events as a clean typed table."""
    return _ingested(spark, root, "user_behavior")


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed web-server requests as a typed table."""
    return _ingested(spark, root, "access_lines")


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed log lines with the reason."""
    return _ingested(spark, root, "access_lines", "quarantine")


def ingest_login_events(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts as a clean typed table."""
    return _ingested(spark, root, "login_events")


def ingest_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Ad clicks as a clean typed table."""
    return _ingested(spark, root, "ad_clicks")


def ingest_marketing_events(spark: SparkSession, root: str) -> DataFrame:
    """App promotion events as a clean typed table, timed to the millisecond."""
    return _ingested(spark, root, "marketing_events")


def ingest_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order lifecycle events as a clean typed table."""
    return _ingested(spark, root, "order_events")


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Payment-provider receipts as a clean typed table."""
    return _ingested(spark, root, "receipts")


def ingest_person_events(spark: SparkSession, root: str) -> DataFrame:
    """Keyed person events as a clean typed table."""
    return _ingested(spark, root, "person_events")

# Reference SQL (DuckDB dialect): every delivered row by feed and hour.

_GRADED = {
    feed: f"SELECT DISTINCT log_offset, {' AND '.join(f'{c} IS NOT NULL' for c in schema_of(feed).names)} AS clean FROM {feed}"
    for feed in EVENT_FEEDS if feed != "access_lines"
} | {"access_lines": f"SELECT DISTINCT log_offset, log_offset IN (SELECT log_offset FROM ({INGEST_ACCESS_LOG_SQL})) AS clean FROM access_lines"}

FEED_INGEST_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, make_timestamp((floor(epoch_us(ingest_ts) / 3600000000.0)::BIGINT + 1) * 3600000000) AS window_end,
       count(*) AS delivered_count, count(*) - count(DISTINCT log_offset) AS repeated_count,
       count(DISTINCT CASE WHEN clean THEN log_offset END) AS clean_count,
       count(DISTINCT CASE WHEN NOT clean THEN log_offset END) AS quarantined_count
FROM {feed} JOIN ({graded}) USING (log_offset) GROUP BY window_end"""
    for feed, graded in _GRADED.items()
)
