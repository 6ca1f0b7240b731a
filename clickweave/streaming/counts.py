"""Counts that a stream keeps by adding: each micro-batch appends the counts of its new records.

A batch reads nothing of earlier hours, however late its records are; reading a table adds
up the parts. Unique visitors need to know who came before, so a batch also reads the
visitors or bit maps of those hours that it has views in, and of no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.hashing import VISITOR_MAP_BITS, visitor_position
from clickweave.functions.time import utc8_day, window_start
from clickweave.operators.filters import page_requests, page_views, promotion_events
from clickweave.operators.lateness import OFFSETS_PER_BUCKET, arrival_watermarks, offset_bucket
from clickweave.operators.prefix import bucketed_row_number
from clickweave.operators.ranking import leaderboard
from clickweave.operators.sequences import daily_click_rank
from clickweave.operators.windows import end_timestamp, tumbling_counts, tumbling_end, window_counts
from clickweave.plans import marketing, traffic
from clickweave.sources.access_log import parse_lines, well_formed
from clickweave.sources.schemas import schema_of
from clickweave.streaming.ingest import BATCH, TableSink


def _number() -> Column:
    return F.count(F.lit(1))


def _sink(spark: SparkSession, workspace: str, feed: str, parts) -> TableSink:
    return TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of(feed)), parts)


class PageViews:
    """Page views per hour, through ten salted partial counts."""

    feed = "user_behavior"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        salted = page_views(new).withColumn("salt", F.pmod(F.col("log_offset"), F.lit(traffic.SALTS)).cast("int"))
        return {"views": tumbling_counts(salted, ["salt"], "event_time", traffic.HOUR, "partial_count")}

    def partials(self) -> DataFrame:
        return self.sink.read("views").groupBy("window_end", "salt").agg(F.sum("partial_count").alias("partial_count"))

    def hourly(self) -> DataFrame:
        return traffic.pv_from_partials(self.partials())


class Retention:
    """On which days each visitor viewed pages, by UTC+8 dates."""

    feed = "user_behavior"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        return {"days": page_views(new).select("user_id", utc8_day("event_time").alias("day")).distinct()}

    def by_first_day(self) -> DataFrame:
        """Visitors for each day of a first view and each day on which they viewed pages. A visitor has one entry a day at most."""
        days = self.sink.read("days").groupBy("user_id").agg(F.collect_set("day").alias("days"))
        active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("active_day"))
        return active.groupBy("first_day", "active_day").agg(_number().alias("visitor_count"))


class Visits:
    """Visits to the shop: a user's events with less than ``GAP`` seconds between neighbours.

    Two events of one slot, ``GAP`` seconds long, are always in one visit. So each batch reduces its events to a
    row for each user and slot, and visits are made of these: a late event extends or joins them when it comes,
    and a user with very many events has no more rows than there are slots.
    """

    feed, GAP = "user_behavior", 1800

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        slot = F.floor(F.col("event_time") / F.lit(self.GAP)).alias("slot")
        time, times = F.col("event_time"), lambda behavior: F.count_if(F.col("behavior") == behavior)
        return {
            "slots": new.groupBy("user_id", slot).agg(
                F.min(time).alias("first"), F.max(time).alias("last"), _number().alias("event_count"),
                times("pv").alias("view_count"), times("buy").alias("buy_count"),
            ),
            "items": new.where("item_id IS NOT NULL").select("user_id", slot, "item_id").distinct(),
        }

    def visits(self) -> DataFrame:
        counts = ["event_count", "view_count", "buy_count"]
        slots = self.sink.read("slots").groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in counts])
        order = Window.partitionBy("user_id").orderBy("slot")
        starts = F.when(F.coalesce(F.col("first") - F.lag("last").over(order) >= self.GAP, F.lit(True)), F.col("first"))
        slots = slots.withColumn("starts", starts).withColumn("start", F.last("starts", ignorenulls=True).over(order))
        items = self.sink.read("items").distinct().join(slots.select("user_id", "slot", "start"), ["user_id", "slot"])
        items = items.groupBy("user_id", "start").agg(F.count_distinct("item_id").alias("item_count"))
        visits = slots.groupBy("user_id", "start").agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in counts])
        return visits.join(items, ["user_id", "start"], "left").select(
            "user_id", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("last").alias("visit_end"), *counts,
            F.coalesce("item_count", F.lit(0)).alias("item_count"),
        )


class HotItems:
    """Page views per item and five minutes, ranked in sliding windows of an hour."""

    feed = "user_behavior"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        views = page_views(new).where("item_id IS NOT NULL")
        return {"panes": views.groupBy("item_id", window_start("event_time", traffic.ITEM_SLIDE).alias("pane")).agg(_number().alias("n"))}

    def ranked(self) -> DataFrame:
        panes = self.sink.read("panes").groupBy("item_id", "pane").agg(F.sum("n").alias("n"))
        return traffic.rank_items(window_counts(panes, ["item_id"], "pane", "n", traffic.ITEM_WINDOW, traffic.ITEM_SLIDE, "view_count"))


class HotPages:
    """Page requests per URL in sliding windows, but for those that come too late for a window.

    What a request misses is known when it arrives: it depends on the latest event time that came before it.
    """

    feed = "access_lines"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = None
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        lines = parse_lines(new)
        parsed = well_formed(new)
        marked = arrival_watermarks(parsed, "event_time", traffic.PAGE_DELAY)
        if self.sink is not None and self.sink.batch_id:
            before = self.sink.rows("clock").where(F.col(BATCH) < self.sink.batch_id).agg(F.max("latest")).first()[0]
            carried = F.lit(before).cast("long") - F.lit(traffic.PAGE_DELAY)
            marked = marked.withColumn("watermark_epoch", F.greatest("watermark_epoch", carried))
        requests = page_requests(marked)
        return {
            "panes": traffic.lateness_panes(requests),
            "late": traffic.too_late(requests),
            "quarantine": lines.where("reason IS NOT NULL").select("log_offset", "line", "reason"),
            "clock": parsed.agg(F.max("event_time").alias("latest")),
        }

    def counts(self) -> DataFrame:
        panes = self.sink.read("panes").groupBy("url", "_pane", "_first_end").agg(F.sum("_n").alias("_n"))
        return traffic.counts_of_panes(panes)

    def ranked(self) -> DataFrame:
        return traffic.rank_pages(self.counts())

    def report(self) -> DataFrame:
        return leaderboard(self.ranked(), "window_end", "rank", "url", "request_count")

    def late(self) -> DataFrame:
        """Requests that came too late for every window."""
        return self.sink.read("late")


class CappedClicks:
    """The first clicks of each user on an ad and day, up to the one that raises a warning.

    A batch keeps no more of its own clicks than these, and the first of all are among them.
    """

    feed = "ad_clicks"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        clicks = new.select("log_offset", "user_id", "ad_id", "province", "city", "event_time")
        return {"clicks": daily_click_rank(clicks, marketing.CLICK_LIMIT).select(*clicks.columns)}

    def _ranked(self) -> DataFrame:
        return daily_click_rank(self.sink.read("clicks"), marketing.CLICK_LIMIT)

    def passing(self) -> DataFrame:
        return marketing.passing_clicks(self._ranked())

    def warnings(self) -> DataFrame:
        return marketing.blacklist_warnings(self._ranked())

    def by_province(self) -> DataFrame:
        return marketing.province_counts(self.passing())


class PromotionTotals:
    """Promotion events per five seconds, added up in sliding windows of an hour."""

    feed = "marketing_events"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        pane = window_start("event_time_ms", marketing.TOTAL_SLIDE_MS)
        return {"panes": promotion_events(new).groupBy(pane.alias("pane")).agg(_number().alias("n"))}

    def sliding(self) -> DataFrame:
        panes = self.sink.read("panes").groupBy("pane").agg(F.sum("n").alias("n"))
        counts = window_counts(panes, [], "pane", "n", marketing.TOTAL_WINDOW_MS, marketing.TOTAL_SLIDE_MS, "event_count", unit="ms")
        total = F.lit("total")
        return counts.select(total.alias("channel"), total.alias("behavior"), "window_end", "event_count")


class Channels:
    """Promotion events per channel, behaviour and 20 seconds of arrival."""

    feed = "marketing_events"

    def __init__(self, spark: SparkSession, workspace: str):
        self.sink = _sink(spark, workspace, self.feed, self._parts)

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        return {"channels": marketing.channel_counts(promotion_events(new)), "clock": new.agg(F.max("ingest_ts").alias("passed"))}

    def counts(self, ended: bool = False) -> DataFrame:
        """Counts of the windows that have passed by now, or of all once the input has ``ended``."""
        rows = self.sink.read("channels").groupBy("window_end", "channel", "behavior").agg(F.sum("event_count").alias("event_count"))
        passed = self.sink.read("clock").agg(F.max("passed")).first()[0]
        return rows if ended else rows.where(F.col("window_end") <= F.lit(passed))


class _VisitorSink(TableSink):
    """Numbers each hour's new visitors in order of arrival, given a state that knows the earlier ones."""

    def __init__(self, spark: SparkSession, workspace: str, cap: int | None):
        self.cap = cap
        super().__init__(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of("user_behavior")), self._parts)

    def _earlier(self, table: str, hours: DataFrame) -> DataFrame | None:
        """A table's rows of the given hours, but for those that the present batch wrote before it was stopped."""
        if self.batch_id < 1:
            return None
        ends = [r[0] for r in hours.distinct().collect()]
        return self.rows(table).where(F.col("window_end").isin(ends) & (F.col(BATCH) < self.batch_id)) if ends else None

    def _parts(self, new: DataFrame) -> dict[str, DataFrame]:
        views = page_views(new).withColumn("window_end", end_timestamp(tumbling_end("event_time", traffic.HOUR)))
        who = visitor_position("user_id", self.cap) if self.cap else F.col("user_id")
        arrived = F.struct("ingest_ts", "log_offset", "user_id")
        first = views.groupBy("window_end", who.alias("who")).agg(F.min(arrived).alias("first"))
        before, maps = None, {}
        if self.cap:
            first = first.withColumn("chunk", F.bitmap_bucket_number("who")).withColumn("bit", F.bitmap_bit_position("who"))
            earlier = self._earlier("maps", views.select("window_end"))
            if earlier is not None:
                known = earlier.groupBy("window_end", "chunk").agg(F.bitmap_or_agg("bits").alias("known"))
                first = first.join(known, ["window_end", "chunk"], "left").where(~_is_set("known", "bit")).drop("known")
                before = known.groupBy("window_end").agg(F.sum(F.bitmap_count("known")).alias("before"))
            maps = {"maps": first.groupBy("window_end", "chunk").agg(F.bitmap_construct_agg("bit").alias("bits"))}
        else:
            earlier = self._earlier("visitors", views.select("window_end"))
            if earlier is not None:
                seen = earlier.select("window_end", F.col("user_id").alias("who")).hint("merge")  # too many to send to every task
                first = first.join(seen, ["window_end", "who"], "left_anti")
                before = earlier.groupBy("window_end").agg(_number().alias("before"))
        rows = first.select("window_end", "first.*", offset_bucket(OFFSETS_PER_BUCKET, "first.log_offset").alias("_abucket"))
        numbered = bucketed_row_number(rows, ["window_end"], [F.col("ingest_ts"), F.col("log_offset")], "_abucket", "running_uv")
        if before is not None:
            numbered = numbered.join(before, "window_end", "left").withColumn("running_uv", F.col("running_uv") + F.coalesce("before", F.lit(0)))
        return {"visitors": numbered.select("window_end", "user_id", F.col("log_offset").alias("first_offset"), "running_uv")} | maps


def _is_set(bits: str, bit: str) -> Column:
    """Whether a bit of a bit map is set; not in a null one."""
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.col(bit) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.shiftright(byte, 0).bitwiseAND(F.pow(F.lit(2), F.col(bit) % 8).cast("int")) != 0, F.lit(False))


class Visitors:
    """Unique visitors per hour: one row when each is first seen, and the count.

    Exact by default. With ``cap`` positions, an hour's visitors are bits of a map, at most
    ``cap`` of them however many come; visitors that share a position count once.
    """

    feed = "user_behavior"

    def __init__(self, spark: SparkSession, workspace: str, cap: int | None = None):
        self.sink = _VisitorSink(spark, workspace, cap)

    def running(self) -> DataFrame:
        return self.sink.read("visitors")

    def hourly(self, name: str = "uv_count") -> DataFrame:
        return self.running().groupBy("window_end").agg(_number().alias(name))


class MappedVisitors(Visitors):
    """``Visitors`` in maps of 2^29 bits."""

    def __init__(self, spark: SparkSession, workspace: str):
        super().__init__(spark, workspace, VISITOR_MAP_BITS)
