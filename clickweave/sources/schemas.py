"""Fixed schemas of the event feeds and lookup tables.

Every feed carries its stream position ``log_offset`` and its arrival time
``ingest_ts``; arrival order is ``(ingest_ts, log_offset)``. A record delivered
twice repeats its ``log_offset`` and every other column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_POSITION = [
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
]


def _feed(*fields: T.StructField) -> T.StructType:
    return T.StructType(_POSITION + list(fields))


L, I, S = T.LongType(), T.IntegerType(), T.StringType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _feed(
        T.StructField("user_id", L),
        T.StructField("item_id", L),
        T.StructField("category_id", I),
        T.StructField("behavior", S),
        T.StructField("event_time", L),
    ),
    "access_lines": _feed(T.StructField("line", S)),
    "login_events": _feed(
        T.StructField("user_id", L),
        T.StructField("ip", S),
        T.StructField("login_state", S),
        T.StructField("event_time", L),
    ),
    "ad_clicks": _feed(
        T.StructField("user_id", L),
        T.StructField("ad_id", L),
        T.StructField("province", S),
        T.StructField("city", S),
        T.StructField("event_time", L),
    ),
    "marketing_events": _feed(
        T.StructField("user_id", L),
        T.StructField("behavior", S),
        T.StructField("channel", S),
        T.StructField("event_time_ms", L),
    ),
    "order_events": _feed(
        T.StructField("order_id", L),
        T.StructField("event_type", S),
        T.StructField("tx_id", S),
        T.StructField("event_time", L),
    ),
    "receipts": _feed(
        T.StructField("tx_id", S),
        T.StructField("pay_channel", S),
        T.StructField("event_time", L),
    ),
    "person_events": _feed(
        T.StructField("age", I),
        T.StructField("name", S),
        T.StructField("event_time", L),
    ),
    "key_messages": _feed(T.StructField("value", S)),
    "score_events": _feed(
        T.StructField("user_id", L),
        T.StructField("rule_name", S),
        T.StructField("event_time", L),
    ),
}

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "user_profiles": T.StructType(
        [
            T.StructField("row_id", L),
            T.StructField("user_key", S),
            T.StructField("name", S),
            T.StructField("age", I),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "profile_updates": T.StructType(
        [
            T.StructField("row_id", L),
            T.StructField("user_key", S),
            T.StructField("name", S),
            T.StructField("age", I),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "score_rules": T.StructType(
        [
            T.StructField("id", L),
            T.StructField("name", S),
            T.StructField("score", I),
            T.StructField("is_delete", I),
        ]
    ),
}

# Name of the event-time column of each feed and its unit.
EVENT_TIME: dict[str, tuple[str, str]] = {
    "user_behavior": ("event_time", "s"),
    "login_events": ("event_time", "s"),
    "ad_clicks": ("event_time", "s"),
    "marketing_events": ("event_time_ms", "ms"),
    "order_events": ("event_time", "s"),
    "receipts": ("event_time", "s"),
    "person_events": ("event_time", "s"),
    "score_events": ("event_time", "s"),
}


def schema_of(name: str) -> T.StructType:
    if name in FEED_SCHEMAS:
        return FEED_SCHEMAS[name]
    return LOOKUP_SCHEMAS[name]
