"""Column expressions shared by the operators: event time, text fields, hashing."""

from clickweave.functions.time import (
    epoch_seconds_ts,
    epoch_millis_ts,
    window_start,
    utc_text,
    utc8_day,
)
from clickweave.functions.text import ends_with_any, static_asset
from clickweave.functions.hashing import visitor_position

__all__ = [
    "epoch_seconds_ts",
    "epoch_millis_ts",
    "window_start",
    "utc_text",
    "utc8_day",
    "ends_with_any",
    "static_asset",
    "visitor_position",
]
