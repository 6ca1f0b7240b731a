"""Event-time expressions.

Window arithmetic is done on epoch integers (seconds or milliseconds), so it
never depends on the session time zone and stays inside generated code.
Timestamps are made only at the edge, from those integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
UTC8_OFFSET_SECONDS = 8 * 3_600


def epoch_seconds_ts(col: Column | str) -> Column:
    """Epoch seconds (long) to a timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def epoch_millis_ts(col: Column | str) -> Column:
    """Epoch milliseconds (long) to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def window_start(epoch: Column | str, width: int) -> Column:
    """Start of the epoch-aligned window of ``width`` units holding ``epoch``.

    ``pmod`` keeps the alignment right for times before the epoch.
    """
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return e - F.pmod(e, F.lit(width).cast("long"))


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp_ntz")), fmt
    )


def utc8_day(epoch_seconds: Column | str) -> Column:
    """Calendar date at UTC+8 of an epoch-seconds instant (days start at 16:00 UTC)."""
    e = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(
        F.floor((e + F.lit(UTC8_OFFSET_SECONDS)) / F.lit(SECONDS_PER_DAY)).cast("int")
    )
