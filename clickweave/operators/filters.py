"""Row filters of the feeds. Values are compared exactly as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import static_asset


def page_views(df: DataFrame) -> DataFrame:
    """Shop behaviour rows whose behaviour is exactly ``pv``."""
    return df.where(F.col("behavior") == "pv")


def page_requests(df: DataFrame) -> DataFrame:
    """Requests with method exactly ``GET`` whose URL is not a static asset."""
    return df.where((F.col("method") == "GET") & ~static_asset("url"))


def promotion_events(df: DataFrame) -> DataFrame:
    """Promotion events except exact ``UNINSTALL``; a NULL behaviour passes."""
    return df.where(~F.col("behavior").eqNullSafe("UNINSTALL"))


def payments(df: DataFrame) -> DataFrame:
    """Order events that carry a transaction id (not the empty string, not NULL)."""
    return df.where(F.col("tx_id") != "")
