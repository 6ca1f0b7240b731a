"""String predicates used by the request filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL suffixes of static assets that the page filter drops (case-sensitive).
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def ends_with_any(col: Column | str, suffixes: tuple[str, ...]) -> Column:
    """True when the value ends with one of ``suffixes``, compared exactly at the very end."""
    c = F.col(col) if isinstance(col, str) else col
    return reduce(lambda a, b: a | b, [c.endswith(s) for s in suffixes])


def static_asset(url: Column | str) -> Column:
    """True for URLs of static assets: ``.css``, ``.js``, ``.png`` or ``.ico`` at the very end."""
    return ends_with_any(url, STATIC_SUFFIXES)
