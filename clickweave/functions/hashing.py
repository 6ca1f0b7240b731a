"""Hash positions for the bounded-memory visitor map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default size of the visitor bit map: 2^29 positions.
VISITOR_MAP_BITS = 1 << 29


def visitor_position(user_id: Column | str, cap: int = VISITOR_MAP_BITS) -> Column:
    """Position of a visitor in a map of ``cap`` bits.

    Over the decimal text of the id ('-' first when negative), ``h`` starts at 0
    and becomes ``(h * 61 + code point) mod cap`` per character. Reducing at each
    step keeps ``h`` below ``cap``, so the product never overflows a long.
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.aggregate(
        F.split(c.cast("string"), ""),
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(61) + F.ascii(ch), F.lit(cap).cast("long")),
    )
