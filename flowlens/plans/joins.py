"""Joins against small tables, broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every executor. A path or
# address key is well under 200 bytes, so this bounds a broadcast at tens of MB.
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows.

    The count is one cheap Spark job over the small side. Past the bound
    the side is returned unmarked and Spark plans a shuffle join.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
