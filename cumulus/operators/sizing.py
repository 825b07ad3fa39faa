"""Size-checked broadcasts.

A per-series table (one row per station, or per station and load) is joined
to the raw log in several places.  Broadcasting it avoids shuffling the raw
log by station, which would also put a hot station into one task.  The
number of series grows with the data, so the broadcast is decided from a
measured row count: above the bound the join stays a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB for the narrow per-series tables joined here.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is one small job over ``df``; pass a cheap or stored frame.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
