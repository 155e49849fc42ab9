"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task; larger sides are joined with a shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is an extra job over ``df``, meant for small lookup sides (code lists,
    file keys) whose size is not known in advance.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
