"""Broadcast a join side only when its measured size is below a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import row_bytes

# Largest side, in estimated bytes, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of a DataFrame: one aggregate over its rows."""
    value = df.select(F.sum(row_bytes(df.schema)).alias("b")).first()["b"]
    return int(value or 0)


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast if it measures at most `limit` bytes.

    Larger sides are returned unmarked, and the planner joins them by a
    shuffle (with adaptive skew handling) instead.
    """
    return F.broadcast(df) if measured_bytes(df) <= limit else df
