"""Join helpers for small dimension tables.

Board definitions and saved filters are configuration: a few rows per board.
They are broadcast to every task so that the large transition log is never
shuffled to meet them, but only after their size has been checked. A table
that turns out larger than the bound joins by the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows of the (small) input.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
