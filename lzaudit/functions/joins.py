"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be broadcast: dimension rows
# here (a network with its ranges, a store policy) are a few hundred bytes, so
# this keeps a broadcast near 100 MB. Beyond it the join is left to a shuffle
# join, where adaptive execution handles skew.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs once on the (small) dimension table, never on a fact
    table, so the check costs little and keeps the broadcast bounded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
