"""Joins with tables that are broadcast only after their rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables of keys with up to this many rows (some 30 MB) are sent to every executor;
# larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def broadcast_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The checkpointed ``table``, marked for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.count() <= limit else table
