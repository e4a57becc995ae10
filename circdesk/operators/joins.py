"""Join helpers that keep broadcasts to sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (item type groups, request ranges) are broadcast only when
# they really are this small. Beyond that a shuffled join is asked for, as Spark's own
# estimate of a side can be far too low, such as after an explode.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else for a join that shuffles it."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
