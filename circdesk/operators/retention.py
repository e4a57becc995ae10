"""Retention: which stored batches a purge at a milestone selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_expired(holds: DataFrame, milestone: int) -> DataFrame:
    """Holds whose batch date is on or before the milestone (a partition filter)."""
    return holds.filter(F.col("date_inserted") <= int(milestone))


def purge_count(holds: DataFrame, milestone: int) -> DataFrame:
    """One row: milestone, rows and distinct batches a purge would remove (0 and 0 if none)."""
    return select_expired(holds, milestone).agg(
        F.lit(int(milestone)).cast("int").alias("milestone"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date_inserted").alias("batches"),
    )
