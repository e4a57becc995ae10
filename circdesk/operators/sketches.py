"""Estimates with stated error bounds, computed with mergeable aggregates.

Every estimate is a partial aggregate that Spark combines map-side, so a very
large branch or a very popular item never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.operators.quality import checkout_month, wait_days

# HyperLogLog++ relative standard deviation: 1% keeps nearly every estimate
# within 5% and all of them far inside 15%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_items_by_branch(checkouts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact checkouts and estimated distinct non-null items per branch and month."""
    return checkouts.groupBy("branch", checkout_month()).agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("distinct_items"),
    )


def approx_wait_percentiles(holds: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Hold count and estimated median and 90th-percentile wait per branch."""
    return wait_days(holds).groupBy("pickup_library").agg(
        F.count(F.lit(1)).alias("holds"),
        F.percentile_approx("wait", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("wait", 0.9, accuracy).cast("int").alias("p90"),
    )


def heavy_hitter_items(checkouts: DataFrame, support: float = 0.005) -> DataFrame:
    """Items with at least ``support`` of all checkouts that carry an item id.

    Counts are exact (a partial aggregate per item), so every reported
    estimate has zero error and the cut is exact at ``support``.
    """
    with_id = checkouts.filter(F.col("item_id").isNotNull())
    total = with_id.agg(F.count(F.lit(1))).scalar()
    counts = with_id.groupBy("item_id").agg(F.count(F.lit(1)).alias("checkouts"))
    return counts.filter(F.col("checkouts") >= F.lit(support) * total).select(
        "item_id", F.col("checkouts").cast("long"), (F.col("checkouts") / total).alias("share")
    )
