"""Building a day's activity batch from the source system's hold records.

A batch holds filled holds that ended before the day plus holds of any reason
that ended more than ``days`` days earlier; each hold's item id is replaced by
the item's catalog type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.schema import LINE_FIELDS

SOURCE_FIELDS = [c for c in LINE_FIELDS if c != "item_type"]


def cutoff_key(as_of: int, days: int = 90) -> int:
    """The day key ``days`` calendar days before ``as_of``."""
    d = dt.date(as_of // 10000, as_of // 100 % 100, as_of % 100) - dt.timedelta(days=days)
    return d.year * 10000 + d.month * 100 + d.day


def filled_leg(as_of: int) -> Column:
    return (F.col("inactive_reason") == "FILLED") & (F.col("date_inactive") < as_of)


def aged_leg(as_of: int, days: int = 90) -> Column:
    return F.col("date_inactive") < cutoff_key(as_of, days)


def lookup_item_type(source_holds: DataFrame, items: DataFrame) -> DataFrame:
    """Replace item_id by the catalog item type (inner join: unknown ids drop, duplicates multiply)."""
    return source_holds.join(items.select("item_id", "item_type"), "item_id").select(*SOURCE_FIELDS, "item_type")


def daily_extract(source_holds: DataFrame, items: DataFrame, as_of: int, days: int = 90, overlap: bool = True) -> DataFrame:
    """The day's batch. With ``overlap`` a filled hold older than the cutoff appears twice."""
    if overlap:
        legs = source_holds.filter(filled_leg(as_of)).unionByName(source_holds.filter(aged_leg(as_of, days)))
    else:
        legs = source_holds.filter(filled_leg(as_of) | aged_leg(as_of, days))
    return lookup_item_type(legs, items)


def extract_overlap_count(source_holds: DataFrame, items: DataFrame, as_of: int, days: int = 90) -> DataFrame:
    """One row: rows of each leg after the catalog match and rows both legs produced.

    Leg counts are taken per item first and multiplied by the item's number
    of catalog rows, so an item with very many holds is one row in the join.
    """
    one, two = filled_leg(as_of), aged_leg(as_of, days)
    per_item = (
        source_holds.filter((one | two) & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count_if(one).alias("_one"), F.count_if(two).alias("_two"), F.count_if(one & two).alias("_both"))
    )
    listings = items.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("_copies"))
    matched = per_item.join(listings, "item_id")
    return matched.agg(
        F.lit(int(as_of)).alias("as_of"),
        F.coalesce(F.sum(F.col("_one") * F.col("_copies")), F.lit(0)).cast("long").alias("filled_leg"),
        F.coalesce(F.sum(F.col("_two") * F.col("_copies")), F.lit(0)).cast("long").alias("aged_leg"),
        F.coalesce(F.sum(F.col("_both") * F.col("_copies")), F.lit(0)).cast("long").alias("in_both"),
    )


def unmatched_hold_items(source_holds: DataFrame, items: DataFrame) -> DataFrame:
    """Source-hold item ids (null included) that no catalog row has, with hold counts."""
    per_item = source_holds.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("holds"), F.count_if(F.col("inactive_reason").isNull()).alias("open_holds")
    )
    known = items.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    return per_item.join(known, "item_id", "left_anti").select(
        "item_id", F.col("holds").cast("long"), F.col("open_holds").cast("long")
    )
