"""What became of held items: pickups, moves between branches, and shelf load.

Hold history names the item set aside for each hold, but not the checkout that
followed, so checkouts are matched by item, branch and day. Checkouts are
reduced per item and day before any join or window: a placeholder item may
carry a tenth of the log, yet has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.functions.daykeys import day_key_date, is_calendar_day
from circdesk.operators.reports import FILLED, TYPE_WIDTH, checkout_year

DAY = 10**6  # a checkout time divided by this gives its day key


def _day_number(key: Column) -> Column:
    return F.unix_date(day_key_date(key))


def hold_checkout_match(history: DataFrame, checkouts: DataFrame, days: int = 7) -> DataFrame:
    """Each filled hold with the first checkout of its item at its branch within ``days`` days.

    Days are cut into spans of ``days + 1``, so a hold's period touches at most
    two of them and the join is on (item, branch, span). Holds without such a
    checkout, item or day stay, with nulls.
    """
    span = days + 1
    first_of_day = (
        checkouts.filter(F.col("item_id").isNotNull())
        .groupBy("item_id", "branch", F.floor(F.col("checkout_ts") / DAY).cast("int").alias("_key"))
        .agg(F.min("checkout_ts").alias("checkout_ts"))
        .withColumn("_day", _day_number(F.col("_key")))
        .filter(F.col("_day").isNotNull())
        .select(
            "item_id",
            F.col("branch").alias("pickup_library"),
            F.floor(F.col("_day") / span).alias("_span"),
            "_day",
            "checkout_ts",
        )
    )
    hold = ["hold_id", "item_id", "pickup_library", "date_available"]
    ready = _day_number(F.col("date_available"))
    spans = F.array_distinct(F.array(F.floor(ready / span), F.floor((ready + days) / span)))
    waiting = history.filter(F.col("inactive_reason") == FILLED).select(
        *hold, ready.alias("_ready"), F.explode(spans).alias("_span")
    )
    in_time = F.when(F.col("_day").between(F.col("_ready"), F.col("_ready") + days), F.struct("checkout_ts", "_day"))
    return (
        waiting.join(first_of_day, ["item_id", "pickup_library", "_span"], "left")
        .groupBy(*hold, "_ready")
        .agg(F.min(in_time).alias("_first"))
        .select(
            *hold,
            F.col("_first.checkout_ts").alias("checkout_ts"),
            (F.col("_first._day") - F.col("_ready")).cast("int").alias("pickup_days"),
        )
    )


def checkouts_from_holds(history: DataFrame, checkouts: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Copies, checkouts, turnover and the share of checkouts that fulfilled a hold, per year and item type.

    Adds a row per year over all types. A checkout that several holds match counts once.
    """
    visit = ["checkout_ts", "branch", "item_id"]
    fulfilled = (
        hold_checkout_match(history, checkouts, days)
        .filter(F.col("checkout_ts").isNotNull())
        .select("checkout_ts", F.col("pickup_library").alias("branch"), "item_id", F.lit(0).alias("_n"), F.lit(1).alias("_hold"))
    )
    logged = checkouts.filter(F.col("item_id").isNotNull()).select(*visit, F.lit(1).alias("_n"), F.lit(0).alias("_hold"))
    per_item = (
        logged.unionByName(fulfilled)
        .groupBy(*visit)
        .agg(F.sum("_n").alias("_n"), F.max("_hold").alias("_hold"))
        .groupBy(checkout_year(), "item_id")
        .agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") * F.col("_hold")).alias("_held"))
    )
    typed = items.select("item_id", F.substring("item_type", 1, TYPE_WIDTH).alias("item_type"))
    counts = (
        per_item.join(typed, "item_id")
        .groupingSets([["year", "item_type"], ["year"]], "year", "item_type")
        .agg(
            F.sum("_n").alias("checkouts"),
            F.sum("_held").alias("from_holds"),
            (F.grouping("item_type") == 1).alias("all_types"),
        )
    )
    copies = typed.withColumnRenamed("item_type", "_type").rollup("_type").agg(
        F.count(F.lit(1)).alias("copies"), (F.grouping("_type") == 1).alias("_all")
    )
    same_row = F.col("item_type").eqNullSafe(F.col("_type")) & (F.col("all_types") == F.col("_all"))
    return counts.join(copies, same_row).select(
        "year",
        "item_type",
        "all_types",
        "copies",
        "checkouts",
        "from_holds",
        (F.col("from_holds") / F.col("checkouts")).alias("share"),
        (F.col("checkouts") / F.col("copies")).alias("turnover"),
    )


def hold_item_moves(history: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Filled holds per year, branch where the item was last checked out before, and pickup branch.

    Holds are counted per item, day and branch first. One window per item then
    carries its latest checkout forward over a row per day and branch at most.
    """
    waiting = (
        history.filter((F.col("inactive_reason") == FILLED) & is_calendar_day(F.col("date_available")))
        .groupBy("item_id", F.col("date_available").cast("long").alias("_day"), F.col("pickup_library").alias("to_branch"))
        .agg(F.count(F.lit(1)).alias("holds"))
    )
    # The smallest (-time, branch) is the latest checkout; the first branch by code point breaks ties.
    last_of_day = (
        checkouts.filter(F.col("item_id").isNotNull())
        .groupBy("item_id", F.floor(F.col("checkout_ts") / DAY).alias("_day"))
        .agg(F.min(F.struct((-F.col("checkout_ts")).alias("t"), "branch"))["branch"].alias("_branch"))
    )
    before = Window.partitionBy("item_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return (
        waiting.unionByName(last_of_day, allowMissingColumns=True)
        .withColumn("from_branch", F.last("_branch", ignorenulls=True).over(before))
        .filter(F.col("holds").isNotNull())
        .groupBy(F.floor(F.col("_day") / 10000).cast("int").alias("year"), "from_branch", "to_branch")
        .agg(F.sum("holds").alias("holds"))
    )


def hold_shelf_load(history: DataFrame) -> DataFrame:
    """Items put on and taken off each branch's hold shelf per day, and how many stay overnight.

    The running total goes over one row per branch and day.
    """
    start, end = F.col("date_available"), F.col("date_inactive")
    shelved = history.filter(is_calendar_day(start) & is_calendar_day(end) & (start <= end))
    events = F.inline(
        F.array(
            F.struct(start.alias("day"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
            F.struct(end.alias("day"), F.lit(0).alias("_in"), F.lit(1).alias("_out")),
        )
    )
    so_far = Window.partitionBy("pickup_library").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        shelved.select("pickup_library", events)
        .groupBy("pickup_library", "day")
        .agg(F.sum("_in").alias("arrived"), F.sum("_out").alias("removed"))
        .withColumn("on_shelf", F.sum(F.col("arrived") - F.col("removed")).over(so_far))
    )
