"""Figures that libraries plan by: queues for items, holds still to be reported, swaps of idle items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.functions.daykeys import day_key_date, is_calendar_day, utc_date
from circdesk.operators.joins import small_side


def hold_queue_peaks(history: DataFrame) -> DataFrame:
    """Per item: holds, the days they waited, and the largest number that waited at once.

    A hold waits from the day it was placed up to the day before its item was
    available or, where it never was, the hold ended. Days in between without a
    change aren't looked at, so an item has no more rows than days with changes.
    """
    done = F.when(F.coalesce("date_available", F.lit(0)) == 0, F.col("date_inactive")).otherwise(F.col("date_available"))
    waits = history.filter(F.col("item_id").isNotNull()).select(
        "item_id",
        F.unix_date(day_key_date("date_hold_placed")).alias("placed"),
        F.unix_date(day_key_date(done)).alias("done"),
    )
    changes = F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("added"), F.lit(0).alias("left")),
        F.struct(F.col("done").alias("day"), F.lit(0).alias("added"), F.lit(1).alias("left")),
    )
    by_day = Window.partitionBy("item_id").orderBy("day")
    levels = (
        waits.filter("done > placed")
        .select("item_id", F.inline(changes))
        .groupBy("item_id", "day")
        .agg(F.sum("added").alias("added"), (F.sum("added") - F.sum("left")).alias("change"))
        .withColumn("waiting", F.sum("change").over(by_day))
        .withColumn("days", F.coalesce(F.lead("day").over(by_day) - F.col("day"), F.lit(0)))
    )
    per_level = levels.groupBy("item_id", "waiting").agg(
        F.sum("added").alias("added"), F.min("day").alias("first"), F.sum("days").cast("long").alias("days")
    )
    top = F.max(F.struct("waiting", "first", "days")).alias("top")
    return (
        per_level.groupBy("item_id")
        .agg(F.sum("added").alias("holds"), F.sum(F.col("waiting") * F.col("days")).alias("waiting_days"), top)
        .select(
            "item_id",
            "holds",
            "waiting_days",
            F.col("top.waiting").alias("peak"),
            F.date_format(F.date_from_unix_date("top.first"), "yyyyMMdd").cast("int").alias("peak_from"),
            F.col("top.days").alias("peak_days"),
        )
    )


def estimate_late_holds(holds: DataFrame, last: int) -> DataFrame:
    """Ended holds per reason and month: known by the end of month ``last``, estimated, and in the end.

    ``holds`` has ``delivered_at``. Months grow as records arrive late; how much
    they grow from one month after their end to the next is taken from the
    months that are old enough, and the younger ones are taken to grow alike.
    """
    months = lambda key: F.floor(key / 100) * 12 + key % 100  # so that months can be subtracted
    arrival = utc_date("delivered_at")
    counts = (
        holds.filter(is_calendar_day("date_inactive"))
        .groupBy(
            "inactive_reason",
            months(F.floor(F.col("date_inactive") / 100)).alias("month"),
            (F.year(arrival) * 12 + F.month(arrival)).alias("arrival"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("first", F.min("arrival").over(Window.partitionBy()))  # one row per reason and two months
    )
    end = months(F.lit(last))
    counts = counts.filter(F.col("month").between(F.col("first"), end)).withColumn("age", end - F.col("month"))
    known = F.when(F.col("arrival") <= end, F.col("n")).otherwise(0)
    lag = F.greatest(F.col("arrival") - F.col("month"), F.lit(0))

    # a record counts in the growth after k months if it was there by then (before) or a month later (after)
    steps = F.sequence(F.greatest(lag - 1, F.lit(0)), F.col("age") - 1)
    growth = (
        counts.filter((F.col("arrival") <= end) & (F.col("age") > F.greatest(lag - 1, F.lit(0))))
        .select("inactive_reason", "n", lag.alias("lag"), F.explode(steps).alias("k"))
        .groupBy("inactive_reason", "k")
        .agg(F.sum("n").alias("after"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("n")).otherwise(0)).alias("before"))
        .filter("before > 0")
        .groupBy("inactive_reason")
        .agg(F.array_sort(F.collect_list(F.struct("k", (F.col("after") / F.col("before")).alias("rate")))).alias("growth"))
    )
    per_month = counts.groupBy("inactive_reason", "month", "age").agg(F.sum(known).alias("known"), F.sum("n").alias("final"))
    rates = F.filter(F.coalesce("growth", F.array().cast("array<struct<k:bigint,rate:double>>")), lambda g: g["k"] >= F.col("age"))
    joined = per_month.filter("known > 0").join(
        growth.withColumnRenamed("inactive_reason", "reason"), F.col("inactive_reason").eqNullSafe(F.col("reason")), "left"
    )
    year = F.floor((F.col("month") - 1) / 12)
    return joined.select(
        "inactive_reason",
        (year * 100 + F.col("month") - year * 12).cast("int").alias("month"),
        "known",
        F.aggregate(rates, F.col("known").cast("double"), lambda total, g: total * g["rate"]).alias("estimate"),
        "final",
    )


def _from(branches: Column, place: Column) -> Column:
    """The branch whose places hold ``place``."""
    return F.element_at(F.filter(branches, lambda b: (b["start"] <= place) & (b["gives"] > 0)), -1)["branch"]


def swap_idle_items(checkouts: DataFrame, items: DataFrame, idle_since: int) -> DataFrame:
    """One row per idle item that moves: where it was last checked out, and the branch that gets it.

    Idle items had checkouts, but none since the day ``idle_since``. Items of a
    type stand in a circle, branch by branch, and each goes to the branch that
    stands as many places on as the largest branch has items. So none stays and
    each branch gets as many as it gives. A branch with over half of a type's
    items gives only as many as the others have, the longest idle first.
    """
    last = F.min(F.struct((-F.col("checkout_ts")).alias("before"), "branch")).alias("last")
    types = items.groupBy("item_id").agg(F.min("item_type").alias("item_type"))
    idle = (
        checkouts.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(last)
        .select("item_id", (-F.col("last.before")).alias("last_checkout"), F.col("last.branch").alias("from_branch"))
        .filter(F.col("last_checkout") < int(idle_since) * 10**6)
        .join(types, "item_id")
    )
    sizes = idle.groupBy("item_type", "from_branch").agg(F.count(F.lit(1)).alias("n"))
    of_type = Window.partitionBy("item_type")
    gives = sizes.withColumn("gives", F.least("n", F.sum("n").over(of_type) - F.col("n")))
    before = of_type.orderBy("from_branch").rowsBetween(Window.unboundedPreceding, -1)
    placed = gives.withColumn("start", F.coalesce(F.sum("gives").over(before), F.lit(0)))
    circles = placed.groupBy(F.col("item_type").alias("type")).agg(
        F.sum("gives").alias("all"),
        F.max("gives").alias("most"),
        F.array_sort(F.collect_list(F.struct("start", "gives", F.col("from_branch").alias("branch")))).alias("branches"),
    )
    longest_idle = Window.partitionBy("item_type", "from_branch").orderBy("last_checkout", "item_id")
    own = F.filter("branches", lambda b: b["branch"] == F.col("from_branch"))[0]
    place = F.pmod(own["start"] + F.col("rank") - 1 + F.col("most"), F.col("all"))
    return (
        idle.withColumn("rank", F.row_number().over(longest_idle))
        .join(small_side(circles), F.col("item_type").eqNullSafe(F.col("type")))
        .filter(F.col("rank") <= own["gives"])
        .select("item_id", "item_type", "last_checkout", "from_branch", _from(F.col("branches"), place).alias("to_branch"))
    )
