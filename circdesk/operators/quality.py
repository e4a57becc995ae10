"""Data checks on delivered files, stored holds, the checkout log and the catalog.

Each check finds rows that the loader or the reports treat in a way staff
should know about: skipped or undated files, late and changed redeliveries,
branch codes that merge when clipped, repeated content, impossible day keys,
checkouts the reports drop, and catalog or type-mapping gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circdesk.functions.daykeys import day_key_date, format_day_key, is_calendar_day, utc_midnight_seconds
from circdesk.functions.fields import split_line
from circdesk.operators.reports import matched_checkout_counts
from circdesk.operators.ingest import batch_date, classify_lines, first_delivery_wins, is_activity_name
from circdesk.operators.joins import small_side
from circdesk.schema import BATCH_DATE_LEN, BATCH_DATE_POS, DAY_KEY_COLUMNS, KEY, LINE_FIELDS

DELIVERY = ["file_name", "delivered_at"]  # of lines from a table, which have no path


# ------------------------------------------------------------ landing files
def delivery_sizes(lines: DataFrame) -> DataFrame:
    """(file_name, delivered_at, lines) per delivery."""
    return lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"))


def skipped_landing_files(lines: DataFrame) -> DataFrame:
    """Deliveries a load skips (reason 'name') or cannot date (reason 'date')."""
    reason = F.when(~is_activity_name(), F.lit("name")).when(batch_date().isNull(), F.lit("date"))
    return (
        delivery_sizes(lines)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*DELIVERY, "reason", F.col("lines").cast("long"))
    )


def late_deliveries(lines: DataFrame, grace_days: int = 2) -> DataFrame:
    """Deliveries more than ``grace_days`` after their batch date, and every redelivery."""
    sizes = delivery_sizes(lines.filter(is_activity_name())).withColumn("batch_date", batch_date())
    dated = sizes.filter(is_calendar_day(F.col("batch_date")))
    lag = F.floor((F.unix_seconds(F.col("delivered_at")) - utc_midnight_seconds(F.col("batch_date"))) / 86400)
    order = Window.partitionBy("file_name").orderBy("delivered_at")
    return (
        dated.withColumn("lag_days", lag.cast("int"))
        .withColumn("delivery_no", F.row_number().over(order).cast("int"))
        .filter((F.col("lag_days") > grace_days) | (F.col("delivery_no") > 1))
        .select(*DELIVERY, "batch_date", "lag_days", "delivery_no", F.col("lines").cast("long"))
    )


def redelivered_batches(lines: DataFrame) -> DataFrame:
    """Lines of the batches that have a file name which was delivered more than once."""
    named = lines.filter(is_activity_name()).withColumn("_batch", F.substring("file_name", BATCH_DATE_POS, BATCH_DATE_LEN))
    times = named.groupBy("file_name", "_batch").agg(F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last"))
    again = times.filter(F.col("first") < F.col("last")).select("_batch").distinct()
    return named.join(small_side(again), "_batch", "left_semi").drop("_batch")


def redelivered_line_changes(numbered: DataFrame) -> DataFrame:
    """Lines of later deliveries that differ from the same id in an earlier delivery.

    A row is kept when any earlier delivery of the same name holds the id with
    different text; ``earlier_line`` comes from the latest earlier delivery.
    The outcome says whether the line was rejected, stored the key itself
    (its delivery won the key), or was ignored because an earlier delivery
    had already stored it. Ids past the end of every earlier delivery are
    additions, not changes, and are left out.
    """
    classified = classify_lines(numbered.filter(is_activity_name()))
    valid = classified.filter(F.col("reject_reason").isNull())
    winners = first_delivery_wins(valid).select(
        *KEY, F.col("file_name").alias("_w_file"), F.col("delivered_at").alias("_w_at")
    )
    w = Window.partitionBy("file_name", "id").orderBy("delivered_at")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    changed = (
        classified.withColumn("earlier_line", F.lag("line").over(w))
        .withColumn("_lo", F.min("line").over(earlier))
        .withColumn("_hi", F.max("line").over(earlier))
        .filter(F.col("_lo").isNotNull() & ((F.col("_lo") != F.col("line")) | (F.col("_hi") != F.col("line"))))
    )
    won = (F.col("_w_file") == F.col("file_name")) & (F.col("_w_at") == F.col("delivered_at"))
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(F.coalesce(won, F.lit(False)), F.lit("inserted"))
        .otherwise(F.lit("ignored"))
    )
    return changed.join(winners, KEY, "left").select(*DELIVERY, "id", "earlier_line", "line", outcome.alias("outcome"))


def branch_prefix_collisions(lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Six-character branch codes reached by two or more distinct raw codes."""
    fields = split_line(F.col("line"))
    hold_codes = (
        lines.filter(is_activity_name() & (F.size(fields) == len(LINE_FIELDS)))
        .groupBy(F.get(fields, 0).alias("code"))
        .agg(F.count(F.lit(1)).alias("hold_lines"), F.lit(0).cast("long").alias("checkouts"))
    )
    checkout_codes = checkouts.groupBy(F.col("branch").alias("code")).agg(
        F.lit(0).cast("long").alias("hold_lines"), F.count(F.lit(1)).alias("checkouts")
    )
    per_code = (
        hold_codes.unionByName(checkout_codes)
        .groupBy("code")
        .agg(F.sum("hold_lines").alias("hold_lines"), F.sum("checkouts").alias("checkouts"))
    )
    return (
        per_code.groupBy(F.substring("code", 1, 6).alias("clipped"))
        .agg(
            F.array_sort(F.collect_list("code")).alias("codes"),
            F.sum("hold_lines").cast("long").alias("hold_lines"),
            F.sum("checkouts").cast("long").alias("checkouts"),
        )
        .filter(F.size("codes") >= 2)
    )


# ------------------------------------------------------------- stored holds
def repeated_holds(holds: DataFrame) -> DataFrame:
    """Hold contents (the ten line fields) stored two or more times."""
    return (
        holds.groupBy(*LINE_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("date_inserted").alias("batches"))
        .filter(F.col("copies") >= 2)
        .select(*LINE_FIELDS, F.col("copies").cast("long"), F.col("batches").cast("long"))
    )


def invalid_day_keys(holds: DataFrame) -> DataFrame:
    """Holds with a day key that is not a real day, or placed after they ended.

    0 ("never") is allowed only in date_notified and date_available.
    """
    zero_ok = {"date_notified", "date_available"}
    bad = []
    for c in DAY_KEY_COLUMNS:
        valid = is_calendar_day(F.col(c))
        if c in zero_ok:
            valid = valid | (F.col(c) == 0)
        bad.append(F.when(~valid, F.lit(c)))
    placed_after = (
        is_calendar_day(F.col("date_hold_placed"))
        & is_calendar_day(F.col("date_inactive"))
        & (F.col("date_hold_placed") > F.col("date_inactive"))
    )
    return (
        holds.select(*KEY, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_columns"), placed_after.alias("placed_after_inactive"))
        .filter((F.size("bad_columns") > 0) | F.col("placed_after_inactive"))
    )


def decode_dates(holds: DataFrame) -> DataFrame:
    """Typed dates for every day key; 0, negatives and impossible days become null."""
    return holds.select(
        *KEY,
        *[day_key_date(F.col(c)).alias(c) for c in DAY_KEY_COLUMNS],
        day_key_date(F.col("date_inserted")).alias("batch_date"),
    )


def format_day_keys(holds: DataFrame) -> DataFrame:
    """yyyy-mm-dd display text for three day keys, with no calendar check."""
    return holds.select(
        *KEY,
        format_day_key(F.col("date_inactive")).alias("inactive_text"),
        format_day_key(F.col("date_hold_placed")).alias("placed_text"),
        format_day_key(F.col("date_available")).alias("available_text"),
    )


def partition_inventory(holds: DataFrame) -> DataFrame:
    """Per stored batch: rows, span of inactive dates, filled rows and largest id."""
    return holds.groupBy("date_inserted").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date_inactive").alias("min_inactive"),
        F.max("date_inactive").alias("max_inactive"),
        F.count_if(F.col("inactive_reason") == "FILLED").cast("long").alias("filled"),
        F.max("id").alias("max_id"),
    )


def wait_days(holds: DataFrame) -> DataFrame:
    """Filled holds with valid placed and available days, and the days between them."""
    placed, available = day_key_date(F.col("date_hold_placed")), day_key_date(F.col("date_available"))
    return holds.filter(
        (F.col("inactive_reason") == "FILLED") & placed.isNotNull() & available.isNotNull()
    ).withColumn("wait", F.datediff(available, placed))


def hold_wait_days(holds: DataFrame) -> DataFrame:
    """Mean and longest wait from placing to availability, per branch and item type."""
    return wait_days(holds).groupBy("pickup_library", "item_type").agg(
        F.count(F.lit(1)).alias("holds"),
        F.avg("wait").alias("avg_wait"),
        F.max("wait").alias("max_wait"),
        F.count_if(F.col("wait") < 0).cast("long").alias("negative"),
    )


def hold_outcomes_by_month(holds: DataFrame) -> DataFrame:
    """Ended holds per month and reason, with each reason's share of the month."""
    counts = (
        holds.filter(F.col("date_inactive") > 0)
        .groupBy(F.floor(F.col("date_inactive") / 100).cast("int").alias("month"), "inactive_reason")
        .agg(F.count(F.lit(1)).alias("holds"))
    )
    month_total = F.sum("holds").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("holds") / month_total)


def pickup_notice_distribution(holds: DataFrame) -> DataFrame:
    """Holds per reason and notice count, with how many were notified and became available."""
    return holds.groupBy("inactive_reason", "pickup_notices").agg(
        F.count(F.lit(1)).alias("holds"),
        F.count_if(F.col("date_notified") > 0).cast("long").alias("notified"),
        F.count_if(F.col("date_available") > 0).cast("long").alias("available"),
    )


def hold_fill_rate(holds: DataFrame) -> DataFrame:
    """Ended holds per year and branch by outcome, and the share that were picked up (filled)."""
    return (
        holds.filter(F.col("date_inactive") > 0)
        .groupBy(F.floor(F.col("date_inactive") / 10000).cast("int").alias("year"), "pickup_library")
        .agg(
            F.count(F.lit(1)).alias("ended"),
            F.count_if(F.col("inactive_reason") == "FILLED").cast("long").alias("filled"),
            F.count_if(F.col("inactive_reason") == "EXPIRED").cast("long").alias("expired"),
            F.count_if(F.col("inactive_reason").startswith("CANCELLED")).cast("long").alias("cancelled"),
        )
        .withColumn("fill_rate", F.col("filled") / F.col("ended"))
    )


def hold_type_override_mix(holds: DataFrame) -> DataFrame:
    """Holds and filled holds per year, branch, hold type and override flag."""
    return (
        holds.filter(F.col("date_inactive") > 0)
        .groupBy(
            F.floor(F.col("date_inactive") / 10000).cast("int").alias("year"), "pickup_library", "hold_type", "override"
        )
        .agg(
            F.count(F.lit(1)).alias("holds"),
            F.count_if(F.col("inactive_reason") == "FILLED").cast("long").alias("filled"),
        )
    )


# ------------------------------------------------------ checkouts, catalog
def checkout_month() -> F.Column:
    return F.floor(F.col("checkout_ts") / F.lit(10**8)).cast("long").alias("month")


def unknown_item_checkouts(checkouts: DataFrame, items: DataFrame) -> DataFrame:
    """Checkouts the reports drop (null or uncatalogued item id), per branch and month."""
    known = items.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    per_item = checkouts.groupBy("branch", checkout_month(), "item_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = per_item.join(known, "item_id", "left_anti")
    return missing.groupBy("branch", "month").agg(
        F.sum(F.when(F.col("item_id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_ids"),
        F.sum(F.when(F.col("item_id").isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias("unknown_ids"),
        F.count("item_id").cast("long").alias("distinct_unknown"),
    )


def catalog_duplicate_ids(items: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Item ids listed more than once in the catalog, with their types and checkouts."""
    dups = (
        items.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set("item_type")).alias("types"))
        .filter(F.col("listings") >= 2)
    )
    circ = checkouts.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("checkouts"))
    return dups.join(circ, "item_id", "left").select(
        "item_id",
        F.col("listings").cast("long"),
        "types",
        F.coalesce(F.col("checkouts"), F.lit(0)).cast("long").alias("checkouts"),
    )


def unmapped_item_types(holds: DataFrame, items: DataFrame, groups: DataFrame) -> DataFrame:
    """Item types with no reporting category, and the category they nearly match."""
    hold_types = holds.filter(F.col("item_type").isNotNull()).groupBy("item_type").agg(
        F.count(F.lit(1)).alias("hold_rows"), F.lit(0).cast("long").alias("catalog_rows")
    )
    catalog_types = items.filter(F.col("item_type").isNotNull()).groupBy("item_type").agg(
        F.lit(0).cast("long").alias("hold_rows"), F.count(F.lit(1)).alias("catalog_rows")
    )
    types = (
        hold_types.unionByName(catalog_types)
        .groupBy("item_type")
        .agg(F.sum("hold_rows").cast("long").alias("hold_rows"), F.sum("catalog_rows").cast("long").alias("catalog_rows"))
    )
    exact = groups.select(F.substring("item_type", 1, 20).alias("item_type")).distinct()
    near = groups.groupBy(F.upper(F.btrim("item_type", F.lit(" "))).alias("_norm")).agg(
        F.min("item_type").alias("near")
    )
    unmapped = types.join(exact, "item_type", "left_anti").withColumn(
        "_norm", F.upper(F.btrim("item_type", F.lit(" ")))
    )
    return unmapped.join(near, "_norm", "left").select("item_type", "hold_rows", "catalog_rows", "near")


def duplicate_checkout_rows(checkouts: DataFrame) -> DataFrame:
    """Identical checkout rows (null item ids equal), per branch and month."""
    groups = checkouts.groupBy("checkout_ts", "branch", "item_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= 2
    )
    return groups.groupBy("branch", checkout_month()).agg(
        F.count(F.lit(1)).cast("long").alias("repeated_groups"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"),
    )


def checkouts_per_day(checkouts: DataFrame) -> DataFrame:
    """Checkouts and distinct non-null items per branch and day."""
    return checkouts.groupBy("branch", F.floor(F.col("checkout_ts") / F.lit(10**6)).cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("checkouts"), F.count_distinct("item_id").alias("distinct_items")
    )


def checkouts_by_hour(checkouts: DataFrame) -> DataFrame:
    """Checkouts per branch and hour of day, and how many carry no time (00:00:00)."""
    hour = (F.floor(F.col("checkout_ts") / F.lit(10**4)) % 100).cast("int")
    return checkouts.groupBy("branch", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.count_if(F.col("checkout_ts") % F.lit(10**6) == 0).cast("long").alias("at_midnight"),
    )


def monthly_checkouts_by_type(checkouts: DataFrame, items: DataFrame) -> DataFrame:
    """Matched checkouts per month and catalog item type."""
    return matched_checkout_counts(checkouts, items, [checkout_month()]).select("month", "item_type", "checkouts")


def top_items_by_checkouts(checkouts: DataFrame, items: DataFrame, k: int = 10, buckets: int | None = None) -> DataFrame:
    """The k most checked-out items per branch, ties at the cut kept.

    rank = 1 + number of the branch's items with strictly more checkouts. That
    follows from how many items have each count, so items are neither sorted nor
    gathered by branch; only the counts that reach the top are looked up, at most
    k of a branch. ``buckets`` is still accepted but has no effect.
    """
    counts = (
        checkouts.filter(F.col("item_id").isNotNull())
        .groupBy("branch", "item_id")
        .agg(F.count(F.lit(1)).alias("checkouts"))
    )
    more = Window.partitionBy("branch").orderBy(F.col("checkouts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        counts.groupBy("branch", "checkouts")
        .agg(F.count(F.lit(1)).alias("_items"))
        .select("branch", "checkouts", (F.coalesce(F.sum("_items").over(more), F.lit(0)) + 1).cast("int").alias("rank"))
        .filter(F.col("rank") <= k)
    )
    ranked = counts.join(F.broadcast(ranks), ["branch", "checkouts"])
    types = items.filter(F.col("item_type").isNotNull()).groupBy("item_id").agg(F.min("item_type").alias("item_type"))
    # Types of all items are too many to be broadcast to each task.
    return ranked.join(types.hint("merge"), "item_id", "left").select(
        "branch", "item_id", F.col("checkouts").cast("long"), "rank", "item_type"
    )


def missing_batches(names: DataFrame) -> DataFrame:
    """Runs of days without a delivered file between the first and the last batch date.

    ``names`` has the ``file_name`` of deliveries. One row per run:
    ``first_missing``, ``last_missing`` and ``days``.
    """
    day = day_key_date(batch_date())
    days = names.where(is_activity_name()).select(day.alias("day")).where("day is not null").distinct()
    # one row per calendar day at most, so a single ordered pass is small
    gaps = days.withColumn("next", F.lead("day").over(Window.orderBy("day"))).where(F.datediff("next", "day") > 1)
    key = lambda date: F.date_format(date, "yyyyMMdd").cast("int")
    return gaps.select(
        key(F.date_add("day", 1)).alias("first_missing"),
        key(F.date_sub("next", 1)).alias("last_missing"),
        (F.datediff("next", "day") - 1).alias("days"),
    )
