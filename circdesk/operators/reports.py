"""Hold and checkout reports: counts by branch, item type and date range.

Checkouts are always counted per (group, item_id) before they meet the
catalog, so the join sees one row per item and group instead of one per
checkout. That keeps very popular items (a placeholder record may carry a
tenth of all checkouts) from turning into one huge join key, and keeps the
shuffle proportional to distinct items rather than to events.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.operators.joins import small_side
from circdesk.session import work_dir

HOLD_REPORT_KEYS = ["pickup_library", "inactive_reason", "item_type"]
FILLED = "FILLED"
BRANCH_WIDTH = 6
TYPE_WIDTH = 20


# ------------------------------------------------------------ range filters
def filter_inactive_range(holds: DataFrame, start: int, end: int) -> DataFrame:
    """Holds whose date_inactive lies in [start, end]; a reversed range selects nothing."""
    return holds.filter(F.col("date_inactive").between(int(start), int(end)))


def checkout_bounds(start: int, end: int, whole_day: bool = False) -> tuple[int, int]:
    """Timestamp bounds of a day range: midnight of the end day, or its last second."""
    low = int(start) * 1_000_000
    high = int(end) * 1_000_000 + (235959 if whole_day else 0)
    return low, high


def filter_checkout_range(checkouts: DataFrame, start: int, end: int, whole_day: bool = False) -> DataFrame:
    """Checkouts between the bounds of ``checkout_bounds`` (both inclusive)."""
    low, high = checkout_bounds(start, end, whole_day)
    return checkouts.filter(F.col("checkout_ts").between(low, high))


# -------------------------------------------------------------- the reports
def holds_by_branch(holds: DataFrame, start: int, end: int) -> DataFrame:
    """Holds that ended in the range, per branch, reason and item type.

    ``holds`` counts rows with a non-null item type, so '' counts and a null
    type shows up as its own group with 0.
    """
    return (
        filter_inactive_range(holds, start, end)
        .groupBy(*HOLD_REPORT_KEYS)
        .agg(F.count("item_type").alias("holds"))
    )


def holds_by_branch_from_counts(counts: DataFrame, start: int, end: int) -> DataFrame:
    """``holds_by_branch`` from counts of holds per day, branch, reason and item type."""
    has_type = F.when(F.col("item_type").isNotNull(), F.col("holds")).otherwise(0)
    return filter_inactive_range(counts, start, end).groupBy(*HOLD_REPORT_KEYS).agg(F.sum(has_type).alias("holds"))


def matched_checkout_counts(checkouts: DataFrame, items: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Checkouts matched to catalog rows on item_id, counted per ``keys`` + item_type.

    Null and unknown ids drop out; an id listed twice in the catalog counts
    twice. Checkouts are first counted per (keys, item_id).
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    per_item = (
        checkouts.filter(F.col("item_id").isNotNull())
        .groupBy(*key_cols, "item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    names = [c for c in per_item.columns if c not in ("item_id", "_n")]
    return (
        per_item.join(items.select("item_id", "item_type"), "item_id")
        .groupBy(*names, "item_type")
        .agg(F.sum("_n").cast("long").alias("checkouts"))
    )


def checkouts_by_branch(
    checkouts: DataFrame,
    items: DataFrame,
    start: int,
    end: int,
    whole_day: bool = False,
    clip_branch: bool = False,
) -> DataFrame:
    """Checkouts per branch and catalog item type in a day range.

    By default the range ends at 00:00:00 of the end day; ``whole_day`` takes
    the whole end day. ``clip_branch`` groups by the six-character branch code
    that hold records use.
    """
    selected = filter_checkout_range(checkouts, start, end, whole_day)
    branch = F.substring("branch", 1, BRANCH_WIDTH).alias("branch") if clip_branch else F.col("branch")
    return matched_checkout_counts(selected, items, [branch]).select("branch", "item_type", "checkouts")


def order_report(report: DataFrame) -> DataFrame:
    """Sort a report by its columns, first column (the branch) first."""
    return report.orderBy(*report.columns)


def _share(filled: Column, checkouts: Column) -> Column:
    return F.try_divide(filled.cast("double"), checkouts.cast("double"))


def _sides(filled: DataFrame, checkouts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stack a filled-holds count and a checkouts count on shared keys; a missing side is 0."""
    f = filled.select(*keys, F.col("filled").cast("long"), F.lit(0).cast("long").alias("checkouts"))
    c = checkouts.select(*keys, F.lit(0).cast("long").alias("filled"), F.col("checkouts").cast("long"))
    return f.unionByName(c)


def filled_holds(holds: DataFrame) -> DataFrame:
    """Filled holds with a real inactive date, and their year."""
    return holds.filter((F.col("inactive_reason") == FILLED) & (F.col("date_inactive") > 0)).withColumn(
        "year", F.floor(F.col("date_inactive") / 10000).cast("int")
    )


def checkout_year() -> Column:
    return F.floor(F.col("checkout_ts") / F.lit(10**10)).cast("int").alias("year")


def yearly_type_counts(holds: DataFrame, checkouts: DataFrame, items: DataFrame) -> DataFrame:
    """(year, item_type, filled, checkouts) per year and type before any roll-up.

    Checkout types are clipped to the 20 characters hold records keep.
    """
    filled = filled_holds(holds).groupBy("year", "item_type").agg(F.count(F.lit(1)).alias("filled"))
    clipped_items = items.select("item_id", F.substring("item_type", 1, TYPE_WIDTH).alias("item_type"))
    circ = matched_checkout_counts(checkouts, clipped_items, [checkout_year()])
    return (
        _sides(filled, circ, ["year", "item_type"])
        .groupBy("year", "item_type")
        .agg(F.sum("filled").alias("filled"), F.sum("checkouts").alias("checkouts"))
    )


def _with_total_row(counts: DataFrame, key: str, flag: str) -> DataFrame:
    """Per-(year, key) rows plus one all-keys row per year, flagged by ``flag``."""
    rolled = counts.groupingSets([["year", key], ["year"]], "year", key).agg(
        F.sum("filled").cast("long").alias("filled"),
        F.sum("checkouts").cast("long").alias("checkouts"),
        F.grouping(key).alias("_total"),
    )
    return rolled.select(
        "year",
        key,
        (F.col("_total") == 1).alias(flag),
        "filled",
        "checkouts",
        _share(F.col("filled"), F.col("checkouts")).alias("share"),
    )


def hold_share(holds: DataFrame, checkouts: DataFrame, items: DataFrame) -> DataFrame:
    """Filled holds over checkouts per year and item type, plus an all-types row per year."""
    return _with_total_row(yearly_type_counts(holds, checkouts, items), "item_type", "all_types")


def hold_share_by_group(
    holds: DataFrame, checkouts: DataFrame, items: DataFrame, groups: DataFrame, category: str = "audience"
) -> DataFrame:
    """hold_share with item types mapped to a caller's category (e.g. audience).

    A type maps through the groups row whose item_type, clipped to 20
    characters, equals it; unmapped and null types fall in the null group.
    """
    mapping = groups.groupBy(F.substring("item_type", 1, TYPE_WIDTH).alias("item_type")).agg(
        F.min(category).alias(category)
    )
    counts = yearly_type_counts(holds, checkouts, items).join(small_side(mapping), "item_type", "left")
    by_group = counts.groupBy("year", category).agg(
        F.sum("filled").alias("filled"), F.sum("checkouts").alias("checkouts")
    )
    return _with_total_row(by_group, category, f"all_{category}s")


def hold_share_by_branch(holds: DataFrame, checkouts: DataFrame, items: DataFrame) -> DataFrame:
    """Filled holds over checkouts per year and six-character branch code."""
    filled = (
        filled_holds(holds)
        .groupBy("year", F.col("pickup_library").alias("branch"))
        .agg(F.count(F.lit(1)).alias("filled"))
    )
    circ = matched_checkout_counts(
        checkouts, items, [checkout_year(), F.substring("branch", 1, BRANCH_WIDTH).alias("branch")]
    ).groupBy("year", "branch").agg(F.sum("checkouts").alias("checkouts"))
    return (
        _sides(filled, circ, ["year", "branch"])
        .groupBy("year", "branch")
        .agg(F.sum("filled").cast("long").alias("filled"), F.sum("checkouts").cast("long").alias("checkouts"))
        .withColumn("share", _share(F.col("filled"), F.col("checkouts")))
    )


def holds_vs_checkouts_by_branch(
    holds: DataFrame, checkouts: DataFrame, items: DataFrame, start: int, end: int
) -> DataFrame:
    """Filled holds beside whole-day checkouts per six-character branch and item type."""
    filled = (
        filter_inactive_range(holds.filter(F.col("inactive_reason") == FILLED), start, end)
        .groupBy(F.col("pickup_library").alias("branch"), "item_type")
        .agg(F.count(F.lit(1)).alias("filled"))
    )
    clipped_items = items.select("item_id", F.substring("item_type", 1, TYPE_WIDTH).alias("item_type"))
    circ = checkouts_by_branch(checkouts, clipped_items, start, end, whole_day=True, clip_branch=True)
    return (
        _sides(filled, circ, ["branch", "item_type"])
        .groupBy("branch", "item_type")
        .agg(F.sum("filled").cast("long").alias("filled"), F.sum("checkouts").cast("long").alias("checkouts"))
        .withColumn("share", _share(F.col("filled"), F.col("checkouts")))
    )


def branch_year_summary(holds: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Holds ended, holds filled and checkouts per year and six-character branch."""
    ended = (
        holds.filter(F.col("date_inactive") > 0)
        .groupBy(
            F.floor(F.col("date_inactive") / 10000).cast("int").alias("year"),
            F.col("pickup_library").alias("branch"),
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("holds"),
            F.count_if(F.col("inactive_reason") == FILLED).cast("long").alias("filled"),
        )
        .withColumn("checkouts", F.lit(0).cast("long"))
    )
    circ = checkouts.groupBy(checkout_year(), F.substring("branch", 1, BRANCH_WIDTH).alias("branch")).agg(
        F.lit(0).cast("long").alias("holds"),
        F.lit(0).cast("long").alias("filled"),
        F.count(F.lit(1)).cast("long").alias("checkouts"),
    )
    return (
        ended.unionByName(circ)
        .groupBy("year", "branch")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("holds", "filled", "checkouts")])
    )


# ----------------------------------------------------------------- turnover
def turnover(checkouts: DataFrame, items: DataFrame, start: int, end: int) -> DataFrame:
    """Copies (catalog rows), whole-day checkouts and checkouts per copy, per item type."""
    copies = items.groupBy("item_type").agg(F.count(F.lit(1)).alias("copies"))
    circ = matched_checkout_counts(filter_checkout_range(checkouts, start, end, True), items, [])
    return (
        copies.select("item_type", "copies", F.lit(0).cast("long").alias("checkouts"))
        .unionByName(circ.select("item_type", F.lit(0).cast("long").alias("copies"), "checkouts"))
        .groupBy("item_type")
        .agg(F.sum("copies").cast("long").alias("copies"), F.sum("checkouts").cast("long").alias("checkouts"))
        .filter(F.col("copies") > 0)
        .withColumn("turnover", _share(F.col("checkouts"), F.col("copies")))
    )


def turnover_by_group(
    checkouts: DataFrame, items: DataFrame, groups: DataFrame, start: int, end: int, keys: Sequence[str] = ("audience", "format")
) -> DataFrame:
    """Turnover per reporting category; a catalog type maps through an exact groups match."""
    mapping = small_side(groups.select("item_type", *keys))
    per_type = turnover(checkouts, items, start, end).select("item_type", "copies", "checkouts")
    by_type = per_type.join(mapping, "item_type", "left")
    return (
        by_type.groupBy(*keys)
        .agg(F.sum("copies").cast("long").alias("copies"), F.sum("checkouts").cast("long").alias("checkouts"))
        .filter(F.col("copies") > 0)
        .withColumn("turnover", _share(F.col("checkouts"), F.col("copies")))
    )


# --------------------------------------------------------- ranges in one go
def period_bounds(points: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Which periods of each width have points (``at``), with the first and the last of these."""
    periods = F.array(*[F.struct(F.lit(w).alias("width"), F.floor(F.col("at") / w).alias("period")) for w in widths])
    return (
        points.select("at", F.inline(periods))
        .groupBy("width", "period")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def range_pieces(ranges: DataFrame, bounds: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Each range (``low`` to ``high``) as the fewest periods that hold the same points.

    Widths fall, and each divides the one before; the last is 1. A period
    belongs to a range as a whole when all its points do. Only periods with
    points are looked at, and only the two at the ends of a range are cut up.
    """
    names = ranges.columns
    years = F.sequence(F.floor(F.col("low") / widths[0]), F.floor(F.col("high") / widths[0]))
    rest = ranges.where("low <= high").select(*names, F.explode(years).alias("within"))
    pieces = []
    for width, above in zip(widths, [widths[0], *widths]):
        here = bounds.where(F.col("width") == width).withColumn("within", F.floor(F.col("first") / above))
        met = rest.join(here, "within").where("first <= high AND last >= low")
        whole = F.expr("first >= low AND last <= high")
        pieces.append(met.where(whole).select(*names, "width", "period"))
        rest = met.where(~whole).select(*names, F.col("period").alias("within"))
    return reduce(DataFrame.unionByName, pieces)


def _sum_over_ranges(counts: DataFrame, ranges: DataFrame, keys: Sequence[str], widths: Sequence[int]) -> DataFrame:
    """The sum of ``n`` over the points ``at`` of each range, per range and keys.

    Counts are stored, then summed for periods of all widths, and joined to
    the periods that make up each range.
    """
    spark = counts.sparkSession
    folder = work_dir(spark, "counts_by_day")
    counts.write.parquet(folder)
    counts = spark.read.schema(counts.schema).parquet(folder)
    periods = F.array(*[F.struct(F.lit(w).alias("width"), F.floor(F.col("at") / w).alias("period")) for w in widths])
    by_period = counts.select(*keys, "n", F.inline(periods)).groupBy("width", "period", *keys).agg(F.sum("n").alias("n"))
    pieces = range_pieces(ranges, period_bounds(counts.select("at").distinct(), widths), widths)
    return (
        by_period.join(small_side(pieces), ["width", "period"])
        .groupBy("request_id", "start_key", "end_key", *keys)
        .agg(F.sum("n").cast("long").alias("n"))
    )


def report_by_ranges(holds: DataFrame, ranges: DataFrame) -> DataFrame:
    """holds_by_branch for every (request_id, start_key, end_key) in one pass.

    Holds are counted per day, month and year they ended in; a range takes
    whole years and months where it can. Overlapping ranges each count a hold.
    """
    daily = holds.groupBy(F.col("date_inactive").alias("at"), *HOLD_REPORT_KEYS).agg(F.count("item_type").alias("n"))
    asked = ranges.select("request_id", "start_key", "end_key", F.col("start_key").alias("low"), F.col("end_key").alias("high"))
    return _sum_over_ranges(daily, asked, HOLD_REPORT_KEYS, [10_000, 100, 1]).withColumnRenamed("n", "holds")


def checkouts_by_ranges(checkouts: DataFrame, items: DataFrame, ranges: DataFrame, whole_day: bool = False) -> DataFrame:
    """checkouts_by_branch for every (request_id, start_key, end_key) in one pass.

    Each day is two points: its midnight and the rest of it. A range ends with
    the midnight of its end day or, with ``whole_day``, with the rest of that day.
    """
    midnight = F.col("checkout_ts") % F.lit(10**6) == 0
    at = (F.floor(F.col("checkout_ts") / F.lit(10**6)) * 2 + F.when(midnight, 0).otherwise(1)).alias("at")
    per_day = matched_checkout_counts(checkouts, items, [at, "branch"]).withColumnRenamed("checkouts", "n")
    low, high = F.col("start_key").cast("long") * 2, F.col("end_key").cast("long") * 2 + int(whole_day)
    asked = ranges.where("start_key <= end_key").select(
        "request_id", "start_key", "end_key", low.alias("low"), high.alias("high")
    )
    return _sum_over_ranges(per_day, asked, ["branch", "item_type"], [20_000, 200, 1]).withColumnRenamed("n", "checkouts")


def yearly_hold_backfill(holds: DataFrame) -> DataFrame:
    """holds_by_branch for each calendar year: Jan 1 to Dec 31 of every year present."""
    in_year = F.col("date_inactive") % 10000
    return (
        holds.filter((F.col("date_inactive") > 0) & in_year.between(101, 1231))
        .groupBy(F.floor(F.col("date_inactive") / 10000).cast("int").alias("year"), *HOLD_REPORT_KEYS)
        .agg(F.count("item_type").alias("holds"))
    )
