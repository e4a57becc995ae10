"""Reports on hand-made rows, against known answers and brute-force versions."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from circdesk.operators import quality, reports
from circdesk.operators.ingest import holds_from_numbered
from circdesk.sources.activity import numbered_table_lines
from circdesk.sources.sinks import write_report_csv
from tests import golden


def _golden_holds(spark):
    return holds_from_numbered(numbered_table_lines(golden.golden_lines(spark)))


def test_holds_by_branch_golden(spark):
    got = sorted(tuple(r) for r in reports.holds_by_branch(_golden_holds(spark), 20240201, 20240229).collect())
    assert got == [
        ("CENTRA", "FILLED", "DVD", 2),
        ("NORTH1", "FILLED", "BOOK", 2),
        ("SOUTH2", "EXPIRED", "BOOK", 1),
        ("SOUTH2", "FILLED", "", 1),
        ("SOUTH2", "FILLED", "CD", 1),
    ]
    assert reports.holds_by_branch(_golden_holds(spark), 20240229, 20240201).count() == 0


def test_null_item_type_group_counts_zero(spark):
    holds = _golden_holds(spark)
    extra = spark.createDataFrame(
        [("NORTH1", "FILLED", 20240210, 20240101, "T", "N", 0, 0, 0, None, 20240301, 99)], holds.schema
    )
    got = {(r[0], r[2]): r[3] for r in reports.holds_by_branch(holds.unionByName(extra), 20240201, 20240229).collect()}
    assert got[("NORTH1", None)] == 0


def test_checkouts_by_branch_golden(spark):
    co, it = golden.checkouts(spark), golden.items(spark)
    default = {(r.branch, r.item_type): r.checkouts for r in reports.checkouts_by_branch(co, it, 20240201, 20240229).collect()}
    assert default == {("NORTH1", None): 1, ("NORTH1", "BOOK"): 2, ("SOUTH2", "DVD"): 1}
    whole = {
        (r.branch, r.item_type): r.checkouts
        for r in reports.checkouts_by_branch(co, it, 20240201, 20240229, whole_day=True).collect()
    }
    assert whole == {("NORTH1", None): 1, ("NORTH1", "BOOK"): 2, ("SOUTH2", "DVD"): 2}


def test_duplicate_catalog_ids_multiply(spark):
    co = golden.checkouts(spark)
    it = golden.items(spark).unionByName(spark.createDataFrame([(3, "dvd ")], "item_id long, item_type string"))
    got = {(r.branch, r.item_type): r.checkouts for r in reports.checkouts_by_branch(co, it, 20240201, 20240229, True).collect()}
    assert got[("SOUTH2", "DVD")] == 2 and got[("SOUTH2", "dvd ")] == 2


def test_one_day_report_shows_both_dates(spark, scratch):
    report = spark.createDataFrame([("B", "BOOK", 2), ("A", "DVD", 1)], "branch string, item_type string, n int")
    write_report_csv(report, scratch + "/day", ["Branch", "Item type", "Count"], 20240201, 20240201)
    lines = [r.value for r in spark.read.text(scratch + "/day").collect()]
    assert lines == ["Branch,Item type,Count,2024-02-01,2024-02-01", "A,DVD,1,,", "B,BOOK,2,,"]


def test_report_csv_header(spark, scratch):
    report = reports.checkouts_by_branch(golden.checkouts(spark), golden.items(spark), 20240201, 20240229)
    out = scratch + "/report.csv"
    write_report_csv(report, out, ["Branch", "Item type", "Count"], 20240201, 20240229)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    lines = open(os.path.join(out, part)).read().splitlines()
    assert lines[0] == "Branch,Item type,Count,2024-02-01,2024-02-29"
    assert [line.split(",")[0] for line in lines[1:]] == ["NORTH1", "NORTH1", "SOUTH2"]


def test_report_by_ranges_matches_one_report_per_range(spark):
    holds = _golden_holds(spark)
    ranges = spark.createDataFrame(
        [(1, 20240201, 20240229), (2, 20231101, 20240301), (3, 20240301, 20240201), (4, 19990101, 20991231)],
        "request_id long, start_key int, end_key int",
    )
    together = Counter(tuple(r) for r in reports.report_by_ranges(holds, ranges).collect())
    single = Counter()
    for rid, start, end in ranges.collect():
        for r in reports.holds_by_branch(holds, start, end).collect():
            single[(rid, start, end, *r)] += 1
    assert together == single


def test_ranges_are_cut_into_few_periods(spark):
    days = [0, 20211231, 20220101, 20220131, 20220231, 20221130, 20230105, 20230106, 20230201]
    widths = [10_000, 100, 1]
    bounds = reports.period_bounds(spark.createDataFrame([(d,) for d in days], "at long"), widths)
    asked = {"junk": (0, 99999999), "year": (20220101, 20221231), "part": (20220201, 20230105), "none": (20240101, 20250101), "back": (2, 1)}
    ranges = spark.createDataFrame([(k, *v) for k, v in asked.items()], "request_id string, low int, high int")
    found = {}
    for r in reports.range_pieces(ranges, bounds, widths).collect():
        found.setdefault(r.request_id, set()).add((r.width, r.period))
    assert found == {
        "junk": {(10_000, y) for y in (0, 2021, 2022, 2023)},
        "year": {(10_000, 2022)},
        "part": {(100, 202202), (100, 202211), (1, 20230105)},
    }


def test_checkouts_by_ranges_matches_one_report_per_range(spark):
    co, it = golden.checkouts(spark), golden.items(spark)
    ranges = spark.createDataFrame(
        [(1, 20240201, 20240229), (2, 20240131, 20240301), (3, 20240229, 20240229)],
        "request_id long, start_key int, end_key int",
    )
    for whole_day in (False, True):
        together = Counter(tuple(r) for r in reports.checkouts_by_ranges(co, it, ranges, whole_day).collect())
        single = Counter()
        for rid, start, end in ranges.collect():
            for r in reports.checkouts_by_branch(co, it, start, end, whole_day).collect():
                single[(rid, start, end, *r)] += 1
        assert together == single


def test_top_items_keeps_ties_and_matches_brute_force(spark):
    # Made-up log: branch A has a clear order with a tie at the cut; branch B has few items.
    rows = []
    for item, n in [(1, 9), (2, 7), (3, 7), (4, 5), (5, 5), (6, 5), (7, 3), (8, 3), (9, 2), (10, 2), (11, 2), (12, 1)]:
        rows += [(20240101000000, "A", item)] * n
    rows += [(20240101000000, "B", 1), (20240101000000, "B", None)]
    co = spark.createDataFrame(rows, "checkout_ts long, branch string, item_id long")
    it = spark.createDataFrame([(1, "BOOK"), (1, "AUDIO"), (2, None)], "item_id long, item_type string")
    got = {(r.branch, r.item_id): (r.checkouts, r.rank, r.item_type) for r in quality.top_items_by_checkouts(co, it, buckets=3).collect()}
    counts = Counter((b, i) for _, b, i in rows if i is not None)
    expected = {}
    for (b, i), n in counts.items():
        rank = 1 + sum(1 for (b2, _), m in counts.items() if b2 == b and m > n)
        if rank <= 10:
            expected[(b, i)] = (n, rank, {1: "AUDIO"}.get(i))
    assert got == expected
    assert got[("A", 9)][1] == 9 and got[("A", 11)][1] == 9


def test_hold_share_all_types_is_ratio_of_sums(spark):
    holds = _golden_holds(spark)
    share = reports.hold_share(holds, golden.checkouts(spark), golden.items(spark))
    rows = share.filter(F.col("year") == 2024).collect()
    total = [r for r in rows if r.all_types][0]
    parts = [r for r in rows if not r.all_types]
    assert total.filled == sum(r.filled for r in parts)
    assert total.checkouts == sum(r.checkouts for r in parts)
    assert abs(total.share - total.filled / total.checkouts) < 1e-12


def test_reports_are_ordered_by_branch_with_null_first(spark):
    rows = [("b", 1), ("B", 2), (None, 3), ("", 4), ("b", 0)]
    ordered = reports.order_report(spark.createDataFrame(rows, "branch string, n int").repartition(3)).collect()
    assert [tuple(r) for r in ordered] == [(None, 3), ("", 4), ("B", 2), ("b", 0), ("b", 1)]


def test_top_items_are_not_sorted_by_branch(spark):
    log = [("A", item) for item in (1, 1, 1, 2, 2, 3, 3, 4)] + [("B", 4)]
    checkouts = spark.createDataFrame(log, "branch string, item_id long")
    items = spark.createDataFrame([(1, "DVD"), (2, "BOOK")], "item_id long, item_type string")
    top = quality.top_items_by_checkouts(checkouts, items, k=2)
    assert sorted((r.branch, r.item_id, r.checkouts, r.rank) for r in top.collect()) == [
        ("A", 1, 3, 1), ("A", 2, 2, 2), ("A", 3, 2, 2), ("B", 4, 1, 1)
    ]
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line]
    assert windows and all("_items" in line for line in windows)
