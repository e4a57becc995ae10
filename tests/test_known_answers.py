"""Extracts and turnover on a few made-up rows, with the expected rows written out."""

from __future__ import annotations

from circdesk.operators import extract, reports
from circdesk.schema import ITEMS_SCHEMA, SOURCE_HOLDS_SCHEMA
from tests import golden

# Made-up source holds: item, branch, reason, day ended, day placed and five more fields.
REST = ("T", "N", 1, 0, 0)
SOURCE_HOLDS = [
    (1, "NORTH1", "FILLED", 20240630, 20240601, *REST),  # filled the day before
    (1, "NORTH1", "FILLED", 20240701, 20240601, *REST),  # filled on the day itself: too late
    (2, "SOUTH2", "EXPIRED", 20240630, 20240601, *REST),  # not filled, and not old enough
    (2, "SOUTH2", "EXPIRED", 20240401, 20240301, *REST),  # over 90 days old
    (3, "SOUTH2", "FILLED", 20240401, 20240301, *REST),  # filled and over 90 days old
    (3, "SOUTH2", None, None, 20240301, *REST),  # still waiting
    (9, "SOUTH2", "FILLED", 20240401, 20240301, *REST),  # not in the catalog
    (None, "SOUTH2", "FILLED", 20240401, 20240301, *REST),
]
# Item 2 is listed twice.
ITEMS = [(1, "BOOK"), (2, "DVD"), (2, "CD"), (3, None), (4, "BOOK")]


def _tables(spark):
    columns = ["item_id", "pickup_library", "inactive_reason", "date_inactive", "date_hold_placed", "hold_type", "override"]
    columns += ["pickup_notices", "date_notified", "date_available"]
    holds = spark.createDataFrame(SOURCE_HOLDS, ", ".join(f"{c} {SOURCE_HOLDS_SCHEMA[c].dataType.simpleString()}" for c in columns))
    return holds, spark.createDataFrame(ITEMS, ITEMS_SCHEMA)


def _key(row):
    return tuple(str(x) for x in row)


def test_item_types_replace_items(spark):
    holds, items = _tables(spark)
    found = sorted(((r.pickup_library, r.date_inactive, r.item_type) for r in extract.lookup_item_type(holds, items).collect()), key=_key)
    assert found == sorted(
        [
            ("NORTH1", 20240630, "BOOK"),
            ("NORTH1", 20240701, "BOOK"),
            ("SOUTH2", 20240630, "CD"),
            ("SOUTH2", 20240630, "DVD"),
            ("SOUTH2", 20240401, "CD"),
            ("SOUTH2", 20240401, "DVD"),
            ("SOUTH2", 20240401, None),
            ("SOUTH2", None, None),
        ],
        key=_key,
    )


def test_daily_extract_takes_filled_and_old_holds(spark):
    holds, items = _tables(spark)
    once = [("FILLED", 20240630, "BOOK"), ("EXPIRED", 20240401, "CD"), ("EXPIRED", 20240401, "DVD"), ("FILLED", 20240401, None)]
    for overlap, expected in ((True, [*once, once[-1]]), (False, once)):
        batch = extract.daily_extract(holds, items, 20240701, 90, overlap=overlap).collect()
        assert sorted(((r.inactive_reason, r.date_inactive, r.item_type) for r in batch), key=_key) == sorted(expected, key=_key)


def test_turnover_counts_copies_and_checkouts(spark):
    # Five of the made-up checkouts are of known items in February.
    found = reports.turnover(golden.checkouts(spark), golden.items(spark), 20240201, 20240229).collect()
    assert {r.item_type: (r.copies, r.checkouts, r.turnover) for r in found} == {"BOOK": (2, 2, 1.0), "DVD": (1, 2, 2.0), None: (1, 1, 1.0)}
