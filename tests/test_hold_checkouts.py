"""Held items matched to checkouts, on made-up rows with known answers."""

from __future__ import annotations

from circdesk.operators import hold_checkouts as H
from tests import golden

HISTORY = "hold_id long, item_id long, pickup_library string, inactive_reason string, date_available int, date_inactive int"


def _history(spark, *rows):
    return spark.createDataFrame(list(rows), HISTORY)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_first_checkout_within_the_week(spark):
    history = _history(
        spark,
        (1, 1, "NORTH1", "FILLED", 20240125, 20240201),
        (2, 1, "NORTH1", "FILLED", 20240124, 20240201),  # the seventh day still counts
        (3, 2, "SOUTH2", "FILLED", 20240214, 20240215),  # picked up elsewhere
        (4, 3, "SOUTH2", "FILLED", 20240229, 20240229),
        (5, 3, "SOUTH2", "EXPIRED", 20240229, 20240229),
        (6, None, "SOUTH2", "FILLED", 20240229, 20240229),
        (7, 3, "SOUTH2", "FILLED", 20240230, 20240301),  # no such day
        (8, 3, "SOUTH2", "FILLED", 0, 20240301),
    )
    got = {(r.hold_id, r.checkout_ts, r.pickup_days) for r in H.hold_checkout_match(history, golden.checkouts(spark)).collect()}
    assert got == {
        (1, 20240131235959, 6),
        (2, 20240131235959, 7),
        (3, None, None),
        (4, 20240229000000, 0),
        (6, None, None),
        (7, None, None),
        (8, None, None),
    }


def test_a_checkout_of_two_holds_counts_once(spark):
    history = _history(
        spark, (1, 1, "NORTH1", "FILLED", 20240201, 20240201), (2, 1, "NORTH1", "FILLED", 20240130, 20240201),
        (3, 1, "NORTH1", "FILLED", 20240131, 20240201),
    )
    got = _rows(H.checkouts_from_holds(history, golden.checkouts(spark), golden.items(spark)))
    assert got == {
        (2024, "BOOK", False, 2, 4, 2, 0.5, 2.0),
        (2024, "DVD", False, 1, 2, 0, 0.0, 2.0),
        (2024, None, False, 1, 1, 0, 0.0, 1.0),
        (2024, None, True, 4, 7, 2, 2 / 7, 7 / 4),
    }


def test_items_come_from_their_last_branch_before_the_day(spark):
    checkouts = spark.createDataFrame(
        [(20240101100000, "B", 1), (20240105100000, "D", 1), (20240105100000, "C", 1), (20240106000000, "E", 1)],
        "checkout_ts long, branch string, item_id long",
    )
    history = _history(
        spark,
        (1, 1, "A", "FILLED", 20240101, 0),
        (2, 1, "A", "FILLED", 20240105, 0),
        (3, 1, "A", "FILLED", 20240106, 0),
        (4, 1, "A", "FILLED", 20240106, 0),
        (5, None, "A", "FILLED", 20240106, 0),
        (6, 1, "A", "EXPIRED", 20240106, 0),
    )
    assert _rows(H.hold_item_moves(history, checkouts)) == {(2024, None, "A", 2), (2024, "B", "A", 1), (2024, "C", "A", 2)}


def test_shelf_load(spark):
    history = _history(
        spark,
        (1, 1, "A", "FILLED", 20240101, 20240103),
        (2, 2, "A", "EXPIRED", 20240102, 20240103),
        (3, 3, "A", "FILLED", 20240102, 20240102),
        (4, 4, "A", "FILLED", 20240104, 20240103),
        (5, 5, "A", "FILLED", 0, 20240103),
    )
    assert _rows(H.hold_shelf_load(history)) == {
        ("A", 20240101, 1, 0, 1), ("A", 20240102, 2, 1, 2), ("A", 20240103, 0, 2, 0),
    }
