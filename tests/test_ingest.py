"""Line parsing, numbering and first-delivery-wins, checked on hand-made files."""

from __future__ import annotations

from pyspark.sql import functions as F

from circdesk.operators.ingest import (
    classify_lines,
    contested_batches,
    first_delivery_wins,
    holds_from_numbered,
    insert_or_ignore,
    stored_ids,
)
from circdesk.sources.activity import numbered_table_lines
from tests import golden


def test_numbering_and_rejects(spark):
    lines = golden.golden_lines(spark)
    classified = classify_lines(numbered_table_lines(lines))
    got = {(r.file_name, r.id): r.reject_reason for r in classified.collect()}
    first = {i: got[(golden.FIRST_NAME, i)] for i in range(1, 10)}
    assert first == {1: None, 2: None, 3: None, 4: None, 5: "arity", 6: None, 7: "number", 8: None, 9: "arity"}
    assert [got[(golden.SECOND_NAME, i)] for i in (1, 2, 3)] == [None, None, None]


def test_holds_values_are_clipped_and_typed(spark):
    holds = holds_from_numbered(numbered_table_lines(golden.golden_lines(spark)))
    rows = {(r.date_inserted, r.id): r for r in holds.collect()}
    assert sorted(rows) == [(20240301, i) for i in (1, 2, 3, 4, 6, 8)] + [(20240302, i) for i in (1, 2, 3)]
    assert rows[(20240301, 3)].pickup_library == "CENTRA"
    assert rows[(20240301, 8)].item_type == ""
    assert rows[(20240301, 6)].item_type == "DVD"
    assert rows[(20240301, 2)].date_notified == 0


def test_numbering_ignores_chunking(spark):
    lines = golden.golden_lines(spark)
    a = numbered_table_lines(lines).collect()
    b = numbered_table_lines(lines.repartition(7), chunk_bytes=64).collect()
    assert sorted(a) == sorted(b)


def test_first_delivery_wins_and_odd_names(spark):
    later = golden.T1.replace(day=5)
    changed = ["CHANGED|FILLED|20240301|20240120|T|N|1|20240229|20240229|BOOK|"] + golden.SECOND_FILE[1:] + [
        "EXTRA1|FILLED|20240301|20240120|T|N|1|20240229|20240229|BOOK|"
    ]
    lines = golden.activity_lines(
        spark,
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE, golden.T1),
        golden.delivery(golden.SECOND_NAME, changed, later),
        golden.delivery("Holds_activity_for_2O240302.lst", golden.SECOND_FILE, golden.T1),
        golden.delivery("Holds_activity_for_20240302.lst.converted", golden.SECOND_FILE, golden.T1),
    )
    holds = holds_from_numbered(numbered_table_lines(lines))
    got = {(r.date_inserted, r.id): r.pickup_library for r in holds.collect()}
    assert got == {(20240302, 1): "NORTH1", (20240302, 2): "CENTRA", (20240302, 3): "SOUTH2", (20240302, 4): "EXTRA1"}
    reasons = classify_lines(numbered_table_lines(lines)).filter(F.col("file_name").contains("2O")).select("reject_reason")
    assert {r[0] for r in reasons.collect()} == {"required"}


def test_stored_ids_keep_lines_out(spark):
    stored = [(day, n) for day in (20240301, 20240302) for n in (1, 8, 9, 32_768, 32_769, 40_000, 5_000_000_000)]
    lines = [(n + step, "x", day) for day, n in stored for step in (-1, 0, 1)] + [(1, "x", 20240303)]
    incoming = spark.createDataFrame(lines, "id long, item_type string, date_inserted int")
    ids = stored_ids(spark.createDataFrame(stored, "date_inserted int, id long").repartition(3))
    assert ids.count() == 6
    for most in (100, 1):  # broadcast and shuffled
        left = insert_or_ignore(incoming, ids, most)
        assert left.columns == incoming.columns
        assert sorted(map(tuple, left.collect())) == sorted(row for row in lines if (row[2], row[0]) not in stored)


def test_only_contested_batches_are_ranked(spark):
    once, later = golden.delivery(golden.FIRST_NAME, golden.FIRST_FILE, golden.T0), golden.T1.replace(day=9)
    twice = [golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE, at) for at in (golden.T1, later)]
    valid = classify_lines(numbered_table_lines(golden.activity_lines(spark, once, *twice))).filter("reject_reason IS NULL")
    assert dict(contested_batches(valid).collect()) == {20240301: False, 20240302: True}
    expected = sorted(first_delivery_wins(valid).collect(), key=str)
    assert sorted(first_delivery_wins(valid, contested=[20240302]).collect(), key=str) == expected
    stored = spark.createDataFrame(valid.filter("date_inserted = 20240301").collect(), valid.schema)
    plan = first_delivery_wins(stored, contested=[])._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
