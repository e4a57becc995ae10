"""Corrections by batch and counts that follow every step, with made-up deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from circdesk.operators import reports
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.sources.activity import numbered_table_lines
from tests import golden

LATER = golden.T1.replace(day=9)
FIXED = "FIXED1|FILLED|20240205|20240102|C|N|1|20240203|20240203|DVD|"


def _lines(spark, *deliveries):
    return numbered_table_lines(golden.activity_lines(spark, *[golden.delivery(*d) for d in deliveries]))


@pytest.fixture()
def loaded(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    wh.keep_counts()
    wh.load(numbered_table_lines(golden.golden_lines(spark)))
    return wh


def _branches(wh, batch=20240302):
    return [r.pickup_library for r in wh.holds().filter(F.col("date_inserted") == batch).orderBy("id").collect()]


def _check_counts(wh):
    keys = ["date_inactive", "pickup_library", "inactive_reason", "item_type"]
    counted = {tuple(r[k] for k in keys): r.holds for r in wh.hold_counts().collect()}
    assert counted == {tuple(r[k] for k in keys): r["count"] for r in wh.holds().groupBy(*keys).count().collect()}
    report = sorted(reports.holds_by_branch_from_counts(wh.hold_counts(), 20240101, 20240229).collect(), key=str)
    assert report == sorted(reports.holds_by_branch(wh.holds(), 20240101, 20240229).collect(), key=str)


def _files(wh, batch):
    folder = f"{wh.table_path}/date_inserted={batch}"
    return {name: os.stat(f"{folder}/{name}").st_ino for name in os.listdir(folder)}


def test_only_changed_batches_are_written_anew(spark, loaded):
    before = _files(loaded, 20240301)
    changed = [golden.SECOND_FILE[0], FIXED, golden.SECOND_FILE[2]]
    redelivered = _lines(spark, (golden.FIRST_NAME, golden.FIRST_FILE, LATER), (golden.SECOND_NAME, changed, LATER))
    assert loaded.apply_corrections(redelivered) == 1
    assert _branches(loaded) == ["NORTH1", "FIXED1", "SOUTH2"]
    assert _files(loaded, 20240301) == before
    assert loaded.apply_corrections(redelivered) == 0
    _check_counts(loaded)


def test_an_older_delivery_corrects_nothing(spark, loaded):
    older, newer = [FIXED] * 3, [FIXED.replace("FIXED1", "NEWER1")] * 3
    assert loaded.apply_corrections(_lines(spark, (golden.SECOND_NAME, older, golden.T0))) == 0
    assert loaded.apply_corrections(_lines(spark, (golden.SECOND_NAME, newer, LATER.replace(day=12)))) == 3
    assert loaded.apply_corrections(_lines(spark, (golden.SECOND_NAME, older, LATER))) == 0
    assert _branches(loaded) == ["NEWER1"] * 3


def test_stopped_corrections_are_finished_under_their_run_id(spark, loaded, monkeypatch):
    lines = _lines(spark, (golden.SECOND_NAME, [FIXED] * 3, LATER))
    with monkeypatch.context() as patch:
        patch.setattr(HoldsWarehouse, "_recount", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loaded.apply_corrections(lines, run_id="stopped")
    assert loaded.apply_corrections(lines, run_id="stopped") == 3
    assert _branches(loaded) == ["FIXED1"] * 3
    _check_counts(loaded)


def test_counts_follow_purges_and_replacement(spark, loaded, monkeypatch):
    _check_counts(loaded)
    with monkeypatch.context() as patch:
        patch.setattr(HoldsWarehouse, "_recount", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loaded.purge(20240301)
    assert loaded.purge(20240301).removed == 0  # the rows are gone, the counts follow now
    _check_counts(loaded)
    loaded.undo_purge(f"{loaded.root}/backups/{os.listdir(loaded.root + '/backups')[0]}")
    _check_counts(loaded)
    loaded.cluster()
    _check_counts(loaded)
    assert loaded.hold_counts().count() > 0
    loaded.create(replace=True)
    assert loaded.hold_counts().count() == 0
    again = HoldsWarehouse(spark, loaded.root)
    again.create()
    again.load(numbered_table_lines(golden.golden_lines(spark)))
    _check_counts(again)


def test_only_batches_delivered_again_are_compared(spark, loaded):
    same = numbered_table_lines(golden.golden_lines(spark))
    assert loaded._correctable(same) == []
    assert loaded._correctable(same.union(_lines(spark, (golden.SECOND_NAME, golden.SECOND_FILE, LATER)))) == [20240302]
    assert loaded.apply_corrections(same) == 0
