"""Loading, reloading, purging, exporting and re-laying out a warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.sources.activity import numbered_table_lines
from circdesk.sources.sinks import export_rows, read_row_dump
from tests import golden


def _loaded(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    result = wh.load(numbered_table_lines(golden.golden_lines(spark)))
    return wh, result


def _audit(result):
    return {r.file_name: (r.lines, r.inserted, r.ignored, r.rejected) for r in result.audit.collect()}


def test_load_then_reload(spark, scratch):
    wh, first = _loaded(spark, scratch)
    assert wh.holds().count() == 9
    assert _audit(first) == {golden.FIRST_NAME: (9, 6, 0, 3), golden.SECOND_NAME: (3, 3, 0, 0)}
    assert first.rejected.count() == 3
    again = wh.load(numbered_table_lines(golden.golden_lines(spark)))
    assert _audit(again) == {golden.FIRST_NAME: (9, 0, 6, 3), golden.SECOND_NAME: (3, 0, 3, 0)}
    assert wh.holds().count() == 9
    assert wh.holds().select("date_inserted").distinct().count() == 2


def test_repaired_and_longer_redeliveries(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    repaired = list(golden.FIRST_FILE)
    repaired[6] = "SOUTH2|CANCELLED|20231101|20231001|T|N|0|0|0|BOOK|"
    changed = ["CHANGED|FILLED|20240301|20240120|T|N|1|20240229|20240229|BOOK|"] + golden.SECOND_FILE[1:] + [
        "EXTRA1|FILLED|20240301|20240120|T|N|1|20240229|20240229|BOOK|"
    ]
    later = golden.T1.replace(day=9)
    result = wh.load(
        numbered_table_lines(
            golden.activity_lines(
                spark, golden.delivery(golden.FIRST_NAME, repaired, later), golden.delivery(golden.SECOND_NAME, changed, later)
            )
        )
    )
    keys = sorted((r.date_inserted, r.id) for r in result.inserted.collect())
    assert keys == [(20240301, 7), (20240302, 4)]
    stored = {(r.date_inserted, r.id): r.pickup_library for r in wh.holds().collect()}
    assert stored[(20240302, 1)] == "NORTH1"


def test_same_content_under_another_date_loads_again(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    result = wh.load(
        numbered_table_lines(
            golden.activity_lines(spark, golden.delivery("Holds_activity_for_20240303.lst", golden.SECOND_FILE, golden.T1))
        )
    )
    assert result.inserted.count() == 3


def test_purge_backup_and_repeat(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    assert wh.purge("20240229").removed == 0
    first = wh.purge("2024-03-01")
    assert first.removed == 6 and first.batches == [20240301]
    assert wh.holds().count() == 3
    backup = read_row_dump(spark, first.backup_path)
    assert backup.count() == 6
    second = wh.purge("2024-03-01")
    assert second.removed == 0 and second.backup_path is None
    assert backup.count() == 6
    with pytest.raises(ValueError):
        wh.purge("202403")
    assert wh.holds().count() == 3
    # A purge leaves no marker: reloading the files brings the batch back.
    again = wh.load(numbered_table_lines(golden.golden_lines(spark)))
    assert again.inserted.count() == 6 and wh.holds().count() == 9


def test_export_round_trip_keeps_empty_null_and_spaces(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    odd = spark.createDataFrame(
        [
            ("\\N", "A\rB", 1, 2, "T", "N", 0, 0, 0, "BOOK", 20240401, 3),
            (" sp ", "FILLED", 1, 2, "T", None, 0, 0, 0, "", 20240401, 1), ("Q\"1", "", 1, 2, "T", "N", 0, 0, 0, None, 20240401, 2),
        ],
        wh.holds().schema,
    )
    rows = wh.holds().unionByName(odd)
    back = export_rows(rows, scratch + "/export")
    assert sorted(back.collect()) == sorted(rows.collect())
    with pytest.raises(Exception):
        export_rows(rows, scratch + "/export")


def test_cluster_keeps_rows(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    before = sorted(wh.holds().collect())
    wh.cluster()
    assert sorted(wh.holds().collect()) == before
    files = wh.holds().select(F.input_file_name()).distinct().collect()
    assert all("/holds-" in r[0] for r in files)


def test_archive_keeps_each_version_once_and_restores(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    later = golden.T1.replace(day=9)
    lines = golden.activity_lines(
        spark,
        golden.delivery(golden.FIRST_NAME, golden.FIRST_FILE, golden.T0),
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE, golden.T1),
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE, later),
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE + ["EXTRA1|FILLED|1|2|T|N|1|0|0|BOOK|"], later.replace(day=10)),
    )
    numbered = numbered_table_lines(lines)
    first = wh.archive(numbered, run_id="first")
    assert first.count() == 9 + 3 + 4
    wh.archive(numbered, run_id="first")
    assert wh.archive(numbered, run_id="second").count() == 0
    stored = wh.archived_lines()
    assert stored.count() == 16
    assert {r.delivered_at for r in stored.filter(F.col("file_name") == golden.SECOND_NAME).collect()} == {
        golden.T1,
        later.replace(day=10),
    }
    target = HoldsWarehouse(spark, scratch + "/restored")
    target.create()
    target.restore_from(wh)
    wh.load(numbered)
    assert sorted(target.holds().collect()) == sorted(wh.holds().collect())


def test_audit_lines_add_up(spark, scratch):
    wh, first = _loaded(spark, scratch)
    again = wh.load(numbered_table_lines(golden.golden_lines(spark)))
    for result in (first, again):
        for r in result.audit.collect():
            assert r.lines == r.inserted + r.ignored + r.rejected


def test_same_file_in_two_folders_stores_each_key_once(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    once = numbered_table_lines(golden.golden_lines(spark))
    result = wh.load(once.union(once))
    assert wh.holds().count() == 9 == wh.holds().select("date_inserted", "id").distinct().count()
    assert all(r.lines == r.inserted + r.ignored + r.rejected for r in result.audit.collect())


def test_moved_table_is_found_again_and_replaced(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    before = sorted(wh.holds().collect())
    wh.cluster()
    later = HoldsWarehouse(spark, wh.root)
    later.create()
    assert later.table_path == wh.table_path and sorted(later.holds().collect()) == before
    later.create(replace=True)
    fresh = HoldsWarehouse(spark, wh.root)
    fresh.create()
    assert fresh.holds().count() == 0
    fresh.load(numbered_table_lines(golden.golden_lines(spark)))
    assert sorted(fresh.holds().collect()) == before


def test_stopped_relayout_leaves_the_table(spark, scratch, monkeypatch):
    wh, _ = _loaded(spark, scratch)
    monkeypatch.setattr(HoldsWarehouse, "_record_location", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        wh.cluster()
    later = HoldsWarehouse(spark, wh.root)
    later.create()
    assert later.holds().count() == 9


def test_interrupted_archive_is_stored_once(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    numbered = numbered_table_lines(golden.golden_lines(spark))
    wh.archive(numbered, run_id="stopped")
    listed = spark.read.parquet(wh.archive_index_path).filter("run_id = 'none'").drop("run_id")
    listed.write.mode("overwrite").parquet(f"{wh.archive_index_path}/run_id=stopped")  # as if it had listed nothing
    wh.archive(numbered, run_id="again")
    assert wh.archived_lines().count() == 12


def test_purge_can_be_undone_and_takes_early_days(spark, scratch):
    wh, _ = _loaded(spark, scratch)
    before = sorted(wh.holds().collect())
    assert wh.purge(10101).removed == 0
    purged = wh.purge(20240301)
    assert wh.undo_purge(purged.backup_path) == 6
    assert sorted(wh.holds().collect()) == before
    assert wh.undo_purge(purged.backup_path) == 0


def test_versions_in_two_folders_are_archived_once_and_restored(spark, scratch):
    wh = HoldsWarehouse(spark, scratch + "/wh")
    wh.create()
    later = golden.T1.replace(day=9)
    repaired = list(golden.FIRST_FILE)
    repaired[6] = "SOUTH2|CANCELLED|20231101|20231001|T|N|0|0|0|BOOK|"

    def two_copies(lines, at):
        once = numbered_table_lines(golden.activity_lines(spark, golden.delivery(golden.FIRST_NAME, lines, at)))
        return once.withColumn("path", F.lit("a")).union(once.withColumn("path", F.lit("b")))

    for lines, at in ((golden.FIRST_FILE, golden.T0), (repaired, later)):
        both = two_copies(lines, at)
        wh.load(both)
        assert wh.archive(both).count() == len(lines)
        assert wh.archive(both).count() == 0
    assert wh.audit().count() == 4
    target = HoldsWarehouse(spark, scratch + "/restored")
    target.create()
    target.restore_from(wh)
    assert 7 in {r.id for r in target.holds().collect()}
    assert sorted(target.holds().collect()) == sorted(wh.holds().collect())


def test_small_lookups_of_loads_and_archives_take_few_tasks(spark, scratch):
    wh, context = HoldsWarehouse(spark, scratch + "/wh"), spark.sparkContext
    wh.create()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    context.setJobGroup(scratch, "two loads and archives of the same lines")
    try:
        numbered = numbered_table_lines(golden.golden_lines(spark))
        for inserted in (9, 0):
            assert wh.load(numbered).inserted.count() == inserted
            assert (wh.archive(numbered).count() > 0) == (inserted > 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) < 60
