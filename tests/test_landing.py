"""Repeated loads from a landing folder that is never emptied, with made-up files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from circdesk.plans import desk
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.sources.activity import (
    locate_file_lines,
    number_stored_lines,
    scan_activity,
    text_file_columns,
)
from tests import golden


def _write(path, lines, at):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("".join(line + "\n" for line in lines))
    os.utime(path, (at, at))


def _counts(result):
    return sorted((r.file_name, r.lines, r.inserted, r.ignored, r.rejected) for r in result.audit.collect())


@pytest.fixture()
def warehouse(spark, scratch):
    made = HoldsWarehouse(spark, scratch + "/warehouse")
    made.create()
    return made


def test_stored_lines_are_numbered_without_a_shuffle_of_lines(spark, scratch):
    # Made-up lines, in two plain files and one folder of parts; line k names its own place.
    lines = [f"B{k:05d}|FILLED|20240101|20231201|T|N|{k}|0|0|BOOK|" for k in range(1, 2001)]
    for name in (golden.FIRST_NAME, golden.SECOND_NAME):
        _write(f"{scratch}/landing/{name}", lines, 1_700_000_000)
    for part in range(2):
        path = f"{scratch}/landing/Holds_activity_for_20240303.lst/part-0000{part}-x.txt"
        _write(path, lines[1000 * part :][:1000], 1_700_000_000 + part)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        text = spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/landing")
        located = locate_file_lines(text_file_columns(text))
        located.write.parquet(f"{scratch}/located")
        expected = sorted(scan_activity(spark, f"{scratch}/landing").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    numbered = number_stored_lines(spark.read.parquet(f"{scratch}/located"))
    rows = sorted(numbered.collect())
    assert rows == expected and all(int(r.line[1:6]) == r.id for r in rows)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "ResolvedHint (strategy=broadcast)" in plan or "rightHint=(strategy=broadcast)" in plan
    windows = [line for line in plan.splitlines() if "Window" in line]
    assert windows and not any("line#" in line for line in windows)


def test_restore_from_the_command_line(spark, scratch, capsys):
    root, landing = f"{scratch}/desk", f"{scratch}/landing"
    _write(f"{landing}/{golden.FIRST_NAME}", golden.FIRST_FILE, 1_700_000_000)
    desk.main([root, "load", landing])
    desk.main([root, "load", landing])
    desk.main([root, "purge", "20240301"])
    desk.main([root, "restore"])
    assert desk.open_warehouse(spark, root).holds().count() == 6
    desk.main([root, "purge", "20240301"])
    desk.main([root, "reload", landing])
    assert desk.open_warehouse(spark, root).holds().count() == 6
    printed = capsys.readouterr().out
    assert "nothing new" in printed and "6 holds restored" in printed


def test_file_names_are_read_once_for_each_chunk(spark, scratch):
    _write(f"{scratch}/landing/{golden.FIRST_NAME}", golden.FIRST_FILE, 1_700_000_000)
    text = spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/landing")
    plan = locate_file_lines(text_file_columns(text))._jdf.queryExecution().optimizedPlan().toString()
    assert "decode" not in plan.lower()
