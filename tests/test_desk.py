"""Separate runs on one lasting holds table, with made-up deliveries."""

from __future__ import annotations

import os

from circdesk.plans import desk
from tests import golden


def _deliver(folder: str, lines: list[str], at: int) -> None:
    os.makedirs(folder)
    path = f"{folder}/{golden.FIRST_NAME}"
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    os.utime(path, (at, at))


def test_load_report_purge_and_undo(spark, scratch, capsys):
    root, landing = f"{scratch}/warehouse", f"{scratch}/landing"
    _deliver(landing, golden.FIRST_FILE, 1_700_000_000)
    run = lambda *args: desk.main([root, *args])
    run("load", landing)
    stored = desk.open_warehouse(spark, root).holds().count()
    run("holds", "20240201,20240229", f"{scratch}/report")
    text = [r.value for r in spark.read.text(f"{scratch}/report/report.csv").collect()]
    assert text[0].endswith("2024-02-01,2024-02-29") and len(text) > 1
    backup = f"{root}/backups"
    run("purge", "2024-03-01")
    assert desk.open_warehouse(spark, root).holds().count() == 0
    run("undo_purge", f"{backup}/{os.listdir(backup)[0]}")
    assert desk.open_warehouse(spark, root).holds().count() == stored > 0
    assert f"{stored} holds put back" in capsys.readouterr().out


def test_corrections_replace_stored_holds_only(spark, scratch):
    root = f"{scratch}/warehouse"
    good, other = golden.SECOND_FILE[0], golden.SECOND_FILE[1]
    _deliver(f"{scratch}/landing/a", [good, good, "too|short"], 1_700_000_000)
    desk.main([root, "load", f"{scratch}/landing"])
    _deliver(f"{scratch}/landing/b", [other, "too|short", good, good], 1_700_100_000)
    desk.main([root, "correct", f"{scratch}/landing"])
    warehouse = desk.open_warehouse(spark, root)
    assert {(r.id, r.pickup_library) for r in warehouse.holds().collect()} == {(1, "CENTRA"), (2, "NORTH1")}
