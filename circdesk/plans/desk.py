"""A lasting holds table that separate runs load, correct, report on and purge.

    python -m circdesk.plans.desk /warehouse load /landing
    python -m circdesk.plans.desk /warehouse follow /landing
    python -m circdesk.plans.desk /warehouse holds 20220101,20221231 /reports/holds_2022
    python -m circdesk.plans.desk /warehouse checkouts 20220101,20221231 /reports/checkouts_2022 --data /data/circ
    python -m circdesk.plans.desk /warehouse purge 2021-06-30
    python -m circdesk.plans.desk /warehouse undo_purge /warehouse/backups/purge-20210630-...
    python -m circdesk.plans.desk /warehouse restore

Every run finds the table as the run before left it on disk. A load opens only
files that are new or changed since the last one, and archives their lines;
``reload`` reads all files again, which brings purged rows back. ``follow``
loads files as they land, until it is stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.functions.daykeys import parse_range_arg
from circdesk.operators import reports
from circdesk.plans.landing import load_landing
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.session import build_session
from circdesk.sources.activity import scan_activity
from circdesk.sources.sinks import write_report_csv
from circdesk.sources.tables import read_table
from circdesk.streaming.ingest import start_ingest

HOLDS_HEADERS = ["Branch", "Inactive reason", "Item type", "Count"]
CHECKOUTS_HEADERS = ["Branch", "Item type", "Count"]


def open_warehouse(spark: SparkSession, root: str) -> HoldsWarehouse:
    """The holds warehouse stored at ``root``, created if there is none. It keeps counts for the reports."""
    warehouse = HoldsWarehouse(spark, root)
    warehouse.create()
    warehouse.keep_counts()
    return warehouse


def publish(report: DataFrame, path: str, headers: list[str], start: int, end: int) -> tuple[int, int]:
    """Store a report as ``rows`` (Parquet) and ``report.csv`` in a new folder; returns its groups and their sum."""
    report.write.mode("errorifexists").parquet(f"{path}/rows")
    rows = report.sparkSession.read.parquet(f"{path}/rows")
    write_report_csv(rows, f"{path}/report.csv", headers, start, end)
    groups, total = rows.agg(F.count(F.lit(1)), F.sum(rows.columns[-1])).first()
    return groups, total or 0


def publish_holds(warehouse: HoldsWarehouse, start: int, end: int, path: str) -> tuple[int, int]:
    """The holds report for a range of days, from the counts of the table as it is now."""
    report = reports.holds_by_branch_from_counts(warehouse.hold_counts(), start, end)
    return publish(report, path, HOLDS_HEADERS, start, end)


def publish_checkouts(spark: SparkSession, data_dir: str, start: int, end: int, path: str) -> tuple[int, int]:
    """The checkouts report for a range of days, ending at midnight of the last."""
    log, items = read_table(spark, data_dir, "checkout_log"), read_table(spark, data_dir, "catalog_items")
    return publish(reports.checkouts_by_branch(log, items, start, end), path, CHECKOUTS_HEADERS, start, end)


def parse_range(spark: SparkSession, text: str) -> tuple[int, int]:
    """``start,end`` as two day keys; anything else is an error."""
    start, end = spark.range(1).select(*parse_range_arg(F.lit(text))).first()
    if start is None or end is None:
        raise ValueError(f"{text!r} is not a range of two eight-digit days")
    return start, end


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="circdesk.plans.desk", description="Work on a lasting holds table.")
    parser.add_argument("root", help="folder of the warehouse")
    steps = parser.add_subparsers(dest="step", required=True)
    for name, text in (
        ("load", "add new deliveries"),
        ("reload", "add all deliveries, also those loaded before"),
        ("follow", "add deliveries as they land"),
        ("correct", "let redelivered lines replace stored holds"),
    ):
        steps.add_parser(name, help=text).add_argument("landing", help="folder of delivered files")
    for name in ("holds", "checkouts"):
        step = steps.add_parser(name, help=f"report {name} by branch")
        step.add_argument("range", help="first and last day, as 20220101,20221231")
        step.add_argument("output", help="new folder for the report")
        if name == "checkouts":
            step.add_argument("--data", required=True, help="folder of checkout_log and catalog_items")
    steps.add_parser("purge", help="back up and remove old batches").add_argument("milestone")
    steps.add_parser("undo_purge", help="put purged rows back").add_argument("backup")
    restore = steps.add_parser("restore", help="start the table anew from the archived lines")
    restore.add_argument("--as-of", type=dt.datetime.fromisoformat, help="as it stood then, as 2023-06-30T12:00+00:00")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    warehouse = open_warehouse(spark, args.root)
    if args.step == "load":
        result = load_landing(warehouse, args.landing)
        if result:
            result.audit.drop("path").show(truncate=False)
        else:
            print("nothing new")
    elif args.step == "reload":
        warehouse.load(scan_activity(spark, args.landing)).audit.drop("path").show(truncate=False)
    elif args.step == "follow":
        checkpoint = f"{args.root}/_checkpoints/landing"
        start_ingest(spark, args.landing, warehouse, checkpoint, name="landing", available_now=False).awaitTermination()
    elif args.step == "correct":
        print(f"{warehouse.apply_corrections(scan_activity(spark, args.landing))} holds corrected")
    elif args.step == "holds":
        groups, total = publish_holds(warehouse, *parse_range(spark, args.range), args.output)
        print(f"{total} holds in {groups} groups")
    elif args.step == "checkouts":
        groups, total = publish_checkouts(spark, args.data, *parse_range(spark, args.range), args.output)
        print(f"{total} checkouts in {groups} groups")
    elif args.step == "purge":
        done = warehouse.purge(args.milestone)
        print(f"{done.removed} holds removed, backup: {done.backup_path}")
    elif args.step == "undo_purge":
        print(f"{warehouse.undo_purge(args.backup)} holds put back")
    elif args.as_of:
        warehouse.restore_as_of(warehouse, args.as_of)
        print(f"{warehouse.holds().count()} holds restored")
    else:
        warehouse.create(replace=True)
        print(f"{warehouse.restore_from(warehouse).inserted.count()} holds restored")


if __name__ == "__main__":
    main()
