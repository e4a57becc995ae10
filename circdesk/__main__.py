"""Run one job from the command line.

    python -m circdesk holds_by_branch /data/circ --output /reports/holds_2022
    spark-submit -m circdesk ... (or any launcher that runs this module)

The job's result is written as Parquet to ``--output`` (an existing path is an
error) and/or its first rows, by branch or whatever column comes first, are
printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from circdesk.operators.reports import order_report
from circdesk.plans import jobs
from circdesk.session import build_session


def available_jobs() -> dict:
    """Every public function of circdesk.plans.jobs that takes (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="circdesk", description="Run a circdesk job over a data folder.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = known[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        order_report(result).show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
