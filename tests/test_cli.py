"""The command-line entry lists every job and runs one."""

from __future__ import annotations

from circdesk.__main__ import available_jobs, main
from circdesk.plans import jobs


def test_every_job_is_listed():
    listed = available_jobs()
    assert {"holds_by_branch", "load_activity_files", "purge_batches", "hold_fill_rate"} <= set(listed)
    assert "holds_table" in listed and "delivered_lines" in listed
    assert all(fn.__module__ == jobs.__name__ for fn in listed.values())


def test_runs_a_job_and_writes_it(spark, data_dir, scratch):
    out = scratch + "/purge_count"
    main(["purge_count", f"{data_dir}/sf0.001", "--output", out])
    row = spark.read.parquet(out).first()
    assert row.milestone == 20220630 and row.rows >= 0
