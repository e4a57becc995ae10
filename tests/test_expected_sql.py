"""Jobs against their plain-SQL statements over the smallest data folder."""

from __future__ import annotations

import pytest

from circdesk.plans import expected_sql as X
from circdesk.plans import jobs
from tests.oracle import differences, duck

READ_ONLY = [
    "holds_by_branch",
    "checkouts_by_branch",
    "checkouts_by_branch_whole_day",
    "clipped_checkouts_by_branch",
    "holds_vs_checkouts_by_branch",
    "hold_share",
    "hold_share_by_audience",
    "hold_share_by_branch",
    "hold_share_by_format",
    "hold_fill_rate",
    "turnover",
    "turnover_by_audience",
    "branch_year_summary",
    "yearly_hold_backfill",
    "report_by_ranges",
    "checkouts_by_ranges",
    "parse_report_ranges",
    "validate_milestones",
    "decode_dates",
    "format_day_keys",
    "hold_wait_days",
    "hold_outcomes_by_month",
    "pickup_notice_distribution",
    "hold_type_override_mix",
    "partition_inventory",
    "repeated_holds_across_batches",
    "invalid_day_keys",
    "unmapped_item_types",
    "purge_count",
    "missing_batches",
    "undo_purge",
    "skipped_landing_files",
    "late_deliveries",
    "redelivered_line_changes",
    "branch_prefix_collisions",
    "checkouts_per_day",
    "checkouts_by_hour",
    "top_items_by_checkouts",
    "monthly_checkouts_by_type",
    "unknown_item_checkouts",
    "catalog_duplicate_ids",
    "duplicate_checkout_rows",
    "heavy_hitter_items",
    "daily_extract",
    "daily_extract_no_overlap",
    "lookup_item_type",
    "extract_overlap_count",
    "unmatched_hold_items",
    "hold_checkout_match",
    "checkouts_from_holds",
    "hold_item_moves",
    "hold_shelf_load",
    "hold_queue_peaks",
]

WRITING = {
    "load_activity_files": "LOAD_ACTIVITY_FILES_SQL",
    "load_audit": "LOAD_AUDIT_SQL",
    "load_corrections": "LOAD_CORRECTIONS_SQL",
    "keep_report_counts": "KEEP_REPORT_COUNTS_SQL",
    "restore_table_as_of": "RESTORE_TABLE_AS_OF_SQL",
    "serve_request_queue": "SERVE_REQUEST_QUEUE_SQL",
    "quarantine_rejects": "QUARANTINE_REJECTS_SQL",
    "load_new_deliveries": "LOAD_NEW_DELIVERIES_SQL",
    "archive_raw_lines": "ARCHIVE_RAW_LINES_SQL",
    "restore_from_archive": "LOAD_ACTIVITY_FILES_SQL",
    "purge_batches": "PURGE_BATCHES_SQL",
    "purge_then_reload": "PURGE_BATCHES_SQL",
    "export_rows": "LOAD_ACTIVITY_FILES_SQL",
    "cluster_holds_table": "LOAD_ACTIVITY_FILES_SQL",
    "parallel_writer_loads": "LOAD_ACTIVITY_FILES_SQL",
    "purge_requests_run": "PURGE_REQUESTS_RUN_SQL",
    "run_report_requests": "RUN_REPORT_REQUESTS_SQL",
    "replay_daily_loads": "REPLAY_DAILY_LOADS_SQL",
}


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


@pytest.mark.parametrize("name", READ_ONLY)
def test_read_only_job(spark, small, con, name):
    assert differences(getattr(jobs, name)(spark, small), con, getattr(X, name.upper() + "_SQL")) == []


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job(spark, small, con, name):
    assert differences(getattr(jobs, name)(spark, small), con, getattr(X, WRITING[name])) == []


def test_extract_and_load_stores_the_extract(spark, small, con):
    stored = jobs.extract_and_load(spark, small)
    assert stored.select("id").distinct().count() == stored.count()
    content = stored.drop("id")
    assert differences(content, con, X.EXTRACT_AND_LOAD_CONTENT_SQL) == []
