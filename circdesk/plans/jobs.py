"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: activity_lines (raw
lines of delivered files), checkout_log, catalog_items, ils_holds (hold
records in the source system), item_type_groups and job_requests. The holds
table is what loading every delivered file stores; read-only jobs derive it
in the same plan, jobs that write build a warehouse in a fresh folder under
the cluster's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.functions.daykeys import digits_only_day_key, parse_range_arg, utc_date
from circdesk.operators import extract, hold_checkouts, planning, quality, reports, requests, retention, sketches
from circdesk.operators.ingest import arrived_holds, batch_date, holds_from_located
from circdesk.plans import desk
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.session import work_dir
from circdesk.sources.activity import locate_table_lines, numbered_table_lines, scan_activity
from circdesk.sources.sinks import export_rows as dump_and_read_back
from circdesk.sources.sinks import read_row_dump, write_activity_files, write_report_csv
from circdesk.sources.tables import read_table

# Default parameters of the jobs.
REPORT_START, REPORT_END = 20220101, 20221231
DEFAULT_MILESTONE, EARLIER_MILESTONE = "20220630", "20210630"
EXTRACT_AS_OF, EXTRACT_DAYS = 20230101, 90
ESTIMATE_MONTH = 202212
IDLE_SINCE = 20230701
RESTORE_MOMENT = dt.datetime(2024, 1, 8, 15, 20, tzinfo=dt.timezone.utc)
COUNTS_CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)
NEW_DELIVERY_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
LATE_GRACE_DAYS = 2


# ------------------------------------------------------------------ inputs
def _lines(spark, data_dir):
    return read_table(spark, data_dir, "activity_lines")


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered lines (file_name, delivered_at, id, line) of every delivery."""
    return numbered_table_lines(_lines(spark, data_dir))


def holds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holds table a full load of the delivered lines stores."""
    return holds_from_located(locate_table_lines(_lines(spark, data_dir)))


def _checkouts(spark, data_dir):
    return read_table(spark, data_dir, "checkout_log")


def _items(spark, data_dir):
    return read_table(spark, data_dir, "catalog_items")


def _groups(spark, data_dir):
    return read_table(spark, data_dir, "item_type_groups")


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "job_requests")


def _history(spark, data_dir):
    return read_table(spark, data_dir, "hold_history")


def _source_holds(spark, data_dir):
    return read_table(spark, data_dir, "ils_holds")


def _new_warehouse(spark: SparkSession, label: str) -> HoldsWarehouse:
    wh = HoldsWarehouse(spark, work_dir(spark, label))
    wh.create()
    return wh


# ----------------------------------------------------------------- reports
def holds_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds ended in 2022 per branch, reason and item type (the flagship report)."""
    return reports.holds_by_branch(holds_table(spark, data_dir), REPORT_START, REPORT_END)


def checkouts_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 checkouts per branch and item type, ending at midnight of the end day."""
    return reports.checkouts_by_branch(_checkouts(spark, data_dir), _items(spark, data_dir), REPORT_START, REPORT_END)


def checkouts_by_branch_whole_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 checkouts per branch and item type over whole days."""
    return reports.checkouts_by_branch(
        _checkouts(spark, data_dir), _items(spark, data_dir), REPORT_START, REPORT_END, whole_day=True
    )


def clipped_checkouts_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 whole-day checkouts per six-character branch code and item type."""
    return reports.checkouts_by_branch(
        _checkouts(spark, data_dir), _items(spark, data_dir), REPORT_START, REPORT_END, whole_day=True, clip_branch=True
    )


def holds_vs_checkouts_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 filled holds beside checkouts per branch and item type."""
    return reports.holds_vs_checkouts_by_branch(
        holds_table(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir), REPORT_START, REPORT_END
    )


def hold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checkouts that come from holds, per year and item type."""
    return reports.hold_share(holds_table(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir))


def hold_share_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checkouts that come from holds, per year and audience."""
    return reports.hold_share_by_group(
        holds_table(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir), _groups(spark, data_dir)
    )


def hold_share_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checkouts that come from holds, per year and format (print, video, audio, game)."""
    return reports.hold_share_by_group(
        holds_table(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir), _groups(spark, data_dir), "format"
    )


def hold_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended holds per year and branch by outcome, with the share picked up."""
    return quality.hold_fill_rate(holds_table(spark, data_dir))


def hold_share_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of checkouts that come from holds, per year and branch."""
    return reports.hold_share_by_branch(holds_table(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir))


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 copies, checkouts and checkouts per copy per item type."""
    return reports.turnover(_checkouts(spark, data_dir), _items(spark, data_dir), REPORT_START, REPORT_END)


def turnover_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 copies, checkouts and checkouts per copy per audience and format."""
    return reports.turnover_by_group(
        _checkouts(spark, data_dir), _items(spark, data_dir), _groups(spark, data_dir), REPORT_START, REPORT_END
    )


def branch_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds ended, filled and checkouts per year and branch."""
    return reports.branch_year_summary(holds_table(spark, data_dir), _checkouts(spark, data_dir))


def yearly_hold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holds report for every calendar year present."""
    return reports.yearly_hold_backfill(holds_table(spark, data_dir))


def report_by_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holds report for every staff-requested range, in one pass."""
    return reports.report_by_ranges(holds_table(spark, data_dir), requests.report_ranges(_requests(spark, data_dir)))


def checkouts_by_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkouts report (midnight end bound) for every staff '-c' range, in one pass."""
    return reports.checkouts_by_ranges(
        _checkouts(spark, data_dir), _items(spark, data_dir), requests.report_ranges(_requests(spark, data_dir), "-c")
    )


def parse_report_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff report ranges parsed into day keys."""
    return requests.parse_report_ranges(_requests(spark, data_dir))


def validate_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff purge milestones checked and turned into day keys."""
    return requests.validate_milestones(_requests(spark, data_dir))


# -------------------------------------------------------------- hold views
def decode_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.decode_dates(holds_table(spark, data_dir))


def format_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.format_day_keys(holds_table(spark, data_dir))


def hold_wait_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hold_wait_days(holds_table(spark, data_dir))


def hold_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hold_outcomes_by_month(holds_table(spark, data_dir))


def pickup_notice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pickup_notice_distribution(holds_table(spark, data_dir))


def hold_type_override_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hold_type_override_mix(holds_table(spark, data_dir))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partition_inventory(holds_table(spark, data_dir))


def repeated_holds_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_holds(holds_table(spark, data_dir))


def invalid_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_day_keys(holds_table(spark, data_dir))


def unmapped_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_item_types(holds_table(spark, data_dir), _items(spark, data_dir), _groups(spark, data_dir))


def purge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and batches a purge at the default milestone would remove; nothing changes."""
    return retention.purge_count(holds_table(spark, data_dir), int(DEFAULT_MILESTONE))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_wait_percentiles(holds_table(spark, data_dir))


# ------------------------------------------- holds and the items set aside
def hold_checkout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filled hold with the checkout that followed within a week, if any."""
    return hold_checkouts.hold_checkout_match(_history(spark, data_dir), _checkouts(spark, data_dir))


def checkouts_from_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per year and item type, with the share that fulfilled a hold."""
    return hold_checkouts.checkouts_from_holds(
        _history(spark, data_dir), _checkouts(spark, data_dir), _items(spark, data_dir)
    )


def hold_item_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where held items came from and where they were picked up, per year."""
    return hold_checkouts.hold_item_moves(_history(spark, data_dir), _checkouts(spark, data_dir))


def hold_shelf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items waiting on each branch's hold shelf, day by day."""
    return hold_checkouts.hold_shelf_load(_history(spark, data_dir))


# ------------------------------------------------------ delivered files
def skipped_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.skipped_landing_files(_lines(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_deliveries(_lines(spark, data_dir), LATE_GRACE_DAYS)


def redelivered_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that changed between deliveries of a file, numbering only batches that were delivered again."""
    return quality.redelivered_line_changes(numbered_table_lines(quality.redelivered_batches(_lines(spark, data_dir))))


def branch_prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.branch_prefix_collisions(_lines(spark, data_dir), _checkouts(spark, data_dir))


# ------------------------------------------------------- checkouts, catalog
def checkouts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.checkouts_per_day(_checkouts(spark, data_dir))


def checkouts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.checkouts_by_hour(_checkouts(spark, data_dir))


def top_items_by_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_items_by_checkouts(_checkouts(spark, data_dir), _items(spark, data_dir))


def monthly_checkouts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monthly_checkouts_by_type(_checkouts(spark, data_dir), _items(spark, data_dir))


def unknown_item_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_item_checkouts(_checkouts(spark, data_dir), _items(spark, data_dir))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_duplicate_ids(_items(spark, data_dir), _checkouts(spark, data_dir))


def duplicate_checkout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_checkout_rows(_checkouts(spark, data_dir))


def approx_distinct_items_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_items_by_branch(_checkouts(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_items(_checkouts(spark, data_dir))


# ---------------------------------------------------------------- extracts
def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.daily_extract(_source_holds(spark, data_dir), _items(spark, data_dir), EXTRACT_AS_OF, EXTRACT_DAYS)


def daily_extract_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.daily_extract(
        _source_holds(spark, data_dir), _items(spark, data_dir), EXTRACT_AS_OF, EXTRACT_DAYS, overlap=False
    )


def lookup_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.lookup_item_type(_source_holds(spark, data_dir), _items(spark, data_dir))


def extract_overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_overlap_count(_source_holds(spark, data_dir), _items(spark, data_dir), EXTRACT_AS_OF, EXTRACT_DAYS)


def unmatched_hold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.unmatched_hold_items(_source_holds(spark, data_dir), _items(spark, data_dir))


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's extract as an activity file, load it, and return the stored holds."""
    wh = _new_warehouse(spark, "extract_and_load")
    batch = extract.daily_extract(_source_holds(spark, data_dir), _items(spark, data_dir), EXTRACT_AS_OF, EXTRACT_DAYS)
    landing = f"{wh.root}/landing"
    name = f"Holds_activity_for_{EXTRACT_AS_OF}.lst"
    ordered = batch.withColumn("file_name", F.lit(name)).withColumn("_order", F.xxhash64(*batch.columns))
    write_activity_files(ordered, landing, order=["_order"])
    wh.load(scan_activity(spark, landing))
    return wh.holds()


# ---------------------------------------------------------------- planning
def hold_queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many holds waited for each item at once, and when."""
    return planning.hold_queue_peaks(read_table(spark, data_dir, "hold_history"))


def estimate_late_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended holds of each month as known at the end of 2022, and as they will be once late records arrive."""
    arrived = arrived_holds(locate_table_lines(_lines(spark, data_dir)))
    return planning.estimate_late_holds(arrived, ESTIMATE_MONTH)


def swap_idle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plan of swaps between branches for items that weren't checked out since July 2023."""
    return planning.swap_idle_items(_checkouts(spark, data_dir), _items(spark, data_dir), IDLE_SINCE)


# ------------------------------------------------------------------- loads
def load_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery into a fresh table, load again (nothing is added), return the table."""
    wh = _new_warehouse(spark, "load_activity_files")
    lines = delivered_lines(spark, data_dir)
    wh.load(lines)
    wh.load(lines)
    return wh.holds()


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery, then let redelivered lines replace stored holds, and return the table."""
    wh = _loaded_warehouse(spark, data_dir, "load_corrections")
    wh.apply_corrections(delivered_lines(spark, data_dir))
    return wh.holds()


def keep_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of holds kept through two loads, corrections, two purges and the return of the second's rows."""
    wh = _new_warehouse(spark, "keep_report_counts")
    wh.keep_counts()
    lines = delivered_lines(spark, data_dir)
    early = F.col("delivered_at") < F.lit(COUNTS_CUTOFF)
    wh.load(lines.filter(early))
    wh.load(lines.filter(~early))
    wh.apply_corrections(lines)
    wh.purge(EARLIER_MILESTONE)
    backup = wh.purge(DEFAULT_MILESTONE).backup_path
    if backup:
        wh.undo_purge(backup)
    return wh.hold_counts()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-delivery outcome of loading every delivery into an empty table."""
    wh = _new_warehouse(spark, "load_audit")
    return wh.load(delivered_lines(spark, data_dir)).audit.drop("path")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with its file, delivery, line number and reason."""
    wh = _new_warehouse(spark, "quarantine_rejects")
    return wh.load(delivered_lines(spark, data_dir)).rejected.drop("path")


def load_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added by loading deliveries from the cutoff on into a table holding the earlier ones."""
    wh = _new_warehouse(spark, "load_new_deliveries")
    lines = delivered_lines(spark, data_dir)
    cutoff = F.lit(NEW_DELIVERY_CUTOFF).cast("timestamp")
    wh.load(lines.filter(F.col("delivered_at") < cutoff))
    return wh.load(lines.filter(F.col("delivered_at") >= cutoff)).inserted


def parallel_writer_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads appending to one table at the same time, split by batch date.

    Deliveries that can share a key (same batch date) go to the same writer,
    so both writers append disjoint keys; the final table equals one load.
    """
    wh = _new_warehouse(spark, "parallel_writer_loads")
    lines = delivered_lines(spark, data_dir)
    side = F.pmod(F.xxhash64(F.coalesce(batch_date(), F.lit(-1))), F.lit(2))
    parts = [lines.filter(side == i) for i in (0, 1)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(wh.load, parts))
    return wh.holds()


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history as one committed load per UTC arrival day.

    Each run appends to the table the previous run left; a run's table_rows
    is the previous count plus what it inserted, and the final count is
    checked against the stored table.
    """
    wh = _new_warehouse(spark, "replay_daily_loads")
    day = utc_date(F.col("delivered_at"))
    days = [r[0] for r in _lines(spark, data_dir).select(day.alias("day")).distinct().orderBy("day").collect()]
    run_id = F.concat(F.lit("day-"), F.date_format(day, "yyyyMMdd"))
    wh.load_in_turn(delivered_lines(spark, data_dir).withColumn("run_id", run_id), [f"day-{day:%Y%m%d}" for day in days])
    totals = wh.audit().groupBy("run_id").agg(F.count(F.lit(1)), F.sum("inserted"), F.sum("ignored"), F.sum("rejected"))
    by_run = {run_id: counts for run_id, *counts in totals.collect()}  # one row per day
    summary, table_rows = [], 0
    for day in days:
        counts = by_run.get(f"day-{day:%Y%m%d}", [0, 0, 0, 0])
        table_rows += counts[1]
        summary.append((day, *counts, table_rows))
    stored = wh.holds().count()
    if stored != table_rows:
        raise RuntimeError(f"table holds {stored} rows after the replay, the runs inserted {table_rows}")
    return spark.createDataFrame(
        summary,
        "run_date date, deliveries long, inserted long, ignored long, rejected long, table_rows long",
    )


def archive_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every distinct file version, archive again (nothing is added), return the archive."""
    wh = _new_warehouse(spark, "archive_raw_lines")
    lines = delivered_lines(spark, data_dir)
    wh.archive(lines)
    wh.archive(lines)
    return wh.archived_lines().drop("path").withColumnRenamed("delivered_at", "archived_at")


def restore_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deliveries, then rebuild an empty table from the archive alone."""
    source = _new_warehouse(spark, "restore_source")
    source.archive(delivered_lines(spark, data_dir))
    target = _new_warehouse(spark, "restore_target")
    target.restore_from(source)
    return target.holds()


def restore_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holds table as it stood at a moment, had each delivery been loaded and each purge run when it came."""
    source = _new_warehouse(spark, "restore_as_of_source")
    source.archive(delivered_lines(spark, data_dir), loaded_at=F.col("delivered_at"))
    purges = requests.validate_milestones(_requests(spark, data_dir)).filter("valid").select("request_id", "milestone")
    asked = _requests(spark, data_dir).select("request_id", F.col("requested_at").alias("purged_at"))
    source.note_purges(purges.join(asked, "request_id").select("milestone", "purged_at"))
    target = _new_warehouse(spark, "restore_as_of_target")
    target.restore_as_of(source, RESTORE_MOMENT)
    return target.holds()


# --------------------------------------------------------------- retention
def _loaded_warehouse(spark: SparkSession, data_dir: str, label: str) -> HoldsWarehouse:
    wh = _new_warehouse(spark, label)
    wh.load(delivered_lines(spark, data_dir))
    return wh


def purge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge at the default milestone and return the backup read back; a repeat removes nothing."""
    wh = _loaded_warehouse(spark, data_dir, "purge_batches")
    first = wh.purge(DEFAULT_MILESTONE)
    wh.purge(DEFAULT_MILESTONE)
    if first.backup_path is None:
        return spark.createDataFrame([], wh.holds().schema)
    return read_row_dump(spark, first.backup_path)


def purge_then_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge, then reload every delivery: exactly the purged rows come back."""
    wh = _loaded_warehouse(spark, data_dir, "purge_then_reload")
    wh.purge(DEFAULT_MILESTONE)
    return wh.load(delivered_lines(spark, data_dir)).inserted


def undo_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge twice, put the second purge's backup back, and return the table: only the first purge holds."""
    wh = _loaded_warehouse(spark, data_dir, "undo_purge")
    wh.purge(EARLIER_MILESTONE)
    backup = wh.purge(DEFAULT_MILESTONE).backup_path
    if backup:
        wh.undo_purge(backup)
    return wh.holds()


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days for which no activity file was delivered."""
    return quality.missing_batches(_lines(spark, data_dir).select("file_name"))


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the loaded table as pipe-delimited text and return it read back."""
    wh = _loaded_warehouse(spark, data_dir, "export_rows")
    return dump_and_read_back(wh.holds(), f"{wh.root}/export")


def cluster_holds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the loaded table sorted within each batch and return it."""
    wh = _loaded_warehouse(spark, data_dir, "cluster_holds_table")
    wh.cluster()
    return wh.holds()


def purge_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every staff purge request in request order against the loaded table."""
    wh = _loaded_warehouse(spark, data_dir, "purge_requests_run")
    checked = requests.validate_milestones(_requests(spark, data_dir)).join(
        _requests(spark, data_dir).select("request_id", "requested_at"), "request_id"
    )
    rows = []
    for r in checked.orderBy("requested_at", "request_id").collect():
        if not r["valid"]:
            rows.append((r["request_id"], None, "invalid", 0, wh.holds().count()))
            continue
        result = wh.purge(r["milestone"])
        status = "purged" if result.removed else "empty"
        rows.append((r["request_id"], r["milestone"], status, result.removed, wh.holds().count()))
    return spark.createDataFrame(
        rows, "request_id long, milestone int, status string, removed long, remaining long"
    )


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every queued report request: one CSV per valid request, one status row each.

    A request is valid when both range halves parse; a reversed range runs
    and gives an empty report. All holds reports are computed in one pass,
    all checkout reports in another, and each request's CSV is cut from them.
    """
    out = work_dir(spark, "run_report_requests")
    parsed = requests.parse_report_ranges(_requests(spark, data_dir)).withColumn(
        "valid", F.col("start_key").isNotNull() & F.col("end_key").isNotNull()
    )
    holds = holds_table(spark, data_dir)
    hold_reports = reports.report_by_ranges(holds, parsed.filter(F.col("valid") & (F.col("flag") == "-r")))
    checkout_reports = reports.checkouts_by_ranges(
        _checkouts(spark, data_dir), _items(spark, data_dir), parsed.filter(F.col("valid") & (F.col("flag") == "-c"))
    )
    hold_reports.write.parquet(f"{out}/holds_reports")
    checkout_reports.write.parquet(f"{out}/checkout_reports")
    hold_reports = spark.read.parquet(f"{out}/holds_reports")
    checkout_reports = spark.read.parquet(f"{out}/checkout_reports")
    for r in parsed.filter("valid").collect():
        if r["flag"] == "-r":
            body = hold_reports.filter(F.col("request_id") == r["request_id"]).select(
                *reports.HOLD_REPORT_KEYS, "holds"
            )
            headers = desk.HOLDS_HEADERS
        else:
            body = checkout_reports.filter(F.col("request_id") == r["request_id"]).select(
                "branch", "item_type", "checkouts"
            )
            headers = desk.CHECKOUTS_HEADERS
        write_report_csv(body, f"{out}/request-{r['request_id']}.csv", headers, r["start_key"], r["end_key"])
    sizes = (
        hold_reports.select("request_id", F.col("holds").alias("n"))
        .unionByName(checkout_reports.select("request_id", F.col("checkouts").alias("n")))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("total"))
    )
    return parsed.join(sizes, "request_id", "left").select(
        "request_id",
        "flag",
        F.when(F.col("valid"), F.col("start_key")).alias("start_key"),
        F.when(F.col("valid"), F.col("end_key")).alias("end_key"),
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("long").alias("groups"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
    )


def serve_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve staff reports and purges in the order they were asked for, as runs on one lasting table.

    Each run opens the table that the run before left, so a report sees earlier purges.
    """
    root = _loaded_warehouse(spark, data_dir, "serve_request_queue").root
    start, end = parse_range_arg(F.col("arg"))
    queue = _requests(spark, data_dir).select(
        "*", start.alias("start"), end.alias("end"), digits_only_day_key(F.col("arg")).alias("milestone")
    )
    served = []
    for r in queue.orderBy("requested_at", "request_id").collect():
        wh = desk.open_warehouse(spark, root)
        report = f"{root}/reports/request-{r.request_id}"
        has_range = r.start is not None and r.end is not None
        status, groups, total = "ok", 0, 0
        if r.flag == "-r" and has_range:
            groups, total = desk.publish_holds(wh, r.start, r.end, report)
        elif r.flag == "-c" and has_range:
            groups, total = desk.publish_checkouts(spark, data_dir, r.start, r.end, report)
        elif r.flag == "-p" and r.milestone is not None:
            total = wh.purge(r.milestone).removed
            status = "ok" if total else "empty"
        else:
            status = "invalid"
        served.append((r.request_id, r.flag, status, groups, total, wh.holds().count()))
    return spark.createDataFrame(
        served, "request_id long, flag string, status string, groups long, total long, table_rows long"
    )
