"""Reading the input tables of a data folder with their expected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide; reads select exactly these, so a
# scan never reads more than a job needs.
TABLE_COLUMNS = {
    "activity_lines": ["file_name", "delivered_at", "byte_offset", "line"],
    "checkout_log": ["checkout_ts", "branch", "item_id"],
    "catalog_items": ["item_id", "item_type"],
    "ils_holds": [
        "item_id",
        "pickup_library",
        "inactive_reason",
        "date_inactive",
        "date_hold_placed",
        "hold_type",
        "override",
        "pickup_notices",
        "date_notified",
        "date_available",
    ],
    "hold_history": [
        "hold_id",
        "item_id",
        "pickup_library",
        "inactive_reason",
        "date_hold_placed",
        "date_available",
        "date_inactive",
    ],
    "item_type_groups": ["item_type", "audience", "format"],
    "job_requests": ["request_id", "flag", "arg", "requested_at"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` (``<name>.parquet``); a missing table is an error."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
