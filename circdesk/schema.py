"""Schemas, text widths and key columns of the circulation warehouse.

The holds table is fixed and positional: ten columns come from each line of an
activity file and the loader adds the batch date (from the file name) and the
line number. Day keys are ``yyyymmdd`` integers where 0 means "never".
"""

from __future__ import annotations

from pyspark.sql import types as T

# File names the loader accepts: this prefix, any characters, then this suffix.
ACTIVITY_PREFIX = "Holds_activity_for_"
ACTIVITY_SUFFIX = ".lst"
# One-based position and length of the batch date inside an activity file name.
BATCH_DATE_POS = 20
BATCH_DATE_LEN = 8

FIELD_SEP = "|"

# The ten positional fields of an activity line, in file order.
LINE_FIELDS = [
    "pickup_library",
    "inactive_reason",
    "date_inactive",
    "date_hold_placed",
    "hold_type",
    "override",
    "pickup_notices",
    "date_notified",
    "date_available",
    "item_type",
]

# Fields that must hold an integer (optional minus sign, digits, int range).
NUMERIC_FIELDS = [
    "date_inactive",
    "date_hold_placed",
    "pickup_notices",
    "date_notified",
    "date_available",
]

# Text fields and the number of characters the table keeps of each.
TEXT_WIDTHS = {
    "pickup_library": 6,
    "inactive_reason": 20,
    "hold_type": 2,
    "override": 2,
    "item_type": 20,
}

KEY = ["date_inserted", "id"]
HOLDS_COLUMNS = LINE_FIELDS + KEY

# What stored counts of holds are kept by.
COUNT_KEYS = ["date_inactive", "pickup_library", "inactive_reason", "item_type"]

# Day-key columns of the holds table, in table order.
DAY_KEY_COLUMNS = ["date_inactive", "date_hold_placed", "date_notified", "date_available"]

REJECT_ARITY = "arity"
REJECT_NUMBER = "number"
REJECT_REQUIRED = "required"

HOLDS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_library", T.StringType()),
        T.StructField("inactive_reason", T.StringType()),
        T.StructField("date_inactive", T.IntegerType()),
        T.StructField("date_hold_placed", T.IntegerType()),
        T.StructField("hold_type", T.StringType()),
        T.StructField("override", T.StringType()),
        T.StructField("pickup_notices", T.IntegerType()),
        T.StructField("date_notified", T.IntegerType()),
        T.StructField("date_available", T.IntegerType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("date_inserted", T.IntegerType()),
        T.StructField("id", T.LongType()),
    ]
)

# A delivered line: which copy of which file it came from, and where in it.
ACTIVITY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CHECKOUTS_SCHEMA = T.StructType(
    [
        T.StructField("checkout_ts", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("item_id", T.LongType()),
    ]
)

ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
    ]
)

SOURCE_HOLDS_SCHEMA = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [f for f in HOLDS_SCHEMA.fields if f.name in LINE_FIELDS and f.name != "item_type"]
)

# What tells deliveries apart: two folders can hold files of equal name and time. Lines from a table have no path.
DELIVERY = ["file_name", "delivered_at", "path"]

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("date_inserted", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("ignored", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [f for f in HOLDS_SCHEMA.fields if f.name in COUNT_KEYS]
    + [T.StructField("holds", T.LongType()), T.StructField("date_inserted", T.IntegerType())]
)
