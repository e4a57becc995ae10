"""Turning numbered activity lines into stored holds.

The steps mirror the loader: keep files with the expected name, read the batch
date from the name, split each line into its ten positional fields, reject
lines of the wrong width, with a bad number, or without a batch date, clip the
text fields, and let the first delivery of each (batch date, line number) key
win. Identical lines are separate holds: nothing is deduplicated on content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.functions.fields import clip_text, is_int_text, split_line
from circdesk.operators.joins import small_side
from circdesk.operators.numbering import number_lines
from circdesk.schema import (
    ACTIVITY_PREFIX,
    ACTIVITY_SUFFIX,
    BATCH_DATE_LEN,
    BATCH_DATE_POS,
    DELIVERY,
    HOLDS_COLUMNS,
    KEY,
    LINE_FIELDS,
    NUMERIC_FIELDS,
    REJECT_ARITY,
    REJECT_NUMBER,
    REJECT_REQUIRED,
    TEXT_WIDTHS,
)

#: Bitmaps of stored ids that are broadcast at most: 40 MB.
MAX_BROADCAST_BITMAPS = 10_000


def is_activity_name(file_name: Column | None = None) -> Column:
    """True for names of the form Holds_activity_for_*.lst."""
    name = F.col("file_name") if file_name is None else file_name
    return name.startswith(ACTIVITY_PREFIX) & name.endswith(ACTIVITY_SUFFIX)


def batch_date(file_name: Column | None = None) -> Column:
    """The batch date in characters 20-27 of the name, or null unless all are digits."""
    name = F.col("file_name") if file_name is None else file_name
    text = F.substring(name, BATCH_DATE_POS, BATCH_DATE_LEN)
    return F.when(text.rlike(r"^[0-9]{8}\z"), text.cast("int"))


def activity_deliveries(numbered: DataFrame) -> DataFrame:
    """Lines of deliveries whose name the loader accepts; other files are skipped."""
    return numbered.filter(is_activity_name())


def classify_lines(lines: DataFrame, position: Sequence[str] = ("id",)) -> DataFrame:
    """Parse and check each line; ``position`` names the columns that place it in its delivery.

    Adds ``date_inserted``, the ten typed and clipped fields, and
    ``reject_reason``: 'arity' for a line that does not split into exactly ten
    fields, else 'number' for a bad numeric field, else 'required' when the
    file name gives no batch date; null for a good line.
    """
    split = lines.select(
        *DELIVERY, *position, "line", split_line(F.col("line")).alias("_fields"), batch_date().alias("date_inserted")
    )
    fields = F.col("_fields")
    raw = {name: F.get(fields, i) for i, name in enumerate(LINE_FIELDS)}
    numbers_ok = F.lit(True)
    for name in NUMERIC_FIELDS:
        numbers_ok = numbers_ok & is_int_text(raw[name])
    typed = []
    for name in LINE_FIELDS:
        if name in TEXT_WIDTHS:
            typed.append(clip_text(raw[name], TEXT_WIDTHS[name]).alias(name))
        else:
            typed.append(raw[name].try_cast("int").alias(name))
    reason = (
        F.when(F.size(fields) != len(LINE_FIELDS), F.lit(REJECT_ARITY))
        .when(~numbers_ok, F.lit(REJECT_NUMBER))
        .when(F.col("date_inserted").isNull(), F.lit(REJECT_REQUIRED))
    )
    return split.select(*DELIVERY, *position, "line", *typed, "date_inserted", reason.alias("reject_reason"))


def first_delivery_wins(
    valid: DataFrame, order: tuple[str, ...] = ("delivered_at", "file_name"), contested: Sequence[int] | None = None
) -> DataFrame:
    """Keep, for each (date_inserted, id), the valid row of the earliest delivery.

    Deliveries of equal name and time, such as one file in two folders, are told
    apart by what they hold.

    Only keys claimed by more than one delivery need the ordering; every
    group is small (one row per delivery of the same batch date). A caller that
    knows the ``contested_batches`` spares all other rows the shuffle.
    """
    if contested is not None:
        among = F.coalesce(F.col("date_inserted").isin(list(contested)), F.lit(False))
        return first_delivery_wins(valid.filter(among), order).unionByName(valid.filter(~among)) if contested else valid
    w = Window.partitionBy(*KEY).orderBy(*order, *LINE_FIELDS)
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def contested_batches(valid: DataFrame, *by: str) -> DataFrame:
    """The batches of these lines, and whether any two lines of a batch claim the same number."""
    distinct = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("id")))
    buckets = valid.groupBy(*by, "date_inserted", F.bitmap_bucket_number("id").alias("_bucket")).agg(
        (F.count(F.lit(1)) > distinct).alias("_contested")
    )
    return buckets.groupBy(*by, "date_inserted").agg(F.bool_or("_contested").alias("contested"))


def stored_ids(stored_keys: DataFrame) -> DataFrame:
    """The line numbers that each batch holds, as bitmaps of 32,768 numbers each.

    Ids are dense, so a bitmap of 4 kB stands for thousands of rows; only bitmaps are shuffled.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("_bits")
    return stored_keys.groupBy("date_inserted", F.bitmap_bucket_number("id").alias("_bucket")).agg(bits)


def insert_or_ignore(lines: DataFrame, stored: DataFrame, max_broadcast: int = MAX_BROADCAST_BITMAPS) -> DataFrame:
    """Lines whose (date_inserted, id) isn't among the ``stored_ids``; stored rows always win over incoming ones.

    Up to ``max_broadcast`` bitmaps are broadcast, so that lines which are stored already are never shuffled.
    """
    at = F.bitmap_bit_position("id")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_stored = F.getbit(byte, (at % 8).cast("int")) == 1
    return (
        lines.withColumn("_bucket", F.bitmap_bucket_number("id"))
        .join(small_side(stored, max_broadcast), ["date_inserted", "_bucket"], "left")
        .filter(F.col("_bits").isNull() | ~is_stored)
        .select(*lines.columns)
    )


def holds_from_numbered(numbered: DataFrame) -> DataFrame:
    """The holds table a load of these lines into an empty table stores."""
    classified = classify_lines(activity_deliveries(numbered))
    valid = classified.filter(F.col("reject_reason").isNull())
    return first_delivery_wins(valid).select(*HOLDS_COLUMNS)


def arrived_holds(located: DataFrame) -> DataFrame:
    """As ``holds_from_located``, with the delivery that each hold came with."""
    parsed = classify_lines(activity_deliveries(located), position=("chunk", "pos")).drop("line")
    valid = number_lines(parsed).filter(F.col("reject_reason").isNull())
    return first_delivery_wins(valid).select(*HOLDS_COLUMNS, *DELIVERY)


def holds_from_located(located: DataFrame) -> DataFrame:
    """As ``holds_from_numbered``, from lines that have a chunk and position but no id yet.

    Lines are parsed before they are numbered, so that only typed fields are shuffled.
    """
    return arrived_holds(located).select(*HOLDS_COLUMNS)


def rejected_lines(classified: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Lines that failed validation, with their position and reason, and ``more`` of their columns."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(*DELIVERY, "id", "line", "reject_reason", *more)


def audit_deliveries(classified: DataFrame, inserted: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per delivery: lines, inserted, ignored and rejected line counts.

    ``inserted`` holds the rows this load stored, still tagged with their
    delivery; ignored lines are valid lines whose key was already taken.
    ``more`` names columns that are the same in all lines of a delivery.
    """
    # Both are counted in one grouping, so that nothing is joined.
    rejected = F.col("reject_reason").isNotNull().alias("_rejected")
    read = classified.select(*DELIVERY, F.lit(1).alias("_read"), rejected, *more)
    both = read.unionByName(inserted.select(*DELIVERY), allowMissingColumns=True)
    counts = both.groupBy(*DELIVERY).agg(
        F.count("_read").alias("lines"),
        F.count_if(F.col("_read").isNull()).alias("inserted"),
        F.count_if("_rejected").alias("rejected"),
        *[F.max(name).alias(name) for name in more],
    )
    ignored = (F.col("lines") - F.col("inserted") - F.col("rejected")).alias("ignored")
    return counts.select(*DELIVERY, batch_date().alias("date_inserted"), "lines", "inserted", ignored, "rejected", *more)
