"""Expressions that take an activity line apart.

A line holds ten pipe-separated fields and may end in one extra pipe. Fields
are taken by position, never trimmed, and text is clipped to the widths the
table keeps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circdesk.schema import FIELD_SEP


def strip_one_trailing_sep(line: Column) -> Column:
    """Remove exactly one trailing separator, if present."""
    return F.when(line.endswith(FIELD_SEP), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_line(line: Column) -> Column:
    """Array of fields: one trailing pipe stripped, then split on every pipe.

    Empty fields, including trailing ones, are kept, so a short or long line
    shows up in the array size.
    """
    return F.split(strip_one_trailing_sep(line), r"\|", -1)


def is_int_text(text: Column) -> Column:
    """True for an optional '-' followed by ASCII digits that fits an int."""
    return F.coalesce(text.rlike(r"^-?[0-9]+\z") & text.try_cast("int").isNotNull(), F.lit(False))


def clip_text(text: Column, width: int) -> Column:
    """First ``width`` characters, as the table stores them."""
    return F.substring(text, 1, width)
