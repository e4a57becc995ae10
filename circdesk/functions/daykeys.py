"""Day keys: ``yyyymmdd`` integers, where 0 means "never".

Every function returns a Column expression, so the work stays inside Spark's
generated code and filters on the raw integer columns still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EIGHT_DIGIT_LOW = 10_000_000
_EIGHT_DIGIT_HIGH = 99_999_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_eight_digits(key) -> Column:
    """True when the integer's decimal text is exactly eight digits."""
    k = _col(key)
    return k.between(_EIGHT_DIGIT_LOW, _EIGHT_DIGIT_HIGH)


def format_day_key(key) -> Column:
    """``20230231`` -> ``'2023-02-31'``: display text with no calendar check.

    Anything that is not exactly eight digits (0 and negatives included)
    gives null.
    """
    k = _col(key)
    text = k.cast("string")
    return F.when(
        has_eight_digits(k),
        F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)),
    )


def day_key_date(key) -> Column:
    """Day key as a DATE; 0, negatives, other widths and impossible days give null."""
    k = _col(key)
    return F.when(has_eight_digits(k), F.try_to_date(k.cast("string"), "yyyyMMdd"))


def is_calendar_day(key) -> Column:
    """True when the key names a real calendar day (null keys give false)."""
    return F.coalesce(day_key_date(key).isNotNull(), F.lit(False))


def digits_only_day_key(text) -> Column:
    """Drop every non-ASCII-digit character; exactly eight digits left -> int, else null."""
    digits = F.regexp_replace(_col(text), "[^0-9]", "")
    return F.when(F.length(digits) == 8, digits.cast("int"))


def _eight_digit_half(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{8}\z"), text.cast("int"))


def parse_range_arg(arg) -> tuple[Column, Column]:
    """Split ``'start,end'`` at the first comma and trim spaces from each half.

    Each half that is exactly eight ASCII digits becomes an int key (no
    calendar check); anything else, or a missing half, is null.
    """
    a = _col(arg)
    comma = F.instr(a, ",")
    start_text = F.when(comma > 0, F.substring_index(a, ",", 1)).otherwise(a)
    end_text = F.when(comma > 0, a.substr(comma + 1, F.length(a)))
    return (
        _eight_digit_half(F.btrim(start_text, F.lit(" "))),
        _eight_digit_half(F.btrim(end_text, F.lit(" "))),
    )


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(key) -> Column:
    """Seconds since the epoch of a valid day key's UTC midnight."""
    return F.unix_date(day_key_date(key)).cast("long") * F.lit(86400)
