"""Column expressions: day keys, range arguments and activity-line fields."""

from circdesk.functions.daykeys import (
    day_key_date,
    digits_only_day_key,
    format_day_key,
    is_calendar_day,
    parse_range_arg,
    utc_date,
)
from circdesk.functions.fields import clip_text, is_int_text, split_line

__all__ = [
    "clip_text",
    "day_key_date",
    "digits_only_day_key",
    "format_day_key",
    "is_calendar_day",
    "is_int_text",
    "parse_range_arg",
    "split_line",
    "utc_date",
]
