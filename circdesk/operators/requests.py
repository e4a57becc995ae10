"""Staff job requests: report ranges and purge milestones, as typed by people.

Arguments arrive dirty (spaces, dashes, slashes, missing halves, reversed
ranges, junk); these operators turn them into day keys or mark them unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.functions.daykeys import digits_only_day_key, parse_range_arg

REPORT_FLAGS = ("-r", "-c")
PURGE_FLAG = "-p"


def parse_report_ranges(requests: DataFrame) -> DataFrame:
    """request_id, flag, start_key, end_key, valid for every '-r' and '-c' request."""
    start, end = parse_range_arg(F.col("arg"))
    parsed = requests.filter(F.col("flag").isin(*REPORT_FLAGS)).select(
        "request_id", "flag", start.alias("start_key"), end.alias("end_key")
    )
    valid = F.coalesce(F.col("start_key") <= F.col("end_key"), F.lit(False))
    return parsed.withColumn("valid", valid)


def report_ranges(requests: DataFrame, flag: str = "-r") -> DataFrame:
    """(request_id, start_key, end_key) of requests with both halves parsed, reversed ones included."""
    return (
        parse_report_ranges(requests)
        .filter((F.col("flag") == flag) & F.col("start_key").isNotNull() & F.col("end_key").isNotNull())
        .select("request_id", "start_key", "end_key")
    )


def validate_milestones(requests: DataFrame) -> DataFrame:
    """request_id, arg, milestone, valid for every '-p' request (no calendar check)."""
    milestone = digits_only_day_key(F.col("arg"))
    return requests.filter(F.col("flag") == PURGE_FLAG).select(
        "request_id", "arg", milestone.alias("milestone"), milestone.isNotNull().alias("valid")
    )
