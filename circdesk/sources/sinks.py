"""Text sinks: pipe-delimited row dumps, activity files, and CSV reports.

Row dumps keep empty text and null apart: an empty value is written as a
quoted empty field and a null as a marker longer than any stored text, no
spaces are trimmed and only a newline ends a row, so the dump reads back to the
same rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circdesk.schema import FIELD_SEP, HOLDS_COLUMNS, HOLDS_SCHEMA, LINE_FIELDS

NULL_MARKER = "<null: no stored text is this long>"

ROW_DUMP_OPTIONS = {
    "sep": FIELD_SEP,
    "lineSep": "\n",
    "header": "false",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_row_dump(rows: DataFrame, path: str, columns: Sequence[str] = HOLDS_COLUMNS) -> None:
    """Write rows as headerless pipe-delimited text; an existing path is an error."""
    rows.select(*columns).write.options(**ROW_DUMP_OPTIONS).mode("errorifexists").csv(path)


def read_row_dump(spark: SparkSession, path: str, schema: T.StructType = HOLDS_SCHEMA) -> DataFrame:
    """Read a dump written by ``write_row_dump`` back with its schema."""
    return spark.read.schema(schema).options(**ROW_DUMP_OPTIONS).csv(path)


def export_rows(holds: DataFrame, path: str) -> DataFrame:
    """Dump all twelve holds columns in table order and return the dump read back."""
    write_row_dump(holds, path)
    return read_row_dump(holds.sparkSession, path)


def activity_line(rows: DataFrame) -> F.Column:
    """The activity-file line for a holds row: ten fields, nulls as empty fields.

    Every line ends with one extra separator, as delivered files do, so an
    empty last field survives the loader's stripping of one trailing pipe.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LINE_FIELDS]
    return F.concat(F.concat_ws(FIELD_SEP, *fields), F.lit(FIELD_SEP))


def write_activity_files(
    rows: DataFrame, landing: str, name_col: str = "file_name", order: Sequence[str] = ("id",), together: bool = False
) -> None:
    """Write one activity "file" per name: a folder ``<name_col>=<name>`` of ordered ``part-*`` text files.

    Rows are range-partitioned by (name, order), so a big file is written by
    several tasks and its parts, read in name order, keep the line order. With
    ``together`` the rows of each name lie in one partition already, such as after
    a window over them, and are written from there.
    """
    lines = rows.select(F.col(name_col).alias("_name"), *[F.col(c) for c in order], activity_line(rows).alias("value"))
    (
        (lines if together else lines.repartitionByRange("_name", *order))
        .sortWithinPartitions("_name", *order)
        .select(F.col("_name").alias(name_col), "value")
        .write.partitionBy(name_col)
        .mode("errorifexists")
        .text(landing)
    )


def write_report_csv(report: DataFrame, path: str, headers: Sequence[str], start: int, end: int) -> None:
    """One CSV file with display headers followed by both range dates, sorted by its first column.

    The dates stand above two empty columns, also when they are equal.
    """
    dashed = lambda key: re.sub(r"^(\d{4})(\d{2})(\d{2})$", r"\1-\2-\3", str(key))
    header = F.to_csv(F.struct(*[F.lit(h).alias(f"_{n}") for n, h in enumerate([*headers, dashed(start), dashed(end)])]))
    order = [F.col(c) for c in report.columns[: len(headers) - 1]]
    body = report.select(
        F.lit(1).alias("_part"),
        F.struct(*order).alias("_order"),
        F.concat(F.to_csv(F.struct(*[F.col(c) for c in report.columns])), F.lit(",,")).alias("value"),
    )
    first = report.sparkSession.range(1).select(
        F.lit(0).alias("_part"), F.lit(None).cast(body.schema["_order"].dataType).alias("_order"), header.alias("value")
    )
    lines = first.union(body).repartition(1).sortWithinPartitions("_part", "_order")
    lines.select("value").write.mode("errorifexists").text(path)
