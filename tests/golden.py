"""Hand-made inputs with known answers. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from circdesk.schema import ACTIVITY_LINES_SCHEMA, CHECKOUTS_SCHEMA, ITEMS_SCHEMA

FIRST_NAME = "Holds_activity_for_20240301.lst"
SECOND_NAME = "Holds_activity_for_20240302.lst"

# Made-up activity file: ordinary rows, a repeated row, short and long lines,
# an empty number, an empty item type and an over-long branch code.
FIRST_FILE = [
    "NORTH1|FILLED|20240226|20240108|T|Y|2|20240220|20240219|BOOK|",
    "SOUTH2|FILLED|20240222|20231212|C|N|0|0|20240217|CD|",
    "CENTRALHUB|FILLED|20240209|20231117|T|N|3|20240205|20240204|DVD|",
    "NORTH1|FILLED|20240226|20240108|T|Y|2|20240220|20240219|BOOK|",
    "NORTH1|EXPIRED|20231120|20230901|T|N|2|",
    "CENTRALWEST|FILLED|20240131|20231201|T|N|1|20240130|20240130|DVD",
    "SOUTH2|CANCELLED|20231101|20231001|T|N||0|0|BOOK|",
    "SOUTH2|FILLED|20240215|20240101|T|N|1|20240214|20240214||",
    "NORTH1|FILLED|20240210|20240105|T|N|1|20240209|20240209|BOOK||20240301|9",
]
SECOND_FILE = [
    "NORTH1|FILLED|20240301|20240120|T|N|1|20240229|20240229|BOOK|",
    "CENTRALWEST|FILLED|20240205|20240102|C|N|1|20240203|20240203|DVD|",
    "SOUTH2|EXPIRED|20240210|20231215|T|N|3|20240125|20240125|BOOK|",
]

T0 = dt.datetime(2024, 3, 1, 6, 0, 0)
T1 = dt.datetime(2024, 3, 2, 6, 0, 0)


def delivery(name: str, lines: list[str], at: dt.datetime) -> list[tuple]:
    rows, offset = [], 0
    for line in lines:
        rows.append((name, at, offset, line))
        offset += len(line.encode()) + 1
    return rows


def activity_lines(spark: SparkSession, *deliveries: list[tuple]) -> DataFrame:
    rows = [r for d in deliveries for r in d]
    return spark.createDataFrame(rows, ACTIVITY_LINES_SCHEMA)


def golden_lines(spark: SparkSession) -> DataFrame:
    return activity_lines(spark, delivery(FIRST_NAME, FIRST_FILE, T0), delivery(SECOND_NAME, SECOND_FILE, T1))


# Made-up checkouts and catalog: unknown and null item ids, an item with a null
# type, and checkouts on both edges of the range.
ITEMS = [(1, "BOOK"), (2, "BOOK"), (3, "DVD"), (4, None)]
CHECKOUTS = [
    (20240131235959, "NORTH1", 1),
    (20240201000000, "NORTH1", 1),
    (20240215120000, "NORTH1", 2),
    (20240212100000, "NORTH1", 4),
    (20240210100000, "SOUTH2", 99),
    (20240211100000, "SOUTH2", None),
    (20240229000000, "SOUTH2", 3),
    (20240229153000, "SOUTH2", 3),
    (20240301000000, "NORTH1", 1),
]


def items(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ITEMS, ITEMS_SCHEMA)


def checkouts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CHECKOUTS, CHECKOUTS_SCHEMA)
