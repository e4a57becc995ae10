"""Day-key and argument expressions on odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from circdesk.functions.daykeys import day_key_date, digits_only_day_key, format_day_key, parse_range_arg


def test_day_keys(spark):
    keys = [20230231, 20240229, 20230229, 0, -20230101, 2023010, 123456789, None, 10000101]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: (r.text, r.day) for r in df.select("k", format_day_key("k").alias("text"), day_key_date("k").alias("day")).collect()}
    assert got[20230231] == ("2023-02-31", None)
    assert got[20240229] == ("2024-02-29", dt.date(2024, 2, 29))
    assert got[20230229] == ("2023-02-29", None)
    assert got[0] == (None, None)
    assert got[-20230101] == (None, None)
    assert got[2023010] == (None, None)
    assert got[123456789] == (None, None)
    assert got[None] == (None, None)
    assert got[10000101] == ("1000-01-01", dt.date(1000, 1, 1))


def test_digits_only_milestones(spark):
    args = ["20210630", "2021-12-31", "202203", " 20220630 ", "2022/09/30", "20230231", "abc", "２０２２０６３０", ""]
    df = spark.createDataFrame([(a,) for a in args], "arg string")
    got = {r.arg: r.m for r in df.select("arg", digits_only_day_key(F.col("arg")).alias("m")).collect()}
    assert got == {
        "20210630": 20210630,
        "2021-12-31": 20211231,
        "202203": None,
        " 20220630 ": 20220630,
        "2022/09/30": 20220930,
        "20230231": 20230231,
        "abc": None,
        "２０２２０６３０": None,
        "": None,
    }


def test_range_arguments(spark):
    args = [
        "20220101,20221231",
        " 20220301 , 20220331 ",
        "2022-06-01,2022-06-30",
        "20220615",
        "",
        "20230101,",
        "2023010,20230131",
        "20220701,20220630",
        "20220101,20220102,20220103",
        "\t20220101,20220102",
    ]
    df = spark.createDataFrame([(a,) for a in args], "arg string")
    start, end = parse_range_arg(F.col("arg"))
    got = {r.arg: (r.s, r.e) for r in df.select("arg", start.alias("s"), end.alias("e")).collect()}
    assert got["20220101,20221231"] == (20220101, 20221231)
    assert got[" 20220301 , 20220331 "] == (20220301, 20220331)
    assert got["2022-06-01,2022-06-30"] == (None, None)
    assert got["20220615"] == (20220615, None)
    assert got[""] == (None, None)
    assert got["20230101,"] == (20230101, None)
    assert got["2023010,20230131"] == (None, 20230131)
    assert got["20220701,20220630"] == (20220701, 20220630)
    assert got["20220101,20220102,20220103"] == (20220101, None)
    assert got["\t20220101,20220102"] == (None, 20220102)
