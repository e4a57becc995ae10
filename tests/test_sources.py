"""Landing folders: plain files and folders of ordered part files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from circdesk.operators.ingest import holds_from_numbered
from circdesk.sources.activity import numbered_table_lines, scan_activity
from circdesk.sources.sinks import write_activity_files
from tests import golden


def _write(folder, name, lines, at):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    ts = at.timestamp()
    os.utime(path, (ts, ts))


def test_plain_files_match_the_table_source(spark, scratch):
    landing = scratch + "/landing"
    _write(landing + "/a", golden.FIRST_NAME, golden.FIRST_FILE, golden.T0)
    _write(landing + "/b", golden.SECOND_NAME, golden.SECOND_FILE, golden.T1)
    _write(landing + "/c", golden.SECOND_NAME, golden.SECOND_FILE + ["", "EXTRA1|FILLED|1|2|T|N|1|0|0|BOOK|"], golden.T1.replace(day=9))
    from_files = scan_activity(spark, landing)
    deliveries = {(r.file_name, r.delivered_at, r.n) for r in from_files.groupBy("file_name", "delivered_at").agg(F.count("*").alias("n")).collect()}
    assert deliveries == {
        (golden.FIRST_NAME, golden.T0, 9),
        (golden.SECOND_NAME, golden.T1, 3),
        (golden.SECOND_NAME, golden.T1.replace(day=9), 5),
    }
    lines = golden.activity_lines(
        spark,
        golden.delivery(golden.FIRST_NAME, golden.FIRST_FILE, golden.T0),
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE, golden.T1),
        golden.delivery(golden.SECOND_NAME, golden.SECOND_FILE + ["", "EXTRA1|FILLED|1|2|T|N|1|0|0|BOOK|"], golden.T1.replace(day=9)),
    )
    assert sorted(from_files.drop("path").collect()) == sorted(numbered_table_lines(lines).drop("path").collect())


def test_written_activity_files_read_back_in_order(spark, scratch):
    holds = holds_from_numbered(numbered_table_lines(golden.golden_lines(spark))).withColumn(
        "file_name", F.concat(F.lit("Holds_activity_for_"), F.col("date_inserted").cast("string"), F.lit(".lst"))
    )
    landing = scratch + "/written"
    write_activity_files(holds.repartition(3), landing, order=["id"])
    back = holds_from_numbered(scan_activity(spark, landing))
    # Rejected lines are not written, so ids are renumbered densely in the same order.
    original = sorted((r.date_inserted, r.id, r.pickup_library, r.item_type) for r in holds.collect())
    reread = sorted((r.date_inserted, r.id, r.pickup_library, r.item_type) for r in back.collect())
    assert [x[0:1] + x[2:] for x in original] == [x[0:1] + x[2:] for x in reread]
    assert [x[1] for x in reread if x[0] == 20240301] == [1, 2, 3, 4, 5, 6]


def test_ids_do_not_depend_on_file_splits(spark, scratch):
    landing = scratch + "/split"
    # Made-up file long enough to be read in many splits; line k names its own position.
    lines = [f"B{k:05d}|FILLED|20240101|20231201|T|N|{k}|0|0|BOOK|" for k in range(1, 3001)]
    _write(landing + "/x", golden.FIRST_NAME, lines, golden.T0)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        text = spark.read.option("recursiveFileLookup", "true").text(landing)
        assert text.rdd.getNumPartitions() > 10
        got = scan_activity(spark, landing).select("id", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 3000
    assert all(r.line.startswith(f"B{r.id:05d}|") for r in got)
