"""Running reports kept current by streaming aggregations with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from circdesk.operators.reports import HOLD_REPORT_KEYS
from circdesk.plans.warehouse import HoldsWarehouse
from circdesk.schema import CHECKOUTS_SCHEMA, HOLDS_SCHEMA


def _versioned_sink(sink: str):
    """foreachBatch handler writing each batch's updated rows under its batch id (replay-safe)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return handle


def latest_rows(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value of every key across the batches of a versioned sink."""
    updates = spark.read.parquet(sink)
    return updates.groupBy(*keys).agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )


def start_checkout_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 8
) -> StreamingQuery:
    """Running checkouts per (branch, day) over checkout-log files landing in ``source``.

    Rows may arrive in any order and days never close, so there is no
    watermark; the per-key counts live in the checkpointed state store and
    each micro-batch writes only the keys it changed.
    """
    reader = spark.readStream.schema(CHECKOUTS_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = (
        reader.parquet(source)
        .groupBy("branch", F.floor(F.col("checkout_ts") / F.lit(10**6)).cast("long").alias("day"))
        .agg(F.count(F.lit(1)).alias("checkouts"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_versioned_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def checkout_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["branch", "day"], ["checkouts"])


def start_holds_report(
    spark: SparkSession, warehouse: HoldsWarehouse, sink: str, checkpoint: str, start: int, end: int
) -> StreamingQuery:
    """The flagship holds report, fed by the rows each load newly stores.

    Every load keeps the rows it added under ``_runs/<run>/inserted``; this
    stream reads those as they appear, so redelivered lines that were already
    stored never count again.
    """
    added = (
        spark.readStream.schema(T.StructType(list(HOLDS_SCHEMA.fields)))
        .option("maxFileAge", "36500d")
        .parquet(f"{warehouse.root}/_runs/*/inserted")
    )
    report = (
        added.filter(F.col("date_inactive").between(int(start), int(end)))
        .groupBy(*HOLD_REPORT_KEYS)
        .agg(F.count("item_type").alias("holds"))
    )
    return (
        report.writeStream.outputMode("update")
        .foreachBatch(_versioned_sink(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def holds_report(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, HOLD_REPORT_KEYS, ["holds"])
