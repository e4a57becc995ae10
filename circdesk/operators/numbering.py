"""Line numbers within a delivery, computed without gathering a file in one task.

A line's id is its 1-based position in its delivery. A single window over the
whole delivery would send each file to one task, and one file may hold a large
share of all lines. Instead every delivery is cut into chunks (byte ranges of
the file, or the splits Spark read it in): lines are numbered inside their
chunk, and each chunk's base is the running total of the line counts of the
chunks before it. Only the small per-chunk count table is ordered per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = ("file_name", "delivered_at")


def number_lines(
    located: DataFrame,
    delivery: Sequence[str] = DELIVERY,
    chunk: str = "chunk",
    pos: str = "pos",
    id_col: str = "id",
) -> DataFrame:
    """Add ``id`` = 1..n per delivery, in (chunk, pos) order; drops chunk and pos.

    ``chunk`` orders the pieces of a delivery and ``pos`` orders lines inside a
    piece; (delivery, chunk, pos) must be unique.
    """
    keys = [*delivery, chunk]
    in_chunk = located.withColumn(
        "_pos_in_chunk", F.row_number().over(Window.partitionBy(*keys).orderBy(pos))
    )
    chunk_sizes = located.groupBy(*keys).agg(F.count(F.lit(1)).alias("_chunk_lines"))
    before = Window.partitionBy(*delivery).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunk_base = chunk_sizes.select(
        *keys, F.coalesce(F.sum("_chunk_lines").over(before), F.lit(0)).alias("_chunk_base")
    )
    return (
        in_chunk.join(chunk_base, keys)
        .withColumn(id_col, (F.col("_chunk_base") + F.col("_pos_in_chunk")).cast("long"))
        .drop("_chunk_base", "_pos_in_chunk", chunk, pos)
    )
