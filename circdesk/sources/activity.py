"""Delivered activity lines, from a table of lines or from files in a landing folder.

Both sources give "located" lines: the delivery (file name and arrival time),
a chunk that orders the pieces of the delivery, a position inside the chunk,
and the raw line. ``number_lines`` turns that into line ids.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circdesk.operators.ingest import is_activity_name
from circdesk.operators.joins import MAX_BROADCAST_ROWS, small_side
from circdesk.operators.numbering import number_lines
from circdesk.schema import DELIVERY

# Lines of one delivery are numbered in byte ranges of this size, so that a
# very large file is spread over many tasks.
CHUNK_BYTES = 64 * 1024 * 1024

NUMBERED_COLUMNS = [*DELIVERY, "id", "line"]


def locate_table_lines(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Located lines from a table of (file_name, delivered_at, byte_offset, line)."""
    return lines.select(
        "file_name",
        "delivered_at",
        F.lit("").alias("path"),
        F.struct(
            F.lit(0).cast("long").alias("part_no"),
            F.lit("").alias("part"),
            F.floor(F.col("byte_offset") / chunk_bytes).alias("start"),
        ).alias("chunk"),
        F.col("byte_offset").alias("pos"),
        "line",
    )


def numbered_table_lines(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(file_name, delivered_at, path, id, line) from a table of delivered lines."""
    return number_lines(locate_table_lines(lines, chunk_bytes)).select(*NUMBERED_COLUMNS)


def _decoded(name: Column) -> Column:
    """A name from Spark's file metadata as it is on disk: percent codes undone, a plus sign kept."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def text_file_columns(text: DataFrame) -> DataFrame:
    """Line text plus the file metadata the delivery rules need, from a text source."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_block_start").alias("_start"),
    )


def _delivery_of_file() -> tuple[Column, Column]:
    """Path and name of the delivery that a file belongs to, from its ``_path`` and ``_base``.

    A plain file is one delivery named after the file. A directory whose
    files are ``part-*`` outputs of a Spark write is one delivery named after
    the directory (the value after the last '=' for a ``key=value`` folder).
    """
    is_part = F.col("_base").startswith("part-")
    last_segment = F.substring_index(F.col("_path"), "/", -1)
    parent_path = F.col("_path").substr(F.lit(1), F.length("_path") - F.length(last_segment) - 1)
    parent = F.substring_index(F.substring_index(parent_path, "/", -1), "=", -1)
    return F.when(is_part, parent_path).otherwise(F.col("_path")), F.when(is_part, parent).otherwise(F.col("_base"))


def with_delivery(files: DataFrame) -> DataFrame:
    """Add the delivery (``path`` and ``file_name``) that each ``_file`` belongs to and ``_part``, which orders its files."""
    files = files.withColumn("_path", _decoded(F.col("_file"))).withColumn("_base", F.substring_index("_path", "/", -1))
    path, name = _delivery_of_file()
    is_part = F.col("_base").startswith("part-")
    part_no = F.substring_index(F.col("_base").substr(F.lit(6), F.length("_base")), "-", 1).try_cast("long")
    part = F.struct(
        F.when(is_part, part_no).otherwise(F.lit(0)).alias("part_no"),
        F.when(is_part, F.col("_base")).otherwise(F.lit("")).alias("part"),
    )
    return files.withColumns({"path": path, "file_name": name, "_part": part}).drop("_path", "_base")


def locate_file_lines(files: DataFrame) -> DataFrame:
    """``text_file_columns`` output (of a static DataFrame) with the place of each line.

    ``pos`` rises by one from line to line of the same chunk, which is a part
    of a file that Spark read at once, from ``_start`` on. What the file's name
    says is left to ``with_delivery``, as it is the same for all its lines.
    """
    return files.withColumn("pos", F.monotonically_increasing_id())


def number_file_lines(files: DataFrame, file_count: int | None = None) -> DataFrame:
    """(file_name, delivered_at, path, id, line) from ``text_file_columns`` output.

    Lines are numbered per delivery path; the delivery is dated by its newest
    file, from a per-delivery table. That table has at most one row per file,
    so when ``file_count`` (from the file listing) is within the broadcast
    bound it is broadcast; otherwise Spark plans the join.
    """
    located = with_delivery(locate_file_lines(files)).withColumn("chunk", F.struct("_part", "_start"))
    numbered = number_lines(located.select("path", "file_name", "chunk", "pos", "line"), delivery=("path",))
    arrival = located.groupBy("path").agg(F.max("_mtime").alias("delivered_at"))
    if file_count is not None and file_count <= MAX_BROADCAST_ROWS:
        arrival = F.broadcast(arrival)
    return numbered.join(arrival, "path").select(*NUMBERED_COLUMNS)


def scan_activity(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, delivered_at, path, id, line) for every delivery in a landing folder."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return number_file_lines(text_file_columns(text), file_count=len(text.inputFiles()))


def chunk_starts(stored: DataFrame) -> DataFrame:
    """One row for each chunk of located lines: its delivery, and what to add to ``pos`` for a line's number."""
    chunks = stored.groupBy("_file", "_start").agg(
        F.min("pos").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.max("_mtime").alias("_newest")
    )
    delivery = Window.partitionBy("path")
    before = delivery.orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, -1)
    return with_delivery(chunks).select(
        "_file",
        "_start",
        "path",
        "file_name",
        (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.max("_newest").over(delivery).alias("delivered_at"),
    )


def number_stored_lines(stored: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """As ``number_file_lines``, from located lines that were stored as ``locate_file_lines`` gave them.

    A line's number is its place in its chunk plus the lines of the chunks
    before it. No line is shuffled or sorted: only the chunks are, one row each.
    ``starts`` are their ``chunk_starts``, if the caller keeps them for several uses.
    """
    starts = small_side(chunk_starts(stored) if starts is None else starts)
    numbered = stored.join(starts, ["_file", "_start"]).withColumn("id", F.col("pos") + F.col("_shift"))
    return numbered.select(*NUMBERED_COLUMNS)


def escape_glob(path: str) -> str:
    """The path with characters escaped that would otherwise match several files."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_deliveries(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per delivery with an accepted name: path, file_name, files, bytes and modified_at. Opens no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    path, name = _delivery_of_file()
    found = files.select(
        _decoded(F.col("_metadata.file_path")).alias("_path"),
        _decoded(F.col("_metadata.file_name")).alias("_base"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    ).select(path.alias("path"), name.alias("file_name"), "_size", "_mtime")
    return found.where(is_activity_name()).groupBy("path", "file_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"), F.max("_mtime").alias("modified_at")
    )
