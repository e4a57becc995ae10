"""Small file-system checks through Hadoop's FileSystem, so they work on any store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created itself (never caller data)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def stored_once(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """A small result for several uses, stored at ``path`` meanwhile.

    A cached one keeps a partition for each of the session's shuffle partitions, so every use takes as many tasks.
    """
    rows.write.mode("overwrite").parquet(path)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        remove_own(rows.sparkSession, path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def _notes(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def latest_note(spark: SparkSession, folder: str) -> str | None:
    """The text noted last in ``folder``, if any."""
    names = _notes(spark, folder)
    return names[-1].partition("=")[2] if names else None


def add_note(spark: SparkSession, folder: str, text: str) -> None:
    """Note a short text in ``folder``. It is the name of an empty file, so it is there whole or not at all."""
    fs, hpath = _fs_and_path(spark, f"{folder}/{len(_notes(spark, folder)):08d}={text}")
    fs.create(hpath, False).close()
