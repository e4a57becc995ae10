"""Session settings and the shared work folder.

Jobs that write (loads, purges, exports, streams) put their tables under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. Only when the setting is missing, as in a local test, is a fresh
folder made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "circdesk") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set to a fresh local one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one job run, under the shared folder."""
    return f"{shared_dir(spark)}/circdesk/{label}-{uuid.uuid4().hex[:12]}"
