"""The holds warehouse: one holds table plus its quarantine, audit, archive and backups.

Layout under the warehouse root (a folder every executor can reach):

* ``catalog/holds/``  the holds table, Parquet partitioned by ``date_inserted``,
                   a Spark-managed table in a database located at ``catalog/``;
* ``quarantine/run_id=<run>/``  rejected lines with their reason, per load;
* ``audit/run_id=<run>/``       one row per delivery, per load;
* ``archive/run_id=<run>/``     raw lines of every distinct file version, with
                   ``archive_versions/run_id=<run>/`` listing the versions;
* ``history/``     every archived delivery with its version and time, and every
                   purge with its milestone and time;
* ``backups/``     pipe-delimited dumps written before each purge;
* ``counts/``      holds per day, branch, reason and item type of each batch,
                   once ``keep_counts`` has started them;
* ``holds-<id>/``  the table after ``cluster``;
* ``_runs/<id>/``  per-load staging; ``inserted`` stays as the record of what
                   the load added and ``corrected`` of what corrections changed,
                   the classified lines are removed when the load has committed.

Loads are idempotent: a key already stored is never written again, so a
repeated or retried load inserts nothing. The key check and the append run
under a lock per table, so loads in one application may run concurrently;
across applications, run one writer at a time (Parquet has no transactions).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import re
import threading
import time
import uuid
from collections.abc import Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circdesk.operators.ingest import (
    activity_deliveries,
    audit_deliveries,
    batch_date,
    classify_lines,
    contested_batches,
    first_delivery_wins,
    insert_or_ignore,
    rejected_lines,
    stored_ids,
)
from circdesk.operators import retention
from circdesk.operators.joins import small_side
from circdesk.plans import fs
from circdesk.schema import (
    AUDIT_SCHEMA,
    COUNT_KEYS,
    COUNTS_SCHEMA,
    DELIVERY,
    HOLDS_COLUMNS,
    HOLDS_SCHEMA,
    KEY,
    LINE_FIELDS,
    QUARANTINE_SCHEMA,
)
from circdesk.sources.sinks import read_row_dump, write_row_dump

_KEY_TYPES = "date_inserted int, id long"
_INSERTED_SCHEMA = T.StructType([*HOLDS_SCHEMA.fields, *[f for f in AUDIT_SCHEMA.fields if f.name in DELIVERY]])
_RUN = T.StructField("run_id", T.StringType())

log = logging.getLogger(__name__)

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _table_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


@contextmanager
def _timed(step: str, run_id: str):
    start = time.perf_counter()
    yield
    log.info("load %s: %s took %.2fs", run_id, step, time.perf_counter() - start)


def _batches(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select("date_inserted").distinct().collect()]  # calendar days


def _checked(numbered: DataFrame, position: Sequence[str] = ("id",)) -> DataFrame:
    """Classified lines; raw text is kept only for rejected ones, which the quarantine needs."""
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("line"))
    return classify_lines(activity_deliveries(numbered), position).withColumn("line", raw)


def normalize_milestone(text: str | int) -> int:
    """A purge milestone: drop every non-digit, exactly eight digits must remain. A number is a day key."""
    digits = f"{text:08d}" if isinstance(text, int) else re.sub(r"[^0-9]", "", text)
    if len(digits) != 8:
        raise ValueError(f"milestone {text!r} is not an eight-digit day key")
    return int(digits)


@dataclass
class LoadResult:
    run_id: str
    audit: DataFrame
    inserted: DataFrame
    rejected: DataFrame


@dataclass
class PurgeResult:
    milestone: int
    removed: int
    batches: list[int]
    backup_path: str | None


class HoldsWarehouse:
    """A holds table and its side tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:16]
        self.database = f"circdesk_{digest}"
        self._use(f"{self.root}/catalog/holds")

    # ----------------------------------------------------------------- table
    def _use(self, path: str) -> None:
        """Work on the table whose files lie at ``path``; each location has a table name of its own."""
        self.table_path = path
        self.table_name = f"{self.database}.{path.rsplit('/', 1)[1].replace('-', '_')}"

    def _attach(self) -> None:
        """Make the files at the current location known to this session as an external table."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in HOLDS_SCHEMA.fields)
        self.spark.sql(
            f"CREATE TABLE {self.table_name} ({columns}) USING parquet "
            f"PARTITIONED BY (date_inserted) LOCATION '{self.table_path}'"
        )
        self.spark.sql(f"ALTER TABLE {self.table_name} RECOVER PARTITIONS")

    def create(self, replace: bool = False) -> None:
        """Create the empty table, or reattach the one stored at the root.

        A new table is managed by Spark (its database lives at the root), so
        dropping a batch partition removes its files. Data left by an earlier
        session is reattached as an external table over the same folder. The
        root records where the table lies once it has moved. With ``replace``
        the table starts anew in an empty folder; the old files are kept.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")
        moved = fs.latest_note(self.spark, f"{self.root}/location")
        if moved:
            self._use(f"{self.root}/{moved}")
        if replace and (fs.exists(self.spark, self.table_path) or self.spark.catalog.tableExists(self.table_name)):
            self._use(f"{self.root}/holds-{uuid.uuid4().hex[:12]}")
            fs.make_folder(self.spark, self.table_path)
            self._attach()
            self._record_location()
            if self.has_counts():
                self._recount(self._batch_counts())
        elif self.spark.catalog.tableExists(self.table_name):
            return
        elif fs.exists(self.spark, self.table_path):
            self._attach()
        else:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in HOLDS_SCHEMA.fields)
            self.spark.sql(f"CREATE TABLE {self.table_name} ({columns}) USING parquet PARTITIONED BY (date_inserted)")

    def _record_location(self) -> None:
        fs.add_note(self.spark, f"{self.root}/location", self.table_path.rsplit("/", 1)[1])

    def _is_managed(self) -> bool:
        kind = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name}").filter("col_name = 'Type'").first()
        return kind is not None and kind[1].strip().upper() == "MANAGED"

    def holds(self) -> DataFrame:
        """The stored holds, in table column order."""
        return self.spark.table(self.table_name).select(*HOLDS_COLUMNS)

    @contextmanager
    def _stored_ids(self, batches: list[int]):
        """The ids stored for these batches, reading only the ids of those partitions, and those once; None if there are none."""
        stored = self.spark.table(self.table_name).filter(F.col("date_inserted").isin(batches)).select(*KEY)
        if not stored.inputFiles():
            yield None
            return
        with fs.stored_once(stored_ids(stored), f"{self.root}/_runs/{uuid.uuid4().hex[:16]}/stored") as ids:
            yield ids

    # ------------------------------------------------------------------ load
    def load(self, numbered: DataFrame, run_id: str | None = None, batches: dict[int, bool] | None = None) -> LoadResult:
        """Load numbered lines (file_name, delivered_at, path, id, line) into the table.

        Files not named Holds_activity_for_*.lst are skipped. Each key's first
        valid row by (delivered_at, file_name) is stored unless the key is
        already in the table; rejected lines go to the quarantine; the audit
        row of every delivery is appended. Re-running with the same ``run_id``
        after a failure finishes the load without storing anything twice.
        A caller that knows the ``batches`` of the lines, each with whether several
        deliveries are for it, spares the load a look through all lines.
        """
        spark = self.spark
        run_id = run_id or uuid.uuid4().hex[:16]
        stage = f"{self.root}/_runs/{run_id}"
        classified_path, inserted_path = f"{stage}/classified", f"{stage}/inserted"
        to_classify = _checked(numbered)
        if not fs.is_complete(spark, inserted_path) and not fs.is_complete(spark, classified_path):
            with _timed("classify", run_id):
                to_classify.write.mode("overwrite").parquet(classified_path)
        classified = (
            spark.read.schema(to_classify.schema).parquet(classified_path) if fs.exists(spark, classified_path) else None
        )
        self._store(classified, batches, run_id)
        inserted = spark.read.schema(_INSERTED_SCHEMA).parquet(inserted_path)
        audit_path = f"{self.root}/audit/run_id={run_id}"
        quarantine_path = f"{self.root}/quarantine/run_id={run_id}"
        if classified is not None:
            with _timed("audit and quarantine", run_id):
                audit_deliveries(classified, inserted).write.mode("overwrite").parquet(audit_path)
                rejected_lines(classified).write.mode("overwrite").parquet(quarantine_path)
                fs.remove_own(spark, classified_path)
        return LoadResult(
            run_id=run_id,
            audit=spark.read.schema(AUDIT_SCHEMA).parquet(audit_path),
            inserted=inserted.select(*HOLDS_COLUMNS),
            rejected=spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path),
        )

    def load_in_turn(self, numbered: DataFrame, runs: Sequence[str]) -> None:
        """Make one load of each run's lines, in this order, into the table that the run before it left.

        ``numbered`` has a ``run_id`` besides the columns that ``load`` takes; all lines of a
        delivery are in one run. Only storing needs the table of the run before, so the lines of
        all runs are checked together, and so are their audits and rejected lines written.
        """
        spark = self.spark
        classified_path = f"{self.root}/_runs/{uuid.uuid4().hex[:16]}/classified"
        checked = _checked(numbered, ("id", "run_id"))
        # A run's lines lie in few files, unless they are very many.
        checked.hint("rebalance", F.col("run_id")).write.partitionBy("run_id").parquet(classified_path)
        fields = [f for f in checked.schema.fields if f.name != "run_id"]
        classified = spark.read.schema(T.StructType([*fields, _RUN])).parquet(classified_path)
        valid = classified.filter(F.col("reject_reason").isNull())
        batches: dict[str, dict[int, bool]] = {}
        for run_id, day, contested in contested_batches(valid, "run_id").collect():  # calendar days
            batches.setdefault(run_id, {})[day] = contested
        for run_id in runs:
            self._store(classified.filter(F.col("run_id") == run_id), batches.get(run_id, {}), run_id)
        inserted = spark.read.schema(_INSERTED_SCHEMA).parquet(*[f"{self.root}/_runs/{run_id}/inserted" for run_id in runs])
        for rows, name in (
            (audit_deliveries(classified, inserted, ("run_id",)), "audit"),
            (rejected_lines(classified, ("run_id",)), "quarantine"),
        ):
            by_run = rows.hint("rebalance", F.col("run_id")).write.partitionBy("run_id")
            by_run.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{self.root}/{name}")
        fs.remove_own(spark, classified_path)

    def _store(self, classified: DataFrame | None, batches: dict[int, bool] | None, run_id: str) -> None:
        """Append the new holds of a run's checked lines to the table.

        Their ``batches``, each with whether it is contested, are looked up if not given.
        """
        spark, inserted_path = self.spark, f"{self.root}/_runs/{run_id}/inserted"
        with _table_lock(self.root), ExitStack() as lookups:
            if not fs.is_complete(spark, inserted_path):
                new_rows = classified.filter(F.col("reject_reason").isNull())
                batches = dict(contested_batches(new_rows).collect()) if batches is None else batches  # calendar days
                with _timed("stage inserted", run_id), self._stored_ids(list(batches)) as stored:
                    if stored is not None:  # stored keys go first: a repeated load has nothing left to rank
                        new_rows = insert_or_ignore(new_rows, stored)
                    contested = [day for day, several in batches.items() if several]
                    new_rows = first_delivery_wins(new_rows, contested=contested).select(*HOLDS_COLUMNS, *DELIVERY)
                    new_rows.write.mode("overwrite").parquet(inserted_path)
                to_append = spark.read.schema(_INSERTED_SCHEMA).parquet(inserted_path)
            else:
                # A retry after the staging committed: append what is still missing.
                to_append = spark.read.schema(_INSERTED_SCHEMA).parquet(inserted_path)
                batches = _batches(to_append)
                stored = lookups.enter_context(self._stored_ids(batches))  # read by the append below
                if stored is not None:
                    to_append = insert_or_ignore(to_append, stored)
            with _timed("append", run_id):
                rows = to_append.select(*LINE_FIELDS, "id", "date_inserted")
                if len(batches) > 1:  # else each task would add a file to each batch
                    rows = rows.hint("rebalance", F.col("date_inserted"))
                rows.sortWithinPartitions("date_inserted", "id").write.insertInto(self.table_name)
            if self.has_counts():
                with _timed("counts", run_id):
                    self._recount(spark.read.schema(_INSERTED_SCHEMA).parquet(inserted_path))

    def audit(self) -> DataFrame:
        """Every audit row of every load, with its run id."""
        return self.spark.read.schema(T.StructType([*AUDIT_SCHEMA.fields, _RUN])).parquet(f"{self.root}/audit")

    def quarantine(self) -> DataFrame:
        """Every rejected line of every load, with its run id."""
        return self.spark.read.schema(T.StructType([*QUARANTINE_SCHEMA.fields, _RUN])).parquet(f"{self.root}/quarantine")

    # ---------------------------------------------------------------- counts
    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def has_counts(self) -> bool:
        return fs.exists(self.spark, self.counts_path)

    def keep_counts(self) -> None:
        """Count the stored holds once, and from now on recount each batch that a step changes."""
        with _table_lock(self.root):
            if not self.has_counts():
                fs.make_folder(self.spark, self.counts_path)
                self._recount(self.holds())

    def _batch_counts(self) -> DataFrame:
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(self.counts_path)

    def hold_counts(self) -> DataFrame:
        """Stored holds per day they ended, branch, reason and item type, without reading them."""
        counted = self._batch_counts().filter(F.col("holds") > 0)
        return counted.groupBy(*COUNT_KEYS).agg(F.sum("holds").alias("holds"))

    def _recount(self, changed: DataFrame) -> None:
        """Count the batches that ``changed`` names anew, replacing their counts. One without holds gets a zero."""
        batches = changed.select("date_inserted").distinct()
        days = [r[0] for r in batches.collect()]  # calendar days
        counts = (
            self.spark.table(self.table_name)
            .filter(F.col("date_inserted").isin(days))
            .groupBy("date_inserted", *COUNT_KEYS)
            .agg(F.count(F.lit(1)).alias("holds"))
        )
        zeros = self.spark.createDataFrame([(day, 0) for day in days], "date_inserted int, holds long")
        (
            counts.unionByName(zeros, allowMissingColumns=True)
            .repartition("date_inserted")
            .write.partitionBy("date_inserted")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self.counts_path)
        )

    # --------------------------------------------------------------- archive
    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    def archive(self, numbered: DataFrame, run_id: str | None = None, loaded_at: Column | None = None) -> DataFrame:
        """Append the raw lines of every file version not archived yet; returns what was added.

        A version is a file name plus its ordered lines, identified by the line
        count and two order-sensitive 64-bit digests. It is archived whole and
        once, from its earliest delivery, also when it lies in several folders;
        identical redeliveries add nothing and archiving again adds nothing. Each run writes its lines and then its
        version list under ``run_id=<run>`` folders, replacing them if the run
        is repeated, so a retry with the same ``run_id`` never duplicates.
        Every delivery is noted with the time it was loaded, now by default.
        """
        run_id = run_id or uuid.uuid4().hex[:16]
        lines = activity_deliveries(numbered)
        versions = lines.groupBy(*DELIVERY).agg(
            F.count(F.lit(1)).alias("_n"),
            F.bit_xor(F.xxhash64("id", "line")).alias("_d1"),
            F.bit_xor(F.xxhash64(F.lit("v"), "line", "id")).alias("_d2"),
        )
        versions = versions.select(*DELIVERY, F.xxhash64("_n", "_d1", "_d2").alias("digest"))
        stage = f"{self.root}/_runs/{run_id}"
        lines_path = f"{self.archive_path}/run_id={run_id}"
        index_run_path = f"{self.archive_index_path}/run_id={run_id}"
        with _table_lock(self.archive_path), fs.stored_once(versions, f"{stage}/versions") as versions:
            first = F.min(F.struct("delivered_at", "path")).alias("_first")
            unknown = versions.groupBy("file_name", "digest").agg(first).select("file_name", "digest", "_first.*")
            if fs.exists(self.spark, self.archive_index_path):
                known = (
                    self.spark.read.parquet(self.archive_index_path)
                    .filter(F.col("run_id") != run_id)
                    .select("file_name", "digest")
                )
                unknown = unknown.join(known, ["file_name", "digest"], "left_anti")
            with fs.stored_once(unknown, f"{stage}/new_versions") as new_versions:
                (
                    lines.join(small_side(new_versions), DELIVERY)
                    .select("file_name", F.col("delivered_at").alias("archived_at"), "digest", "id", "line")
                    .write.mode("overwrite")
                    .parquet(lines_path)
                )
                # The version list goes last: a version counts as archived only once its lines are stored.
                new_versions.write.mode("overwrite").parquet(index_run_path)
            noted = versions.withColumn("loaded_at", F.current_timestamp() if loaded_at is None else loaded_at)
            noted.write.mode("overwrite").parquet(f"{self.root}/history/deliveries/run_id={run_id}")
        return self.spark.read.parquet(lines_path).select("file_name", "archived_at", "id", "line")

    @property
    def archive_index_path(self) -> str:
        return f"{self.root}/archive_versions"

    def archived_lines(self) -> DataFrame:
        """The archive as numbered lines: each version dated by its archive time, with its digest as path.

        Lines of a run that stopped before it listed its versions don't count.
        """
        listed = self.spark.read.parquet(self.archive_index_path).select("run_id", "file_name", "digest")
        lines = self.spark.read.parquet(self.archive_path)
        return lines.join(listed, ["run_id", "file_name", "digest"], "left_semi").select(
            "file_name",
            F.col("archived_at").alias("delivered_at"),
            F.col("digest").cast("string").alias("path"),
            "id",
            "line",
        )

    def restore_from(self, source: "HoldsWarehouse") -> LoadResult:
        """Rebuild this (empty) table from another warehouse's archive alone."""
        return self.load(source.archived_lines())

    def note_purges(self, purges: DataFrame) -> None:
        """Add purges (``milestone``, ``purged_at`` and, if there is one, ``backup_path``) to the history."""
        purges.write.mode("append").parquet(f"{self.root}/history/purges")

    def holds_as_of(self, moment: dt.datetime) -> DataFrame:
        """The holds as they stood at a moment, from the archive and the history alone.

        A delivery counts unless a purge that covers its batch came after it or
        at the same time, and wasn't undone by then. Of each key the first valid
        line since that purge is stored. Corrections aren't replayed.
        """
        spark, history = self.spark, f"{self.root}/history"
        up_to = lambda name: F.col(name) <= F.lit(moment)
        removed = F.lit(None).cast("timestamp")
        if fs.exists(spark, f"{history}/purges"):
            columns = "milestone int, purged_at timestamp, backup_path string"
            purges = spark.read.schema(columns).parquet(f"{history}/purges").filter(up_to("purged_at"))
            if fs.exists(spark, f"{history}/undone"):
                undone = spark.read.parquet(f"{history}/undone").filter(up_to("undone_at"))
                purges = purges.join(undone, "backup_path", "left_anti")
            last = purges.groupBy("milestone").agg(F.max("purged_at").alias("purged_at")).collect()  # milestones are days
            if last:
                steps = F.array(*[F.struct(F.lit(r.milestone).alias("day"), F.lit(r.purged_at).alias("at")) for r in last])
                removed = F.array_max(F.filter(steps, lambda step: step["day"] >= batch_date())["at"])
        loads = spark.read.parquet(f"{history}/deliveries").filter(up_to("loaded_at")).withColumn("_removed", removed)
        kept = loads.filter(F.col("_removed").isNull() | (F.col("loaded_at") > F.col("_removed")))
        first = F.min(F.struct("loaded_at", "delivered_at", "path")).alias("_first")
        versions = kept.groupBy("file_name", "digest").agg(first).select("file_name", "digest", "_first.*")
        archived = self.archived_lines().select("file_name", F.col("path").cast("long").alias("digest"), "id", "line")
        lines = archived.join(small_side(versions), ["file_name", "digest"])
        valid = classify_lines(lines, position=("loaded_at", "id")).filter(F.col("reject_reason").isNull())
        return first_delivery_wins(valid, ("loaded_at", "delivered_at", "file_name")).select(*HOLDS_COLUMNS)

    def restore_as_of(self, source: "HoldsWarehouse", moment: dt.datetime) -> None:
        """Put the holds that another warehouse, or this one, had at a moment in place of this table's. Old files are kept."""
        with _table_lock(self.root):
            self._rewrite(source.holds_as_of(moment), ("id",))
            if self.has_counts():
                self._recount(self._batch_counts().select("date_inserted").union(self.holds().select("date_inserted")))

    # ------------------------------------------------------------- retention
    def purge_count(self, milestone: int) -> DataFrame:
        """One row: milestone, rows and batches a purge at ``milestone`` would remove."""
        return retention.purge_count(self.holds(), milestone)

    def purge(self, milestone: str | int, backup_path: str | None = None) -> PurgeResult:
        """Back up, check, then remove every batch inserted on or before the milestone.

        The milestone is tested against the batch date (date_inserted), the
        milestone day included. Nothing is written when nothing is selected;
        an existing backup is never overwritten; batches are removed only
        after the backup reads back with the selected row count.
        """
        m = normalize_milestone(milestone)
        with _table_lock(self.root):
            selected = retention.select_expired(self.holds(), m)
            n_selected = selected.count()
            if n_selected == 0:
                if self.has_counts():  # a purge that stopped part way may have left some
                    self._recount(self._batch_counts().filter((F.col("date_inserted") <= m) & (F.col("holds") > 0)))
                return PurgeResult(m, 0, [], None)
            backup_path = backup_path or f"{self.root}/backups/purge-{m}-{uuid.uuid4().hex[:12]}"
            write_row_dump(selected, backup_path)
            backup = read_row_dump(self.spark, backup_path)
            stats = backup.agg(F.count(F.lit(1)).alias("n"), F.collect_set("date_inserted").alias("dates")).first()
            if stats["n"] != n_selected:
                raise RuntimeError(f"backup at {backup_path} has {stats['n']} rows, expected {n_selected}")
            batches = sorted(stats["dates"])
            now = F.current_timestamp().alias("purged_at")
            self.note_purges(
                self.spark.range(1).select(F.lit(m).alias("milestone"), now, F.lit(backup_path).alias("backup_path"))
            )
            self._drop_batches(batches)
            if self.has_counts():
                self._recount(backup)
        return PurgeResult(m, n_selected, batches, backup_path)

    def undo_purge(self, backup_path: str) -> int:
        """Put the rows of a purge's backup back, except where their keys are stored again; returns how many."""
        with _table_lock(self.root):
            backup = read_row_dump(self.spark, backup_path)
            with self._stored_ids(_batches(backup)) as stored:
                missing = backup if stored is None else insert_or_ignore(backup, stored)
                missing = missing.select(*LINE_FIELDS, "id", "date_inserted")
                restored = missing.count()
                undone = self.spark.range(1).select(F.lit(backup_path).alias("backup_path"), F.current_timestamp().alias("undone_at"))
                undone.write.mode("append").parquet(f"{self.root}/history/undone")
                missing.repartitionByRange("date_inserted", "id").write.insertInto(self.table_name)
            if self.has_counts():
                self._recount(backup)
        return restored

    def _drop_batches(self, batches: list[int]) -> None:
        """Remove batch partitions: one DROP PARTITION for a managed table.

        A reattached (external) table keeps files on DROP PARTITION, so each
        batch is instead emptied by a static-partition overwrite with no rows.
        """
        if not batches:
            return
        if self._is_managed():
            specs = ", ".join(f"PARTITION (date_inserted = {int(b)})" for b in batches)
            self.spark.sql(f"ALTER TABLE {self.table_name} DROP IF EXISTS {specs}")
            return
        empty_view = f"circdesk_nothing_{self.database}"
        self.spark.createDataFrame([], HOLDS_SCHEMA).select(*LINE_FIELDS, "id").createOrReplaceTempView(empty_view)
        cols = ", ".join([*LINE_FIELDS, "id"])
        for b in batches:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.table_name} PARTITION (date_inserted = {int(b)}) "
                f"SELECT {cols} FROM {empty_view}"
            )
            self.spark.sql(f"ALTER TABLE {self.table_name} DROP IF EXISTS PARTITION (date_inserted = {int(b)})")
        self.spark.catalog.dropTempView(empty_view)

    # ---------------------------------------------------------------- layout
    def cluster(self, by: tuple[str, ...] = ("date_inactive", "pickup_library")) -> str:
        """Rewrite the table sorted by ``by`` inside each batch; returns the new location.

        The sorted copy is written to a fresh folder and becomes a table of its
        own; only then does the root record it as the current one. A failure part
        way leaves the old table as it was, and its files are kept.
        """
        with _table_lock(self.root):
            self._rewrite(self.holds(), by)
        return self.table_path

    def apply_corrections(self, numbered: DataFrame, run_id: str | None = None) -> int:
        """Let the last valid line of each stored key replace its hold; returns how many holds changed.

        Keys that aren't stored stay out, and a later line that fails the checks
        changes nothing. Deliveries are ordered as in ``load``; one that is
        older than the delivery a hold comes from changes nothing either. Only
        batches with changed holds are written anew. Their rows are stored
        first, so a run that stopped while replacing them can be repeated with
        its ``run_id``. Batches that only one delivery was ever taken for, and that
        comes again, aren't compared: its lines are what is stored.
        """
        spark = self.spark
        path = f"{self.root}/_runs/{run_id or uuid.uuid4().hex[:16]}/corrected"
        rows_path = f"{path}_batches"
        with _table_lock(self.root):
            if not fs.is_complete(spark, path):
                batches = self._correctable(activity_deliveries(numbered))
                delivered = activity_deliveries(numbered).filter(batch_date().isin(batches))
                lines = classify_lines(delivered).filter(F.col("reject_reason").isNull())
                last = lines.groupBy(*KEY).agg(F.max(F.struct("delivered_at", "file_name", *LINE_FIELDS)).alias("_last"))
                stored = self.holds().filter(F.col("date_inserted").isin(batches))
                differs = F.lit(False)
                for name in LINE_FIELDS:
                    differs = differs | ~F.col(name).eqNullSafe(F.col(f"_last.{name}"))
                found = stored.join(last, KEY).filter(differs).select(*KEY, "_last.*")
                self._without_older(found, batches).write.mode("overwrite").parquet(path)
            changed = spark.read.parquet(path)
            days = [r[0] for r in changed.select("date_inserted").distinct().collect()]
            if not days:
                return 0
            if not fs.is_complete(spark, rows_path):
                rows = self.holds().filter(F.col("date_inserted").isin(days))
                kept = rows.join(changed, KEY, "left_anti")
                kept.unionByName(changed.select(*rows.columns)).write.parquet(rows_path, mode="overwrite")
            (
                spark.read.parquet(rows_path)
                .repartitionByRange("date_inserted", "id")
                .sortWithinPartitions("date_inserted", "id")
                .write.partitionBy("date_inserted")
                .option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .parquet(self.table_path)
            )
            spark.catalog.refreshTable(self.table_name)
            if self.has_counts():
                self._recount(changed)
            fs.remove_own(spark, rows_path)
        return changed.count()

    def _correctable(self, numbered: DataFrame) -> list[int]:
        """Batches of these lines whose stored holds may differ from them."""
        found = numbered.select(batch_date().alias("date_inserted"), *DELIVERY)
        records = [f"{self.root}/_runs/*/{record}" for record in ("inserted", "corrected")]
        known = [files for files in records if fs.matches(self.spark, files)]
        moved = fs.latest_note(self.spark, f"{self.root}/location")  # its rows may come from elsewhere
        if moved or not known:
            return _batches(found.filter(F.col("date_inserted").isNotNull()))
        taken = self.spark.read.schema(_INSERTED_SCHEMA).parquet(*known).select(*found.columns)
        deliveries = found.distinct().union(taken.distinct()).distinct().groupBy("date_inserted").count()
        return _batches(deliveries.filter(F.col("date_inserted").isNotNull() & (F.col("count") > 1)))

    def _without_older(self, found: DataFrame, batches: list[int]) -> DataFrame:
        """Corrections from deliveries no older than those that loads and corrections took the same keys from."""
        taken = None
        for record in ("inserted", "corrected"):
            files = f"{self.root}/_runs/*/{record}"
            if fs.matches(self.spark, files):
                rows = self.spark.read.schema(f"{_KEY_TYPES}, delivered_at timestamp, file_name string").parquet(files)
                taken = rows if taken is None else taken.unionByName(rows)
        if taken is None:
            return found
        delivery = F.struct("delivered_at", "file_name")
        latest = (
            taken.filter(F.col("date_inserted").isin(batches))
            .join(found.select(*KEY), KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.max(delivery).alias("_taken"))
        )
        return found.join(latest, KEY, "left").filter(F.col("_taken").isNull() | (delivery >= F.col("_taken"))).drop("_taken")

    def _rewrite(self, rows: DataFrame, by: tuple[str, ...]) -> None:
        """Store ``rows`` as the new table, sorted by ``by`` inside each batch."""
        new_path = f"{self.root}/holds-{uuid.uuid4().hex[:12]}"
        (
            rows.select(*LINE_FIELDS, "id", "date_inserted")
            .repartitionByRange("date_inserted", *by)
            .sortWithinPartitions("date_inserted", *by)
            .write.partitionBy("date_inserted")
            .mode("errorifexists")
            .parquet(new_path)
        )
        self._use(new_path)
        self._attach()
        self._record_location()
