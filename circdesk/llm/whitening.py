"""Whitening of embeddings: new components that don't correlate and vary by one.

Equal vectors are grouped, and the covariance is summed over the different ones
with the number of their copies as weight. Each different vector is whitened
once and joined back to the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.llm.vectors import is_finite, lists, matrix
from circdesk.session import work_dir

#: A vector that more than one in so many rows hold is sent to all tasks; there are fewer such vectors than this.
COMMON_ONE_IN = 1000
Batches = Iterator[pa.RecordBatch]


def _summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of an array computed from each. Tasks send one row per entry."""

    def sums(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            if len(batch):
                new = of_batch(batch)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["entry", "total"]
            )

    entries = rows.mapInArrow(sums, f"entry int, total {kind}").groupBy("entry").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(entries)])


def whiten(
    vectors: DataFrame,
    components: int = 32,
    scale: int = 64,
    shift: int = 0,
    count_copies: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each vector on the components of greatest variance, one row per vector and component.

    Entries are multiplied by ``scale``, rounded down and moved by ``shift``;
    ``count_copies=False`` fits on each different result once. Columns: the id;
    ``component`` from 1; ``n``, the vectors fitted on; ``deviation``, the sum
    of (n * x - sum of x)² over all entries, null where it exceeds a long;
    ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, the largest difference between the covariance of all
    whitened vectors and the identity.

    Vectors that are null or empty or hold anything but finite numbers are left
    out, as are those of another length than most. Components without variance
    aren't returned; without any, the result is empty. Repeated rows return as
    often as they occur.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "whitening")
    x = F.transform(vector_col, lambda entry: F.floor(entry.cast("double") * scale) + shift)
    points = vectors.where(is_finite(F.col(vector_col))).select(F.col(id_col).alias("id"), x.alias("x"))
    points.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    lengths = different.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)))
    length, rows, kinds = lengths.orderBy(F.desc("rows"), F.desc("length")).first() or (0, 0, 0)
    n = rows if count_copies else kinds
    fitted = different.where(F.size("x") == length).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))

    weights = lambda batch: batch.column("weight").to_numpy()[:, None]
    total = _summed(fitted, lambda batch: (matrix(batch.column("x")) * weights(batch)).sum(0), "long")
    centred = lambda batch: (n * matrix(batch.column("x")) - total) / n  # whole numbers up to the division

    def covariance(of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[pa.RecordBatch], np.ndarray]:
        return lambda batch: (of(batch) * weights(batch)).T @ of(batch)

    size = int(length)
    spread = _summed(fitted, covariance(centred), "double").reshape(size, size) / max(n, 1)
    values, directions = np.linalg.eigh(spread) if size else (np.zeros(0), np.zeros((0, 0)))
    falling = [i for i in np.argsort(-values, kind="stable") if values[i] > values.max() * size * 1e-13][:components]
    onto = directions[:, falling] / np.sqrt(values[falling])

    def project(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                apart = n * matrix(batch.column("x")) - total
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array((apart**2).sum(1), mask=~fits), lists(apart / n @ onto)],
                    [*batch.schema.names, "deviation", "whitened"],
                )

    columns = "x array<long>, copies long, weight long, deviation long, whitened array<double>"
    once = fitted.mapInArrow(project, columns) if falling else spark.createDataFrame([], columns)
    once.write.parquet(f"{folder}/whitened")
    once = spark.read.schema(columns).parquet(f"{folder}/whitened")
    # whitened vectors are centred already
    unit = _summed(once, covariance(lambda batch: matrix(batch.column("whitened"), np.float64)), "double")
    error = float(np.abs(unit.reshape(len(falling), -1) / n - np.eye(len(falling))).max()) if falling else 0.0

    common = F.col("copies") > rows / COMMON_ONE_IN
    often = F.broadcast(once.where(common))
    rare = points.join(F.broadcast(once.where(common).select("x")), "x", "left_anti").join(once.where(~common), "x")
    back = points.join(often, "x").unionByName(rare)
    explained = F.lit([float(values[i] / values.sum()) for i in falling] or [0.0])
    return back.select(
        "id", "deviation", F.posexplode("whitened").alias("component", "whitened")
    ).select(
        F.col("id").alias(id_col),
        (F.col("component") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("component") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
