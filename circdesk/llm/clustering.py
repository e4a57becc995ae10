"""Clustering of whole-number vectors around centroids, by counting bits.

A vector has 64 components, so the n-th bits of all of them fill one 64-bit
word: its n-th bit plane. The product of two vectors is the number of ones that
two planes share, times the weight of both, summed over all pairs of planes. It
is exact, and a vector takes as many words as its components have bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.llm.vectors import is_finite, lists, matrix
from circdesk.session import work_dir

DIMENSIONS = 64
Batches = Iterator[pa.RecordBatch]


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The planes of each row of 64 whole numbers, lowest bit first; the last one holds the signs."""
    ones = (values[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(ones.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(bits: int) -> np.ndarray:
    weights = 1 << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1  # two's complement
    return weights


def components(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that the planes stand for."""
    data = np.ascontiguousarray(planes, dtype="<u8").view(np.uint8).reshape(*planes.shape, 8)
    ones = np.unpackbits(data, axis=2, bitorder="little")
    return np.einsum("b,nbd->nd", plane_weights(planes.shape[1]), ones)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the vectors that two arrays of planes stand for, broadcast against each other."""
    weights = plane_weights(a.shape[-1])
    total = np.int64(0)
    for i, by_a in enumerate(weights):
        for j, by_b in enumerate(weights):
            total = total + by_a * by_b * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one at ties, and the squared distance."""
    squares = products(planes, planes)[:, None] + products(centroids, centroids)[None, :]
    distances = squares - 2 * products(planes[:, None, :], centroids[None, :, :])
    numbers = distances.argmin(1)
    return numbers, distances[np.arange(len(planes)), numbers]


def _pack(scale: int, bits: int) -> Callable[[Batches], Batches]:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                values = np.floor(scale * matrix(batch.column(1), np.float64)).astype(np.int64)
                planes = bit_planes(values, bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists(planes)], ["id", "planes"])

    return pack


def _sums(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    """Of each cluster, the members that a task has and the sums of their components."""

    def sums(batches: Batches) -> Batches:
        members = np.zeros(len(centroids), np.int64)
        totals = np.zeros((len(centroids), DIMENSIONS), np.int64)
        for batch in batches:
            if len(batch):
                planes = matrix(batch.column(0)).view(np.uint64)
                numbers, _ = nearest(planes, centroids)
                members += np.bincount(numbers, minlength=len(centroids))
                np.add.at(totals, numbers, components(planes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(members), lists(totals)],
            ["cluster", "members", "totals"],
        )

    return sums


def _assign(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                numbers, distances = nearest(matrix(batch.column(1)).view(np.uint64), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(numbers.astype(np.int32)), pa.array(distances)],
                    ["id", "cluster", "distance"],
                )

    return assign


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: str = "1",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of each vector: id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components are multiplied by ``scale`` and rounded down. Vectors without
    exactly 64 finite components are left out, as are other columns. The first
    centroids are the vectors whose ids, after ``seed`` and a colon, have the
    smallest SHA-256; a null id counts as empty. Each round moves centroids to
    the mean of their vectors, rounded down; one without vectors stays.
    Distances are squared, and inertia sums them. Repeated rows count and
    return as often as they occur; with fewer vectors than ``clusters``, each
    starts one. The bit planes and the assignment are stored in the shared
    folder, so that no round reads the embeddings again.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "clusters")
    kind = vectors.schema[id_col].dataType.simpleString()
    usable = vectors.where(is_finite(F.col(vector_col)) & (F.size(vector_col) == DIMENSIONS)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    largest = usable.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    # one bit for the sign, and one as rounding down may reach the next power of two
    bits = int(scale * (largest or 0)).bit_length() + 2
    usable.mapInArrow(_pack(scale, bits), f"id {kind}, planes array<long>").write.parquet(f"{folder}/planes")
    packed = spark.read.parquet(f"{folder}/planes")

    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.planes for row in packed.orderBy(by_hash, "planes").limit(clusters).collect()]
    centroids = components(np.array(first, np.int64).reshape(-1, bits).view(np.uint64))
    for _ in range(rounds if first else 0):
        sums = packed.select("planes").mapInArrow(
            _sums(bit_planes(centroids, bits)), "cluster int, members long, totals array<long>"
        )
        totals = [F.sum(F.col("totals")[n]) for n in range(DIMENSIONS)]
        for number, members, *total in sums.groupBy("cluster").agg(F.sum("members"), *totals).collect():
            if members:
                centroids[number] = [t // members for t in total]

    assigned = packed.mapInArrow(_assign(bit_planes(centroids, bits)), f"id {kind}, cluster int, distance long")
    assigned.write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(assigned.schema).parquet(f"{folder}/assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(n, inertia[n], sum(inertia.values()), centroids[n].tolist()) for n in inertia]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # one row per cluster, whatever the input
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
