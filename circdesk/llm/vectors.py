"""What the operators on embeddings share: which vectors they accept, and how batches become matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries beyond this count as not finite: squared distances of 64 of them, in steps of 1/64, just fit a long.
LARGEST = 2.0**20


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, isn't empty and all its entries are finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))  # NaN is above all numbers
    return F.coalesce(usable & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))
