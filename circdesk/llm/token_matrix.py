"""Packed sequences as rows of binary id matrices, ready for a training loader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from circdesk.llm.packing import END_OF_DOCUMENT, WINDOW, Block, _first_sequence, packed_blocks
from circdesk.llm.tokens import default_tokenizer

SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
    "segment_ends array<int>, doc_ids array<long>, doc_starts array<long>"
)


def _matrix(block: Block, window: int, pad_id: int, first: int) -> pa.RecordBatch:
    """One row per window, its ids and positions filled from the pieces that lie in it."""
    rows = int(block.window.max()) + 1
    ids = np.full((rows, window), pad_id, "<u4")
    positions = np.zeros((rows, window), "<u4")
    order = np.lexsort((block.offset, block.window))
    doc, start, length = block.doc[order], block.start[order], block.length[order]
    for d, s, n, w, o in zip(*(x.tolist() for x in (doc, start, length, block.window[order], block.offset[order])), strict=True):
        ids[w, o : o + n] = block.ids[d][s : s + n]
        positions[w, o : o + n] = np.arange(n)
    segments = np.bincount(block.window, minlength=rows)
    bounds = pa.array(np.concatenate([[0], np.cumsum(segments)]), pa.int32())
    ends = block.offset[order] + length
    lists = lambda values, kind: pa.ListArray.from_arrays(bounds, pa.array(values, kind))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first + np.arange(rows)),
            pa.array(np.bincount(block.window, block.length, rows).astype(np.int32)),
            pa.array([row.tobytes() for row in ids], pa.binary()),
            pa.array([row.tobytes() for row in positions], pa.binary()),
            lists(ends, pa.int32()),
            lists([block.doc_ids[d] for d in doc.tolist()], pa.int64()),
            lists(start, pa.int64()),
        ],
        names=["sequence_id", "n_tokens", "input_ids", "position_ids", "segment_ends", "doc_ids", "doc_starts"],
    )


def token_matrix(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into rows of a matrix ``window`` ids wide.

    ``input_ids`` and ``position_ids`` hold ``window`` little-endian unsigned
    32-bit integers; rows read in a row with numpy form the matrix. Positions
    start again from 0 with each segment. ``segment_ends`` is the cumulative
    length of the row's segments, ``doc_ids`` and ``doc_starts`` say which part
    of which document each segment is. Beyond ``n_tokens`` a row is padding.
    Documents longer than a window are cut without loss; a null or empty text
    is its end id alone; an empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _first_sequence()
        for block in packed_blocks(batches, path, window, end_id):
            yield _matrix(block, window, pad_id, first)
            first += int(block.window.max()) + 1

    return docs.select(id_col, text_col).mapInArrow(fill, SCHEMA)


def write_token_matrix(rows: DataFrame, path: str) -> None:
    """Write matrix rows as Parquet; binary columns go in as they are, without a text form."""
    rows.write.parquet(path)
