"""Packing tokenized documents into training sequences of a fixed size.

Documents longer than a window are first cut into full windows; what is left
of each document goes, longest first, into the open window that it fills best.
Every task packs the documents it reads, a bounded number of ids at a time, so
no document group, source or key can overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from circdesk.llm.best_fit import best_fit_decreasing
from circdesk.llm.tokens import default_tokenizer, word_encoder

WINDOW = 2048
#: A task packs and hands on its documents once it holds this many ids.
BLOCK_IDS = 4_000_000
END_OF_DOCUMENT = 1


class Block(NamedTuple):
    """Packed pieces: the document of each (by row), its part of that document, and its place."""

    doc_ids: list
    doc_tokens: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    ids: list[np.ndarray]


def _cut_and_pack(doc_ids: list, ids: list[np.ndarray], window: int) -> Block:
    tokens = np.fromiter(map(len, ids), np.int64, len(ids))
    pieces = -(-tokens // window)
    doc = np.repeat(np.arange(len(ids)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(tokens[doc] - start, window)
    window_of, offset, _ = best_fit_decreasing(length, window)
    return Block(doc_ids, tokens, doc, start, length, window_of, offset, ids)


def packed_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end_id: int) -> Iterator[Block]:
    """Tokenize (id, text) batches and pack them block by block. A null text has the end id alone."""
    encoder = word_encoder(tokenizer)
    doc_ids, ids, held = [], [], 0
    for batch in batches:
        texts = [text or "" for text in batch.column(1).to_pylist()]
        for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
            doc_ids.append(doc_id)
            ids.append(np.append(found, np.uint32(end_id)))
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield _cut_and_pack(doc_ids, ids, window)
                doc_ids, ids, held = [], [], 0
    if ids:
        yield _cut_and_pack(doc_ids, ids, window)


def _first_sequence() -> int:
    """Sequence numbers of a task start here: unique over tasks, equal when a lost task runs again."""
    context = TaskContext.get()
    return (context.partitionId() if context else 0) << 33


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` ids.

    One row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Each document ends with ``end_id``; a null or
    empty text has that id alone. Equal rows are packed each for itself, other
    columns are ignored, and an empty table gives an empty result.
    """
    path = tokenizer or default_tokenizer()
    id_type = docs.schema[id_col].dataType
    arrow_type = to_arrow_type(id_type)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _first_sequence()
        for b in packed_blocks(batches, path, window, end_id):
            parts = zip(b.doc.tolist(), b.start.tolist(), b.length.tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b.doc_ids[d] for d in b.doc.tolist()], arrow_type),
                    pa.array(b.start),
                    pa.array(b.length),
                    pa.array([b.ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in parts], pa.binary()),
                    pa.array(b.doc_tokens[b.doc]),
                    pa.array(first + b.window),
                    pa.array(b.offset),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            first += int(b.window.max()) + 1

    schema = f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(pack, schema)
