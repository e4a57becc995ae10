"""Removing text that repeats earlier text of the corpus, byte for byte.

Any string of the given length has an anchor: the short run of bytes in it with
the least hash. Equal strings have equal anchors, so the text around an anchor
is compared only with text around equal ones. Most of it is the same throughout,
which a hash tells. The rest is dealt by anchor into shards, where suffix ranks,
refined by doubling, tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes of an anchor: three words of eight.
ANCHOR = 24
#: Text is hashed in stretches of this many bytes.
STRETCH = 1 << 20
#: Bytes whose suffixes are ranked at a time.
SHARD_BYTES = 2_000_000
PLACES = "array<struct<start:long,end:long>>"


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,)).astype(np.uint64)


def _mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) + words) * np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of strings that share an anchor: its hash, one of all their text, first start and number of starts."""
    words = eight_bytes(data)
    n = len(data) - ANCHOR + 1
    hashes = _mixed(_mixed(_mixed(words[:n], words[8 : n + 8]), words[16 : n + 16]), np.uint64(0))
    places = np.uint64(2 * STRETCH - 1)
    least = (hashes & ~places) | np.arange(n, dtype=np.uint64)
    width, wanted = 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & places).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, len(at)))
    whole = count.astype(np.uint64)
    for start in (first, first + count - 1):  # the first and the last string overlap, so they cover the run
        for k in (*range(0, length - 8, 8), length - 8):
            whole = _mixed(whole, words[start + k])
    return [hashes[at[first]].view(np.int64), whole.view(np.int64), first, count]


def _anchored(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "data")), strict=True):
            data = np.frombuffer(text, np.uint8)
            for origin in range(0, len(data) - length + 1, STRETCH):
                anchor, whole, first, count = anchors(data[origin : origin + STRETCH + length - 1], length)
                document = [pa.array([key] * len(first), pa.int64()) for key in (doc_id, version)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(whole), *document, pa.array(first + origin), pa.array(count)],
                    names=["anchor", "whole", "doc_id", "version", "first", "count"],
                )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text around each anchor, as long as all strings that have it."""
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("doc_id", "version", "data", "places"))
        for doc_id, version, data, places in zip(*columns, strict=True):
            first = [p["first"] for p in places]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p["anchor"] for p in places], pa.int64()),
                    pa.array([doc_id] * len(places), pa.int64()),
                    pa.array([version] * len(places), pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array([data[s : s + p["count"] + length - 1] for s, p in zip(first, places, strict=True)], pa.binary()),
                ],
                names=["anchor", "doc_id", "version", "first", "piece"],
            )


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Numbers that are equal where the strings of ``length`` bytes from two positions on are equal.

    Suffixes are ranked by eight bytes first; each round doubles the bytes that
    a rank stands for by pairing it with the rank where those bytes end.
    """
    _, ranks, counts = np.unique(eight_bytes(data), return_inverse=True, return_counts=True)
    tied = np.flatnonzero(counts[ranks] > 1)  # a rank that stands alone is final
    known, used = 8, len(counts)
    while known < length:
        step = min(known, length - known)
        known += step
        tied = tied[tied + known <= len(data)]
        pairs = ranks[tied].astype(np.uint64) << np.uint64(32) | ranks[tied + step].astype(np.uint64)
        _, refined, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        ranks = ranks.copy()
        ranks[tied] = used + refined
        used += len(counts)
        tied = tied[counts[refined] > 1]
    return ranks


def repeats_in_order(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its strings also start earlier, in it or in a piece before."""
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    ends = np.cumsum(counts)
    at = np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])
    ranks = string_ranks(np.frombuffer(b"".join(pieces), np.uint8), length)[at]
    _, earliest = np.unique(ranks, return_index=True)
    repeated = np.ones(len(at), bool)
    repeated[earliest] = False
    return np.split(repeated, ends[:-1])


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among pieces that come sorted by anchor and place.

    Of an anchor that fills more than a shard, pieces with new strings stay to
    be compared with the next shard; their number depends on how many different
    texts surround the anchor, not on how often it occurs.
    """
    earlier: list[tuple] = []
    rows: list[tuple] = []
    held = 0

    def finish() -> pa.RecordBatch:
        nonlocal earlier, rows, held
        compared = [*earlier, *rows]
        flags = repeats_in_order([row[4] for row in compared], length)
        out = []
        for (_, doc_id, version, first, _), repeated in zip(rows, flags[len(earlier) :], strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
            out += [(doc_id, version, first + s, first + e + length - 1) for s, e in edges.reshape(-1, 2).tolist()]
        last = rows[-1][0]
        earlier = [row for row, repeated in zip(compared, flags, strict=True) if row[0] == last and not repeated.all()]
        rows, held = [], 0
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "version", "start", "end"]
        )

    last_place = None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "version", "first", "piece")), strict=True):
            if row[:4] == last_place:  # the same document in another row
                continue
            last_place = row[:4]
            if held >= SHARD_BYTES:
                yield finish()
            if earlier and earlier[0][0] != row[0]:
                earlier = []
            rows.append(row)
            held += len(row[4])
    if rows:
        yield finish()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for data, places in zip(batch["data"].to_pylist(), batch["places"].to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((p["start"], min(p["end"], len(data))) for p in places or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            bounds = [0, *(edge for span in merged for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(d) for d in batch["data"].to_pylist()], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)],
            names=["doc_id", "n_bytes", "kept", "removed"],
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes) and ``removed`` (their spans) of every document.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts earlier: in a document with a smaller id, or before in the same one.
    Strings are taken from the texts as given, in UTF-8, and don't cross
    documents. A null text is empty. Rows with equal id and text are one
    document that is returned for each row. Different texts under one id are
    documents in the order of their hash; those without an id come last. Other
    columns are ignored.
    """
    if length < ANCHOR:
        raise ValueError(f"strings shorter than {ANCHOR} bytes have no anchor")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(data).alias("text_key"), data.alias("data"))

    same_id = lambda left, right: F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))
    same = lambda left, right: same_id(left, right) & F.col(f"{left}.text_key").eqNullSafe(F.col(f"{right}.text_key"))
    same_version = lambda left, right: same_id(left, right) & F.col(f"{left}.version").eqNullSafe(F.col(f"{right}.version"))

    of_text = texts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    long_enough = texts.where(F.octet_length("data") >= length).select("doc_id", "text_key")
    later = F.col("doc_id").isNull() & F.col("first_id").isNotNull() | (F.col("doc_id") > F.col("first_id"))
    copies = long_enough.join(of_text, "text_key").where(later).distinct()
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end")))
    # the version tells the texts of one id apart; it is null for the first, so that it takes no room where ids are unique
    least = of_text.groupBy("first_id").agg(F.min("text_key").alias("text_key")).select("text_key", F.lit(True).alias("least"))
    version = F.when(F.col("least").isNull(), F.col("text_key")).alias("version")
    originals = of_text.join(least, "text_key", "left").select(F.col("first_id").alias("doc_id"), "text_key", version)

    runs = (
        texts.alias("t")
        .join(originals.alias("o"), same("t", "o"))
        .select("t.doc_id", "version", "data")
        .mapInArrow(
            lambda batches: _anchored(batches, length),
            "anchor long, whole long, doc_id long, version long, first long, count long",
        )
    )
    of_anchor = Window.partitionBy("anchor")
    in_order = [F.asc_nulls_last("doc_id"), "version", "first"]
    of_run = Window.partitionBy("anchor", "whole").orderBy(*in_order)
    before = F.lag(F.struct("doc_id", "version", "first")).over(of_run)
    runs = (
        runs.withColumn("nth", F.row_number().over(of_run))
        .withColumn("again", before.eqNullSafe(F.struct("doc_id", "version", "first")))  # from another row of the same document
        .withColumn("varied", F.min("whole").over(of_anchor) < F.max("whole").over(of_anchor))
        .where(~F.col("again"))
    )
    # a run seen before is a repeat as a whole; first ones are compared with others around the same anchor
    place = F.struct("anchor", "first", "count", (F.col("nth") > 1).alias("known"))
    found = runs.where("nth > 1 or varied").groupBy("doc_id", "version").agg(F.collect_list(place).alias("places"))
    found = found.alias("f").join(originals.alias("o"), same_version("f", "o")).select("o.*", "places")
    pieces = (
        texts.alias("t")
        .join(found.alias("f"), same("t", "f"))
        .select("t.doc_id", "version", "data", F.filter("places", lambda p: ~p["known"]).alias("places"))
        .where(F.size("places") > 0)
        .mapInArrow(lambda batches: _cut(batches, length), "anchor long, doc_id long, version long, first long, piece binary")
    )
    compared = (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor", *in_order)
        .mapInArrow(lambda batches: _compare(batches, length), "doc_id long, version long, start long, end long")
    )
    partly = compared.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("places"))
    partly = partly.alias("p").join(originals.alias("o"), same_version("p", "o")).select("o.doc_id", "o.text_key", "places")
    span = lambda p: F.struct(p["first"].alias("start"), (p["first"] + p["count"] + (length - 1)).alias("end"))
    wholly = found.select("doc_id", "text_key", F.transform(F.filter("places", lambda p: p["known"]), span).alias("places"))
    spans = (
        wholly.union(partly)
        .union(copies.select("doc_id", "text_key", everything))
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_list("places")).alias("places"))
    )
    return (
        texts.alias("t")
        .join(spans.alias("s"), same("t", "s"), "left")
        .select("t.doc_id", "data", "places")
        .mapInArrow(_remove, f"doc_id long, n_bytes long, kept binary, removed {PLACES}")
    )
