"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Equal n-gram sets are one class from the start. MinHash bands bring similar
classes into shared buckets, and every pair in a bucket is compared on its full
sets inside one task, which reports links per class rather than pairs. Buckets
of any size are split into blocks that are compared two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.llm.components import connected_components
from circdesk.llm.shingles import WORDS, shingle_hashes

SIMILARITY = 0.8
#: Chance that a pair just at the similarity shares a band; more similar pairs are found more surely.
RECALL = 0.9995
#: More hashes allow bands of more rows, which bring fewer dissimilar texts together.
MOST_HASHES = 160
#: Classes compared with each other in one task at a time.
BLOCK = 512


def choose_bands(similarity: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still reach ``recall`` within ``most_hashes``."""
    best = None
    for rows in range(1, most_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't find pairs of similarity {similarity} with recall {recall}")
    return best


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of the minimum hashes of a set."""
    rng = np.random.default_rng(bands * 1000 + rows)
    factors = rng.integers(1, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (factors * short[i : i + 2048] + shifts).min(axis=1), out=least)
    joined = np.zeros(bands, np.uint64)
    for row in least.reshape(bands, rows).T:
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + row
    return joined.astype(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``set_key`` (equal for equal n-gram sets) and ``bands`` of each text.

    A text without words has no bands and a key of its own.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                shingles = shingle_hashes(text, words)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes() if len(shingles) else f"no words: {doc_id}".encode()))
                found.append(band_hashes(shingles, bands, rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "set_key", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, text_hash long, set_key binary, bands array<long>")


def shared_counts(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many values each two of the sets have in common."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1
    owner, column = owner[common], (np.cumsum(counts > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        lo, hi = np.searchsorted(column, [first, first + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[lo:hi], column[lo:hi] - first] = 1
        shared += has @ has.T
    return shared


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """For each node of a graph the first node that it is connected with, itself at the most."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (least == root).all():
            return root
        root = least


def _compare(block: pa.Table, similarity: float, words: int) -> pa.Table:
    """Links of the classes in two blocks of a bucket; pairs that met in an earlier band are left out."""
    number = {}
    for at, key in enumerate(block["set_key"].to_pylist()):
        number.setdefault(key, at)  # a document listed twice is one member
    members = block.take(list(number.values()))
    keys, weight = list(number), members["size"].to_numpy()
    sets = [shingle_hashes(text, words) for text in members["text"].to_pylist()]
    bands = np.array(members["bands"].to_pylist(), np.int64)
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    linked = shared >= np.float32(similarity - 1e-6) * (sizes[:, None] + sizes[None, :] - shared)
    side = members["side"].to_numpy()
    if block["left"][0].as_py() != block["right"][0].as_py():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    root = _least_linked(linked)
    for band in range(block["band"][0].as_py()):
        linked &= bands[:, None, band] != bands[None, :, band]
    return pa.table({"a": keys, "b": [keys[r] for r in root], "links": pa.array(linked @ weight, pa.int64())})


def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = WORDS,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    Documents whose sets of ``words``-word runs have a Jaccard similarity of
    ``similarity`` or more are linked. ``class_id`` is the smallest id among the
    documents connected by links, ``links`` the number of other documents linked
    directly, copies included. A null text or one without words is linked with
    nothing. Repeated rows are copies of each other; other columns are ignored.
    Ids can be of any type that has an order.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    signed = signatures(texts, bands, rows, words).checkpoint()
    first = F.min(F.struct("doc_id", "text_hash", "bands")).alias("first")
    classes = signed.where("bands is not null").groupBy("set_key").agg(F.count("*").alias("size"), first)

    placed = classes.select("set_key", F.posexplode("first.bands").alias("band", "bucket"))
    member = F.xxhash64("set_key")
    buckets = (
        placed.groupBy("band", "bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(member).alias("mix"), F.sum(F.shiftright(member, 20)).alias("total"))
        .where("members > 1")
        # bands often bring the same classes together; the earliest of those is enough
        .groupBy("members", "mix", "total")
        .agg(F.min(F.struct("band", "bucket")).alias("at"))
        .select("at.*", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    )
    side = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("blocks")).cast("int")
    met = (
        placed.join(buckets, ["band", "bucket"])
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "set_key", "band", "bucket", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right")
        )
    )
    of_class = met.groupBy("set_key").agg(F.collect_list(F.struct("band", "bucket", "side", "left", "right")).alias("met"))
    wanted = classes.join(of_class, "set_key").select("set_key", "size", "first.*", "met")
    same = F.col("w.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("w.text_hash") == F.col("t.text_hash"))
    blocks = (
        texts.alias("t")
        .join(wanted.alias("w"), same)
        .select("set_key", "size", "bands", "text", F.explode("met").alias("at"))
        .select("set_key", "size", "bands", "text", "at.*")
    )
    compared = (
        blocks.groupBy("band", "bucket", "left", "right")
        .applyInArrow(lambda block: _compare(block, similarity, words), "a binary, b binary, links long")
        .checkpoint()
    )
    groups = connected_components(compared.where("a != b").select("a", "b"))
    links = compared.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("linked"))
    of_set = (
        classes.select("set_key", "size", F.col("first.doc_id").alias("first_id"))
        .join(links, "set_key", "left")
        .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    least = of_set.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = of_set.join(least, "component").select(
        "set_key", "class_id", (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("links")
    )
    return (
        signed.select("doc_id", "set_key")
        .join(found, "set_key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
