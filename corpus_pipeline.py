"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept. All but the last return the columns
of ``documents``, so any of them can be left out or run again from its stored
input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.llm.decontamination import find_leaks
from circdesk.llm.jobs import KEEP_SCORE
from circdesk.llm.near_duplicates import near_duplicates
from circdesk.llm.packing import pack_documents
from circdesk.llm.quality import quality_score, train_quality
from circdesk.llm.secrets import address_contents, find_secrets, masked
from circdesk.session import work_dir
from circdesk.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on all labels, doesn't reject. Null texts score as empty ones."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model) >= KEEP_SCORE).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and one of rows equal in id and text.

    Different texts that share an id are told apart.
    """
    # the cast gives the key the type it has in the result, so that texts are shuffled once for both steps below
    kind = f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},text:bigint>"
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text")).cast(kind))
    copies = near_duplicates(keyed, id_col="key").where("class_id < doc_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(copies, "key", "left_anti").dropDuplicates(["key"]).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew for these."""
    with_spans = find_secrets(docs).where(F.size("spans") > 0).select("content", "spans").dropDuplicates(["content"])
    hidden = address_contents(docs.withColumn("given", F.col("text"))).join(with_spans, "content", "left")
    changed = F.col("spans").isNotNull()
    text = F.when(changed, masked(F.col("text"), F.col("spans"))).otherwise(F.col("given"))
    chars = F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))
    return hidden.select("doc_id", text.alias("text"), "lang", "source", chars.alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing each result in the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
