"""Corpus jobs over a data folder: each reads its whole table and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circdesk.llm.clustering import cluster_vectors
from circdesk.llm.decontamination import find_leaks
from circdesk.llm.mixing import mix_sources
from circdesk.llm.near_duplicates import near_duplicates
from circdesk.llm.packing import pack_documents
from circdesk.llm.quality import quality_score, train_quality
from circdesk.llm.repeated_text import remove_repeats
from circdesk.llm.secrets import BASE_RULES, RULES, scan_with_ledger, span_list
from circdesk.llm.sharding import assign_shards
from circdesk.llm.token_matrix import token_matrix
from circdesk.llm.urls import PATTERN_RULES, SITE_RULES, judge_urls
from circdesk.llm.whitening import whiten
from circdesk.session import work_dir
from circdesk.sources.tables import read_table

#: A text is kept from this probability of being good.
KEEP_SCORE = 0.7
SHARDS = [f"shard-{n:03d}" for n in range(64)]
#: Weights of a source when training starts and when it ends. Sources take these in turn: large ones fade, small ones grow.
SOURCE_WEIGHTS = [(7.0, 3.0), (2.0, 2.0), (0.5, 1.5)]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, so that those can be left out of training."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the basic kinds."""
    found = scan_with_ledger(read_table(spark, data_dir, "documents"), work_dir(spark, "secrets_ledger"))
    count = lambda n: F.size(F.filter("spans", lambda s: s["rule"] == n)).cast("long")
    basic = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(BASE_RULES)],
        F.sha2(span_list(basic, RULES), 256).alias("base_sha256"),
        span_list(F.col("spans"), RULES).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of packed binary id matrices."""
    return token_matrix(read_table(spark, data_dir, "documents"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept back for testing: a quarter of the ids."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES, PATTERN_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as they are, each with the shard it belongs to."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS, ["doc_id"])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents it is linked with."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat earlier text."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in the order in which training meets them, with the words that the mix takes of each."""
    docs = read_table(spark, data_dir, "documents")
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.element_at(F.lit([list(w) for w in SOURCE_WEIGHTS]), F.pmod(by_name - 1, F.lit(len(SOURCE_WEIGHTS))) + 1)
    schedule = F.transform(weights, lambda w, n: F.struct(n.cast("double").alias("at"), w.alias("weight")))
    schedules = docs.select("source").distinct().select("source", schedule.alias("schedule"))
    mixed = mix_sources(docs, schedules, share=1.5, passes=2)
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return mixed.select(*first, *[c for c in mixed.columns if c not in first])


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on 32 components that don't correlate."""
    return whiten(read_table(spark, data_dir, "embeddings"), shift=1_000_000)
