"""Finding benchmark items inside documents.

A window as long as an item can only resemble it if they share a word n-gram,
so windows are laid where such n-grams line up. They are cut out in the same
pass over the documents, so that no whole text is shuffled. Their SimHash fingerprints are
looked up in an index of the items' fingerprints, cut into one block more than
the radius: two fingerprints within the radius agree in at least one block. The
pairs found are then compared exactly, by n-grams weighted with their counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.operators.joins import small_side

WORDS = 5
SIMILARITY = 0.8
#: Bits out of 64. Windows at the similarity differ from their item by 10 bits, give or take 3.
RADIUS = 18
#: Item n-grams that are broadcast at a time, of some 50 bytes each. More of them take more passes over the documents.
BLOCK_ROWS = 1_000_000


def split_words(text_col: str) -> Column:
    """The words of a text in lower case; none for a null or blank text."""
    text = F.trim(F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+", " "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def word_shingles(words_col: str, length: int = WORDS) -> Column:
    """A 64-bit hash of each run of ``length`` words, in order; none for fewer words."""
    words = F.col(words_col)
    runs = F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def simhash(shingles_col: str) -> Column:
    """64 bits, each the majority of that bit over all shingles; repeated ones vote each time."""
    bits = F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * size(filter({shingles_col}, s -> getbit(s, b) = 1))"
        f" > size({shingles_col}), shiftleft(1L, b), 0L))"
    )
    return F.coalesce(bits, F.lit(0))  # never null, so a join adds no test that would compute it twice


def hamming_blocks(fingerprint_col: str, radius: int) -> Column:
    """The 64 bits cut into ``radius + 1`` blocks; fingerprints within the radius share one at least."""
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    cut = [F.shiftrightunsigned(fingerprint_col, lo).bitwiseAND(F.lit(2 ** (hi - lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*cut)


def weighted_similarity(left: str, right: str) -> Column:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    count = "size(filter({side}, x -> x = s))"
    a, b = count.format(side=left), count.format(side=right)
    sums = "aggregate(array_union({l}, {r}), 0, (t, s) -> t + {f}({a}, {b}))"
    least, most = (sums.format(l=left, r=right, f=f, a=a, b=b) for f in ("least", "greatest"))
    return F.expr(f"{least} / {most}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` of each item found in a document.

    An item is found where a window of as many words resembles it by
    ``similarity`` or more; of several places the best and then the first is
    returned. Letter case and the kind of white space don't count. Items of
    fewer than five words and null or blank texts match nothing. Repeated rows
    give one row, and so do different texts under one id; other columns are
    ignored.
    """
    items = (
        benchmark.select("item_id", split_words("text").alias("words"))
        .where(F.size("words") >= WORDS)
        .withColumn("n_words", F.size("words"))
        .withColumn("shingles", word_shingles("words"))
        .distinct()
        .checkpoint()  # small, and read twice
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), split_words(text_col).alias("words"))

    of_items = items.select("n_words", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    blocks = -(-of_items.count() // block_rows) or 1
    runs = texts.select("doc_id", "words", F.posexplode(word_shingles("words")).alias("at", "shingle"))
    first_word = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))

    def windows_of(block: int) -> DataFrame:
        some = of_items.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block)
        places = runs.join(F.broadcast(some), "shingle").withColumn("first_word", first_word)
        return places.select("doc_id", "n_words", "first_word", F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words"))

    windows = (
        reduce(DataFrame.union, map(windows_of, range(blocks)))
        .where(F.size("words") >= WORDS)
        .distinct()
        .select("doc_id", "n_words", "first_word", word_shingles("words").alias("shingles"))
    )

    def indexed(rows: DataFrame, bits: str) -> DataFrame:
        marked = rows.withColumn(bits, simhash("shingles"))
        return marked.select("*", F.posexplode(hamming_blocks(bits, radius)).alias("block", "value"))

    index = indexed(items, "item_bits").select("item_id", "n_words", "item_bits", "block", "value", F.col("shingles").alias("expected"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius
    return (
        indexed(windows, "bits")
        .join(small_side(index), ["n_words", "block", "value"])
        .where(near)
        .dropDuplicates(["doc_id", "first_word", "item_id", "shingles"])
        .withColumn("similarity", weighted_similarity("shingles", "expected"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )
