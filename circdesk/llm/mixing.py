"""Mixing sources by weights that change in the course of training.

Each source has a schedule: its weight at some points of training, from 0 to 1,
and straight lines between them. The area below a schedule is the source's
share of the mix. The documents of a source are lined up in a random but fixed
order, and each starts after so many words of its source. Where the area up to
a point equals that demand, there the document stands in training. Sorted by
these positions, the sources keep to their schedules all along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Whatever stands between the white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are lined up in so many parts, so that no task has to take a whole source.
PART_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def _lines(schedule: Column) -> Column:
    """The straight lines of a schedule, each with its area; fewer than two points give none."""
    count = F.greatest(F.size(schedule) - 1, F.lit(0))
    return F.zip_with(
        F.slice(schedule, F.lit(1), count),
        F.slice(schedule, F.lit(2), count),
        lambda a, b: F.struct(
            a["at"].alias("at"),
            a["weight"].alias("weight"),
            F.coalesce(F.try_divide(b["weight"] - a["weight"], b["at"] - a["at"]), F.lit(0.0)).alias("slope"),
            ((b["at"] - a["at"]) * (a["weight"] + b["weight"]) / 2).alias("area"),
        ),
    )


def _position(demand: Column, lines: Column) -> Column:
    """The point of training up to which the area below the lines is ``demand``."""
    summed = F.transform(
        lines, lambda line, n: F.struct(line.alias("line"), _total(F.slice(lines, F.lit(1), n)["area"]).alias("before"))
    )
    last = F.element_at(F.filter(summed, lambda s: s["before"] <= demand), -1)
    weight, rest = last["line"]["weight"], demand - last["before"]
    root = F.sqrt(F.greatest(weight * weight + 2 * last["line"]["slope"] * rest, F.lit(0.0)))
    return last["line"]["at"] + F.coalesce(F.try_divide(2 * rest, weight + root), F.lit(0.0))


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float, passes: int) -> DataFrame:
    """Words to take of each source: ``sizes`` with ``lines``, ``area`` and ``target``.

    ``share`` times all words are dealt out by area. A source gives at most
    ``passes`` times its size; what it can't give goes to the others by area.
    Sources are equal to what is dealt out at one level: that many words for
    each unit of area, or all they can give. One task sees one row per source.
    """
    known = schedules.select(F.array("source").alias("_source"), _lines(F.col("schedule")).alias("lines"))
    given = sizes.join(known, "_source", "left").select(
        *sizes.columns, "lines", F.coalesce(_total(F.col("lines")["area"]), F.lit(0.0)).alias("area")
    )
    limit = (F.col("source_size") * passes).cast("double")
    # once all sources before this one give all they can, the others reach this level; the highest is the right one
    by_limit = Window.orderBy(F.try_divide(limit, F.col("area")).asc_nulls_last(), "_source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    area_left = F.sum("area").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    dealt = share * F.sum("source_size").over(everything)
    levelled = given.withColumn("_level", F.try_divide(dealt - before, area_left))
    level = F.coalesce(F.max("_level").over(everything), F.lit(0.0))
    return levelled.withColumn("target", F.least(limit, level * F.col("area"))).drop("_level")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` in training order, each with its places in the mix.

    ``schedules`` has one row per ``source``, with ``schedule``, an array of
    (at, weight) by rising ``at``, 0 first and 1 last. New columns, which
    replace those of the same name:

    * ``size``: words of the text, 0 for null;
    * ``source_size`` and ``target``: words of its source, and those to take of it;
    * ``taken``: words that the mix takes of the document, repeats counted;
    * ``copies``: ``position`` and ``words`` of each time it is taken. The copy that reaches the
      target gives its first words only.

    Documents stand where they are first taken; those that aren't taken come
    last. A null source is a source like any other, and one without a schedule
    isn't taken. Every row is a document of its own, also where rows are equal.
    """
    new = ["size", "source_size", "target", "taken", "copies"]
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    sized = docs.drop(*new).select(
        "*",
        word_count(F.col(text_col)).alias("size"),
        F.array(source_col).alias("_source"),  # equal to itself also when it holds a null
        order.alias("_order"),
        F.shiftrightunsigned(order, 64 - PART_BITS).alias("_part"),
    )
    parts = sized.groupBy("_source", "_part").agg(F.sum("size").alias("_words"))
    sizes = parts.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_source", "_part", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_part_start")
    ).join(source_targets(sizes, schedules, share, passes), "_source")

    in_part = Window.partitionBy("_source", "_part").orderBy("_order", id_col)
    so_far = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lined_up = sized.withColumn("_start", so_far - F.col("size")).join(starts, ["_source", "_part"])
    start, quota = F.col("_part_start") + F.col("_start"), F.round("target").cast("long")

    def copy(n: Column) -> Column:
        at = start + n * F.col("source_size")
        return F.struct(
            _position(at / quota * F.col("area"), F.col("lines")).alias("position"),
            F.greatest(F.least("size", quota - at), F.lit(0)).alias("words"),
        )

    copies = F.when(quota > 0, F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), copy), lambda c: c["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    placed = lined_up.withColumn("copies", F.coalesce(copies, F.array())).withColumn("taken", taken)
    untaken = 1 + start / (F.col("source_size") + 1)
    first = F.coalesce(F.try_element_at("copies", F.lit(1))["position"], untaken)
    return (
        placed.withColumn("_first", first)
        .repartitionByRange("_first")
        .sortWithinPartitions("_first", "_order")
        .select(*[c for c in docs.columns if c not in new], *new)
    )
