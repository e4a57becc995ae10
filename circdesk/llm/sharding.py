"""Placing rows on shards by a lookup table that moves few rows when shards change.

Each shard has its own order of preference over the slots of a table whose
size is prime. Shards take turns claiming their next free slot until the table
is full, so their shares differ by one slot at most. A row's key is hashed to
a slot, and the broadcast table names its shard.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, and at least a hundred times the number of shards keeps shares even.
TABLE_SIZE = 65_537


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of each slot. ``size`` must be prime and no less than the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be named, different and no more than the slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    hashes = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    at = [(h >> 64) % size for h in hashes]
    step = [(h & (2**64 - 1)) % (size - 1) + 1 for h in hashes]
    slots, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while slots[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            slots[at[shard]] = shard
            free -= 1
            if not free:
                break
    return slots


def assign_shards(rows: DataFrame, shards: list[str], key_cols: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, the name of the shard that each row belongs to.

    Rows with equal keys share a shard; null keys are keys like any other.
    Columns of ``rows`` with these two names are replaced.
    """
    spark = rows.sparkSession
    table = F.from_json(F.lit(json.dumps(fill_slots(shards, size))), "array<int>")
    slots = spark.range(1).select(F.posexplode(table).alias("slot", "number"))
    named = slots.select("slot", F.element_at(F.lit(shards), F.col("number") + 1).alias("shard"))
    # nulls leave a hash as it was, so the flags tell (null, 1) from (1, null)
    key = F.xxhash64(*key_cols, *[F.col(c).isNull() for c in key_cols])
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    # the table has `size` rows, whatever the input
    return placed.join(F.broadcast(named), "slot").select(*placed.columns, "shard")
