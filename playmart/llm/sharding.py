"""Balanced, stable sharding using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Slot counts per shard differ by at most one, and adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits the broadcast table to tens of megabytes. 100 slots per shard is enough.
MAX_SLOTS = 1_000_003


def build_slot_table(shards: Iterable[int], num_slots: int = 65_537) -> list[int]:
    """Build the slot-to-shard lookup table, assigning each shard its next preferred free slot in round-robin order."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= num_slots <= MAX_SLOTS:
        raise ValueError(
            f"there must be a shard, a slot for every shard, and at most {MAX_SLOTS} slots"
        )
    if num_slots < 2 or any(
        num_slots % divisor == 0 for divisor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError("the number of slots must be prime")
    slot_to_shard: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _generate_slot_permutation(shard, num_slots)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, num_slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(num_slots)]


def assign_shards(
    df: DataFrame, slot_table: Sequence[int], key: str = "doc_id"
) -> DataFrame:
    """Hash each row's key to a ``slot`` and add the corresponding ``shard``, without a shuffle.

    Rows with equal keys share a shard, as do all rows with a null key. Document text is not read. Other columns
    pass through unless a new column has the same name.
    """
    # A single string literal keeps the table to one plan node and avoids running Python on the executors.
    shard_array = F.split(F.lit(",".join(map(str, slot_table))), ",").cast("array<int>")
    slot_map = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(key), F.lit(len(slot_table))).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        F.broadcast(slot_map), with_slot["slot"] == slot_map["slot"]
    ).drop(slot_map["slot"])


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by ``shard``, then read them back.

    Adaptive query execution splits large shards across tasks and files, so a hot key cannot overload one task.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _generate_slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Generate a slot permutation from the shard id alone. ``num_slots`` is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((offset + step * stride) % num_slots for step in range(num_slots))
