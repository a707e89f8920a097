"""Stable, balanced sharding using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference list over the slots of a prime-sized lookup table, and shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few
rows between the other shards. Each row is hashed to a slot and joined to the broadcast table to get its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from dwellfit.functions.sql import ident
from dwellfit.llm.columns import pack_passthrough_columns
from dwellfit.sources.tables import write_new_table

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> ShardTable:
        """Build the table for the given shard ids. Allow 100 slots per shard, and keep `slots` fixed when resharding."""
        preferences = {
            shard: _iter_slot_preferences(shard, slots) for shard in sorted(set(shards))
        }
        if not 2 <= slots <= MAX_SLOTS or any(
            slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
        ):
            raise ValueError(f"slots must be a prime up to {MAX_SLOTS:,}")
        if not 1 <= len(preferences) <= slots:
            raise ValueError("there must be at least one shard, and a slot for each")
        slot_to_shard = {}
        for shard in islice(cycle(preferences), slots):
            slot_to_shard[
                next(slot for slot in preferences[shard] if slot not in slot_to_shard)
            ] = shard
        return cls(tuple(slot_to_shard[slot] for slot in range(slots)))

    def assign(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a `shard` column without a shuffle, replacing any existing column of that name.

        The shard depends only on the key, which may be of any type. Equal keys, including nulls, get the same shard.
        """
        shard_array = split(lit(",".join(map(str, self.owners))), ",").cast(
            "array<int>"
        )
        lookup_df = rows.sparkSession.range(1, numPartitions=1).select(
            posexplode(shard_array).alias("slot", "shard")
        )
        slot = (
            pmod(xxhash64(ident(key)), lit(len(self.owners))).cast("int").alias("slot")
        )
        return (
            rows.select(slot, pack_passthrough_columns(rows, ["shard"]))
            .join(broadcast(lookup_df), "slot")
            .select("carried.*", "shard")
        )

    def write(self, rows: DataFrame, key: str, path: str) -> DataFrame:
        """Write the rows to a new path as Parquet partitioned by shard, and return the written table.

        Spark splits a large shard across several files, so a hot key does not overload a single task.
        """
        return write_new_table(
            self.assign(rows, key).hint("rebalance", "shard"),
            path,
            partition_by=["shard"],
        )


def _iter_slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Yield a permutation of the slots from a hashed start and stride. No slot repeats because `num_slots` is prime."""
    start, stride = divmod(
        int.from_bytes(blake2b(str(shard).encode(), digest_size=16).digest()), 2**64
    )
    for i in range(num_slots):
        yield (start + i * (stride % (num_slots - 1) + 1)) % num_slots
