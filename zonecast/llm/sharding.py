"""Sharding with a Maglev consistent hashing lookup table (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards take turns claiming their next
preferred free slot. Slot counts are balanced to within one, and adding or removing a shard reassigns few
other slots. The table depends only on the shards, not on the data, so it is built once and
broadcast. Assigning a row takes one hash and one lookup, in SQL and without a shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapreplace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast table, which has two integers per slot.
MAX_SLOTS = 2_000_003


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[int] | Mapping[int, float], n_slots: int = DEFAULT_SLOTS
    ) -> ShardTable:
        """Build the table from shard IDs or an ID-to-weight mapping, allocating slots in proportion to weight.

        With 100 slots per shard, the imbalance is at most 1%.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("there must be shards, all of positive weight")
        if not (len(weights) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
            raise ValueError(
                f"n_slots must be a prime from the number of shards to {MAX_SLOTS}"
            )
        preferences = {shard: _preference_order(shard, n_slots) for shard in weights}
        heap = sorted((0.0, shard, 0) for shard in weights)
        owners: list[int | None] = [None] * n_slots
        for _ in range(n_slots):
            _, shard, n_assigned = heap[0]
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
            heapreplace(
                heap, ((n_assigned + 1) / weights[shard], shard, n_assigned + 1)
            )
        return cls(tuple(owners))

    def slot_of(self, keys: Sequence[Column]) -> Column:
        """Return a row's slot. Keys are hashed as strings, so widening their type does not change the slot."""
        return F.pmod(
            F.xxhash64(*(key.cast("string") for key in keys)), F.lit(len(self.owners))
        ).cast("int")

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with `slot` and `shard` columns."""
        query = "SELECT slot, int(owner) AS shard FROM posexplode(split(:owners, ',')) AS owners(slot, owner)"
        return spark.sql(query, args={"owners": ",".join(map(str, self.owners))})


def assign_shards(
    df: DataFrame, keys: Sequence[str], table: ShardTable, output_col: str = "shard"
) -> DataFrame:
    """Add each row's shard as `output_col`, replacing any existing column of that name.

    Rows with equal keys, including nulls, share a shard, so use high-cardinality keys to avoid skew.
    A row's shard does not depend on other rows, and an empty input gives an empty result.
    """
    slots = F.broadcast(table.frame(df.sparkSession))
    sharded = df.join(
        slots, table.slot_of([df[key] for key in keys]) == slots["slot"], "left"
    )
    other_cols = (
        df[f"`{column}`"]
        for column in df.columns
        if column.lower() != output_col.lower()
    )
    return sharded.select(*other_cols, slots["shard"].alias(output_col))


def find_shard_moves(
    df: DataFrame, keys: Sequence[str], old_table: ShardTable, new_table: ShardTable
) -> DataFrame:
    """Return the rows whose shard differs between the two tables, with their `old_shard` and `new_shard`."""
    sharded = assign_shards(
        assign_shards(df, keys, old_table, "old_shard"), keys, new_table, "new_shard"
    )
    return sharded.filter("old_shard <> new_shard")


def write_shards(
    df: DataFrame, keys: Sequence[str], table: ShardTable, path: str
) -> None:
    """Write Parquet to a new `path`, partitioned by shard. Large shards are split across multiple tasks."""
    assign_shards(df, keys, table).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _preference_order(shard: int, n_slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. The table size is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return (
        position % n_slots
        for position in range(offset, offset + stride * n_slots, stride)
    )


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
