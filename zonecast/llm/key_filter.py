"""A bounded-size Bloom filter over a DataFrame's join keys, built and probed in SQL.

Spark injects runtime Bloom filters into some joins, but only to drop rows. Outer and anti joins must retain
unmatched rows, and this filter lets those rows bypass the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.scratch import materialize

# Each block is one Spark bitmap, so the broadcast is at most 32 MB.
_BLOCK_BITS = 32_768
_MAX_BLOCKS = 8192
_BITS_PER_KEY = 16
_NUM_HASHES = 3
# The false positive rate is about 30% at this limit, and about 0.5% for up to 16 million keys.
MAX_KEYS = 100_000_000


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against the `n_keys` keys of `lookup`.

    Each row appears in exactly one output, and neither output is shuffled. `rows` must be deterministic across reads.
    """
    n_blocks = min(math.ceil(max(n_keys, 1) * _BITS_PER_KEY / _BLOCK_BITS), _MAX_BLOCKS)
    # Cast to the key types of `rows`, since equal values of different types hash differently.
    key_hash = F.xxhash64(
        *(
            F.col(name).try_cast(data_type)
            for name, data_type in rows.select(*keys).dtypes
        )
    )
    block = F.pmod(key_hash, F.lit(n_blocks)).alias("_block")
    bit_positions = [
        F.pmod(F.xxhash64(key_hash, F.lit(seed)), F.lit(_BLOCK_BITS))
        for seed in range(_NUM_HASHES)
    ]
    blocks = materialize(
        lookup.select(block, F.explode(F.array(*bit_positions)).alias("place"))
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("place").alias("_bitmap"))
    )
    probed = rows.select("*", block).join(F.broadcast(blocks), "_block", "left")
    might_contain = sum(
        _get_bit("_bitmap", position.cast("int")) for position in bit_positions
    ).eqNullSafe(_NUM_HASHES)
    return probed.filter(might_contain).drop(*blocks.columns), probed.filter(
        ~might_contain
    ).drop(*blocks.columns)


def _get_bit(bitmap_col: str, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(position, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, position % 8)
