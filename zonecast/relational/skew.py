"""Hot key detection and salted joins for skewed data.

Adaptive query execution also splits skewed joins, but it relies on compressed size, and rows with the same key
compress so well that it can miss the skew. Joins known to have hot keys are therefore salted explicitly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.scratch import memoize_in_scope
from zonecast.session import shuffle_width
from zonecast.sizes import has_tiny_inputs, is_broadcastable

# A key is hot if it has about a quarter of a shuffle partition's rows. A key that would fill a
# partition is expected to be sampled 32 times, and falls below 8 once in ten million runs.
_SAMPLES_PER_PARTITION = 32
_HOT_KEY_SAMPLE_THRESHOLD = 8
# Caps the sample collected to the driver, and therefore the number of hot keys.
_MAX_SAMPLES = 100_000

# Each salt gets a small fraction of a partition's rows, so load stays even when salts hash to the same partition.
_SAMPLES_PER_SALT = 2
_MAX_SALTS = 4096


@dataclass(frozen=True)
class HotKeys:
    """A hot key predicate, the sorted positions of the sampled hot rows, and the hottest key's sample count."""

    is_hot: Column
    places: list[float]
    most_draws: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], position: Column
) -> HotKeys | None:
    """Detect hot keys, including null, by sampling. `position` is a numeric column that distinguishes a key's rows.

    Taking the lowest hash in each of a fixed number of buckets gives a uniform sample in one pass, without knowing
    the row count. Keys are identified by hash, so a key that collides with a hot key is harmlessly treated as hot.
    Each DataFrame is sampled once per job for the same keys. Tiny inputs are not sampled.
    """
    if has_tiny_inputs(df):
        return None
    projected = df.select(*keys, position.alias("_place"))
    return memoize_in_scope(
        (*keys, projected.semanticHash()), lambda: _sample_hot_keys(projected, keys)
    )


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    n_samples = min(
        shuffle_width(df.sparkSession) * _SAMPLES_PER_PARTITION, _MAX_SAMPLES
    )
    # Equal values of different types hash differently, and the predicate must agree on both sides of a join.
    typed_keys = (
        f"try_cast({name} AS {data_type})"
        for name, data_type in df.select(*keys).dtypes
    )
    key_hash = f"xxhash64({', '.join(typed_keys) or 0})"
    samples = (
        df.select(F.expr(key_hash).alias("key"), F.col("_place").alias("place"))
        .filter("place IS NOT NULL")
        .selectExpr("key", "double(place) AS place", "xxhash64(key, place) AS draw")
        .groupBy(F.expr(f"pmod(draw, {n_samples})"))
        .agg(F.expr("min_by(key, draw) AS key"), F.expr("min_by(place, draw) AS place"))
        .collect()
    )
    hot_counts = {
        key: n
        for key, n in Counter(row.key for row in samples).items()
        if n >= _HOT_KEY_SAMPLE_THRESHOLD
    }
    if not hot_counts:
        return None
    is_hot = F.expr(f"{key_hash} IN ({', '.join(map(str, sorted(hot_counts)))})")
    return HotKeys(
        is_hot,
        sorted({row.place for row in samples if row.key in hot_counts}),
        max(hot_counts.values()),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key. Supports inner, left, semi and anti joins.

    A small lookup is broadcast to avoid shuffling `rows`. Otherwise rows with hot keys are
    salted by `row_id`, and only the lookup rows for those keys are replicated.
    `sample` is a cheaper DataFrame for detecting hot keys. It affects work distribution, never the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(rows if sample is None else sample, keys, F.col(row_id))
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    n_salts = min(hot_keys.most_draws // _SAMPLES_PER_SALT, _MAX_SALTS)
    salts_per_key = F.when(hot_keys.is_hot, n_salts).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), salts_per_key).cast("int")
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    if how == "inner":
        # Spark may broadcast `rows` instead, and then the task that exploded a key's salts would get all its matches.
        salted_lookup = salted_lookup.repartition(
            shuffle_width(rows.sparkSession), *keys, "_salt"
        )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
