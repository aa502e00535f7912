"""Lookup joins that minimize shuffling of text columns, and bounded-size sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.key_filter import MAX_KEYS, split_by_keys
from zonecast.relational.skew import salted_join

# Assumes rows under 100 bytes, which keeps a broadcast below 50 MB.
BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized `lookup`, broadcasting it if its row count is small and salting hot keys otherwise.

    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, row_id, how)


def lookup_join_wide_rows(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    row_id: str,
    how: str = "inner",
    weight: str = "1",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but shuffle only candidate matches. Intended for wide, mostly unmatched rows.

    The trade-off is that outer and anti joins scan `rows` twice. If `lookup` exceeds `MAX_KEYS`, all rows are shuffled.
    `weight` is a SQL expression for a lookup row's size in narrow-row equivalents, such as the length of its array.
    `sample` holds the join keys and ids of `rows` in a form that is cheaper to scan for hot keys.
    """
    n_keys, n_weighted_rows = lookup.selectExpr(
        "count(*)", f"coalesce(sum({weight}), 0)"
    ).first()
    if n_weighted_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), on, how)
    sample = rows if sample is None else sample
    if n_keys > MAX_KEYS:
        return salted_join(rows, lookup, on, row_id, how, sample)
    candidates, unmatched = split_by_keys(rows, lookup, on, n_keys)
    joined = salted_join(candidates, lookup, on, row_id, how, sample)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by hashing the `key` column."""
    uniform_hash = F.pmod(F.xxhash64(key), F.lit(1 << 48)) / (1 << 48)
    # Prefilter so the sort input stays close to the sample size, regardless of the partition count.
    return (
        df.filter(uniform_hash < 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash, key)
        .limit(max_rows)
    )
