"""Relational helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.session import shuffle_width

_BUCKETS_PER_PARTITION = 32
# Every item is replicated to every bucket, so the bucket count must be capped.
_MAX_BUCKETS = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_col` per key, plus any `extra_aggs` over that key's rows.

    Rows that tie on `order_col` must be exact duplicates. Partial aggregation reduces hot keys before the
    shuffle, and aggregating each column separately lets Spark prune unused columns.
    """
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    return df.groupBy(*keys).agg(
        F.max(order_col).alias(order_col), *latest_values, *extra_aggs
    )


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Return `target` with `rows` upserted by key. Rows that match `deleted` remove their key instead."""
    unchanged = target.join(rows.select(*keys), list(keys), "left_anti")
    upserts = rows if deleted is None else rows.filter(~deleted)
    return upserts.select(target.columns).unionByName(unchanged)


def scalar(df: DataFrame, agg_expr: str) -> Column:
    """Return a global aggregate, such as `max(zone_id)`, as a scalar subquery."""
    return df.selectExpr(agg_expr).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs at least once in `other`."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


def bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals, which unlike subqueries can be pushed down to a Parquet scan."""
    minimum, maximum = df.select(F.min(column), F.max(column)).toArrow().columns
    data_type = df.schema[column].dataType
    return F.lit(minimum[0].as_py()).cast(data_type), F.lit(maximum[0].as_py()).cast(
        data_type
    )


def filter_to_range(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the min/max range of `column` in `other`, so the scan can skip unrelated history."""
    return df.filter(F.col(column).between(*bounds(other, column)))


def select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[Column | str], computed: Mapping[str, Column]
) -> DataFrame:
    """Select `columns` and `computed`, blocking predicate pushdown so later filters reuse the computed values.

    Spark pushes a filter below a projection by inlining its expressions, which re-evaluates an expensive
    one, such as JSON parsing, for every reference. It cannot push such a filter below a generator.
    """
    computed_struct = F.struct(*(value.alias(name) for name, value in computed.items()))
    return df.withColumn("_computed", computed_struct).select(
        *columns, F.inline(F.array("_computed"))
    )


def fan_out(items: DataFrame, recipients: DataFrame, recipient_key: str) -> DataFrame:
    """Cross join `items` with `recipients`, for example to produce one message per mailing and member.

    Recipients are hashed into buckets and each item is replicated to every bucket, so the output is spread
    evenly over all tasks, and neither side is broadcast or has to fit in memory.
    """
    n_partitions = shuffle_width(items.sparkSession)
    n_buckets = min(n_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    replicated_items = items.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    bucketed_recipients = recipients.withColumn(
        "_lane", F.pmod(F.hash(recipient_key), F.lit(n_buckets))
    )
    return (
        bucketed_recipients.repartition(n_partitions, "_lane")
        .join(
            replicated_items.repartition(n_partitions, "_lane").hint("merge"), "_lane"
        )
        .drop("_lane")
    )
