"""Running aggregates and lag per group that scale even when one group holds a third of all rows.

A plain window sends a whole group to one task. `with_running_columns` computes the same result in three steps:

1. Take a small uniform sample to find the *hot* groups and the boundaries that split them into ordered *slices*.
2. Add one summary row to each slice of a hot group, aggregating the preceding slices.
3. Apply a regular window per group and slice, then drop the summary rows.

Without hot groups this falls back to a plain window. The input is read once per step, so it must be
deterministic, and should be materialized if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonecast.relational.keyed import union_all
from zonecast.relational.numbering import SortKeys
from zonecast.relational.skew import find_hot_keys


@dataclass(frozen=True)
class RunningAggregate:
    """A window function over `value`, paired with the aggregate that summarizes a slice of ordered rows."""

    value: Column | str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]


def total(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running sum over the preceding rows and, if `inclusive`, the current row."""
    return _cumulative_aggregate(F.sum, value, inclusive)


def running_min(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running minimum over the preceding rows and, if `inclusive`, the current row."""
    return _cumulative_aggregate(F.min, value, inclusive)


def running_max(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running maximum over the preceding rows and, if `inclusive`, the current row."""
    return _cumulative_aggregate(F.max, value, inclusive)


def running_lag(value: Column | str) -> RunningAggregate:
    """Define a lag that returns the previous row's value, or null for a group's first row."""
    return RunningAggregate(
        value, lambda name, window: F.lag(name).over(window), F.max_by
    )


def _cumulative_aggregate(
    agg_func: Callable[[str], Column], value: Column | str, inclusive: bool
) -> RunningAggregate:
    def over(name: str, window: WindowSpec) -> Column:
        return agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )

    return RunningAggregate(value, over, lambda name, _: agg_func(name))


def with_running_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortKeys,
    sample: DataFrame | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggs`, partitioned on `by` and sorted on `order_by` (ascending, nulls first).

    Groups are sliced on the first `order_by` key, which must be numeric with few ties within a group.
    `sample` is a cheaper DataFrame for detecting hot groups. It affects work distribution, never the result.
    """
    rows = df.withColumns({name: _as_column(agg.value) for name, agg in aggs.items()})
    position = _as_column(order_by[0])
    hot_keys = find_hot_keys(df if sample is None else sample, by, position)
    if hot_keys is None:
        return _with_window_columns(
            rows, Window.partitionBy(*by).orderBy(*order_by), aggs
        )

    # Rows outside hot groups get a null `_place`, so they all fall in the null slice.
    bucketizer = Bucketizer(
        splits=[-inf, *hot_keys.places, inf], inputCol="_place", outputCol="_slice"
    )
    rows = bucketizer.transform(
        rows.withColumn(
            "_place", F.when(hot_keys.is_hot, F.coalesce(position, F.lit(-inf)))
        )
    )
    # Clear the column metadata, which lists every slice and would be copied into every node of the plan.
    rows = rows.withMetadata("_slice", {}).withColumn("_is_row", F.lit(True))

    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        rows.filter(hot_keys.is_hot)
        .groupBy(*by, "_slice")
        .agg(
            *(
                agg.summary(name, F.struct(*order_by)).alias(name)
                for name, agg in aggs.items()
            )
        )
        .withColumns(
            {
                name: agg.summary(name, F.col("_slice")).over(preceding_slices)
                for name, agg in aggs.items()
            }
        )
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy("_is_row", *order_by)
    return (
        _with_window_columns(union_all([rows, summaries]), slice_window, aggs)
        .filter("_is_row")
        .drop("_place", "_slice", "_is_row")
    )


def _with_window_columns(
    rows: DataFrame, window: WindowSpec, aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(name, window) for name, agg in aggs.items()}
    )


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
