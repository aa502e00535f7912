"""Scalable, gapless row numbers and ids.

`row_number` over a global window, such as all members ordered by name, runs in a single task. This module
uses a distributed sort instead, numbers rows within each partition and offsets them by cumulative partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.scratch import materialize
from zonecast.sizes import has_tiny_inputs

SortKeys = Sequence[Column | str]


def nulls_last(column: str, collation: str | None = None) -> Column:
    """Return an ascending, nulls-last string sort key, ordered by code point unless a collation is given."""
    return (
        F.collate(column, collation) if collation else F.col(column)
    ).asc_nulls_last()


def with_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group. Rows that tie on `order_by` go to one task, so ties should be rare.

    The sorted rows are materialized because sorting again would change the partition boundaries and
    invalidate the offsets. This also makes the result cheap to reuse.
    """
    if has_tiny_inputs(df) and not by:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return materialize(
            sorted_df.withColumn(output_col, F.monotonically_increasing_id() + 1)
        )
    position_cols = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    ranked = materialize(df.orderBy(*by, *order_by).withColumns(position_cols))
    # This window sees one row per partition. Without groups, a dummy key avoids the unpartitioned window warning.
    cumulative_window = Window.partitionBy(*by or [F.isnull("_part")]).orderBy("_part")
    keys = ["_part", *by]
    offsets = (
        ranked.groupBy(keys)
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .withColumn(
            "_offset", F.sum("_size").over(cumulative_window) - F.col("_last_row")
        )
        .selectExpr(*(f"{key} AS _of_{key}" for key in keys), "_offset")
    )
    # Without groups there is one offset per partition. With groups, Spark needs size statistics to plan the join.
    offsets = materialize(offsets) if by else F.broadcast(offsets)
    return (
        ranked.join(
            offsets, F.expr(" AND ".join(f"{key} <=> _of_{key}" for key in keys))
        )
        .withColumn(output_col, F.expr("_row + _offset"))
        .drop(*position_cols, *offsets.columns)
    )


def assign_ids(
    df: DataFrame, order_by: SortKeys, id_column: str, last_id: Column | int
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting at `last_id` + 1."""
    return with_row_number(df, order_by, id_column).withColumn(
        id_column, F.col(id_column) + last_id
    )
