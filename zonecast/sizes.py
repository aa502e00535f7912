"""Heuristics that choose a DataFrame's parallelism from its file sizes, without running a job.

Micro-batches and daily changes are often a few kilobytes, where shuffles, sampling and distributed sorts
are pure overhead. The thresholds derive from `spark.sql.autoBroadcastJoinThreshold` and never affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_TINY_INPUT_RATIO = 0.25
# Default Parquet row group size. A file can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    threshold = _broadcast_threshold(df)
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def has_tiny_inputs(df: DataFrame) -> bool:
    """Return whether the total input is so small that Spark would coalesce its shuffles into one task anyway."""
    return _input_bytes(df) <= _TINY_INPUT_RATIO * _broadcast_threshold(df)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a scan of tiny files to one partition, so Spark can group, sort and join it without a shuffle."""
    return df.coalesce(1) if has_tiny_inputs(df) else df


def repartition_if_underpartitioned(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` ahead of expensive processing, if its file layout would leave most cores idle.

    Tables with at least one file or full row group per two cores are never shuffled, nor are tiny tables.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        2 * _input_bytes(df) >= n_cores * _ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) >= n_cores
    )
    return (
        df if has_enough_splits or has_tiny_inputs(df) else df.repartition(n_cores, key)
    )


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
