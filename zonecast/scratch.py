"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonecast.files import Folder, escape_glob
from zonecast.sizes import coalesce_if_tiny


@dataclass(frozen=True)
class _Scope:
    spark: SparkSession
    path: str
    memo: dict[Hashable, Any] = field(default_factory=dict)


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="zonecast-"))
    return context.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up when the active `scratch_scope` (if any) or the application exits."""
    scope = _scope.get()
    parent = (
        scope.path
        if scope
        else Folder(spark, checkpoint_root(spark)).subfolder_until_exit()
    )
    return f"{parent}/step-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage like a checkpoint, but downstream queries also get column pruning and
    accurate size statistics for join planning.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return _read_back(df, path)


def materialize_by_partition(df: DataFrame, partition_col: str) -> Iterator[DataFrame]:
    """Materialize `df` partitioned by an integer column, and return one DataFrame per partition in ascending order."""
    path = scratch_path(df.sparkSession)
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    values = sorted(
        int(name.partition("=")[2])
        for name in Folder(df.sparkSession, path).names_in(".")
        if "=" in name
    )
    return (
        _read_back(df.drop(partition_col), f"{path}/{partition_col}={value}")
        for value in values
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    # A micro-batch has its own session, but downstream steps should run with the job's settings.
    spark = scope.spark if (scope := _scope.get()) else df.sparkSession
    return coalesce_if_tiny(spark.read.schema(df.schema).parquet(escape_glob(path)))


def memoize_in_scope(key: Hashable, compute: Callable[[], Any]) -> Any:
    """Compute a small result and cache it by `key` in the active `scratch_scope`, if any."""
    cache = scope.memo if (scope := _scope.get()) else {}
    if key not in cache:
        cache[key] = compute()
    return cache[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit, so streaming jobs don't fill the disk."""
    with Folder(spark, checkpoint_root(spark)).temporary_subfolder() as path:
        token = _scope.set(_Scope(spark, path))
        try:
            yield
        finally:
            _scope.reset(token)
