"""Partition pruning helpers that let jobs read and rewrite only the partitions a batch affects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.sources.tables import Table

# Partition values as strings, such as 2024-02-29. `None` represents the null partition.
Partitions = set[str | None]

_ID_BLOCK_BITS = 20
_ID_BLOCKS = 4096


def collect_partitions(df: DataFrame, partition_col: Column | str) -> Partitions:
    """Collect the distinct partition values. Dates and id blocks have bounded cardinality regardless of row count."""
    values = df.select(partition_col).toDF("value").distinct()
    return {row.value for row in values.selectExpr("string(value) AS value").collect()}


def in_partitions(table: Table, partitions: Partitions) -> Column:
    """Build a predicate that matches the given partitions and can be pushed down to a Parquet scan."""
    column = F.col(table.partition_by)
    data_type = table.types[table.partition_by]
    is_listed = column.isin(
        [F.lit(value).cast(data_type) for value in sorted(partitions - {None})]
    )
    return is_listed | column.isNull() if None in partitions else is_listed


def id_block_partition(row_id: Column | str) -> Column:
    """Map an id to its partition. Blocks of about a million ids go round-robin to a fixed number of partitions."""
    return F.pmod(F.shiftright(row_id, _ID_BLOCK_BITS), F.lit(_ID_BLOCKS)).cast("int")
