from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from zonecast.sizes import repartition_if_underpartitioned


@pytest.fixture
def scan_of(spark, tmp_path, monkeypatch):
    """Return a factory for a scan of 1,000 IDs in `n_files` Parquet files, with default parallelism patched to 8."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)

    def create_scan(n_files):
        spark.range(1000, numPartitions=n_files).write.parquet(str(tmp_path / "ids"))
        return spark.read.parquet(str(tmp_path / "ids"))

    return create_scan


def test_single_file_is_repartitioned_across_all_cores(scan_of, nothing_is_small):
    repartitioned_df = repartition_if_underpartitioned(scan_of(1), "id")

    ids, partition_ids = zip(
        *collect_sorted_rows(
            repartitioned_df.select("id", F.spark_partition_id().alias("task"))
        )
    )
    assert (list(ids), set(partition_ids)) == (list(range(1000)), set(range(8)))


def test_table_with_enough_files_is_not_repartitioned(scan_of, nothing_is_small):
    df = scan_of(4)

    assert repartition_if_underpartitioned(df, "id") is df


def test_small_file_is_not_repartitioned(scan_of):
    df = scan_of(1)

    assert repartition_if_underpartitioned(df, "id") is df
