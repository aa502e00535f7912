"""Test fault tolerance on a cluster, where executors can be lost and nodes share only the checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from zonecast.plans.catalog import QUERIES
from zonecast.scratch import checkpoint_root, materialize, scratch_scope


def lose_all_executor_data(spark):
    """Drop all shuffle outputs and cached blocks to simulate replacing the only executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        jsc.sc().env().blockManager().blockManagerId().host()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def create_cluster_session(checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize(
    "name",
    ["bulletin_rows", "capture_changes", "duplicate_zone_groups", "upsert_forecasts"],
)
def test_result_is_unchanged_after_executor_loss(spark, data_dirs, uncoalesced, name):
    result_df = QUERIES[name](spark, data_dirs["awkward"])
    expected_rows = result_df.collect()

    lose_all_executor_data(spark)

    assert sorted(map(repr, result_df.collect())) == sorted(map(repr, expected_rows))


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        checkpoint_root(create_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(create_cluster_session(None))


def test_intermediate_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(urlparse(file_uri).path)
        assert path.exists()
        assert path.is_relative_to(urlparse(checkpoint_root(spark)).path)

    assert not path.exists()
