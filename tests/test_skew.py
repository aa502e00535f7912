from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from zonecast.relational import skew
from zonecast.relational.keyed import fan_out
from zonecast.relational.skew import find_hot_keys, salted_join
from zonecast.scratch import scratch_scope

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 900 END AS key", "id"
    )


def get_partition_fractions(df):
    counts = [n for _, n in collect_sorted_rows(df.groupBy("task").count())]
    return [n / sum(counts) for n in counts]


def test_detects_hot_keys_and_ignores_uniform_keys(spark):
    hot_keys = find_hot_keys(create_skewed_df(spark), ["key"], F.col("id"))

    assert collect_sorted_rows(
        create_skewed_df(spark).filter(hot_keys.is_hot).select("key").distinct()
    ) == [(None,), (0,)]
    assert find_hot_keys(create_skewed_df(spark), ["id"], F.col("id")) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_different_key_types(spark, how):
    lookup_df = spark.range(1000).selectExpr("int(id % 500) AS key", "id AS value")

    joined_df = salted_join(create_skewed_df(spark), lookup_df, "key", "id", how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        create_skewed_df(spark).join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, uncoalesced):
    joined_df = salted_join(
        create_skewed_df(spark), spark.range(900).toDF("key"), "key", "id"
    )

    assert (
        max(
            get_partition_fractions(
                joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
            )
        )
        < 0.6
    )


def test_salted_join_distributes_hot_key_when_skewed_side_is_broadcast(spark):
    joined_df = salted_join(
        F.broadcast(create_skewed_df(spark)), spark.range(900).toDF("key"), "key", "id"
    )

    assert (
        max(
            get_partition_fractions(
                joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
            )
        )
        < 0.6
    )


def test_salted_join_samples_input_once_per_job_and_skips_sampling_for_small_lookup(
    spark, setting, monkeypatch
):
    sampled_keys = []
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(900).toDF("key")
    monkeypatch.setattr(
        skew, "_sample_hot_keys", lambda df, keys: sampled_keys.append(keys)
    )

    with scratch_scope(spark):
        for how in ("inner", "left"):
            salted_join(skewed_df, lookup_df, "key", "id", how)
    setting("spark.sql.autoBroadcastJoinThreshold", "1m")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id")

    assert sampled_keys == [["key"]]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )


def test_fan_out_distributes_single_item_across_partitions(spark):
    pairs_df = fan_out(spark.range(1).toDF("item"), spark.range(4000), "id")

    assert collect_sorted_rows(pairs_df, "item", "id") == [
        (0, member) for member in range(4000)
    ]
    assert (
        max(
            get_partition_fractions(pairs_df.withColumn("task", F.spark_partition_id()))
        )
        < 0.4
    )
