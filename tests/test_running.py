from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import frame, sort_rows, collect_sorted_rows
from zonecast.relational.running import (
    running_max,
    running_min,
    running_lag,
    with_running_columns,
    total,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small")

SCHEMA = "name string, seq bigint, value bigint"


def generate_skewed_rows(hot_keys):
    """Generate skewed rows, including null sort keys and adjacent ones above 2^53 that collide as doubles."""
    rng = Random(2)
    sort_keys = [
        *rng.sample(range(-(10**6), 10**6), 2000),
        *range(2**62, 2**62 + 300),
        -(2**63),
        2**63 - 1,
    ]
    names = [*hot_keys * 400, *map(str, range(800))]
    rows = [
        (rng.choice(names), seq, rng.choice([None, *range(-9, 9), seq % 1000]))
        for seq in sort_keys
    ]
    return rows + [(name, None, 7) for name in ("hot", None, "1")]


def compute_expected_running_values(rows):
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        preceding_values, lag_value = [], None
        for name, seq, value in group:
            values = preceding_values if value is None else [*preceding_values, value]
            running_sum = sum(values) if values else None
            yield name, seq, value, running_sum, min(
                preceding_values, default=None
            ), max(values, default=None), lag_value
            preceding_values, lag_value = values, value


def with_running_aggregates(df, sample_df=None):
    columns = {
        "sum": total("value"),
        "low": running_min("value", False),
        "high": running_max("value"),
        "old": running_lag("value"),
    }
    return with_running_columns(df, ["name"], ["seq"], sample_df, **columns)


@pytest.mark.parametrize("hot_names", [[], ["hot"], ["hot", None]])
def test_running_aggregates_match_reference_implementation(spark, hot_names):
    rows = generate_skewed_rows(hot_names)

    assert collect_sorted_rows(
        with_running_aggregates(frame(spark, SCHEMA, rows))
    ) == list(compute_expected_running_values(rows))


def test_unrepresentative_sample_does_not_affect_result(spark):
    rows = generate_skewed_rows(["hot"])
    sample_df = spark.range(-(10**6), 10**6, 1000).selectExpr(
        "'1' AS name", "id AS seq"
    )

    assert collect_sorted_rows(
        with_running_aggregates(frame(spark, SCHEMA, rows), sample_df)
    ) == list(compute_expected_running_values(rows))


def test_hot_key_is_distributed_across_partitions(spark, uncoalesced):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS seq")
    result_df = with_running_columns(
        df, ["key"], ["seq"], before=running_lag("seq")
    ).withColumn("task", F.spark_partition_id())

    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            result_df.filter("key = -1 AND before = seq - 3").groupBy("task").count()
        )
    ]

    assert sum(partition_sizes) == 9_999
    assert max(partition_sizes) < 5_000
