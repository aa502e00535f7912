from __future__ import annotations

from collections import Counter
from random import Random

from tests.support import frame, sort_rows, collect_sorted_rows
from zonecast.relational.numbering import assign_ids, nulls_last, with_row_number


def test_row_numbers_continue_across_partitions_and_restart_per_group(
    spark, uncoalesced
):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 40 + [None, *"abcdefghij"]), key)
        for key in rng.sample(range(10**6), 3000)
    ]
    group_counts = Counter()
    expected = []
    for group, key in sort_rows(rows):
        group_counts[group] += 1
        expected.append((group, key, group_counts[group]))

    numbered = with_row_number(
        frame(spark, "name string, key bigint", rows), ["key"], "place", by=["name"]
    )

    assert collect_sorted_rows(numbered) == expected


def test_single_group_sort_is_distributed_across_tasks(spark, uncoalesced):
    numbered = with_row_number(
        spark.range(4000).selectExpr("id * 7 % 4000 AS id"), ["id"], "place"
    )

    assert len(numbered.inputFiles()) == 4
    assert numbered.filter("place <> id + 1").isEmpty()


def test_assigned_ids_start_after_offset_and_are_unique_for_ties(spark):
    df = frame(spark, "key bigint", [(2**63 - 1,), (5,), (5,), (None,), (-(2**63),)])

    assert collect_sorted_rows(assign_ids(df, ["key"], "id", 2**40), "id", "key") == [
        (2**40 + i, key) for i, key in enumerate([None, -(2**63), 5, 5, 2**63 - 1], 1)
    ]


def test_nulls_last_sorts_by_code_point_unless_collation_is_set(spark):
    labels = frame(
        spark, "label string", [("UTC-08",), (None,), ("UTC+05:45",), ("UTC-03",)]
    )

    def sort_labels(collation):
        numbered = with_row_number(labels, [nulls_last("label", collation)], "place")
        return [label for _, label in collect_sorted_rows(numbered, "place", "label")]

    assert sort_labels(None) == ["UTC+05:45", "UTC-03", "UTC-08", None]
    assert sort_labels("UNICODE") == ["UTC-03", "UTC-08", "UTC+05:45", None]
