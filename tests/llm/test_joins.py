from __future__ import annotations

import pytest

from tests.llm.corpus import create_documents_df
from tests.support import frame, collect_sorted_rows
from zonecast.llm import joins
from zonecast.llm.key_filter import split_by_keys


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")

    candidate_df, unmatched_df = split_by_keys(
        spark.range(200_000), lookup_df, ["id"], n_keys=20_000
    )

    candidate_keys, unmatched_keys = (
        [key for (key,) in collect_sorted_rows(df)]
        for df in (candidate_df, unmatched_df)
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(200_000))
    assert all(key % 10 for key in unmatched_keys)
    assert len(candidate_keys) < 20_000 + 0.01 * 180_000


def test_empty_key_filter_matches_no_rows(spark):
    candidate_df, unmatched_df = split_by_keys(
        spark.range(3), spark.range(0), ["id"], n_keys=0
    )

    assert (collect_sorted_rows(candidate_df), collect_sorted_rows(unmatched_df)) == (
        [],
        [(0,), (1,), (2,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("broadcast_rows", "max_keys"), [(100, 100), (0, 100), (0, 0)])
def test_lookup_join_matches_standard_join_for_any_lookup_size(
    spark, monkeypatch, how, broadcast_rows, max_keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "MAX_KEYS", max_keys)
    docs = create_documents_df(
        spark,
        [(None, "no id"), (1, None), (1, None), *((i, str(i)) for i in range(40))],
        "place",
    )
    lookup_df = frame(
        spark,
        "doc_id bigint, mark string",
        [(None, "a"), (1, "b"), (1, "c"), (7, None), (99, "d")],
    )

    joined_df = joins.lookup_join_wide_rows(docs, lookup_df, ["doc_id"], "doc_id", how)

    expected_df = docs.join(lookup_df, "doc_id", how)
    assert (joined_df.dtypes, collect_sorted_rows(joined_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
