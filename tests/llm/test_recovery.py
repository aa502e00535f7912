"""Results must not change when Spark recomputes lost shuffle output."""

from __future__ import annotations

import pytest

from tests.support import get_sample_dir
from tests.test_resilience import lose_all_executor_data
from zonecast.llm import joins, queries


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.secret_spans, queries.packed_pieces]
)
def test_result_is_unchanged_after_executor_loss(
    spark, uncoalesced, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    result_df = query(spark, get_sample_dir("sf0.001"))
    rows_before = result_df.collect()

    lose_all_executor_data(spark)

    assert sorted(result_df.collect()) == sorted(rows_before)
