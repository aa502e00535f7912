from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql, get_sample_dir
from zonecast.llm import queries, statements

SQL_BY_QUERY = {
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    assert_same_rows(
        query(spark, get_sample_dir("sf0.001")),
        run_sql(get_sample_dir("sf0.001"), SQL_BY_QUERY[query]),
    )
