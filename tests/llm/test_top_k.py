from __future__ import annotations

import math
from random import Random

import pytest

from tests.support import read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import queries, top_k
from zonecast.llm.tables import EMBEDDINGS

SPARSE_SCHEMA = "id bigint, terms array<int>, weights array<bigint>"


def brute_force_top_k(query_vectors, vectors, k):
    rows = []
    for query_id, query in query_vectors.items():
        scores = {
            candidate_id: sum(
                weight * vector.get(term, 0) for term, weight in query.items()
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        }
        top_ids = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:k]
        rows += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def create_sparse_df(spark, vectors):
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, SPARSE_SCHEMA)


def test_sample_nearest_neighbors_match_brute_force(spark):
    rows = read_input(get_sample_dir("sf0.01"), EMBEDDINGS)
    vectors = {
        vec_id: {term: math.floor(64 * x) for term, x in enumerate(vector)}
        for vec_id, vector in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }

    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, get_sample_dir("sf0.01"))
    ) == brute_force_top_k(query_vectors, vectors, 20)


@pytest.mark.parametrize(("k", "least_weight"), [(1, -3), (7, 1), (500, -3)])
def test_sharded_sparse_search_with_ties_matches_brute_force(spark, k, least_weight):
    rng = Random(k)
    vectors = {
        vec_id: {
            int(rng.paretovariate(0.7)) % 60: rng.randint(least_weight, 3)
            for _ in range(rng.randrange(9))
        }
        for vec_id in range(-50, 250)
    }
    vectors |= {vec_id: vectors[1] for vec_id in range(300, 450)}
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }

    neighbors_df = top_k.top_k(
        create_sparse_df(spark, query_vectors),
        create_sparse_df(spark, vectors),
        k,
        shard_rows=120,
        block_queries=20,
    )

    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(
        query_vectors, vectors, k
    )


def test_candidates_are_pruned_before_probing_low_weight_terms(spark, monkeypatch):
    vectors = {
        vec_id: {0: 1, 1: 1} | ({2: 100 + vec_id} if vec_id % 100 == 0 else {})
        for vec_id in range(1000)
    }
    shard = top_k._Shard(create_sparse_df(spark, vectors).toArrow())
    probe_sizes = []
    original_probe = top_k._Postings.probe
    monkeypatch.setattr(
        top_k._Postings,
        "probe",
        lambda self, rows: probe_sizes.append(len(rows)) or original_probe(self, rows),
    )

    ids, scores = shard.search([0, 1, 2], [1, 1, 1], k=2, barred=900)

    assert (ids.tolist(), scores.tolist()) == ([800, 700], [902, 802])
    assert probe_sizes[-2:] == [2, 2]


def test_ignores_invalid_and_duplicate_vectors(spark):
    valid_rows = [(1, [1.0, -0.01]), (1, [1.0, -0.01]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [(*row, 0, 0) for row in valid_rows + invalid_rows]
    dense_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>, id int, weights int"
    )
    vectors_df = top_k.quantize_vectors(dense_df, "vec_id", "embedding", 64)

    assert collect_sorted_rows(
        top_k.top_k(vectors_df.filter("id = 1"), vectors_df, 5)
    ) == [(1, 1, 2, 2048), (1, 2, 3, 0)]
    assert collect_sorted_rows(
        top_k.top_k(vectors_df.filter("id = 1"), vectors_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 4097)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_sparse_df(spark, {1: {0: 1}})
    empty_df = create_sparse_df(spark, {})

    assert (
        collect_sorted_rows(top_k.top_k(vectors_df, empty_df, 3))
        == collect_sorted_rows(top_k.top_k(empty_df, vectors_df, 3))
        == []
    )
