"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A task searches one
(shard, block) pair at a time, and the per-shard top-k results are then merged. Vectors are sparse, with signed
integer weights, so the same search supports both term impact scores and quantized embeddings.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from zonecast.llm.texts import flatten_lists, run_offsets
from zonecast.session import shuffle_width

# Limit on score magnitude, leaving room in int64 for a lower sentinel score that marks excluded rows.
_SCORE_LIMIT = 1 << 61
# Terms found in at least this fraction of a shard's rows are stored densely, so a probe is a direct array lookup.
_DENSE_TERM_FRACTION = 0.25


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors into `id`, `terms` (dimension indices) and `weights`, computed as floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    return df.filter(F.forall(vector, lambda x: F.abs(x) < math.inf)).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, dimension: dimension).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as `query_id`, `rank` (1-based), `id` and `score`.

    Both DataFrames need an integer `id` and equal-length integer arrays `terms` and `weights`. Missing terms
    have zero weight, so vectors may be empty or differ in length. Ties go to the smaller id. Rows with a null
    in any of the three columns are dropped, and rows are deduplicated by id, keeping the maximum (terms, weights).
    The result is empty if either input is empty. Weights that could produce a score of 2**61 raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(math.ceil(candidates.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    shards = _group_by_shard_and_block(
        candidates, shard=_hash_bucket(n_shards), block=_explode_buckets(n_blocks)
    )
    blocks = _group_by_shard_and_block(
        queries, shard=_explode_buckets(n_shards), block=_hash_bucket(n_blocks)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_block(block, _Shard(shard), k, skip_own_id)

    results = blocks.cogroup(shards).applyInArrow(
        search, "query_id bigint, id bigint, score bigint"
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most k rows per query.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return results.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _group_by_shard_and_block(
    vectors: DataFrame, shard: Column, block: Column
) -> GroupedData:
    return (
        vectors.selectExpr("bigint(id) AS id", "terms", "weights")
        .dropna()
        .groupBy("id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
        .select("id", "vector.*", shard.alias("shard"), block.alias("block"))
        # Each (shard, block) group is small but compute-heavy, so AQE must not coalesce partitions by size.
        .repartition(shuffle_width(vectors.sparkSession), "shard", "block")
        .groupBy("shard", "block")
    )


class _Postings:
    """Posting list for one term in a shard. Weights are stored for `rows` only, or densely if the term is common."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> None:
        run_starts = run_offsets(rows)[:-1]
        self.rows = rows[run_starts]
        self.weights = np.add.reduceat(weights, run_starts)
        self.least, self.greatest = int(self.weights.min()), int(self.weights.max())
        self.is_common = len(self.rows) >= _DENSE_TERM_FRACTION * n_rows
        if self.is_common:
            dense_weights = np.zeros(n_rows, np.int64)
            dense_weights[self.rows] = self.weights
            self.rows = slice(None)
            self.weights = dense_weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of the given rows, or zero where it is absent."""
        if self.is_common:
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class _QueryTerm(NamedTuple):
    bound: int
    weight: int
    postings: _Postings


class _Shard:
    """Inverted index over one shard of candidates. Rows are sorted by id so that ties can be broken by row index."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("id")
        self.ids = vectors["id"].to_numpy()
        terms, offsets = flatten_lists(vectors["terms"])
        term_order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(self.ids)), np.diff(offsets))[term_order]
        terms, weights = terms[term_order], flatten_lists(vectors["weights"])[0][
            term_order
        ].astype(np.int64)
        self._postings = {
            int(terms[start]): _Postings(
                rows[start:end], weights[start:end], len(self.ids)
            )
            for start, end in pairwise(run_offsets(terms))
        }

    def search(
        self, terms: list[int], weights: list[int], k: int, barred: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows, excluding the id `barred`."""
        query = self._by_bound(terms, weights)
        # remaining_bounds[i] is an upper bound on what the terms in query[i:] can add to a score.
        remaining_bounds = list(
            accumulate((term.bound for term in reversed(query)), initial=0)
        )[::-1]
        scores = np.zeros(len(self.ids), np.int64)
        if barred is not None:
            scores[self.ids == barred] = -2 * _SCORE_LIMIT

        # A term is essential if a row could reach the threshold using only that term and those with lower bounds.
        threshold, n_essential = -_SCORE_LIMIT, 0
        needs_threshold = len(scores) > k
        while n_essential < len(query) and remaining_bounds[n_essential] >= threshold:
            _, weight, postings = query[n_essential]
            scores[postings.rows] += weight * postings.weights
            n_essential += 1
            if (
                needs_threshold
                and 2 * remaining_bounds[n_essential] <= remaining_bounds[0]
            ):
                threshold = max(
                    threshold, _kth_score_lower_bound(scores, query[n_essential:], k)
                )
                needs_threshold = False

        # Probe the non-essential terms only for rows that can still reach the threshold.
        rows = np.flatnonzero(scores >= threshold - remaining_bounds[n_essential])
        scores = scores[rows]
        for position, (_, weight, postings) in enumerate(
            query[n_essential:], n_essential
        ):
            scores += weight * postings.probe(rows)
            is_competitive = scores >= threshold - remaining_bounds[position + 1]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _by_bound(self, terms: list[int], weights: list[int]) -> list[_QueryTerm]:
        query, max_abs_score = [], 0
        for term, weight in zip(terms, weights, strict=True):
            if weight and (postings := self._postings.get(term)):
                low, high = sorted(
                    (weight * postings.least, weight * postings.greatest)
                )
                query.append(_QueryTerm(max(high, 0), weight, postings))
                max_abs_score += max(high, -low)
        if max_abs_score >= _SCORE_LIMIT:
            raise OverflowError("the weights are too large for exact 64-bit scores")
        return sorted(query, key=lambda term: -term.bound)


def _kth_score_lower_bound(
    partial_scores: np.ndarray, remaining_terms: list[_QueryTerm], k: int
) -> int:
    """Return a lower bound on the k-th best score by fully scoring the rows with the highest partial scores."""
    n_top_rows = min(8 * k, len(partial_scores))
    top_rows = np.argpartition(partial_scores, -n_top_rows)[-n_top_rows:]
    scores = partial_scores[top_rows] + sum(
        term.weight * term.postings.probe(top_rows) for term in remaining_terms
    )
    return int(np.sort(scores)[-k])


def _search_block(
    queries: pa.Table, shard: _Shard, k: int, skip_own_id: bool
) -> pa.Table:
    results = {"query_id": [], "id": [], "score": []}
    for query in queries.to_pylist():
        ids, scores = shard.search(
            query["terms"], query["weights"], k, query["id"] if skip_own_id else None
        )
        results["query_id"] += [query["id"]] * len(ids)
        results["id"] += ids.tolist()
        results["score"] += scores.tolist()
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )
