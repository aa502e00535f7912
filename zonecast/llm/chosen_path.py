"""Candidate generation with Chosen Path similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run buckets the sets by one sampled shingle. Small buckets are searched by brute force on the sets' sketches.
Large buckets are split on each of 1/threshold further sampled shingles on average, so a pair at the threshold
shares one child bucket in expectation while less similar pairs are separated. A bucket whose members are mostly
similar would barely shrink, so it is emitted as a single group.

Spark splits buckets that are too large for one task; the rest are processed locally with the same algorithm. The
output is group membership rather than pairs, so it grows linearly even if one group holds a third of all sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.joins import lookup_join
from zonecast.llm.shingles import (
    component_labels,
    minhash_signatures,
    mix64,
    shingle_hashes,
)
from zonecast.llm.texts import (
    apply_to_texts,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_offsets,
)
from zonecast.relational.keyed import union_all
from zonecast.scratch import materialize

# Sketch length, with one byte per MinHash value.
SKETCH_BYTES = 128
# Probability that the sketch filter rejects a pair at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-6
_BUCKET_SAMPLE_SIZE = 9
_GROUPS_SCHEMA = "group_id bigint, set_id bigint, leader bigint, depth int"


@dataclass(frozen=True)
class PathSearchConfig:
    """Similarity threshold, runs per pass over the texts, and bucket size limits for brute-force and local search."""

    threshold: float = 0.8
    runs_per_pass: int = 24
    small_bucket: int = 64
    task_rows: int = 20_000

    def __post_init__(self) -> None:
        if not 0.3 <= self.threshold <= 1:
            raise ValueError(
                "the threshold must be from 0.3 to 1; sketches cannot tell less similar sets from others"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch bytes for two sets to qualify for exact comparison."""
        return next(
            n
            for n, cdf in enumerate(accumulate(self._agreement_chances()))
            if cdf > _SKETCH_MISS_PROBABILITY
        )

    def miss_rate(self, members_by_depth: Mapping[int, int]) -> float:
        """Estimate one pass's false negative rate for pairs at the threshold, given the depths of its groups.

        The buckets shared by such a pair form a branching process. The pair is missed if it goes extinct in every run.
        """
        members_by_depth = members_by_depth or {1: 1}
        match_pmf = self._agreement_chances()
        match_rates = np.arange(SKETCH_BYTES + 1) / SKETCH_BYTES
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_extinct = np.zeros_like(match_rates)
        expected_misses = 0.0
        for depth in range(1, max(members_by_depth) + 1):
            p_miss = (1 - self.threshold * (1 - p_extinct)) ** self.runs_per_pass
            expected_misses += members_by_depth.get(depth, 0) * float(
                match_pmf @ p_miss
            )
            p_child_extinct = 1 - match_rates * (1 - p_extinct)
            p_extinct = p_child_extinct**n_children * (
                1 - p_extra_child * (1 - p_child_extinct)
            )
        return _SKETCH_MISS_PROBABILITY + (
            1 - _SKETCH_MISS_PROBABILITY
        ) * expected_misses / sum(members_by_depth.values())

    def _agreement_chances(self) -> np.ndarray:
        size, p = SKETCH_BYTES, self.threshold
        return np.array(
            [
                math.comb(size, n) * p**n * (1.0 - p) ** (size - n)
                for n in range(size + 1)
            ]
        )


def compute_sketch(
    text: Column | str, n_words: int, config: PathSearchConfig, seed: int
) -> Column:
    """Return a struct column with each text's `n_shingles`, `sketch` and `roots` (its initial bucket in each run)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, n_words)
        signatures = minhash_signatures(
            hashes, offsets, SKETCH_BYTES + config.runs_per_pass, seed
        )
        row_offsets = np.arange(len(texts) + 1)
        fields = {
            "n_shingles": pa.array(np.diff(offsets)),
            "sketch": to_binary_array(
                signatures[:, :SKETCH_BYTES].astype(np.uint8).ravel(),
                row_offsets * SKETCH_BYTES,
            ),
            "roots": to_list_array(
                signatures[:, SKETCH_BYTES:].astype(np.int64).ravel(),
                row_offsets * config.runs_per_pass,
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return apply_to_texts(
        text,
        lambda: sketch_batch,
        "n_shingles bigint, sketch binary, roots array<bigint>",
    )


def find_candidate_groups(sets: DataFrame, config: PathSearchConfig) -> DataFrame:
    """Run one search pass over materialized `sets` (`set_id`, `sketch`, `roots`), processing all runs together.

    Each output row maps a `set_id` to a `group_id`, with the group's minimum id (`leader`) and search `depth`.
    """
    sketches = sets.select("set_id", "sketch")
    paths = sets.select("set_id", F.explode("roots").alias("bucket"))
    group_dfs = []
    for depth in count(1):
        sizes = materialize(
            paths.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        fits_in_task = F.col("size") <= config.task_rows
        n_local_rows, n_oversized = sizes.agg(
            F.sum(F.when(fits_in_task, F.col("size"))), F.count_if(~fits_in_task)
        ).first()
        local = lookup_join(
            paths, sizes.filter(fits_in_task).select("bucket"), "bucket", "set_id"
        ).join(sketches, "set_id")
        group_dfs.append(
            materialize(
                _search_buckets_locally(local, n_local_rows or 0, depth, config)
            )
        )
        if not n_oversized:
            return union_all(group_dfs)
        oversized = lookup_join(
            paths, sizes.filter(~fits_in_task).select("bucket"), "bucket", "set_id"
        ).join(sketches, "set_id")
        classified = _with_bucket_similarity(materialize(oversized), config)
        group_dfs.append(
            classified.filter("is_alike").selectExpr(
                "bucket AS group_id", "set_id", "leader", f"{depth} AS depth"
            )
        )
        paths = materialize(
            _split_buckets_distributed(classified.filter("NOT is_alike"), config)
        )


def _with_bucket_similarity(members: DataFrame, config: PathSearchConfig) -> DataFrame:
    """Add each bucket's `leader` and an `is_alike` flag estimated from a hash-based sample of its members."""
    samples = {
        f"witness_{n}": F.min_by("sketch", F.xxhash64(F.lit(n), "bucket", "set_id"))
        for n in range(_BUCKET_SAMPLE_SIZE)
    }
    matches_sql = " + ".join(
        f"size(filter(sequence(1, {SKETCH_BYTES}), at -> substring({a}, at, 1) = substring({b}, at, 1)))"
        for a, b in pairwise(samples)
    )
    bucket_stats = (
        members.groupBy("bucket")
        .agg(
            F.min("set_id").alias("leader"),
            *(value.alias(name) for name, value in samples.items()),
        )
        .selectExpr(
            "bucket",
            "leader",
            f"({matches_sql}) / {_BUCKET_SAMPLE_SIZE - 1} >= {config.min_agreement} AS is_alike",
        )
    )
    return lookup_join(members, materialize(bucket_stats), "bucket", "set_id")


def _split_buckets_distributed(
    members: DataFrame, config: PathSearchConfig
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, buckets, sketches = _unpack_batch(batch)
            rows, child_buckets = _split_buckets(
                sketches, np.arange(len(ids)), buckets, config.threshold
            )
            yield pa.record_batch({"set_id": ids[rows], "bucket": child_buckets})

    return members.select("set_id", "bucket", "sketch").mapInArrow(
        split_batches, "set_id bigint, bucket bigint"
    )


def _search_buckets_locally(
    members: DataFrame, n_rows: int, depth: int, config: PathSearchConfig
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.combine_chunks().to_batches()
        return pa.concat_tables(_traverse_buckets(*_unpack_batch(batch), depth, config))

    n_shards = n_rows // config.task_rows + 1
    shards = members.withColumn("lane", F.pmod("bucket", F.lit(n_shards))).groupBy(
        "lane"
    )
    return shards.applyInArrow(search_shard, _GROUPS_SCHEMA)


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, SKETCH_BYTES)
    return batch["set_id"].to_numpy(), batch["bucket"].to_numpy(), sketches


def _traverse_buckets(
    ids: np.ndarray,
    buckets: np.ndarray,
    sketches: np.ndarray,
    depth: int,
    config: PathSearchConfig,
) -> Iterator[pa.Table]:
    """Traverse the buckets breadth-first, yielding the candidate groups found at each level."""
    rows = np.arange(len(ids))
    min_agreement = config.min_agreement
    while len(rows):
        order = np.lexsort((mix64(ids[rows] ^ buckets), buckets))
        rows, buckets = rows[order], buckets[order]
        offsets = run_offsets(buckets)
        sizes = np.diff(offsets)
        is_small = np.repeat(sizes <= config.small_bucket, sizes)
        labels = _cluster_brute_force(
            sketches[rows[is_small]], buckets[is_small], min_agreement
        )
        yield _build_groups(ids[rows[is_small]], labels, depth)

        # Members are randomly ordered within a bucket, so adjacent rows are an unbiased sample of its pairs.
        next_matches = _count_sketch_matches(sketches, rows, np.roll(rows, -1))
        next_matches[offsets[1:] - 1] = 0
        is_similar = (
            np.repeat(
                np.add.reduceat(next_matches, offsets[:-1])
                >= min_agreement * (sizes - 1),
                sizes,
            )
            & ~is_small
        )
        yield _build_groups(ids[rows[is_similar]], buckets[is_similar], depth)

        needs_split = ~(is_small | is_similar)
        rows, buckets = _split_buckets(
            sketches, rows[needs_split], buckets[needs_split], config.threshold
        )
        depth += 1


def _split_buckets(
    sketches: np.ndarray, rows: np.ndarray, buckets: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the next level's row indices and buckets. Sampling is seeded by bucket id to be consistent across tasks."""
    n_samples = np.floor(1 / threshold + mix64(buckets) / 2.0**64)
    parents, sample_indices = np.nonzero(
        np.arange(math.ceil(1 / threshold)) < n_samples[:, None]
    )
    sample_hashes = mix64(mix64(buckets[parents]) + sample_indices.astype(np.uint64))
    tokens = sketches[rows[parents], sample_hashes % np.uint64(SKETCH_BYTES)]
    return rows[parents], mix64(sample_hashes + tokens).astype(np.int64)


def _count_sketch_matches(
    sketches: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    return np.count_nonzero(sketches[a] == sketches[b], axis=1)


def _cluster_brute_force(
    sketches: np.ndarray, buckets: np.ndarray, min_agreement: int
) -> np.ndarray:
    """Compare all pairs within each bucket and return connected component labels. `buckets` must be sorted."""
    left = np.arange(len(buckets))
    edges = [np.empty((2, 0), np.int64)]
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        if not len(left):
            return component_labels(len(buckets), *np.hstack(edges))
        matched = left[
            _count_sketch_matches(sketches, left, left + offset) >= min_agreement
        ]
        edges.append(np.stack([matched, matched + offset]))


def _build_groups(ids: np.ndarray, labels: np.ndarray, depth: int) -> pa.Table:
    """Group sets by label, dropping singletons. `group_id` is a hash of the member ids, so it is stable across runs."""
    order = np.lexsort((ids, labels))
    ids = ids[order]
    offsets = run_offsets(labels[order])
    sizes = np.diff(offsets)
    members = {
        "group_id": np.repeat(
            np.add.reduceat(mix64(ids), offsets[:-1]).astype(np.int64), sizes
        ),
        "set_id": ids,
        "leader": np.repeat(ids[offsets[:-1]], sizes),
        "depth": np.full(len(ids), depth, np.int32),
    }
    return pa.table(members).filter(pa.array(np.repeat(sizes > 1, sizes)))
