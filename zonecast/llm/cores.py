"""Find the core of a large near-duplicate group: the members guaranteed to be pairwise similar.

Jaccard distance satisfies the triangle inequality, so two sets within half the maximum distance of a centroid are
within the maximum distance of each other. One comparison per member therefore resolves every pair in the core.

The centroid consists of the shingles present in a majority of sampled members. It excludes each member's own edits,
so it is about half as far from the members as they are from each other. A poor centroid shrinks the core but never
causes false positives.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.joins import lookup_join, lookup_join_wide_rows
from zonecast.llm.shingles import shingle_hashes
from zonecast.llm.texts import Batches, flatten_lists, map_text_batches
from zonecast.scratch import materialize

_CENTROID_SAMPLE_SIZE = 15


def find_core_members(members: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Return the rows of materialized `members` that belong to their group's core, without the `text` column.

    Each member must have a unique `set_id`, a non-null `text`, and a `leader` identifying its group.
    """
    min_similarity = (1 + threshold) / 2
    schema = members.drop("text").schema

    def filter_near_centroid(batches: Batches) -> Batches:
        for batch in batches:
            centroids, offsets = flatten_lists(batch["centre"])
            similarity = map(
                _jaccard,
                _build_shingle_sets(batch["text"], n_words),
                np.split(centroids, offsets[1:-1]),
            )
            yield batch.select(schema.names).filter(
                np.fromiter(similarity, float) > min_similarity
            )

    centroids = materialize(_estimate_centroids(members, n_words))
    with_centroids = lookup_join_wide_rows(
        members, centroids, ["leader"], "set_id", weight="1 + size(centre) / 12"
    )
    return map_text_batches(with_centroids, filter_near_centroid, schema)


def _estimate_centroids(members: DataFrame, n_words: int) -> DataFrame:
    """Estimate the centroid (`centre`) for each `leader` from a hash-based sample of its members."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        sets = _build_shingle_sets(sample["text"].combine_chunks(), n_words)
        shingles, doc_freq = np.unique(np.concatenate(sets), return_counts=True)
        return pa.table(
            {
                "leader": sample["leader"][:1],
                "centre": [shingles[2 * doc_freq > len(sets)]],
            }
        )

    sample_expr = F.array(
        *(
            F.min_by("set_id", F.xxhash64(F.lit(n), "set_id"))
            for n in range(_CENTROID_SAMPLE_SIZE)
        )
    )
    sampled_ids = (
        members.groupBy("leader")
        .agg(sample_expr.alias("ids"))
        .select(F.explode("ids").alias("set_id"))
    )
    sampled_members = lookup_join(
        members, materialize(sampled_ids), "set_id", "set_id", "left_semi"
    )
    return sampled_members.groupBy("leader").applyInArrow(
        compute_centroid, "leader bigint, centre array<bigint>"
    )


def _build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    hashes, offsets = shingle_hashes(texts, n_words)
    return [
        np.unique(hashes[start:end].view(np.int64)) for start, end in pairwise(offsets)
    ]


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    n_shared = len(np.intersect1d(a, b, assume_unique=True))
    return n_shared / (len(a) + len(b) - n_shared)
