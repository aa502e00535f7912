"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. Deduplicate identical texts into one shingle set, identified by the minimum `doc_id`.
2. Generate candidate groups with Chosen Path search, repeating passes until the target recall is reached.
3. Compare group members exactly. Each set is assigned to a logical partition (`home`), keyed by the minimum leader
   of its groups, and to one bounded-size block within it. Each task compares two blocks, so a pair is counted once
   regardless of how many runs found it, and very large groups are distributed across the cluster. Tasks emit counts
   and a spanning forest rather than individual pairs.
4. Use the forest's connected components as the duplicate classes.

Only the nearest-neighbour search requires every comparison within a very large group. `count_links` and
`deduplicate_by_class` skip comparisons whose result is already known or irrelevant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.chosen_path import (
    PathSearchConfig,
    find_candidate_groups,
    compute_sketch,
)
from zonecast.llm.cores import find_core_members
from zonecast.llm.joins import lookup_join, lookup_join_wide_rows
from zonecast.llm.shingles import component_labels, jaccard_matrix, shingle_hashes
from zonecast.relational.components import connected_components
from zonecast.relational.keyed import union_all
from zonecast.scratch import materialize
from zonecast.session import shuffle_width

_COMPARISON_SCHEMA = (
    "set_id bigint, n_links bigint, anchor bigint, closest_id bigint, similarity double"
)
# Above this many blocks per `home` partition, a pruning pass is cheaper than comparing all block pairs.
_SMALL_GROUP_MAX_BLOCKS = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Words per shingle, search settings, target recall for pairs at the threshold, and block size limits."""

    n_words: int = 5
    search: PathSearchConfig = PathSearchConfig()
    target_recall: float = 0.999
    block_sets: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.target_recall < 1:
            raise ValueError(
                "n_words must be positive, and target_recall between 0 and 1"
            )


def jaccard_join(
    docs: DataFrame, plan: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links`, `set_id`, `closest_id`, `similarity` and `n_rows` for each document.

    `n_links` counts the other documents whose similarity meets the threshold, and `class_id` is the minimum id in the
    connected component. `set_id` is the minimum id with identical text. `closest_id` is the most similar linked set,
    with ties broken by lowest id. Both it and `similarity` are null if there is no linked set.

    Tokenization splits on ASCII whitespace and preserves case. A text shorter than a shingle becomes a single shingle,
    so null, empty and blank texts form one class. Long texts are not truncated. The `n_rows` rows sharing an id are
    treated as one document, using the text with the smallest digest. Rows with a null id are ignored.
    """
    return _run_similarity_join(docs, plan, _find_all_links)


def count_links(
    docs: DataFrame, plan: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the `doc_id`, `class_id` and `n_links` columns of `jaccard_join`, with the same edge case handling.

    Links within a large group's core follow from the triangle inequality and are counted without pairwise comparison,
    so the cost is linear for a large group of highly similar texts. Non-core members are compared with all members.
    """
    return _run_similarity_join(docs, plan, _find_links_using_cores).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate_by_class(
    docs: DataFrame, plan: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one unchanged row, with the minimum id, per `jaccard_join` class. All rows with a null id are retained.

    Link counts are not needed, so sets already known to share a class are not compared, and the cost is linear in
    the size of a large near-duplicate group.
    """
    duplicates = _run_similarity_join(docs, plan, _find_connecting_links).filter(
        "doc_id <> class_id OR n_rows > 1"
    )
    duplicates = materialize(duplicates.select("doc_id", "class_id"))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    deduped = lookup_join_wide_rows(
        rows, duplicates.select("doc_id"), ["doc_id"], "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id")
    if not repeated_ids.isEmpty():
        repeated_rows = lookup_join_wide_rows(
            rows, repeated_ids, ["doc_id"], "doc_id", "left_semi"
        )
        deduped = deduped.unionByName(
            repeated_rows.groupBy("doc_id").agg(
                F.min_by("row", _digest("row.text")).alias("row")
            )
        )
    return deduped.select("row.*")


def _run_similarity_join(
    docs: DataFrame, plan: JaccardJoinConfig, find_links: Callable[..., DataFrame]
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    members, sets = _sketch_texts(texts, plan, seed=0)
    groups = _search_until_recall(texts, sets, plan)
    assignments = groups.groupBy("set_id").agg(
        F.expr("struct(min(leader) AS leader, false AS is_class) AS home")
    )
    placed = _assign_blocks(
        assignments.join(
            sets.select("set_id", "digest", "n_copies", "n_shingles"), "set_id"
        ),
        plan,
    )
    linked = _assign_classes(find_links(texts, groups, placed, plan))

    exact_duplicates = sets.filter("n_copies > 1").select(
        "digest", "set_id", "n_copies"
    )
    doc_sets = lookup_join(
        members.select("doc_id", "digest", "n_rows"),
        exact_duplicates,
        "digest",
        "doc_id",
        "left",
    )
    doc_sets = doc_sets.withColumn("set_id", F.coalesce("set_id", "doc_id"))
    return lookup_join(doc_sets, linked, "set_id", "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, set_id) AS class_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "set_id",
        "closest_id",
        "similarity",
        "n_rows",
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce(text_col, F.lit("")), 256), 1, 32))


def _sketch_texts(
    texts: DataFrame, plan: JaccardJoinConfig, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their digests, and one row per distinct text with its sketch."""
    sketch = compute_sketch("text", plan.n_words, plan.search, seed)
    members = materialize(
        texts.select(
            "doc_id", _digest("text").alias("digest"), sketch.alias("sketched")
        )
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"),
            F.min_by("sketched", "digest").alias("sketched"),
            F.count("*").alias("n_rows"),
        )
    )
    sets = members.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("n_copies"),
        F.first("sketched").alias("sketched"),
    )
    return members, materialize(
        sets.select("set_id", "digest", "n_copies", "sketched.*")
    )


def _search_until_recall(
    texts: DataFrame, sets: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Accumulate candidate groups until the target recall is reached, resampling the shingles for each pass."""
    passes, miss_rate = [], 1.0
    for seed in count(1):
        passes.append(find_candidate_groups(sets, plan.search))
        miss_rate *= plan.search.miss_rate(
            dict(passes[-1].groupBy("depth").count().collect())
        )
        if miss_rate <= 1 - plan.target_recall:
            return materialize(union_all(passes).drop("depth").distinct())
        _, sets = _sketch_texts(texts, plan, seed)


def _find_all_links(
    texts: DataFrame, groups: DataFrame, placed: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Compare each set with every `home` partition its groups span, skipping its own if that is already resolved."""
    memberships = materialize(
        lookup_join(
            groups, placed.select("set_id", "home", "n_blocks"), "set_id", "group_id"
        )
    )
    group_partitions = materialize(
        memberships.selectExpr("group_id", "home AS other_home", "n_blocks").distinct()
    )
    probes = (
        lookup_join(
            memberships.select("group_id", "set_id", "home"),
            group_partitions,
            "group_id",
            "set_id",
        )
        .filter("NOT (home.is_class AND home = other_home)")
        .select("set_id", "other_home", "n_blocks")
        .distinct()
    )
    return _compare_blocks(texts, placed, probes, plan)


def _find_links_using_cores(
    texts: DataFrame, groups: DataFrame, placed: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Find all links, moving each large partition's core to its own partition where all pairs are known to be linked."""
    oversized = placed.filter(F.col("n_blocks") > _SMALL_GROUP_MAX_BLOCKS)
    if oversized.isEmpty():
        return _find_all_links(texts, groups, placed, plan)
    members = materialize(
        _with_texts(texts, oversized).select(
            "set_id", "home.leader", "n_copies", "text"
        )
    )
    core = materialize(find_core_members(members, plan.n_words, plan.search.threshold))
    totals = core.groupBy("leader").agg(
        F.min("set_id").alias("class_id"), F.sum("n_copies").alias("n_docs")
    )
    core = lookup_join(core, materialize(totals), "leader", "set_id")
    core_links = core.selectExpr(
        "set_id", "n_docs - n_copies AS n_links", "class_id AS anchor"
    )
    return _find_all_links(
        texts, groups, _reassign_resolved_sets(placed, core, plan), plan
    ).unionByName(core_links, allowMissingColumns=True)


def _find_connecting_links(
    texts: DataFrame, groups: DataFrame, placed: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Find enough links to produce the same classes as a full comparison.

    Each component connected through a large partition's first block is moved to its own partition.
    """
    oversized = placed.filter(F.col("n_blocks") > _SMALL_GROUP_MAX_BLOCKS)
    if oversized.isEmpty():
        return _find_all_links(texts, groups, placed, plan)
    first_block_probes = oversized.selectExpr(
        "set_id", "home AS other_home", "if(block = 0, n_blocks, 1) AS n_blocks"
    )
    initial_links = _compare_blocks(texts, oversized, first_block_probes, plan)
    return initial_links.union(
        _find_all_links(
            texts,
            groups,
            _reassign_resolved_sets(placed, _assign_classes(initial_links), plan),
            plan,
        )
    )


def _reassign_resolved_sets(
    placed: DataFrame, resolved: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Move the `resolved` sets to one `home` partition per `class_id`, then recompute all block assignments."""
    with_classes = placed.join(resolved.select("set_id", "class_id"), "set_id", "left")
    partition_key = F.expr(
        "if(class_id IS NULL, home, struct(class_id AS leader, true AS is_class))"
    )
    return _assign_blocks(
        with_classes.withColumn("home", partition_key).drop(
            "class_id", "block", "n_blocks"
        ),
        plan,
    )


def _with_texts(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Join `text` onto the sets in `placed`, returning one row per set."""
    keyed_texts = texts.selectExpr("doc_id AS set_id", "coalesce(text, '') AS text")
    joined = lookup_join_wide_rows(
        keyed_texts, placed.drop("n_blocks", "n_shingles"), ["set_id"], "set_id"
    )
    return joined.filter(_digest("text") == F.col("digest")).dropDuplicates(["set_id"])


def _compare_blocks(
    texts: DataFrame, placed: DataFrame, probes: DataFrame, plan: JaccardJoinConfig
) -> DataFrame:
    """Compare each set against the first `n_blocks` blocks of every `other_home` listed for it in `probes`.

    Returns one row per set and block pair in which it has links, with the link count and minimum connected set id.
    """
    own = "struct(home, block)"
    other = "struct(other_home AS home, other_block AS block)"

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, plan)

    return materialize(
        _with_texts(texts, placed)
        .join(probes, "set_id")
        .withColumn("other_block", F.expr("explode(sequence(0, n_blocks - 1))"))
        .selectExpr(
            f"array(least({own}, {other}), greatest({own}, {other})) AS tile",
            f"CASE WHEN {own} < {other} THEN -1 WHEN {own} > {other} THEN 1 ELSE 0 END AS side",
            "set_id",
            "n_copies",
            "text",
        )
        # Near-duplicates compress so well that size-based coalescing would leave far too few shuffle partitions.
        .repartition(shuffle_width(texts.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(compare, _COMPARISON_SCHEMA)
    )


def _assign_blocks(sets: DataFrame, plan: JaccardJoinConfig) -> DataFrame:
    """Hash each set to a `block` among the `n_blocks` of its `home` partition."""
    sets = materialize(sets)
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / plan.block_sets, F.sum("n_shingles") / plan.block_shingles
        )
    )
    with_counts = lookup_join(
        sets,
        materialize(sets.groupBy("home").agg(n_blocks.alias("n_blocks"))),
        "home",
        "set_id",
    )
    return materialize(
        with_counts.withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
    )


def _compare_tile(tile: pa.Table, plan: JaccardJoinConfig) -> pa.Table:
    """Compare the sets on opposite sides of a block pair. When a block is paired with itself, all are on side 0."""
    tile = tile.select(["set_id", "side", "n_copies", "text"]).sort_by("set_id")
    ids, sides, n_copies = (
        tile[name].to_numpy() for name in ("set_id", "side", "n_copies")
    )
    similarity = jaccard_matrix(
        *shingle_hashes(tile["text"].combine_chunks(), plan.n_words)
    )
    similarity[sides[:, None] != -sides] = 0
    np.fill_diagonal(similarity, 0)
    is_link = similarity >= plan.search.threshold
    columns = {
        "set_id": ids,
        "n_links": is_link @ n_copies,
        "anchor": ids[component_labels(len(ids), *np.nonzero(is_link))],
        "closest_id": ids[similarity.argmax(axis=1)],
        "similarity": similarity.max(axis=1),
    }
    has_link = is_link.any(axis=1)
    return pa.table({name: values[has_link] for name, values in columns.items()})


def _assign_classes(links: DataFrame) -> DataFrame:
    """Return one row per linked set, with the minimum id of its connected component as `class_id`."""
    components = connected_components(links.selectExpr("set_id AS a", "anchor AS b"))
    class_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    classes = lookup_join(components, class_ids, "component", "node").selectExpr(
        "node AS set_id", "class_id"
    )
    totals = links.groupBy("set_id").agg(
        F.sum("n_links").alias("n_links"),
        F.expr("min_by(closest_id, struct(-similarity, closest_id)) AS closest_id"),
        F.max("similarity").alias("similarity"),
    )
    return materialize(totals.join(classes, "set_id"))
