from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import frame, read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import chosen_path, joins, queries
from zonecast.llm.chosen_path import SKETCH_BYTES, PathSearchConfig
from zonecast.llm.cores import find_core_members
from zonecast.llm.jaccard_join import (
    JaccardJoinConfig,
    jaccard_join,
    deduplicate_by_class,
    count_links,
)
from zonecast.llm.shingles import minhash_signatures, shingle_hashes
from zonecast.llm.tables import DOCUMENTS


def brute_force_jaccard_join(rows):
    """Return `(doc_id, class_id, n_links)` for each document, using exact Jaccard similarity."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    inverted_index = defaultdict(set)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    candidates = {
        a: set().union(*map(inverted_index.get, shingle_sets[a])) for a in shingle_sets
    }
    neighbors = {
        a: {
            b
            for b in candidates[a]
            if 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        }
        for a in shingle_sets
    }
    class_ids = {}
    for root_id in sorted(neighbors):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, class_ids[doc_id], len(neighbors[doc_id]) - 1)
        for doc_id in sorted(neighbors)
    ]


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def generate_duplicate_heavy_corpus():
    """Generate large near- and exact-duplicate clusters, a chain of overlapping texts, and texts sharing only a prefix."""
    chain_words = generate_text(3, 400).split()
    texts = [
        *(
            apply_random_edits(generate_text(1, 150), seed, seed % 3 + 1)
            for seed in range(120)
        ),
        *[generate_text(2, 40)] * 60,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, 25)}"
            for seed in range(100, 250)
        ),
    ]
    Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_sample_data_matches_brute_force(spark):
    rows = [row[:2] for row in read_input(get_sample_dir("sf0.01"), DOCUMENTS)]

    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, get_sample_dir("sf0.01"))
    ) == brute_force_jaccard_join(rows)


def test_finds_all_links_in_groups_exceeding_task_or_block_size_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    config = JaccardJoinConfig(
        search=PathSearchConfig(small_bucket=8, task_rows=90), block_sets=25
    )

    joined_df = jaccard_join(
        create_documents_df(spark, generate_duplicate_heavy_corpus()), config
    )

    assert collect_sorted_rows(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(generate_duplicate_heavy_corpus())


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_core_based_link_counts_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        *generate_duplicate_heavy_corpus(),
        *(
            (doc_id + 1000, text)
            for doc_id, text in generate_duplicate_heavy_corpus()[::7]
        ),
    ]

    link_counts_df = count_links(
        create_documents_df(spark, [*rows, *rows[:30]], "leader", "centre"),
        JaccardJoinConfig(block_sets=12),
    )

    assert collect_sorted_rows(link_counts_df) == brute_force_jaccard_join(rows)


def test_core_contains_near_duplicates_and_forms_a_clique(spark):
    near_duplicates = [
        (i, apply_random_edits(generate_text(1, 150), i, 1)) for i in range(60)
    ]
    heavily_edited = [
        (i, apply_random_edits(generate_text(1, 150), i, 6)) for i in range(60, 70)
    ]
    unrelated = [(i, text or "") for i, text in enumerate(EDGE_CASE_TEXTS[3:], 100)]
    rows = [
        *((*row, 0) for row in near_duplicates + heavily_edited),
        *((*row, 100) for row in unrelated),
    ]

    core_df = find_core_members(
        frame(spark, "set_id bigint, text string, leader bigint", rows),
        n_words=5,
        threshold=0.8,
    )

    assert collect_sorted_rows(core_df) == [
        (set_id, 0) for set_id, _ in near_duplicates
    ]
    assert brute_force_jaccard_join(near_duplicates) == [
        (set_id, 0, len(near_duplicates) - 1) for set_id, _ in near_duplicates
    ]


def test_handles_edge_case_texts_duplicate_rows_and_similarity_at_threshold(spark):
    at_threshold = [
        (50, "a b c d e f g h"),
        (51, "a b c d e f g h i"),
        (52, "b c d e f g h i j k"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *at_threshold,
        (60, apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 100)),
    ]

    joined = jaccard_join(
        create_documents_df(
            spark, [*rows, rows[4], (None, "one")], "set_id", "digest", "class_id"
        )
    ).toArrow()

    assert collect_sorted_rows(
        joined, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(rows)
    nearest_neighbors = collect_sorted_rows(
        joined, "doc_id", "closest_id", "similarity", "n_rows"
    )
    assert {(4, None, None, 2), (50, 51, 0.8, 1)} <= set(nearest_neighbors)


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_deduplicate_keeps_one_row_per_class(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = generate_duplicate_heavy_corpus()
    docs = create_documents_df(
        spark, [*rows, *rows[:5], (None, rows[0][1])], "row", "class_id"
    )

    deduplicated_df = deduplicate_by_class(docs, JaccardJoinConfig(block_sets=12))

    representative_ids = {class_id for _, class_id, _ in brute_force_jaccard_join(rows)}
    expected = [
        (None, rows[0][1]),
        *(row for row in rows if row[0] in representative_ids),
    ]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "extra", "extra") for row in expected
    ]


def test_deduplicate_handles_empty_input(spark):
    assert (
        collect_sorted_rows(deduplicate_by_class(create_documents_df(spark, []))) == []
    )


@pytest.mark.parametrize("n_runs", [1, 3, 24])
def test_estimated_recall_matches_measured_recall(n_runs):
    """Use pairs right at the similarity threshold, with a shared prefix that forces several bucket splits."""
    search_config = PathSearchConfig(runs_per_pass=n_runs, small_bucket=8)
    n_pairs = 150
    measured_recalls, estimated_recalls = [], []
    for seed in range(20):
        full_texts = [
            f"{generate_text(-1, 52)} {generate_text(i + 2, 52)}"
            for i in range(n_pairs)
        ]
        texts = pa.array(
            [
                text
                for full_text in full_texts
                for text in (full_text, full_text.rsplit(" ", 20)[0])
            ]
        )
        signatures = minhash_signatures(
            *shingle_hashes(texts, 5), SKETCH_BYTES + n_runs, seed
        )
        set_ids = np.repeat(np.arange(len(texts)), n_runs)
        root_buckets = signatures[:, SKETCH_BYTES:].astype(np.int64).ravel()
        sketches = signatures[set_ids, :SKETCH_BYTES].astype(np.uint8)
        groups = pa.concat_tables(
            chosen_path._traverse_buckets(
                set_ids, root_buckets, sketches, 1, search_config
            )
        )
        members = set(collect_sorted_rows(groups, "group_id", "set_id"))
        measured_recalls.append(
            len(
                {
                    set_id // 2
                    for group_id, set_id in members
                    if (group_id, set_id ^ 1) in members
                }
            )
            / n_pairs
        )
        estimated_recalls.append(
            1
            - search_config.miss_rate(
                dict(zip(*np.unique(groups["depth"], return_counts=True)))
            )
        )

    assert np.mean(measured_recalls) == pytest.approx(
        np.mean(estimated_recalls), abs=0.1 / n_runs
    )
