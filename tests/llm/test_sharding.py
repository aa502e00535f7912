from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_sorted_rows, get_sample_dir
from zonecast.llm import queries
from zonecast.llm.sharding import (
    ShardTable,
    assign_shards,
    find_shard_moves,
    write_shards,
)

TABLE = ShardTable.fill(range(10), 1009)


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    assert set(Counter(TABLE.owners).values()) == {100, 101}
    assert ShardTable.fill(reversed(range(10)), 1009) == TABLE


def test_slot_counts_are_proportional_to_weights():
    assert Counter(ShardTable.fill({7: 1, 8: 3}, 401).owners) == {7: 101, 8: 300}


@pytest.mark.parametrize(
    ("shards", "n_slots"), [([], 7), ([1], 9), (range(8), 7), ({1: 0}, 7)]
)
def test_rejects_invalid_shard_config(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, n_slots)


def test_removing_a_shard_moves_its_rows_and_few_others(spark):
    old_table = ShardTable.fill(range(10))
    new_table = ShardTable.fill(range(9))

    move_counts = Counter(
        collect_sorted_rows(
            find_shard_moves(spark.range(20_000), ["id"], old_table, new_table),
            "old_shard",
        )
    )

    assert move_counts.pop((9,)) == pytest.approx(2000, rel=0.1)
    assert move_counts.total() < 200


def test_assigns_each_row_to_the_shard_owning_its_slot(spark):
    docs_df = create_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), (1, "")],
        "slot",
        "shard",
    )
    slots = collect_sorted_rows(
        docs_df.select("doc_id", TABLE.slot_of([docs_df.doc_id]).alias("slot"))
    )

    sharded_df = assign_shards(docs_df, ["doc_id"], TABLE)

    assert sharded_df.columns == ["doc_id", "text", "slot", "shard"]
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [
        (doc_id, TABLE.owners[slot]) for doc_id, slot in slots
    ]
    assert (
        collect_sorted_rows(
            assign_shards(create_documents_df(spark, []), ["doc_id"], TABLE)
        )
        == []
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(500), ["id"], TABLE, str(tmp_path / "out"))

    assert len(list(tmp_path.glob("out/shard=*"))) == 10
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(assign_shards(spark.range(500), ["id"], TABLE))


def test_shard_assignment_needs_no_python_udf_or_shuffle(spark, capsys):
    sharded_df = queries.document_shards(spark, get_sample_dir("sf0.01"))
    sharded_df.explain()

    assert not re.search("Python|Arrow|RDD|Exchange hash", capsys.readouterr().out)
    assert sharded_df.filter("shard BETWEEN 0 AND 255").count() == 1000
