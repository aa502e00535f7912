from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MORNING,
    TODAY,
    relative_date,
    frame,
    append_input_file,
    collect_sorted_rows,
    write_inputs,
)
from zonecast.files import Folder
from zonecast.jobs.edits import write_edits
from zonecast.jobs.maintenance import delete_rows
from zonecast.sources.outputs import REFUSED_EDITS
from zonecast.sources.tables import FORECAST_EDITS, FORECASTS, LOG_LINES, MEMBERS, ZONES
from zonecast.sources.warehouse import ConcurrentRunError, Warehouse

HISTORY = [
    (1, 1, "Sun", 1, relative_date(-2)),
    (2, 1, "Sun", 2, relative_date(-1)),
    (3, 1, "Sun", 3, TODAY),
    (4, 1, "Sun", 4, None),
]


def merge(warehouse, rows, **options):
    with warehouse.run("merge") as run:
        run.merge(FORECASTS, frame(run.spark, FORECASTS, rows), **options)


def create_member_df(spark, member_id):
    return frame(spark, MEMBERS, [(member_id, None, None)])


def list_written_partitions(warehouse, version):
    return sorted(
        path.name
        for path in Path(warehouse.path, f"{version:08d}").glob("forecasts/*=*")
    )


def test_interrupted_run_commits_nothing(spark, warehouse_of):
    warehouse = warehouse_of(forecasts=HISTORY)

    with pytest.raises(KeyboardInterrupt), warehouse.run("stopped") as run:
        run.replace(FORECASTS, FORECASTS.empty(spark))
        run.append(MEMBERS, create_member_df(spark, 1))
        raise KeyboardInterrupt

    assert warehouse.snapshot().version == 0
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == HISTORY
    assert collect_sorted_rows(warehouse.read(MEMBERS)) == []


def test_first_write_creates_independent_copy_of_input_table(spark, warehouse_of):
    warehouse = warehouse_of(forecasts=HISTORY)

    merge(warehouse, [(5, 2, "Rain", 5, TODAY)])

    assert collect_sorted_rows(Warehouse(spark, warehouse.path).read(FORECASTS)) == [
        *HISTORY,
        (5, 2, "Rain", 5, TODAY),
    ]
    assert collect_sorted_rows(warehouse.inputs.read(FORECASTS)) == HISTORY


def test_incremental_writes_and_reads_access_only_target_date_partitions(warehouse_of):
    warehouse = warehouse_of()
    merge(warehouse, HISTORY)
    previous_snapshot = warehouse.snapshot()

    merge(warehouse, [(3, 1, None, None, TODAY)])

    assert list_written_partitions(warehouse, 2) == ["forecast_date=2024-02-29"]
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        *HISTORY[:2],
        (3, 1, None, None, TODAY),
        HISTORY[3],
    ]
    assert len(warehouse.snapshot().read(FORECASTS, {"2024-02-28"}).inputFiles()) == 1
    assert collect_sorted_rows(previous_snapshot.read(FORECASTS)) == HISTORY


def test_moving_or_deleting_last_row_empties_partition(warehouse_of):
    warehouse = warehouse_of()
    merge(warehouse, HISTORY)

    changes = [
        (1, 1, "Sun", 1, None),
        (4, 1, "Sun", 4, relative_date(1)),
        (2, None, None, None, None),
    ]
    merge(warehouse, changes, deleted=F.isnull("zone_id"), may_move=True)

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        changes[0],
        HISTORY[2],
        changes[1],
    ]


def test_only_first_concurrent_run_to_finish_commits(spark, warehouse_of):
    warehouse = warehouse_of()

    with pytest.raises(ConcurrentRunError), warehouse.run("late") as stale_run:
        stale_run.append(MEMBERS, create_member_df(spark, 2))
        merge(Warehouse(spark, warehouse.path), HISTORY)

    assert collect_sorted_rows(warehouse.read(MEMBERS)) == []
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == HISTORY


def test_concurrent_zone_delete_and_insert_leave_no_orphan_forecast(
    spark, warehouse_of
):
    warehouse = warehouse_of(zones=[(1, None, None, None)])
    concurrent_warehouse = Warehouse(spark, warehouse.path, warehouse.inputs.path)

    def insert_forecast(run):
        write_edits(
            run,
            frame(spark, FORECAST_EDITS, [(1, MORNING, False, 7, 1, TODAY, "Sun", 1)]),
        )
        if run.version == 0:
            delete_rows(concurrent_warehouse, ZONES, concurrent_warehouse.read(ZONES))

    warehouse.run_until_committed("insert", insert_forecast)

    assert (
        collect_sorted_rows(warehouse.read(ZONES))
        == collect_sorted_rows(warehouse.read(FORECASTS))
        == []
    )
    assert collect_sorted_rows(warehouse.read(REFUSED_EDITS), "broken_rule") == [
        ("unknown_zone",)
    ]


def test_opening_and_polling_do_not_access_older_versions(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of()
    accessed_paths = []
    original_child = Folder._child
    for number in range(20):
        with warehouse.run("count") as run:
            run.note("number", number)
    monkeypatch.setattr(
        Folder,
        "_child",
        lambda folder, name: accessed_paths.append(name)
        or original_child(folder, name),
    )

    reopened = Warehouse(spark, warehouse.path)

    assert (
        reopened.snapshot().noted("number") == reopened.snapshot().noted("number") == 19
    )
    assert accessed_paths == [
        ".",
        ".",
        "00000020/_contents.json",
        "00000021",
        "00000021",
    ]


def test_run_with_version_conflict_during_rename_commits_nothing(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of()
    original_rename = Folder._rename

    def rename_after_concurrent_commit(folder, name, new_name):
        monkeypatch.undo()
        merge(Warehouse(spark, warehouse.path), HISTORY)
        original_rename(folder, name, new_name)

    with pytest.raises(ConcurrentRunError), warehouse.run("members") as run:
        run.append(MEMBERS, create_member_df(spark, 1))
        monkeypatch.setattr(Folder, "_rename", rename_after_concurrent_commit)

    snapshot = Warehouse(spark, warehouse.path).snapshot()
    assert snapshot.version == 1
    assert collect_sorted_rows(snapshot.read(MEMBERS)) == []
    assert collect_sorted_rows(snapshot.read(FORECASTS)) == HISTORY


def test_job_retries_on_latest_snapshot_after_commit_conflict(spark, warehouse_of):
    warehouse = warehouse_of()
    member_counts = []

    def add_member(run):
        member_counts.append(run.read(MEMBERS).count())
        run.append(MEMBERS, create_member_df(spark, 1))
        if len(member_counts) == 1:
            with Warehouse(spark, warehouse.path).run("rival") as concurrent_run:
                concurrent_run.append(MEMBERS, create_member_df(spark, 2))

    warehouse.run_until_committed("join", add_member)

    assert member_counts == [0, 1]
    assert collect_sorted_rows(warehouse.read(MEMBERS), "member_id") == [(1,), (2,)]


def test_last_id_includes_rows_from_runs_that_did_not_query_it(spark, warehouse_of):
    warehouse = warehouse_of(log_lines=[(40, None, None)])
    last_ids = []
    for new_id, queries_last_id in [
        (41, True),
        (90, False),
        (50, True),
        (None, True),
        (None, True),
    ]:
        with warehouse.run("log") as run:
            if queries_last_id:
                last_ids.append(run.last_id(LOG_LINES))
            if new_id:
                run.append(LOG_LINES, frame(spark, LOG_LINES, [(new_id, None, None)]))

    assert last_ids == [40, 90, 90, 90]


def test_missing_input_table_is_empty_but_missing_input_dir_raises(spark, tmp_path):
    append_input_file(tmp_path / "inputs", MEMBERS, [(1, None, None)])

    assert (
        collect_sorted_rows(
            Warehouse(spark, tmp_path / "warehouse", tmp_path / "inputs").read(ZONES)
        )
        == []
    )
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "warehouse", tmp_path / "misspelt").read(ZONES)


def test_supports_paths_with_glob_characters(spark, tmp_path):
    base_dir = tmp_path / "a [b] {c}"
    warehouse = Warehouse(
        spark,
        base_dir / "warehouse",
        write_inputs(base_dir / "inputs", {"forecasts": HISTORY[:2]}),
    )

    merge(warehouse, HISTORY[2:])

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == HISTORY
