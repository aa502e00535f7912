from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from tests.support import (
    MORNING,
    TODAY,
    relative_date,
    sort_rows,
    read_input,
    collect_sorted_rows,
    write_inputs,
)
from zonecast.jobs.maintenance import apply_maintenance_edits, merge_duplicate_zones
from zonecast.plans import tables as plans
from zonecast.sources.outputs import REFUSED_UPKEEP
from zonecast.sources.tables import (
    FORECASTS,
    NOTIFICATIONS,
    SEED_TABLES,
    UPKEEP_EDITS,
    ZONE_INFO,
    ZONES,
)

VALUE_COLUMNS = [name for table in SEED_TABLES for name in table.value_types]


def make_edit(seq, dest, set_columns=None, **values):
    """Build an edit row that updates `set_columns`, or a delete if `set_columns` is None."""
    fields = {
        "seq": seq,
        "run_at": MORNING,
        "is_delete": set_columns is None,
        "dest": dest,
        "set_columns": set_columns,
        **values,
    }
    return tuple(fields.get(name) for name in UPKEEP_EDITS.columns)


def apply_edits_sequentially(data_dir):
    tables = {table.name: table for table in SEED_TABLES}
    state = {
        name: {
            key: dict(zip(table.value_types, values))
            for key, *values in read_input(data_dir, table)
        }
        for name, table in tables.items()
    }
    forecast_zone_ids = {row[1] for row in read_input(data_dir, FORECASTS)}
    edit_counts = Counter()
    for row in {row[0]: row for row in read_input(data_dir, UPKEEP_EDITS)}.values():
        edit = dict(zip(UPKEEP_EDITS.columns, row))
        if (
            not (table := tables.get(edit["dest"]))
            or (key := edit[table.id_column]) not in state[table.name]
        ):
            continue
        if edit["is_delete"]:
            info_zone_ids = (info["zone_id"] for info in state["zone_info"].values())
            if not (
                is_rejected := table is ZONES
                and (key in forecast_zone_ids or key in info_zone_ids)
            ):
                del state[table.name][key]
        else:
            updates = {
                name: edit[name]
                for name in table.value_types
                if name in (edit["set_columns"] or [])
            }
            is_rejected = any(
                len((updates.get(name) or "").rstrip(" ")) > limit
                for name, limit in table.limits.items()
            )
            if not (
                is_rejected := is_rejected
                or updates.get("zone_id") not in (None, *state["zones"])
            ):
                truncated = {
                    name: updates[name][:limit]
                    for name, limit in table.limits.items()
                    if updates.get(name)
                }
                state[table.name][key] |= updates | truncated
        edit_counts[table.name, key, is_rejected] += 1
    return sort_rows(
        (
            name,
            key,
            *map(values.get, VALUE_COLUMNS),
            edit_counts[name, key, False],
            edit_counts[name, key, True],
        )
        for name, rows in state.items()
        for key, values in rows.items()
    )


def test_result_matches_applying_edits_sequentially(spark, data_dir):
    assert collect_sorted_rows(
        plans.apply_upkeep(spark, data_dir)
    ) == apply_edits_sequentially(data_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_interdependent_foreign_key_updates_and_zone_deletes_match_sequential_result(
    spark, tmp_path
):
    rng = Random(1)

    def make_random_edit(seq):
        zone_id = rng.randrange(120)
        info_id = 0 if seq % 3 == 0 else rng.randrange(150)
        if seq % 4 == 0:
            return make_edit(seq, "zones", zone_id=zone_id)
        return make_edit(
            seq,
            "zone_info",
            None if seq % 51 == 1 else ["zone_id"],
            zone_id=zone_id,
            info_id=info_id,
        )

    tables = {
        "zones": [(zone_id, None, None, None) for zone_id in range(120)],
        "zone_info": [
            (info_id, rng.randrange(120), None, None, None, None)
            for info_id in range(150)
        ],
        "upkeep_edits": [make_random_edit(seq) for seq in range(800)],
    }

    assert collect_sorted_rows(
        plans.apply_upkeep(spark, write_inputs(tmp_path, tables))
    ) == apply_edits_sequentially(str(tmp_path))


def test_rejected_edits_are_quarantined_with_violated_rule(warehouse_of):
    edits = [
        make_edit(1, "zones", zone_id=1),
        make_edit(2, "zone_info", ["zone_id"], info_id=5, zone_id=2, summary="not set"),
        make_edit(3, "zones", zone_id=1),
        make_edit(4, "zone_info", ["zone_id"], info_id=5, zone_id=1),
        make_edit(5, "zones", ["label"], zone_id=1, label="x" * 11),
        make_edit(6, "zones", ["city", "label"], zone_id=2, city="New", label="x" * 11),
        make_edit(7, "zones", ["city", "label"], zone_id=2, label="UTC+01      "),
    ]
    zones = [(zone_id, "UTC+00", "Ana", "Old") for zone_id in (1, 2)]
    warehouse = warehouse_of(
        zones=zones, zone_info=[(5, 1, "S", None, None, None)], upkeep_edits=edits * 2
    )

    apply_maintenance_edits(warehouse, warehouse.inputs.read(UPKEEP_EDITS))

    rejected_edits = collect_sorted_rows(
        warehouse.read(REFUSED_UPKEEP), "seq", "broken_rule"
    )
    assert rejected_edits == [(1, "zone_in_use"), (4, "unknown_zone"), (6, "too_long")]
    assert collect_sorted_rows(warehouse.read(ZONES)) == [
        (2, "UTC+01    ", "Ana", None)
    ]
    assert collect_sorted_rows(warehouse.read(ZONE_INFO)) == [
        (5, 2, "S", None, None, None)
    ]


def test_zone_merge_preserves_references_and_deduplicates_daily_forecasts(warehouse_of):
    warehouse = warehouse_of(
        zones=[
            (1, "UTC+00", None, "Port Sal"),
            (2, "UTC+00", None, " PORT SAL"),
            (3, "UTC+01", None, "Port Sal"),
        ],
        zone_info=[(5, 2, None, None, None, None)],
        forecasts=[
            (10, 1, "A", 1, TODAY),
            (11, 2, "B", 2, TODAY),
            (12, 1, "C", 3, relative_date(-1)),
            (13, 3, "D", 4, TODAY),
        ],
    )

    assert merge_duplicate_zones(warehouse, MORNING).count() == 4
    assert merge_duplicate_zones(warehouse, MORNING).count() == 0

    assert collect_sorted_rows(warehouse.read(ZONES), "zone_id") == [(1,), (3,)]
    assert collect_sorted_rows(warehouse.read(ZONE_INFO), "info_id", "zone_id") == [
        (5, 1)
    ]
    assert collect_sorted_rows(warehouse.read(FORECASTS), "forecast_id", "zone_id") == [
        (11, 1),
        (12, 1),
        (13, 3),
    ]
    payloads = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            warehouse.read(NOTIFICATIONS), "seq", "payload"
        )
    ]
    assert [(payload["op"], payload["forecast_id"]) for payload in payloads] == [
        ("DELETE", 10),
        ("UPDATE", 11),
    ]
