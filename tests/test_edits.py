from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from tests.support import (
    MORNING,
    TODAY,
    at,
    relative_date,
    frame,
    sort_rows,
    read_input,
    collect_sorted_rows,
)
from zonecast.jobs.edits import apply_edits
from zonecast.operators import edits as edit_rules
from zonecast.operators.edits import validate_edits
from zonecast.plans import changes
from zonecast.sources.outputs import LOG, REFUSED_EDITS
from zonecast.sources.tables import FORECAST_EDITS, FORECASTS, NOTIFICATIONS, ZONES

ZONE_ROWS = [(zone, "UTC+00", "Ana", "Port Sal") for zone in range(300)]


def apply_edits_sequentially(forecasts, edits, zones):
    """Return the final rows by id, accepted upsert counts by id, and the violated rule for each rejected `seq`."""
    table = {
        forecast_id: (zone, date, text, temp_c)
        for forecast_id, zone, text, temp_c, date in forecasts
    }
    key_counts = Counter(values[:2] for values in table.values())
    known_zones = {zone for zone, *_ in zones}
    n_applied, rejected = Counter(), {}
    for seq, _, is_delete, forecast_id, zone, date, text, temp_c in sort_rows(
        set(edits)
    ):
        current_key = table[forecast_id][:2] if forecast_id in table else None
        if is_delete:
            table.pop(forecast_id, None)
            key_counts[current_key] -= 1
        elif text and len(text.rstrip(" ")) > 100:
            rejected[seq] = "too_long"
        elif zone is not None and zone not in known_zones:
            rejected[seq] = "unknown_zone"
        elif (
            None not in (zone, date)
            and (zone, date) != current_key
            and key_counts[zone, date]
        ):
            rejected[seq] = "zone_day_taken"
        else:
            table[forecast_id] = (zone, date, text and text[:100], temp_c)
            key_counts[current_key] -= 1
            key_counts[zone, date] += 1
            n_applied[forecast_id] += 1
    return table, n_applied, rejected


def write(seq, forecast_id, zone, date=TODAY, text="Sun", run_at=MORNING):
    return (seq, run_at, False, forecast_id, zone, date, text, 1)


def delete(seq, forecast_id):
    return (seq, MORNING, True, forecast_id, None, None, None, None)


def generate_high_contention_case(seed):
    """Generate many rows contending for few (zone, date) keys. One hot key and one hot row each get about a third of the edits."""
    rng = Random(seed)

    def sample_skewed_id(count):
        return 0 if rng.random() < 1 / 3 else rng.randrange(count)

    forecasts = [
        (forecast_id, sample_skewed_id(25), "Sun", 1, TODAY)
        for forecast_id in range(0, 60, 3)
    ]
    return forecasts, [
        (
            delete(seq, sample_skewed_id(60))
            if seq % 7 == 0
            else write(seq, sample_skewed_id(60), sample_skewed_id(25))
        )
        for seq in range(500)
    ]


def generate_independent_conflicts():
    """Generate hundreds of small, independent conflict groups so that one run covers many edit orderings."""
    rng = Random(4)
    forecasts, edits = [], []
    for i in range(400):
        forecast_ids, zones = range(i * 10, i * 10 + rng.randint(2, 5)), range(
            rng.randint(1, 4)
        )
        forecasts += [
            (forecast_id, rng.choice(zones), "Sun", 1, relative_date(i))
            for forecast_id in forecast_ids
            if rng.random() < 0.6
        ]
        for seq in range(i * 100, i * 100 + 14):
            forecast_id = rng.choice(forecast_ids)
            edits.append(
                delete(seq, forecast_id)
                if rng.random() < 0.25
                else write(seq, forecast_id, rng.choice(zones), relative_date(i))
            )
    return forecasts, edits


def generate_cascading_conflicts():
    """Generate edits that move each row to the previous row's key, so one early rejection cascades to all later edits."""
    forecasts = [
        (forecast_id, forecast_id, "Sun", 1, TODAY) for forecast_id in range(1, 200)
    ]
    return forecasts, [
        write(forecast_id * 2, forecast_id, forecast_id - 1)
        for forecast_id in range(1, 200)
    ] + [write(61, 1000, 30)]


def test_apply_edits_matches_sequential_reference(spark, data_dir):
    table, n_applied, _ = apply_edits_sequentially(
        *(read_input(data_dir, t) for t in (FORECASTS, FORECAST_EDITS, ZONES))
    )

    assert collect_sorted_rows(changes.apply_edits(spark, data_dir)) == sort_rows(
        (forecast_id, *values, n_applied[forecast_id])
        for forecast_id, values in table.items()
    )


@pytest.mark.parametrize(
    ("scenario", "moves_per_task"),
    [
        (generate_high_contention_case(0), 10**6),
        (generate_high_contention_case(1), 250),
        (generate_high_contention_case(2), 20),
        (generate_independent_conflicts(), 10**6),
        (generate_independent_conflicts(), 2500),
        (generate_cascading_conflicts(), 10**6),
        (generate_cascading_conflicts(), 50),
    ],
)
def test_rejections_are_independent_of_partitioning(spark, scenario, moves_per_task):
    forecasts, edits = scenario
    *_, expected_rejections = apply_edits_sequentially(forecasts, edits, ZONE_ROWS)

    input_dfs = (
        frame(spark, FORECASTS, forecasts),
        frame(spark, FORECAST_EDITS, edits),
        frame(spark, ZONES, ZONE_ROWS),
    )
    validated_df = validate_edits(*input_dfs, moves_per_task)

    assert len(expected_rejections) > 100
    assert (
        dict(
            collect_sorted_rows(
                validated_df.filter("broken_rule IS NOT NULL"), "seq", "broken_rule"
            )
        )
        == expected_rejections
    )


def test_replay_respects_moves_per_task_limit(spark, monkeypatch):
    original_replay = edit_rules._replay

    def bounded_replay(batches):
        batches = list(batches)
        if sum(map(len, batches)) > 150:
            raise OverflowError
        return original_replay(batches)

    monkeypatch.setattr(edit_rules, "_replay", bounded_replay)
    input_dfs = [
        frame(spark, *pair)
        for pair in zip(
            (FORECASTS, FORECAST_EDITS, ZONES),
            (*generate_cascading_conflicts(), ZONE_ROWS),
        )
    ]

    rejected_df = validate_edits(*input_dfs, moves_per_task=150).filter(
        "broken_rule IS NOT NULL"
    )

    assert (
        dict(collect_sorted_rows(rejected_df, "seq", "broken_rule"))
        == apply_edits_sequentially(*generate_cascading_conflicts(), ZONE_ROWS)[2]
    )


def test_job_quarantines_rejected_edits_and_writes_audit_log_and_notifications(
    warehouse_of,
):
    edits = [
        write(1, 11, zone=1),
        write(2, 10, zone=None, text="y" * 100 + "  "),
        write(3, 11, zone=1, run_at=at(5)),
        write(4, 12, zone=999),
        delete(5, 20),
        delete(6, 21),
    ]
    forecasts = [(10, 1, "Rain", 5, TODAY), (20, 2, "Rain", 5, relative_date(-1))]
    warehouse = warehouse_of(
        zones=ZONE_ROWS,
        forecasts=forecasts,
        forecast_edits=edits,
        log_lines=[(7, "old", None)],
    )

    apply_edits(warehouse, warehouse.inputs.read(FORECAST_EDITS))

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        (10, None, "y" * 100, 1, TODAY),
        (11, 1, "Sun", 1, TODAY),
    ]
    assert collect_sorted_rows(warehouse.read(REFUSED_EDITS), "seq", "broken_rule") == [
        (1, "zone_day_taken"),
        (4, "unknown_zone"),
    ]
    assert collect_sorted_rows(warehouse.read(LOG)) == [
        (7, "old", None, None),
        (8, "Forecast added for zone 1", at(5), "insert_audit"),
    ]
    payloads = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            warehouse.read(NOTIFICATIONS), "seq", "payload"
        )
    ]
    assert [
        (
            payload["op"],
            payload["forecast_id"],
            payload["zone_id"],
            payload["forecast_date"],
        )
        for payload in payloads
    ] == [
        ("UPDATE", 10, 1, "2024-02-29"),
        ("INSERT", 11, 1, "2024-02-29"),
        ("DELETE", 20, 2, "2024-02-28"),
    ]


def test_later_edits_remove_rows_from_unreferenced_date_partitions(spark, warehouse_of):
    warehouse = warehouse_of(zones=ZONE_ROWS)

    for edits in (
        [write(1, 10, 1, relative_date(-2)), write(2, 20, 1, relative_date(-1))],
        [write(3, 10, 1, TODAY), delete(4, 20)],
    ):
        apply_edits(warehouse, frame(spark, FORECAST_EDITS, edits))

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [(10, 1, "Sun", 1, TODAY)]
