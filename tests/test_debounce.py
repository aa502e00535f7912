from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support import at, frame, sort_rows, read_input, collect_sorted_rows
from zonecast.operators.debounce import debounce
from zonecast.operators.max_wait import debounce_max_wait
from zonecast.plans import notifications
from zonecast.sources.tables import NOTIFICATIONS, load_table

QUIET_PERIOD = timedelta(seconds=2)
MAX_WAIT = timedelta(seconds=10)


def compute_expected_bursts(rows, quiet_period, max_wait=timedelta(days=36500)):
    bursts = []
    for channel, ts, _ in sorted({(channel, ts, seq) for seq, channel, ts, _ in rows}):
        current_burst = bursts[-1] if bursts else [None]
        if (
            current_burst[0] == channel
            and ts - current_burst[2] < quiet_period
            and ts - current_burst[1] < max_wait
        ):
            current_burst[2:] = ts, current_burst[3] + 1
        else:
            bursts.append([channel, ts, ts, 1])
    return [
        (
            channel,
            first_at,
            last_at,
            fire_at,
            n_events,
            "quiet" if fire_at == last_at + quiet_period else "max_wait",
        )
        for channel, first_at, last_at, n_events in bursts
        for fire_at in [min(last_at + quiet_period, first_at + max_wait)]
    ]


def make_notifications(*timestamps):
    return [(seq, "mail", ts, None) for seq, ts in enumerate(timestamps)]


def test_each_event_resets_timer_and_exact_quiet_period_starts_new_burst(spark):
    rows = make_notifications(*map(at, [0, 0.1, 1.9, 3.9, 5.899, 20]))

    bursts_df = debounce(frame(spark, NOTIFICATIONS, rows + rows))

    assert collect_sorted_rows(bursts_df, "fire_at", "n_events") == [
        (at(3.9), 3),
        (at(7.899), 2),
        (at(22), 1),
    ]


@pytest.mark.parametrize(
    "quiet", [timedelta(microseconds=1), timedelta(hours=7), timedelta(days=3)]
)
def test_bursts_can_span_day_boundaries_and_unix_epoch(spark, quiet):
    hours = [0, 0, 6, 12, 18, 24, 30, 36, 43, 49, 55, 61, 67, 73, 140, 212, 213]
    rows = make_notifications(
        *(datetime(1969, 12, 30) + timedelta(hours=hour) for hour in hours)
    )

    bursts_df = debounce(frame(spark, NOTIFICATIONS, rows), quiet)

    expected = [burst[:-1] for burst in compute_expected_bursts(rows, quiet)]
    assert (
        collect_sorted_rows(
            bursts_df, "channel", "first_at", "last_at", "fire_at", "n_events"
        )
        == expected
    )


def test_max_wait_matches_reference(spark, data_dir):
    expected = compute_expected_bursts(
        read_input(data_dir, NOTIFICATIONS), QUIET_PERIOD, MAX_WAIT
    )

    assert collect_sorted_rows(
        notifications.debounce_max_wait(spark, data_dir)
    ) == sort_rows(expected)


def test_max_wait_matches_reference_when_steady_traffic_exceeds_task_limit(
    spark, data_dirs
):
    steady_events = [
        (10**6 + i, "steady", at(i * 0.4 + i % 3 * 0.1), None) for i in range(400)
    ]
    steady_events += [
        (10**7 + i, "on the deadline", at(i * 0.5), None) for i in range(70)
    ]
    events_df = load_table(spark, data_dirs["awkward"], NOTIFICATIONS).union(
        frame(spark, NOTIFICATIONS, steady_events)
    )

    bursts_df = debounce_max_wait(events_df, events_per_task=20)

    assert collect_sorted_rows(bursts_df) == sort_rows(
        compute_expected_bursts(collect_sorted_rows(events_df), QUIET_PERIOD, MAX_WAIT)
    )


def test_periods_must_be_positive(spark):
    with pytest.raises(ValueError):
        debounce(NOTIFICATIONS.empty(spark), timedelta(0))
    with pytest.raises(ValueError):
        debounce_max_wait(NOTIFICATIONS.empty(spark), max_wait=timedelta(0))
