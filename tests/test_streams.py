"""Test that streams match their batch equivalents regardless of arrival order or point of failure."""

from __future__ import annotations
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    MORNING,
    TODAY,
    at,
    relative_date,
    append_input_file,
    collect_sorted_rows,
    make_weather_body,
    write_inputs,
)
from zonecast.jobs.mailing import MailSettings
from zonecast.plans import streams
from zonecast.sources.outputs import (
    FORECAST_CHANGES,
    LOG,
    OUTBOX,
    REFUSED_EDITS,
    WITHDRAWN_MAILINGS,
)
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    LOG_LINES,
    NOTIFICATIONS,
    RESPONSES,
)
from zonecast.sources.warehouse import Run, Snapshot, Warehouse
from zonecast.streaming.forecasts import edit_stream
from zonecast.streaming.listener import dispatch_stream

ADA = [(1, "Ada", None)]
FEEDS_BY_STREAM = {
    "refresh_stream": ["responses"],
    "latest_weather_stream": ["responses"],
    "failure_rate_stream": ["responses"],
    "outage_alert_stream": ["responses"],
    "forecast_replica_stream": ["forecast_edits"],
    "debounce_stream": ["notifications"],
    "dispatch_stream": ["notifications"],
    "delivery_progress_stream": ["receipts"],
    "audit_match_stream": ["notifications", "log_lines"],
}


class FailBeforeCommitWarehouse(Warehouse):
    def _publish(self, run):
        raise OSError("stopped")


class FailAfterCommitWarehouse(Warehouse):
    """Fail after the table changes are committed but before Spark marks the micro-batch as complete."""

    def _publish(self, run):
        super()._publish(run)
        raise OSError("stopped")


def run_with_failures(spark, base_dir, name):
    """Ingest the shuffled feeds in three batches. The second fails twice and is recovered along with the third."""
    tables = generate_edge_case_tables()
    batches = [
        {feed: tables[feed][i::3] for feed in FEEDS_BY_STREAM[name]} for i in range(3)
    ]
    input_dir = write_inputs(base_dir / "inputs", tables | batches[0])

    def run_stream(warehouse_cls):
        return getattr(streams, name)(
            spark, input_dir, warehouse_cls(spark, base_dir / "warehouse", input_dir)
        )

    def append_batch(index):
        for feed, rows in batches[index].items():
            append_input_file(Path(input_dir), INPUT_TABLES[feed], rows)

    run_stream(Warehouse)
    append_batch(1)
    for warehouse_cls in (FailBeforeCommitWarehouse, FailAfterCommitWarehouse):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream(warehouse_cls)
    append_batch(2)
    return run_stream(Warehouse), Warehouse(spark, base_dir / "warehouse", input_dir)


def test_audit_match_includes_both_range_bounds_regardless_of_arrival_order(
    spark, warehouse_of
):
    def make_log_lines(*seconds):
        return [
            (round(second * 1e6), "Forecast added for zone 7", at(second))
            for second in seconds
        ]

    def collect_matches():
        return collect_sorted_rows(
            streams.audit_match_stream(spark, warehouse.inputs.path, warehouse),
            "n_lines",
            "first_log_id",
        )

    warehouse = warehouse_of(log_lines=make_log_lines(59.999999, 60))
    assert collect_matches() == []
    insert_notification = (
        1,
        "bulletin_mail",
        at(1860),
        '{"op": "INSERT", "zone_id": 7}',
    )
    append_input_file(Path(warehouse.inputs.path), NOTIFICATIONS, [insert_notification])
    assert collect_matches() == [(1, 60_000_000)]
    append_input_file(
        Path(warehouse.inputs.path), LOG_LINES, make_log_lines(1860, 1860.000001)
    )
    assert collect_matches() == [(2, 60_000_000)]


def test_late_notification_merging_two_dispatched_bursts_withdraws_first_mailing(
    warehouse_of,
):
    notifications = [(1, "bulletin_mail", at(0), ""), (2, "bulletin_mail", at(3), "{")]
    warehouse = warehouse_of(notifications=notifications, members=ADA)

    def dispatch_and_read_outbox():
        dispatch_stream(
            warehouse, warehouse.inputs.stream(NOTIFICATIONS), MailSettings()
        )
        return collect_sorted_rows(warehouse.read(OUTBOX), "fire_at")

    assert dispatch_and_read_outbox() == [(at(2),), (at(5),)]
    append_input_file(
        Path(warehouse.inputs.path),
        NOTIFICATIONS,
        [(3, "bulletin_mail", at(1.5), None)],
    )
    assert dispatch_and_read_outbox() == [(at(5),)]
    append_input_file(
        Path(warehouse.inputs.path), NOTIFICATIONS, [(4, "bulletin_mail", at(4), None)]
    )
    assert dispatch_and_read_outbox() == [(at(6),)]
    assert collect_sorted_rows(warehouse.read(WITHDRAWN_MAILINGS), "fire_at") == [
        (at(2),),
        (at(5),),
    ]


def test_burst_is_not_dispatched_before_fire_time(warehouse_of):
    warehouse = warehouse_of(
        notifications=[(1, "bulletin_mail", at(0), "")], members=ADA
    )

    for clock_offsets, expected in [([-5], []), ([1, 3], [(at(2),)])]:
        clock = iter(
            [at(seconds).replace(tzinfo=UTC) for seconds in clock_offsets]
        ).__next__
        dispatch_stream(
            warehouse, warehouse.inputs.stream(NOTIFICATIONS), MailSettings(), clock
        )
        assert collect_sorted_rows(warehouse.read(OUTBOX), "fire_at") == expected


def test_outage_alerts_count_events_arriving_a_year_early_or_late(spark, warehouse_of):
    warehouse = warehouse_of()

    for days in (366, 0, -366, 0):
        rows = [
            (days * 100 + zone, zone, MORNING + timedelta(days=days), None, "down")
            for zone in range(20)
        ]
        append_input_file(Path(warehouse.inputs.path), RESPONSES, rows)
        reopened = Warehouse(spark, warehouse.path, warehouse.inputs.path)
        alerts_df = streams.outage_alert_stream(spark, warehouse.inputs.path, reopened)

    assert collect_sorted_rows(alerts_df) == [
        (MORNING + timedelta(days=days), 20, 20, True) for days in (-366, 0, 366)
    ]


@pytest.mark.parametrize(
    ("name", "row", "partitions"),
    [
        (
            "refresh_stream",
            lambda seq, i: (seq, 1, at(i * 86_400), make_weather_body(), None),
            {"2024-02-29"},
        ),
        (
            "failure_rate_stream",
            lambda seq, i: (seq, 1, at(i * 86_400), None, None),
            {"2024-02-29"},
        ),
        (
            "debounce_stream",
            lambda seq, i: (seq, "any", at(i * 86_400), None),
            {"2024-02-29"},
        ),
        (
            "forecast_replica_stream",
            lambda seq, i: (seq, MORNING, False, i << 20, 1, TODAY, "Sun", 1),
            {"0"},
        ),
    ],
)
def test_batch_with_single_late_row_scans_only_affected_partitions(
    spark, warehouse_of, monkeypatch, name, row, partitions
):
    (feed,) = FEEDS_BY_STREAM[name]
    warehouse = warehouse_of(
        zones=[(1, None, None, None)], **{feed: [row(i, i) for i in range(4)]}
    )
    # Run two batches first, because each batch also reads the IDs written by the previous one.
    for seq in (97, 98):
        append_input_file(
            Path(warehouse.inputs.path), INPUT_TABLES[feed], [row(seq, 0)]
        )
        getattr(streams, name)(spark, warehouse.inputs.path, warehouse)
    scanned_partitions = set()
    original_scan = Snapshot._scan

    def record_scan(run, table, folders):
        folders = list(folders)
        scanned_partitions.update(
            folder.partition("=")[2] for folder in folders if table.partition_by
        )
        return original_scan(run, table, folders)

    monkeypatch.setattr(Run, "_scan", record_scan)
    append_input_file(Path(warehouse.inputs.path), INPUT_TABLES[feed], [row(99, 0)])
    getattr(streams, name)(spark, warehouse.inputs.path, warehouse)

    assert scanned_partitions == partitions


def test_refresh_writes_batch_once_and_does_not_rescan_it_for_dates(
    spark, warehouse_of, actions
):
    warehouse = warehouse_of(
        zones=[(1, None, None, None)],
        responses=[(1, 1, MORNING, make_weather_body(), None)],
    )

    streams.refresh_stream(spark, warehouse.inputs.path, warehouse)

    assert next(path for path, _ in actions if path).endswith("/observations")
    assert not any("/observations/" in files for path, files in actions if not path)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_refresh_handles_null_timestamps_failed_responses_and_duplicate_only_batch(
    spark, warehouse_of, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    responses = [
        (1, 1, MORNING, make_weather_body(None), None),
        (2, 1, None, make_weather_body("Fog"), None),
        (3, 1, at(-86_400), None, "timed out"),
        (4, None, MORNING, make_weather_body("Hail"), None),
    ]
    forecasts = [(7, 1, "Old", 1, TODAY), (8, 1, "Old", 1, relative_date(-1))]
    warehouse = warehouse_of(zones=[(1, None, None, None)], forecasts=forecasts)

    for _ in range(2):
        append_input_file(Path(warehouse.inputs.path), RESPONSES, responses * 2)
        result_df = streams.refresh_stream(spark, warehouse.inputs.path, warehouse)

    assert collect_sorted_rows(result_df) == [(1, TODAY, None, 20, 7, 1)]
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        (7, 1, None, 20, TODAY),
        (8, 1, "Old", 1, relative_date(-1)),
        (9, 1, "Fog", 20, None),
        (10, None, "Hail", 20, TODAY),
    ]


def test_delete_supersedes_late_arriving_older_write(warehouse_of):
    warehouse = warehouse_of(forecasts=[(7, None, "Sun", 1, TODAY)])

    for edit in [
        (900, MORNING, True, 7, None, None, None, None),
        (1, MORNING, False, 7, None, TODAY, "Rain", 2),
    ]:
        append_input_file(Path(warehouse.inputs.path), FORECAST_EDITS, [edit])
        edit_stream(
            warehouse, warehouse.inputs.stream(FORECAST_EDITS)
        ).awaitTermination()

    assert warehouse.read(FORECASTS).isEmpty()
    assert collect_sorted_rows(warehouse.read(REFUSED_EDITS), "seq", "broken_rule") == [
        (1, "superseded")
    ]


def test_edits_are_deduplicated_across_batches(warehouse_of):
    insert_edit = (1, MORNING, False, 7, None, TODAY, "Sun", 1)
    warehouse = warehouse_of(
        forecast_edits=[insert_edit, (2, MORNING, True, 7, None, None, None, None)]
    )

    for _ in range(2):
        edit_stream(
            warehouse, warehouse.inputs.stream(FORECAST_EDITS)
        ).awaitTermination()
        append_input_file(Path(warehouse.inputs.path), FORECAST_EDITS, [insert_edit])

    assert warehouse.read(FORECASTS).isEmpty()
    assert collect_sorted_rows(warehouse.read(FORECAST_CHANGES), "seq", "op") == [
        (1, "INSERT"),
        (2, "DELETE"),
    ]
