from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, timedelta
from pathlib import Path
from threading import Event
from time import monotonic, sleep

import pytest

from tests.support import (
    MORNING,
    TODAY,
    at,
    frame,
    append_input_file,
    collect_sorted_rows,
    make_weather_body,
)
from zonecast.functions.html import Template
from zonecast.jobs.edits import apply_edits
from zonecast.jobs.mailing import MailSettings
from zonecast.plans.streams import live_bulletin_service
from zonecast.sources.outputs import BODIES, MAILINGS
from zonecast.sources.tables import FORECAST_EDITS, MEMBERS, NOTIFICATIONS, RESPONSES
from zonecast.sources.warehouse import Warehouse
from zonecast.streaming.listener import ARRIVALS, listen
from zonecast.streaming.service import clock_from, serve

TEMPLATE = Template("<ul>", "<li>{conditions}</li>", "</ul>")
TABLES = {
    "zones": [(zone, "UTC+00", "Ana", "Port Sal") for zone in (1, 2)],
    "zone_info": [(zone, zone, "", "", "", "") for zone in (1, 2)],
    "members": [(1, "Ada", None)],
}


def wait_for(condition):
    deadline = monotonic() + 120
    while not condition():
        assert monotonic() < deadline
        sleep(0.2)


def read_mailed_sections(warehouse):
    snapshot = warehouse.snapshot()
    return collect_sorted_rows(
        snapshot.read(MAILINGS)
        .join(snapshot.read(BODIES), "body_id")
        .filter("part = 1"),
        "fire_at",
        "html",
    )


def test_burst_triggers_mailing_after_debounce_with_latest_forecasts(
    spark, warehouse_of
):
    listener_warehouse = warehouse_of(**TABLES)
    writer_warehouse = Warehouse(
        spark, listener_warehouse.path, listener_warehouse.inputs.path
    )
    clock_times = [MORNING]
    fired = Event()
    finished = Event()

    def apply_edit_and_wait_for_arrival(seq, conditions):
        apply_edits(
            writer_warehouse,
            frame(
                spark,
                FORECAST_EDITS,
                [(seq, MORNING, False, 1, 1, TODAY, conditions, 1)],
            ),
        )
        wait_for(lambda: writer_warehouse.read(ARRIVALS).count() == seq)

    with ThreadPoolExecutor(1) as pool:
        listener = pool.submit(
            listen,
            listener_warehouse,
            MailSettings(template=TEMPLATE),
            keep_going=lambda: not finished.is_set(),
            after_firing=fired.set,
            clock=lambda: clock_times[-1].replace(tzinfo=UTC),
        )
        try:
            apply_edit_and_wait_for_arrival(1, "First")
            clock_times.append(at(1.5))
            apply_edit_and_wait_for_arrival(2, "Second")
            clock_times.append(at(3.4))
            assert not fired.wait(1.5)
            clock_times.append(at(3.5))
            assert fired.wait(120)
        finally:
            clock_times.append(at(60))
            finished.set()
        listener.result()

    assert read_mailed_sections(listener_warehouse) == [(at(3.5), "<li>Second</li>")]


@pytest.mark.parametrize("shuffle_width", ["1", "4"])
def test_backlog_produces_one_mailing_regardless_of_batch_count(
    warehouse_of, setting, shuffle_width
):
    setting("spark.sql.shuffle.partitions", shuffle_width)
    warehouse = warehouse_of(**TABLES)
    for seq in range(100):
        append_input_file(
            Path(warehouse.inputs.path),
            NOTIFICATIONS,
            [(seq, "bulletin_mail", MORNING, None)],
        )

    notification_stream = warehouse.inputs.stream(NOTIFICATIONS)
    listen(
        warehouse,
        MailSettings(quiet=timedelta(seconds=0.05)),
        notification_stream,
        keep_going=lambda: False,
    )

    assert collect_sorted_rows(warehouse.read(MAILINGS), "n_events", "n_messages") == [
        (100, 1)
    ]


def test_final_bulletin_reflects_response_and_edit_streams(warehouse_of):
    warehouse = warehouse_of(
        **TABLES,
        responses=[(1, 1, MORNING, make_weather_body("Fetched"), None)],
        forecast_edits=[(1, MORNING, False, 500, 2, TODAY, "Edited", 1)],
    )
    streams = [warehouse.inputs.stream(table) for table in (RESPONSES, FORECAST_EDITS)]

    serve(
        warehouse,
        *streams,
        MailSettings(quiet=timedelta(seconds=0.2), template=TEMPLATE),
        clock=clock_from(MORNING),
    )

    assert [html for _, html in read_mailed_sections(warehouse)[-2:]] == [
        "<li>Edited</li>",
        "<li>Fetched</li>",
    ]
    assert collect_sorted_rows(warehouse.read(MAILINGS), "n_events") == [(2,)]


def test_every_notification_is_mailed_once_to_every_member(spark, data_dirs, tmp_path):
    warehouse = Warehouse(spark, tmp_path, data_dirs["awkward"])

    mailings = collect_sorted_rows(
        live_bulletin_service(spark, data_dirs["awkward"], warehouse),
        "n_events",
        "n_messages",
    )

    assert (
        sum(n_events for n_events, _ in mailings)
        == warehouse.read(NOTIFICATIONS).count()
        > 0
    )
    assert {n_messages for _, n_messages in mailings} == {
        warehouse.read(MEMBERS).count()
    }
