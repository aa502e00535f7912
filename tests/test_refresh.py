from __future__ import annotations

import json
from collections import Counter
from uuid import uuid4

import pytest

from tests.support import (
    MORNING,
    TODAY,
    at,
    relative_date,
    collect_sorted_rows,
    make_weather_body,
)
from zonecast.jobs import journal
from zonecast.jobs.backlog import replay_backlog
from zonecast.jobs.mailing import MailSettings
from zonecast.jobs.refresh import run_daily_refresh, upsert_forecasts
from zonecast.plans.changes import refresh_changes
from zonecast.sources.outputs import BODIES, FETCHED_RESPONSES, LOG, MAILINGS, OUTBOX
from zonecast.sources.tables import FORECASTS, NOTIFICATIONS, RESPONSES
from zonecast.sources.weather_service import WeatherService

CITIES = {1: "Port Sal", 2: "Névoa", 3: "Slow", 4: "Garbled", 5: None}
TABLES = {
    "zones": [(zone, "UTC+13", "Ana", city) for zone, city in CITIES.items()],
    "forecasts": [
        (10, 1, "Old", 1, TODAY),
        (11, 3, "Old", 1, TODAY),
        (12, 2, "Old", 1, relative_date(-1)),
    ],
    "log_lines": [(100, "earlier", None)],
}
EXPECTED_AFTER_FIRST_RUN = [
    (10, 1, None, 20, TODAY),
    *TABLES["forecasts"][1:],
    (13, 2, "Fog", 7, TODAY),
]


def answer(url, timeout, headers):
    """Stub the weather service, with a timeout for one city and a corrupt response for another."""
    if "Slow" in url:
        raise TimeoutError("timed out")
    if "Garbled" in url:
        return b"\xff"
    return (
        make_weather_body(None)
        if "Port%20Sal" in url
        else make_weather_body("Fog", "7")
    ).encode()


def messages(warehouse):
    return Counter(
        message for (message,) in collect_sorted_rows(warehouse.read(LOG), "message")
    )


def read_notified_changes(warehouse):
    payloads = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            warehouse.read(NOTIFICATIONS), "seq", "payload"
        )
    ]
    return [(payload["op"], payload["forecast_id"]) for payload in payloads]


def test_refresh_upserts_logs_notifies_and_isolates_failures_per_zone(warehouse_of):
    warehouse = warehouse_of(**TABLES)

    report_df = run_daily_refresh(warehouse, TODAY, WeatherService(answer))

    assert collect_sorted_rows(report_df) == [
        (1, "updated", None, 10, None, 20),
        (2, "inserted", None, None, "Fog", 7),
        (3, "failed", "transport", 11, "Old", 1),
        (4, "failed", "transport", None, None, None),
        (5, "failed", "missing_city", None, None, None),
    ]
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == EXPECTED_AFTER_FIRST_RUN
    assert read_notified_changes(warehouse) == [("UPDATE", 10), ("INSERT", 13)]
    log_lines = collect_sorted_rows(
        warehouse.read(LOG), "log_id", "message", "logged_at"
    )
    assert [line for line in log_lines if "Garbled" not in line[1]] == [
        (100, "earlier", None),
        (101, "Forecast added for zone 2", MORNING),
        (102, "Fetch failed for Slow: timed out", MORNING),
        (104, "Fetch failed for : missing_city", MORNING),
    ]


def test_fetches_each_zone_once_and_retries_only_missing_zones(warehouse_of, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_and_fetch(url, timeout, headers):
        (calls_dir / uuid4().hex).write_text(f"{url} {timeout} {headers['User-Agent']}")
        return answer(url, timeout, headers)

    warehouse = warehouse_of(**TABLES)
    run_daily_refresh(warehouse, TODAY, WeatherService(record_and_fetch))
    run_daily_refresh(
        warehouse, TODAY, WeatherService(record_and_fetch), only_missing=True
    )

    assert warehouse.read(FETCHED_RESPONSES).count() == 7
    assert Counter(call_file.read_text() for call_file in calls_dir.iterdir()) == {
        f"http://weather.example/{city}?format=j1 10 Mozilla/5.0": n_calls
        for city, n_calls in {
            "Port%20Sal": 1,
            "N%C3%A9voa": 1,
            "Slow": 1,
            "Garbled": 2,
        }.items()
    }


def test_default_client_fetches_url_and_reports_not_found_error(tmp_path):
    (tmp_path / "Port Sal").write_text(make_weather_body())
    service = WeatherService()

    assert service.ask(f"{tmp_path.as_uri()}/Port%20Sal") == {
        "body": make_weather_body(),
        "error": None,
    }
    assert "No such file" in service.ask(f"{tmp_path.as_uri()}/Nowhere")["error"]


def test_failed_refresh_commits_nothing_and_rerun_adds_no_duplicate_forecasts(
    warehouse_of, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    warehouse = warehouse_of(**TABLES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(journal, "announce", simulate_crash)
        run_daily_refresh(warehouse, TODAY, WeatherService(answer))
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == TABLES["forecasts"]
    assert messages(warehouse) == {"earlier": 1}

    for _ in range(2):
        run_daily_refresh(warehouse, TODAY, WeatherService(answer))

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == EXPECTED_AFTER_FIRST_RUN
    assert messages(warehouse)["Forecast added for zone 2"] == 1
    assert read_notified_changes(warehouse) == [
        ("UPDATE", 10),
        ("INSERT", 13),
        ("UPDATE", 10),
        ("UPDATE", 13),
    ]


def test_backlog_upsert_is_idempotent(warehouse_of):
    responses = [
        (2, 2, MORNING, make_weather_body("Fog", 7), None),
        (1, 2, at(60), make_weather_body("Earlier"), None),
    ]
    warehouse = warehouse_of(
        **TABLES, responses=[*responses, (3, 1, MORNING, make_weather_body(None), None)]
    )

    for _ in range(2):
        merged_df = upsert_forecasts(warehouse, warehouse.inputs.read(RESPONSES))
        assert (
            collect_sorted_rows(merged_df, *FORECASTS.columns)
            == EXPECTED_AFTER_FIRST_RUN
        )


def test_null_to_null_conditions_update_is_marked_unchanged(spark, warehouse_of):
    responses = [
        (seq, 2, MORNING, make_weather_body(text), None)
        for seq, text in enumerate([None, None, "Sun"])
    ]

    changes_df = refresh_changes(
        spark, warehouse_of(**TABLES, responses=responses).inputs.path
    )

    assert collect_sorted_rows(changes_df, "seq", "op", "unchanged") == [
        (0, "INSERT", False),
        (1, "UPDATE", True),
        (2, "UPDATE", False),
    ]


def test_backlog_replay_mails_point_in_time_bulletins(warehouse_of):
    responses = [
        (5, 2, at(0), make_weather_body("Fog"), None),
        (6, 1, at(60), make_weather_body("Hail"), None),
        (4, 2, at(61), make_weather_body("Overruled"), None),
        (7, 3, at(120), None, "timed out"),
    ]
    zone_info = [(zone, zone, "", "", "", "") for zone in (1, 2)]
    warehouse = warehouse_of(
        **TABLES, responses=responses, zone_info=zone_info, members=[(1, "Ada", None)]
    )

    replay_backlog(warehouse, warehouse.inputs.read(RESPONSES), MailSettings())

    sections_df = (
        warehouse.read(MAILINGS)
        .join(warehouse.read(BODIES), "body_id")
        .filter("zone_id IS NOT NULL")
    )
    assert collect_sorted_rows(
        sections_df.selectExpr(
            "fire_at", "zone_id", "regexp_extract(html, '([A-Za-z]+) [(]') AS sky"
        )
    ) == [
        (at(2), 1, "Old"),
        (at(2), 2, "Fog"),
        (at(63), 1, "Hail"),
        (at(63), 2, "Fog"),
    ]
    assert collect_sorted_rows(warehouse.read(OUTBOX), "fire_at", "member_id") == [
        (at(2), 1),
        (at(63), 1),
    ]
    assert read_notified_changes(warehouse) == [
        ("INSERT", 13),
        ("UPDATE", 13),
        ("UPDATE", 10),
    ]
    assert set(messages(warehouse)) == {
        "earlier",
        "Forecast added for zone 2",
        "Fetch failed for Slow: timed out",
    }


def test_backlog_replay_does_not_rescan_outbox_or_observations_for_summaries(
    warehouse_of, actions
):
    responses = [
        (1, 1, at(0), make_weather_body(), None),
        (2, 3, at(0), None, "timed out"),
    ]
    zone_info = [(1, 1, "", "", "", "")]
    warehouse = warehouse_of(
        **TABLES, responses=responses, zone_info=zone_info, members=[(1, "Ada", None)]
    )

    replay_backlog(warehouse, warehouse.inputs.read(RESPONSES), MailSettings())

    (observations_dir,) = (
        path.rpartition("/")[2]
        for path, files in actions
        if "responses.parquet" in files
    )
    # One scan each for the bursts, the upsert, the changes, the failures and the bodies.
    assert sum(observations_dir in files for _, files in actions) == 5
    assert not any("/outbox/" in files for _, files in actions)


@pytest.mark.parametrize(
    "members", [[], [(1, "Ada", None), (1, "Ada", None), (None, None, None)]]
)
def test_burst_spanning_midnight_updates_both_dates_and_counts_all_messages(
    warehouse_of, members
):
    seconds_to_midnight = 17 * 3600
    responses = [
        (1, 1, at(seconds_to_midnight - 1), make_weather_body("Fog"), None),
        (2, 1, at(seconds_to_midnight), make_weather_body(None), None),
        (3, 3, at(-86_400), None, "timed out"),
        (4, 2, None, make_weather_body("Hail"), None),
    ]
    forecasts = [
        (10, 1, "Old", 1, TODAY),
        (11, 1, "Old", 1, relative_date(1)),
        (12, 2, "Old", 1, None),
    ]
    warehouse = warehouse_of(
        zones=TABLES["zones"],
        forecasts=forecasts,
        responses=responses * 2,
        members=members,
    )

    replay_backlog(warehouse, warehouse.inputs.read(RESPONSES), MailSettings())

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        (10, 1, "Fog", 20, TODAY),
        (11, 1, None, 20, relative_date(1)),
        (12, 2, "Old", 1, None),
        (13, 2, "Hail", 20, None),
    ]
    assert collect_sorted_rows(warehouse.read(MAILINGS), "n_events", "n_messages") == [
        (2, len(members))
    ]
    assert warehouse.read(OUTBOX).count() == len(members)
    assert messages(warehouse)["Fetch failed for Slow: timed out"] == 1
