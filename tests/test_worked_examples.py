"""Query tests on small tables with hand-computed expected results. All names and addresses are fictional."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import (
    MORNING,
    TODAY,
    at,
    relative_date,
    collect_sorted_rows,
    make_weather_body,
    write_inputs,
)
from zonecast.plans.catalog import QUERIES

MAIL_CHANNEL = "bulletin_mail"
FEBRUARY = date(2024, 2, 1)

WEATHER_INPUTS = {
    "zones": [
        (1, "UTC-08", "Ana/Bel", "Sal"),
        (2, "UTC+01", "Bel", None),
        (3, "UTC+01", "Ana", "Tor"),
        (4, "", "", ""),
    ],
    "zone_info": [(10, 1, "S", "T", "I", "V"), (20, 2, "S", "T", "I", "V")],
    "forecasts": [
        (1, 1, "Sun", 10, relative_date(-2)),
        (2, 1, "Rain", 20, TODAY),
        (3, 2, "sun ", 0, relative_date(-1)),
        (4, 2, "Rain", 999, TODAY),
        (5, 3, "Rain", 30, TODAY),
        (6, 9, None, None, None),
    ],
    "forecast_edits": [
        (1, at(1), False, 1, 1, relative_date(-2), "Sun", 10),
        (2, at(2), False, 2, 1, TODAY, "Fog", 20),
        (3, at(3), True, 3, None, None, None, None),
        (4, at(4), False, 7, 1, relative_date(-1), "Hail", 1),
        (5, at(5), False, 8, 3, relative_date(-1), "Hail", 1),
        (6, at(6), True, 8, None, None, None, None),
    ],
    "responses": [
        *((seq, 1, at(seq), None, "down") for seq in (1, 2, 3)),
        (4, 1, at(4), make_weather_body("Sun", "21"), None),
        (5, 2, at(4), None, "down"),
    ],
}
EXPECTED_SAL_HTML = (
    "<div><h1>Morning bulletin</h1><h2>UTC-08 - Sal</h2><p>Ana/Bel</p><p>S</p><p>T</p><p>Rain (20 C)</p>"
    '<img src="I" alt="Sal"><a href="V">video</a><hr></div>'
)
WEATHER_EXPECTED = {
    "forecast_versions": [
        (1, 1, 1, relative_date(-2), "Sun", 10, None, None, None, None),
        (2, 1, 1, TODAY, "Rain", 20, None, None, 2, at(2)),
        (2, 2, 1, TODAY, "Fog", 20, 2, at(2), None, None),
        (3, 1, 2, relative_date(-1), "sun ", 0, None, None, 3, at(3)),
        (4, 1, 2, TODAY, "Rain", 999, None, None, None, None),
        (5, 1, 3, TODAY, "Rain", 30, None, None, None, None),
        (6, 1, 9, None, None, None, None, None, None, None),
        (7, 1, 1, relative_date(-1), "Hail", 1, 4, at(4), None, None),
        (8, 1, 3, relative_date(-1), "Hail", 1, 5, at(5), 6, at(6)),
    ],
    "net_changes": [
        (2, "UPDATE", 1, TODAY, "Fog", 20, 1),
        (3, "DELETE", 2, relative_date(-1), "sun ", 0, 1),
        (7, "INSERT", 1, relative_date(-1), "Hail", 1, 1),
    ],
    "outdated_bulletins": [(relative_date(-1), 1, 1, 0), (TODAY, 0, 0, 1)],
    "bulletin_pages": [("UTC+01", 1, 1, None), ("UTC-08", 1, 1, EXPECTED_SAL_HTML)],
    "bulletin_coverage": [
        (relative_date(-2), 1, 1, 0, 2),
        (relative_date(-1), 1, 1, 0, 2),
        (TODAY, 2, 0, 1, 1),
    ],
    "bulletin_blockers": [("zones", 2, "city", 2, 2, relative_date(-1), TODAY)],
    "collated_mailing": [("section", 10, "UTC-08", 1), ("section", 20, "UTC+01", 2)],
    "conditions_outlook": [
        (state, days_ahead, "rain", 1.0)
        for state in ("rain", "sun")
        for days_ahead in range(1, 8)
    ],
    "forecast_gaps": [
        (1, relative_date(-1), relative_date(-1), 1),
        (2, relative_date(-2), relative_date(-2), 1),
        (3, relative_date(-2), relative_date(-1), 2),
        (4, relative_date(-2), TODAY, 3),
    ],
    "last_known_forecasts": [
        (1, relative_date(-2), 1, "Sun", 10, 0),
        (1, relative_date(-1), 1, "Sun", 10, 1),
        (1, TODAY, 2, "Rain", 20, 0),
        (2, relative_date(-1), 3, "sun ", 0, 0),
        (2, TODAY, 4, "Rain", 999, 0),
        (3, TODAY, 5, "Rain", 30, 0),
    ],
    "daily_extremes": [
        (relative_date(-2), "coldest", 1, 1, "UTC-08", "Sal", 10),
        (relative_date(-2), "warmest", 1, 1, "UTC-08", "Sal", 10),
        (relative_date(-1), "coldest", 1, 2, "UTC+01", None, 0),
        (relative_date(-1), "warmest", 1, 2, "UTC+01", None, 0),
        (TODAY, "coldest", 1, 1, "UTC-08", "Sal", 20),
        (TODAY, "coldest", 2, 3, "UTC+01", "Tor", 30),
        (TODAY, "warmest", 1, 3, "UTC+01", "Tor", 30),
        (TODAY, "warmest", 2, 1, "UTC-08", "Sal", 20),
    ],
    "zone_monthly_weather": [
        (1, FEBRUARY, 2, 10, 20, 15.0, 15.0, "rain"),
        (2, FEBRUARY, 1, 0, 0, 0.0, 0.0, "sun"),
        (3, FEBRUARY, 1, 30, 30, 30.0, 30.0, "rain"),
    ],
    "country_weather_rollup": [
        ("all", None, None, 3, 4, 0, 30, 15.0),
        ("country", "Ana", None, 2, 3, 10, 30, 20.0),
        ("country", "Bel", None, 2, 3, 0, 20, 10.0),
        ("country_month", "Ana", FEBRUARY, 2, 3, 10, 30, 20.0),
        ("country_month", "Bel", FEBRUARY, 2, 3, 0, 20, 10.0),
    ],
    "zone_delete_check": [
        (1, 2, 1, False),
        (2, 2, 1, False),
        (3, 1, 0, False),
        (4, 0, 0, True),
    ],
    "prune_zones": WEATHER_INPUTS["zones"][:3],
    "check_references": [("forecasts", 6, 9)],
    "zone_outages": [(1, at(1), at(3), 3, at(4))],
    "local_day_forecasts": [(1, relative_date(-1), -480, "Sun", 21, 1)],
}

MAILING_INPUTS = {
    "members": [
        (1, "Zé", "z@one.example"),
        (2, "Álvaro", " Z@One.example"),
        (3, "bia", None),
    ],
    "forecasts": [(1, 7, "Sun", 1, TODAY), (2, 8, "Sun", 1, TODAY)],
    "notifications": [
        (
            1,
            MAIL_CHANNEL,
            at(0),
            json.dumps(
                {
                    "op": "INSERT",
                    "zone_id": 7,
                    "forecast_id": 1,
                    "forecast_date": "2024-02-29",
                }
            ),
        ),
        (
            2,
            MAIL_CHANNEL,
            at(1),
            json.dumps({"op": "UPDATE", "zone_id": 8, "forecast_id": 2}),
        ),
        (3, MAIL_CHANNEL, at(31), "{"),
    ],
    "receipts": [
        *(
            (1, MAIL_CHANNEL, at(fired), at(fired + 1), f"550 no. {fired}")
            for fired in (0, 10, 20)
        ),
        *((2, MAIL_CHANNEL, at(fired), at(fired + 3), None) for fired in (0, 10, 20)),
        (3, MAIL_CHANNEL, at(0), at(1), "421 busy"),
        (3, MAIL_CHANNEL, at(0), at(2), None),
    ],
    "burst_receipts": [
        (1, MAIL_CHANNEL, at(3), at(4), None),
        (1, MAIL_CHANNEL, at(9), at(10), None),
        (2, MAIL_CHANNEL, at(3), at(4), None),
        (9, MAIL_CHANNEL, at(3), at(4), None),
        (2, MAIL_CHANNEL, at(33), at(34), ""),
        (3, MAIL_CHANNEL, at(2), at(4), None),
    ],
    "log_lines": [
        (1, "Mailing done, recipients: 3", at(5)),
        (2, "Mailing done, recipients: 1", at(11)),
        (3, "Mailing failed: too early", at(2)),
        (4, "Forecast added for zone 7", MORNING),
        (5, "Fetch failed for Sal: timed out\nagain", MORNING),
    ],
}
MAILING_EXPECTED = {
    "burst_contents": [
        (at(3), 1, 1, 0, 0, 2, 1, False),
        (at(33), 0, 0, 0, 1, 0, 0, True),
    ],
    "quiet_period_sweep": [
        (MAIL_CHANNEL, 500, 3, 1, 500_000, 9),
        (MAIL_CHANNEL, 2000, 2, 2, 3_000_000, 6),
        (MAIL_CHANNEL, 10_000, 2, 2, 11_000_000, 6),
        (MAIL_CHANNEL, 60_000, 1, 3, 91_000_000, 3),
        (MAIL_CHANNEL, 3_600_000, 1, 3, 3_631_000_000, 3),
    ],
    "address_health": [
        (1, 3, 3, 3, None, True),
        (2, 3, 0, 0, at(20), False),
        (3, 1, 0, 0, at(0), False),
    ],
    "resend_list": [
        (at(0), 1, "z@one.example", "refused", "550 no. 0"),
        (at(10), 1, "z@one.example", "refused", "550 no. 10"),
        (at(10), 3, None, "no_receipt", None),
        (at(20), 1, "z@one.example", "refused", "550 no. 20"),
        (at(20), 3, None, "no_receipt", None),
    ],
    "mail_domain_report": [
        ("(none)", relative_date(-3), 2, 1, 1, 0.5, 1.5),
        ("one.example", relative_date(-3), 6, 2, 3, 0.5, 2.0),
    ],
    "duplicate_addresses": [(1, "z@one.example", 2, 1), (2, "z@one.example", 2, 1)],
    "collated_mailing": [
        ("recipient", 1, "Zé", 3),
        ("recipient", 2, "Álvaro", 1),
        ("recipient", 3, "bia", 2),
    ],
    "mailing_log_reconcile": [
        (at(3), 2, 2, 0, at(5), "repeated"),
        (at(33), 1, 0, 0, None, "unlogged"),
    ],
    "delivery_reconcile": [
        (at(3), 1, 1, 0, 1, 1, 4, 0, 4, "agrees"),
        (at(33), 0, 0, 1, 2, 0, 0, 1, 0, "unlogged"),
    ],
    "audit_reconcile": [(8, TODAY, 1, 0)],
    "unnotified_forecasts": [(2, 8, TODAY, 1)],
    "logged_failure_causes": [("timed out", 1, "Sal", 1, 1)],
    "log_daily_summary": [
        (TODAY, "fetch_failure", 1, None),
        (TODAY, "insert_audit", 1, None),
        (TODAY, "send_failure", 1, None),
        (TODAY, "send_success", 2, 4),
    ],
}

FAULT_INPUTS = {
    "zones": [
        (1, "UTC+01     ", "A&B", "São 5%"),
        (2, "UTC+05:45:00", None, None),
        (3, "é" * 10, "C", "a/b"),
    ],
    "zone_info": [
        (10, 1, "<i>", None, "HTTPS://i", "http://v w"),
        (20, 2, "it's", "&amp;", "", "ftp://v"),
    ],
    "members": [
        (1, "bia", "b@one.example"),
        (2, "Zé", "z@@one"),
        (3, None, " "),
        (4, "Zé", "z@one.example"),
    ],
    "forecasts": [
        (1, 1, "Sun", 1, relative_date(-1)),
        (2, 1, "Fog", -2, relative_date(-1)),
        (3, 2, None, None, relative_date(-1)),
    ],
    "forecast_edits": [
        (1, at(1), False, 1, 1, relative_date(-1), "Rain", 1),
        (2, at(1), False, 1, 1, relative_date(-1), "Hail", 1),
        (3, at(2), False, 2, None, TODAY, "Fog", 1),
        (4, at(2), True, 3, 7, TODAY, None, None),
        (5, at(2), True, 9, None, None, None, None),
    ],
    "responses": [
        (1, 1, at(60), make_weather_body("Rain", "5"), None),
        (2, 1, at(0), make_weather_body("Sun", 21), None),
        (2, 1, at(0), make_weather_body("Sun", 21), None),
        (3, 3, at(0), make_weather_body(), "down"),
        (4, 3, at(0), "{", None),
        (5, 3, at(0), "{}", None),
        (6, 3, at(0), make_weather_body("Sun", "warm"), None),
        (7, 3, at(0), make_weather_body("x" * 101), None),
        (8, 9, at(0), make_weather_body(), None),
    ],
    "receipts": [
        *(
            (member_id, MAIL_CHANNEL, at(fired), at(fired + 1), None)
            for fired in (0, 10)
            for member_id in (1, 2, 3, 4)
        ),
        (1, MAIL_CHANNEL, at(10), at(11), "550 first in time"),
        (4, MAIL_CHANNEL, at(10), at(12), "550 first in order"),
        (1, MAIL_CHANNEL, at(20), at(21), None),
        (9, MAIL_CHANNEL, at(20), at(21), "550 no member"),
    ],
}
FAULT_EXPECTED = {
    "check_lengths": [
        ("zones", "label", 1, 11, "trimmed", "UTC+01    "),
        ("zones", "label", 2, 12, "rejected", None),
    ],
    "check_media_links": [
        (10, "video_url", "http://v w", "unsafe_character"),
        (20, "image_url", "", "missing"),
        (20, "video_url", "ftp://v", "bad_start"),
    ],
    "check_addresses": [(2, 1, "z@@one", "malformed", 3), (3, 4, " ", "missing", 0)],
    "request_urls": [
        (1, "São 5%", "http://weather.example/S%C3%A3o%205%25?format=j1", None),
        (2, None, None, "missing_city"),
        (3, "a/b", "http://weather.example/a/b?format=j1", None),
    ],
    "refresh_run_report": [
        (at(0), 7, 1, 1, 1, 1, 1, 1, 1, 1, 1),
        (at(60), 1, 1, 0, 0, 0, 0, 0, 0, 1, 2),
    ],
    "response_shape_drift": [
        ("lang_pt", "array", 5, at(0), at(60)),
        ("temp_C", "number", 1, at(0), at(0)),
        ("temp_C", "string", 4, at(0), at(60)),
    ],
    "stale_overwrites": [(1, TODAY, at(0), "Sun", 21, at(60), "Rain", 5)],
    "latest_per_zone": [
        (1, relative_date(-1), 2, "Fog", -2),
        (2, relative_date(-1), 3, None, None),
    ],
    "render_sections": [
        (relative_date(-1), 10, 1, None),
        (relative_date(-1), 20, 2, None),
    ],
    "render_safe_sections": [
        (
            10,
            1,
            "<h2>UTC+01      - São 5%</h2><p>A&amp;B</p><p>&lt;i&gt;</p><p></p><p>Fog (-2 C)</p>"
            '<img src="HTTPS://i" alt="São 5%"><a href="http://v w">video</a><hr>',
            1,
        ),
        (
            20,
            2,
            "<h2>UTC+05:45:00 - </h2><p></p><p>it&#x27;s</p><p>&amp;amp;</p><p> ( C)</p>"
            '<img src="" alt=""><a href="ftp://v">video</a><hr>',
            4,
        ),
    ],
    "assemble_bulletin": [
        (relative_date(-1), 0, None, None, "<div><h1>Morning bulletin</h1>"),
        (relative_date(-1), 1, 1, 10, None),
        (relative_date(-1), 2, 2, 20, None),
        (relative_date(-1), 3, None, None, "</div>"),
    ],
    "ordered_recipients": [
        (1, 3, "bia", "b@one.example"),
        (2, 1, "Zé", "z@@one"),
        (3, 4, None, " "),
        (4, 2, "Zé", "z@one.example"),
    ],
    "build_outbox": [
        (
            member_id,
            send_order,
            name,
            email,
            "desk@bulletin.example",
            "Morning bulletin",
            36,
        )
        for (member_id, name, email), send_order in zip(
            FAULT_INPUTS["members"], [3, 1, 4, 2]
        )
    ],
    "delivery_outcomes": [
        (MAIL_CHANNEL, at(0), "sent", 4, None, None),
        (MAIL_CHANNEL, at(10), "failed", 4, 2, "550 first in order"),
        (MAIL_CHANNEL, at(20), "pending", 1, None, None),
    ],
}


@pytest.mark.parametrize("name", WEATHER_EXPECTED)
def test_query_results_on_weather_inputs(spark, tmp_path, name):
    assert (
        collect_sorted_rows(
            QUERIES[name](spark, write_inputs(tmp_path, WEATHER_INPUTS))
        )
        == WEATHER_EXPECTED[name]
    )


@pytest.mark.parametrize("name", MAILING_EXPECTED)
def test_query_results_on_mailing_inputs(spark, tmp_path, name):
    assert (
        collect_sorted_rows(
            QUERIES[name](spark, write_inputs(tmp_path, MAILING_INPUTS))
        )
        == MAILING_EXPECTED[name]
    )


@pytest.mark.parametrize("name", FAULT_EXPECTED)
def test_query_results_on_invalid_inputs(spark, tmp_path, name):
    assert (
        collect_sorted_rows(QUERIES[name](spark, write_inputs(tmp_path, FAULT_INPUTS)))
        == FAULT_EXPECTED[name]
    )


def test_notifications_are_deduplicated_per_transaction_and_nulls_fall_back_to_old_row(
    spark, tmp_path
):
    notifications = QUERIES["encode_notifications"](
        spark, write_inputs(tmp_path, FAULT_INPUTS)
    )

    assert collect_sorted_rows(notifications.drop("payload")) == [
        (1, MAIL_CHANNEL, at(1), "UPDATE", 1, 1, relative_date(-1)),
        (3, MAIL_CHANNEL, at(2), "UPDATE", 2, 1, TODAY),
        (4, MAIL_CHANNEL, at(2), "DELETE", 3, 2, relative_date(-1)),
    ]


def test_anomaly_requires_seven_prior_readings_and_eight_degree_deviation(
    spark, tmp_path
):
    readings = {
        1: [10] * 7 + [18],
        2: [10] * 7 + [17],
        3: [999] + [10] * 6 + [30],
        4: [7, 13] + [10] * 5 + [2],
    }
    forecasts = [
        (10 * zone + i, zone, "Sun", readings[zone][i], relative_date(i - 7))
        for zone in readings
        for i in range(8)
    ]

    anomalies = QUERIES["temperature_anomalies"](
        spark, write_inputs(tmp_path, {"forecasts": forecasts})
    )

    assert collect_sorted_rows(anomalies) == [
        (1, TODAY, 18, 7, 10.0, "warm"),
        (4, TODAY, 2, 7, 10.0, "cold"),
    ]


def test_outlook_multiplies_daily_transition_probabilities(
    spark, tmp_path, nothing_is_small
):
    forecasts = [
        (i, 1, conditions, 1, relative_date(i))
        for i, conditions in enumerate(["Sun", "Sun", "Rain"])
    ]

    outlook = QUERIES["conditions_outlook"](
        spark, write_inputs(tmp_path, {"forecasts": forecasts})
    )

    sun_probabilities = collect_sorted_rows(
        outlook.filter("to_state = 'sun'"), "days_ahead", "probability"
    )
    assert sun_probabilities == [
        (days_ahead, 0.5**days_ahead) for days_ahead in range(1, 8)
    ]


def test_decode_notifications_parses_timestamp_formats_and_requires_single_json_value(
    spark, tmp_path
):
    timestamps = [
        "2024-02-29T07:00+00:00",
        "2024-02-29T08:00+01",
        "2024-02-29T07:00:00,5Z",
        "2024-02-29T07:00",
    ]
    payloads = [
        *(json.dumps({"recorded_at": timestamp}) for timestamp in timestamps),
        "{},731590246813579024",
        "{},0]",
    ]
    inputs = write_inputs(
        tmp_path,
        {
            "notifications": [
                (seq, MAIL_CHANNEL, MORNING, payload)
                for seq, payload in enumerate(payloads)
            ]
        },
    )

    assert collect_sorted_rows(
        QUERIES["decode_notifications"](spark, inputs), "seq", "status", "recorded_at"
    ) == [
        (0, "ok", MORNING),
        (1, "ok", MORNING),
        (2, "ok", at(0.5)),
        (3, "ok", None),
        (4, "raw", None),
        (5, "raw", None),
    ]
