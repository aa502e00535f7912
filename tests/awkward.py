"""Small edge-case input tables: nulls, duplicates, ties, boundary values, malformed JSON and one hot key each.

All names, addresses and corrupted texts here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import MORNING, relative_date, make_weather_body

ZONE_IDS = [-3, 0, *range(1, 25), 2**33]
UNKNOWN_ZONE_IDS = [77, 2**40]
HOT_ZONE_ID = 7
MEMBER_IDS = [-1, *range(2, 40, 2), 2**35]

LABELS = [
    "UTC-08",
    "UTC+05:45",
    "UTC+14",
    "UTC-00:30",
    "UTC+15",
    "UTC+01\n",
    "UTC+5",
    "",
    "UTC+01     ",
    "ü" * 11,
]
COUNTRIES = ["Ana", "Ana/Bel", " Bel / Ana /Bel", "ana", "//", "", "Cé/", "x" * 151]
CITIES = [
    "Port Sal",
    " port sal ",
    "PORT SAL",
    "a b/c~d*e+ã%2F",
    "A & <B>",
    "Sa\u0303o",
    "São",
    "🌧",
    "",
    "{city}: x",
]
WEATHER_DESCRIPTIONS = [
    "Sun",
    " sun",
    "SUN",
    "Rain",
    "Névoa",
    'It\'s "grey" &amp; wet',
    "",
    " ",
    "é" * 100,
    "y" * 100 + "   ",
]
OVERLENGTH_TEXT = "z" * 101
TEXTS = [
    "Plain",
    "two\nlines\r\n",
    'say "hi", \\ then',
    "<b>bold</b>",
    "",
    " padded ",
    "\uffff",
    "😀" * 30,
    "\\N",
]
LINKS = [
    "https://a.example/1",
    "HTTP://b.example",
    "https://",
    "ftp://c.example",
    "https://d.example/a b",
    "",
    " x",
]
ERRORS = ["timed out", "", "HTTP 503: busy\nretry later"]

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "oops",
    "null",
    "[]",
    "1, 2",
    make_weather_body()[:-5],
    make_weather_body() + " trailing",
    make_weather_body().replace('"', "'"),
    make_weather_body().replace("temp_C", "temp_c"),
    '{"current_condition": []}',
    '{"current_condition": {"temp_C": "1", "lang_pt": [{"value": "Sun"}]}}',
    '{"current_condition": [{"temp_C": "1", "lang_pt": {"value": "Sun"}}]}',
    '{"current_condition": [{"temp_C": "1", "lang_pt": [{}], "uv": null, "wet": true, "a.b": {}}]}',
    '{"other": {"temp_C": "9"}, "current_condition": [\n {"lang_pt": [{"value": "C\\u00e9u"}], "temp_C": 3}]}',
    *(
        make_weather_body(description)
        for description in (None, 5, ["Sun"], OVERLENGTH_TEXT)
    ),
    *(
        make_weather_body("Odd", temp_c)
        for temp_c in (
            " 3 ",
            "+7",
            "-0",
            "007",
            -27.9,
            1e2,
            "27.0",
            "",
            None,
            True,
            "2147483648",
            -(2**31),
            3e9,
        )
    ),
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "oops",
    "5",
    "null",
    "[1]",
    "{}",
    '{"op": "INSERT"',
    '{"op": "INSERT"} {}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by generator function name without the leading underscore."""
    random = Random(seed)
    table_generators = (
        _zones,
        _zone_info,
        _members,
        _forecasts,
        _log_lines,
        _import_lines,
    )
    feed_generators = (
        _responses,
        _forecast_edits,
        _notifications,
        _receipts,
        _burst_receipts,
        _upkeep_edits,
    )
    tables = {
        generate.__name__.lstrip("_"): generate(random)
        for generate in (*table_generators, *feed_generators)
    }
    for generate in feed_generators:
        rows = tables[generate.__name__.lstrip("_")]
        rows += random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _random_choice_or_null(
    random: Random, values: list, null_probability: float = 0.05
) -> object:
    return None if random.random() < null_probability else random.choice(values)


def _random_zone_id(random: Random) -> int:
    return (
        HOT_ZONE_ID
        if random.random() < 1 / 3
        else random.choice(ZONE_IDS + UNKNOWN_ZONE_IDS)
    )


def _zones(random: Random) -> list[tuple]:
    rows = [
        (
            zone_id,
            random.choice(LABELS[:1] * 6 + LABELS),
            random.choice(COUNTRIES),
            random.choice(CITIES),
        )
        for zone_id in ZONE_IDS[:-2]
    ]
    return [
        *rows,
        (ZONE_IDS[-2], None, "Ana", "Port Sal"),
        (ZONE_IDS[-1], "UTC-08", None, None),
    ]


def _zone_info(random: Random) -> list[tuple]:
    zone_ids = [
        *ZONE_IDS[4:],
        *[HOT_ZONE_ID] * 22,
        *random.choices(ZONE_IDS[4:], k=5),
        *UNKNOWN_ZONE_IDS,
        None,
    ]
    rows = [
        (
            i * 3,
            zone_id,
            *random.choices(TEXTS, k=2),
            random.choice([f"https://e.example/{i}"] * 20 + LINKS),
            LINKS[0],
        )
        for i, zone_id in enumerate(zone_ids)
    ]
    return [*rows, (-1, ZONE_IDS[-1], None, None, None, None)]


def _forecasts(random: Random) -> list[tuple]:
    """Generate forecasts. Nulls that reach a bulletin are limited to a few dates so the rest produce a document."""
    dates = [relative_date(-days_ago) for days_ago in range(36) if days_ago != 5]
    zone_dates = [
        (zone_id, date)
        for zone_id in ZONE_IDS[1:-2] + UNKNOWN_ZONE_IDS
        for date in dates
        if random.random() < 0.7
    ]
    zone_dates += [(HOT_ZONE_ID, relative_date(0))] * 150 + random.choices(
        zone_dates, k=40
    )
    rows = [
        (
            zone_id,
            random.choice([*WEATHER_DESCRIPTIONS, OVERLENGTH_TEXT]),
            random.choice([*range(-9, 30), 60, 61, -90, 999]),
            date,
        )
        for zone_id, date in zone_dates
    ]
    rows += [
        (zone_id, None, None, relative_date(-days_ago))
        for zone_id in (8, *ZONE_IDS[-2:])
        for days_ago in (1, 9)
    ]
    rows += [
        (None, "Sun", 1, relative_date(0)),
        (None, "Sun", 1, relative_date(0)),
        (None, "Sun", 1, relative_date(-38)),
        (4, "Sun", 1, None),
    ]
    random.shuffle(rows)
    return [(2**32 + i * 2, *row) for i, row in enumerate(rows)]


def _log_lines(random: Random) -> list[tuple]:
    edge_case_messages = [
        None,
        "Forecast added for zone 007",
        "Forecast added for zone 7\n",
        "Forecast added for zone " + "1" * 19,
        "forecast added for zone 7",
        "Mailing done, recipients: 12",
        "Mailing done, recipients: 1234567890",
        "Mailing failed: 550",
        "Fetch failed for nowhere",
    ]
    messages = [
        f"Forecast added for zone {_random_zone_id(random)}" for _ in range(300)
    ] + edge_case_messages * 3
    messages += [
        f"Fetch failed for {random.choice(CITIES + WEATHER_DESCRIPTIONS)}: {random.choice(ERRORS)}"
        for _ in range(150)
    ]
    timestamps = [
        MORNING + timedelta(minutes=minutes)
        for minutes in (-2880, -1440, -31, -30, -29, -1, 0, 0, 1, 1019)
    ]
    return [
        (i * 7 - 20, message, _random_choice_or_null(random, timestamps))
        for i, message in enumerate(messages)
    ]


def _import_lines(random: Random) -> list[tuple]:
    zone_ids = [
        *ZONE_IDS,
        *UNKNOWN_ZONE_IDS,
        *(ZONE_IDS[-1] + offset for offset in (1, 2, 500)),
        HOT_ZONE_ID,
        HOT_ZONE_ID,
    ]
    fields_by_table = {
        "zones": {
            "zone_id": zone_ids,
            "label": LABELS,
            "country": COUNTRIES,
            "city": CITIES,
        },
        "zone_info": {
            "zone_id": zone_ids,
            "summary": TEXTS,
            "trivia": TEXTS,
            "image_url": LINKS,
            "video_url": LINKS,
        },
        "members": {
            "name": [*WEATHER_DESCRIPTIONS, OVERLENGTH_TEXT],
            "email": ["new@mail.example"],
            "remark": TEXTS,
        },
        "forecasts": {
            "zone_id": zone_ids,
            "conditions": [*WEATHER_DESCRIPTIONS, OVERLENGTH_TEXT],
            "temp_c": [*range(12), 2**31],
            "forecast_date": ["2024-03-01"] * 6
            + ["2024-02-29", "2023-02-29", "2024-3-1", "2024-03-01 ", ""],
        },
        "log_lines": {
            "message": TEXTS,
            "logged_at": ["2024-03-10 02:30:00"] * 3
            + ["2024-02-29T07:00:00", "2024-02-29 24:00:00", "2024-02-29"],
        },
    }
    rows = []
    for line_id in range(-5, 1200, 3):
        target_table = random.choice(list(fields_by_table))
        record = {
            name: random.choice(
                [None, 1.5, True, "12", ["x"], 2**63]
                if random.random() < 0.1
                else values
            )
            for name, values in fields_by_table[target_table].items()
            if random.random() < 0.85
        }
        payload = (
            random.choice(EDGE_CASE_PAYLOADS)
            if random.random() < 0.1
            else json.dumps(record)
        )
        rows.append(
            (
                line_id,
                random.choice([target_table] * 20 + [target_table.upper(), None]),
                payload,
            )
        )
    return rows


def _responses(random: Random) -> list[tuple]:
    midnight = datetime(2024, 3, 1)
    run_times = [MORNING + timedelta(days=days) for days in range(-2, 20)]
    run_times += [
        MORNING + timedelta(seconds=seconds) for seconds in (1, 3, 4.999999, 3600)
    ]
    run_times += [midnight + timedelta(seconds=seconds) for seconds in (-1, 0, 86_398)]
    rows = []
    for seq in range(-9, 4000, 4):
        zone_id = _random_zone_id(random)
        is_edge_case = random.random() < 0.25
        body = (
            random.choice(EDGE_CASE_BODIES)
            if is_edge_case
            else make_weather_body(
                random.choice(WEATHER_DESCRIPTIONS), str(random.randint(0, 2))
            )
        )
        is_failure = random.random() < (0.8 if zone_id in (2, 3, 77) else 0.15)
        rows.append(
            (
                seq,
                zone_id,
                random.choice(run_times),
                body,
                random.choice(ERRORS) if is_failure else None,
            )
        )
    return rows


def _forecast_edits(random: Random) -> list[tuple]:
    forecast_ids = [2**32 + i for i in range(90)]
    return [
        (
            seq,
            MORNING + timedelta(days=1, seconds=random.randint(0, 9), microseconds=120),
            random.random() < 0.2,
            forecast_ids[0] if random.random() < 1 / 3 else random.choice(forecast_ids),
            _random_choice_or_null(random, [HOT_ZONE_ID] * 4 + [8, 9, 10, 77]),
            _random_choice_or_null(
                random, [relative_date(offset) for offset in range(-1, 7)]
            ),
            _random_choice_or_null(
                random, ["Sun"] * 12 + [WEATHER_DESCRIPTIONS[-1], OVERLENGTH_TEXT]
            ),
            _random_choice_or_null(random, [1]),
        )
        for seq in range(-4, 1200, 2)
    ]


def _notifications(random: Random) -> list[tuple]:
    arrivals = []
    for channel, count in (("bulletin_mail", 130), ("Bulletin_Mail", 15), ("", 15)):
        for arrived_at in (
            MORNING,
            datetime(2024, 2, 27, 23, 59, 30),
            datetime(2024, 2, 29, 23, 59, 58),
        ):
            for _ in range(count):
                arrivals.append((channel, arrived_at))
                arrived_at += timedelta(
                    seconds=random.choice(
                        [0, 0.000001, 0.5, 0.5, 1, 1.999999] * 4 + [2, 2.5, 60]
                    )
                )
    rows = []
    for seq, (channel, ts) in zip(
        random.sample(range(-50, 5000), len(arrivals)), arrivals
    ):
        recorded_at = ts - timedelta(microseconds=random.randint(-10, 900_000))
        record = {
            "op": random.choice(
                ["INSERT"] * 5 + ["UPDATE", "DELETE", "insert", None, 1]
            ),
            "table_name": "forecasts",
            "zone_id": random.choice(
                [_random_zone_id(random)] * 12 + ["7", 7.5, None, 2**63]
            ),
            "forecast_id": 2**32 + random.randrange(300),
            "forecast_date": random.choice(
                [str(ts.date()), "2024-01-05", "2024-01-05", "2024-02-30", 20240229]
            ),
            "recorded_at": recorded_at.isoformat(timespec="microseconds")
            + random.choice(["+00:00", "Z", "-03:00", ""]),
        }
        rows.append(
            (
                seq,
                channel,
                ts,
                (
                    random.choice(EDGE_CASE_PAYLOADS)
                    if random.random() < 0.1
                    else json.dumps(record)
                ),
            )
        )
    return rows


def _members(random: Random) -> list[tuple]:
    names = ["Ada", "ada", " Ada", "Émile", "\uffff", "😀", "", OVERLENGTH_TEXT]
    emails = [
        "a@one.example",
        " A@One.example ",
        "b@two.example",
        "a@b@c",
        "@x",
        "x@",
        "plain",
        "",
        " ",
        "É@x",
    ]
    return [
        (
            member_id,
            _random_choice_or_null(random, names, 0.15),
            _random_choice_or_null(random, emails),
        )
        for member_id in MEMBER_IDS
    ]


def _receipts(random: Random) -> list[tuple]:
    rows = []
    for days in range(12):
        fire_at = MORNING + timedelta(days=days - 40, hours=17 * (days % 2))
        for channel in ("bulletin_mail", "desk")[: 1 + (days % 3 == 0)]:
            failure_rate, missing_rate = random.choice(
                [(0, 0), (0, 0.1), (0.5, 0.1), (0.9, 0)]
            )
            for member_id in [
                *MEMBER_IDS,
                999,
                *random.choices(MEMBER_IDS, k=8),
                *MEMBER_IDS[:1] * 10,
            ]:
                if random.random() >= missing_rate:
                    error = random.choice(["550 no such mailbox", "421 busy", ""])
                    sent_at = fire_at + timedelta(
                        seconds=random.choice([0.25, 1, 1, 7])
                    )
                    rows.append(
                        (
                            member_id,
                            channel,
                            fire_at,
                            sent_at,
                            error if random.random() < failure_rate else None,
                        )
                    )
    return [*rows, (999, "bulletin_mail", MORNING, MORNING, "550 no such mailbox")]


def _burst_receipts(random: Random) -> list[tuple]:
    start_times = [
        MORNING + timedelta(seconds=seconds)
        for seconds in (-(10**6), -60, 0, 15, 61, 61.5, 200, 61_300)
    ]
    return [
        (
            member_id,
            channel,
            started_at,
            started_at + timedelta(seconds=random.randint(0, 1)),
            error,
        )
        for started_at in start_times
        for member_id in random.choices([*MEMBER_IDS, 999, *MEMBER_IDS[:1] * 10], k=30)
        for channel in random.choices(["bulletin_mail", "Bulletin_Mail"], [9, 1])
        for error in random.choices([None, "", "550 no such mailbox"], [8, 1, 1])
    ]


def _upkeep_edits(random: Random) -> list[tuple]:
    columns = [
        "zone_id",
        "zone_id",
        "label",
        "country",
        "city",
        "summary",
        "name",
        "email",
        "info_id",
        "Name",
        None,
    ]
    values = [
        LABELS,
        COUNTRIES,
        CITIES,
        TEXTS,
        TEXTS,
        LINKS,
        LINKS,
        [*WEATHER_DESCRIPTIONS, OVERLENGTH_TEXT],
        WEATHER_DESCRIPTIONS,
    ]
    return [
        (
            seq,
            MORNING,
            random.random() < 0.1,
            _random_choice_or_null(
                random, ["zones", "zone_info", "members"] * 5 + ["Zones", "forecasts"]
            ),
            _random_choice_or_null(random, [_random_zone_id(random)]),
            _random_choice_or_null(random, range(-1, 40)),
            _random_choice_or_null(random, [*MEMBER_IDS, 999]),
            _random_choice_or_null(
                random, [random.choices(columns, k=random.randrange(5))]
            ),
            *(_random_choice_or_null(random, choices, 0.2) for choices in values),
        )
        for seq in range(-6, 1200, 3)
    ]
