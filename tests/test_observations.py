from __future__ import annotations

import json
import re

from tests.awkward import EDGE_CASE_BODIES
from tests.support import MORNING, frame, collect_sorted_rows, make_weather_body
from zonecast.operators.observations import parse_observations
from zonecast.sources.tables import RESPONSES, ZONES

# Synthetic edge-case response bodies that DuckDB parses differently from a strict JSON parser.
STRICT_CASES = [
    '{"current_condition": [{"temp_C": "1", "temp_C": "2", "lang_pt": [{"value": 1, "value": "Last"}]}]}',
    '{"current_condition": [{"temp_C": "1", "lang_pt": [{"value": "Sun"}]}], "current_condition": []}',
    '{"current_condition": [{"temp_C": "1", "lang_pt": [{"value": "Sun"}],}]}',
    '{"current_condition": [{"temp_C": 1e400, "lang_pt": [{"value": "Sun"}]}]}',
    '{"current_condition": [{"temp_\\u0043": 4, "lang_pt": [{"value": "Sun"}, 7]}, null]}',
    *(
        make_weather_body("Edge", temp_c)
        for temp_c in (2147483647.9, -2147483648.9, -0.5, 10**40)
    ),
    *(
        make_weather_body("Edge", temp_c)
        for temp_c in ("1_0", "\t1", "1\n", "١", "0" * 40 + "12")
    ),
    make_weather_body("😀" * 100 + " "),
    make_weather_body()[:-1]
    + "".join(f', "key{i}": "{"x" * 500}"' for i in range(300))
    + "}",
]


def parse_expected_observation(body):
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return None, None, "bad_json"
    match document:
        case {
            "current_condition": [
                {
                    "lang_pt": [{"value": str() | None as conditions}, *_],
                    "temp_C": temp_c,
                },
                *_,
            ]
        }:
            pass
        case _:
            return None, None, "missing_field"
    if isinstance(temp_c, str) and re.fullmatch(" *[+-]?[0-9]+ *", temp_c):
        temp_c = int(temp_c)
    if type(temp_c) not in (int, float) or not -(2**31) - 1 < temp_c < 2**31:
        return None, None, "bad_temperature"
    if conditions and len(conditions.rstrip(" ")) > 100:
        return None, None, "too_long"
    return conditions and conditions[:100], int(temp_c), None


def test_parse_observations_matches_strict_reference_parser(spark):
    bodies = EDGE_CASE_BODIES + STRICT_CASES
    responses = frame(
        spark,
        RESPONSES,
        [(seq, 1, MORNING, body, None) for seq, body in enumerate(bodies)],
    )

    parsed = parse_observations(responses, frame(spark, ZONES, [(1, None, None, None)]))

    assert collect_sorted_rows(parsed, "seq", "conditions", "temp_c", "error_kind") == [
        (seq, *parse_expected_observation(body)) for seq, body in enumerate(bodies)
    ]


def test_reports_first_matching_error_and_deduplicates_responses(spark):
    responses = [
        (1, 9, MORNING, make_weather_body(), ""),
        (2, 9, MORNING, make_weather_body("x" * 101, "warm"), None),
        (3, 9, MORNING, make_weather_body("x" * 101), None),
        (4, 9, MORNING, make_weather_body(), None),
    ]

    parsed = parse_observations(
        frame(spark, RESPONSES, responses * 2), frame(spark, ZONES, [])
    )

    assert collect_sorted_rows(parsed, "seq", "error_kind", "temp_c") == [
        (1, "transport", None),
        (2, "bad_temperature", None),
        (3, "too_long", None),
        (4, "unknown_zone", None),
    ]
