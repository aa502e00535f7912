from __future__ import annotations

import html
from datetime import date, datetime
from urllib.parse import quote

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import frame, sort_rows, collect_sorted_rows
from zonecast.functions.html import Template
from zonecast.functions.json import strict_cast, with_json_fields
from zonecast.functions.text import exceeds_length, normalize_text, percent_encode
from zonecast.functions.times import parse_offset_minutes, utc_date, to_utc_ntz

given_text_batches = given(st.lists(st.text(), min_size=40, max_size=40))
limit_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, texts, expression):
    return dict(
        collect_sorted_rows(
            frame(spark, "text string", zip(texts)).withColumn("value", expression)
        )
    )


@limit_examples
@given_text_batches
@example(["a b/c~d*e+ã%2F", "", *map(chr, range(128))])
def test_percent_encode_matches_urllib_quote(spark, texts):
    assert evaluate_expression(spark, texts, percent_encode("text")) == {
        text: quote(text) for text in texts
    }


@limit_examples
@given_text_batches
@example(["A & <B>", "&amp;", 'it\'s "so"', "{text}"])
def test_template_escaping_matches_html_escape(spark, texts):
    template = Template(section="<p>{text}</p>", escape=True)

    assert evaluate_expression(spark, texts, template.render()) == {
        text: f"<p>{html.escape(text)}</p>" for text in texts
    }


def test_template_rejects_fragment_without_trailing_tag():
    with pytest.raises(ValueError):
        Template(section="{city}")


def test_exceeds_length_counts_code_points_and_ignores_only_trailing_spaces(spark):
    expected = {
        "ééé": False,
        "😀😀😀": False,
        "abc  ": False,
        " abc": True,
        "abc\t": True,
        "abe\u0301": True,
        None: None,
    }

    assert evaluate_expression(spark, expected, exceeds_length("text", 3)) == expected


def test_normalize_text_trims_only_spaces_and_lowercases_unicode(spark):
    expected = {
        " Ab ": "ab",
        "\tA": "\ta",
        "ÉΣ": "ÉΣ".lower(),
        "İ": "İ".lower(),
        "  ": None,
        "": None,
    }

    assert evaluate_expression(spark, expected, normalize_text("text")) == expected


def test_parse_offset_minutes_accepts_only_well_formed_labels(spark):
    expected = {"UTC-08": -480, "UTC+05:45": 345, "UTC-00:30": -30, "UTC+14:59": 899}
    expected |= dict.fromkeys(
        ["UTC+15", "UTC+05:60", "UTC+5", "utc+05", "UTC−03", "UTC+01\n", "UTC", None]
    )

    assert (
        evaluate_expression(spark, expected, parse_offset_minutes("text")) == expected
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    converted = frame(spark, "ts timestamp", zip(timestamps)).select(
        to_utc_ntz("ts"), utc_date("ts")
    )

    assert collect_sorted_rows(converted.toDF("time", "date")) == [
        (ts, ts.date()) for ts in timestamps
    ]


def test_is_json_requires_exactly_one_standard_json_value(spark):
    # The malformed inputs are synthetic test data.
    valid = ["1", " null ", '"a"', "[]", '\n{"a": 1}\t', '{"a": 1, "a": 2}', "1e400"]
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1, 2",
        "1]",
        "1],[2",
        "{} x",
        "{'a': 1}",
        '{"a": 1,}',
        "01",
        "NaN",
        '"\t"',
        '"a',
    ]
    parsed = with_json_fields(
        frame(spark, "text string", zip(valid + invalid)), "text", {}
    )

    assert collect_sorted_rows(parsed.filter("is_json"), "text") == sort_rows(
        zip(valid)
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                "5": 5,
                "-0": 0,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "5.0": None,
                '"5"': None,
            },
        ),
        (
            "int",
            {
                str(-(2**31)): -(2**31),
                str(2**31): None,
                "true": None,
                "1e2": None,
                '1, "a": 2': 2,
            },
        ),
        (
            "string",
            {'"\\u00e9\\n"': "é\n", '""': "", "5": None, "null": None, '["x"]': None},
        ),
        (
            "date",
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2023-02-29"': None,
                '"2024-2-9"': None,
                '"2024"': None,
            },
        ),
        (
            "timestamp",
            {
                '"2024-02-29T07:00:00.000001-03:00"': datetime(
                    2024, 2, 29, 10, 0, 0, 1
                ),
                '"2024-02-29T07:00:00Z"': datetime(2024, 2, 29, 7),
                '"2024-02-29T07:00:00"': None,
                '"2024-02-29T25:00:00Z"': None,
            },
        ),
    ],
)
def test_strict_cast_does_not_coerce_json_values(spark, data_type, expected):
    documents = frame(
        spark,
        "value string, text string",
        [(value, f'{{"a": {value}}}') for value in expected],
    )
    typed = with_json_fields(documents, "text", {"a": "a"}).select(
        "value", strict_cast("a", data_type).alias("typed")
    )

    assert dict(collect_sorted_rows(typed)) == expected
