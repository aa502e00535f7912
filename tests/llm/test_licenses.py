from __future__ import annotations

import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import queries
from zonecast.llm.license_templates import TEMPLATES
from zonecast.llm.licenses import LicenseScanner, count_by_license, scan_licenses
from zonecast.llm.patience import align_from_seed, longest_increasing_subsequence
from zonecast.llm.tables import DOCUMENTS

SCANNER = LicenseScanner(TEMPLATES, min_coverage=0.8)
MIT = re.sub(
    r"[\[\]]", "", next(template for name, template in TEMPLATES if name == "MIT")
).strip()


def detect_licenses(text):
    return [match["license"] for match in SCANNER.scan_all(pa.array([text]))[0].as_py()]


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_has_maximum_length(positions):
    subsequence = [
        position
        for _, position in longest_increasing_subsequence(list(enumerate(positions)))
    ]

    assert tuple(sorted(subsequence)) in combinations(positions, len(subsequence))
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(positions, len(subsequence) + 1)
    )


def test_aligns_words_unique_only_within_a_gap():
    text = "start x the y middle x the y end".split()
    template = "start the middle the end".split()

    assert align_from_seed(text, template, (0, 0)) == [
        (0, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (8, 4),
    ]


def test_alignment_preserves_order_when_passage_is_moved():
    assert align_from_seed("s d e a b c".split(), "s a b c d e".split(), (0, 0)) == [
        (0, 0),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_each_template_matches_only_its_own_license():
    for name, template in TEMPLATES:
        assert detect_licenses(
            " ".join(
                [
                    generate_text(1, 50),
                    re.sub(r"[\[\]]", "", template),
                    generate_text(2, 50),
                ]
            )
        ) == [name]


def test_reports_coverage_and_span_for_edited_license_in_comment():
    reworded = MIT.replace("free of charge,", "at no cost whatever,").replace(
        "merge, ", ""
    )
    edited = reworded.replace("\n", "\n # ").upper()
    text = f"🙂 {generate_text(1, 300)} {edited} {generate_text(2, 300)}"

    ((name, coverage, start, end),) = SCANNER.scan(text)

    assert (name, text[start:end]) == ("MIT", edited.rstrip("."))
    assert coverage == pytest.approx(1 - 4 / len(re.findall(r"\w+", MIT)))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT Licence. " * 3, ["MIT"] * 3),
        (
            "Distributed under the terms of the GNU General Public License v2.0",
            ["GPL-2.0"],
        ),
        ("Licensed under the Apache License, Version 1.1", []),
        (
            "Wir gehen mit dem Hund, under the bridge. A license is reserved for all with rights.",
            [],
        ),
        (" ".join(sorted(MIT.split())), []),
        (MIT[: len(MIT) // 2], []),
    ],
)
def test_detects_license_notices_without_false_positives(text, expected):
    assert detect_licenses(text) == expected


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{EDGE_CASE_TEXTS[-1]} {MIT}")] * 2]

    scanned_df = scan_licenses(create_documents_df(spark, rows, "matches", "coverage"))

    assert (
        collect_sorted_rows(scanned_df, "licenses", "coverage")
        == [([], 0)] * len(EDGE_CASE_TEXTS) + [(["MIT"], 1)] * 2
    )
    assert collect_sorted_rows(count_by_license(scanned_df)) == [
        (None, len(EDGE_CASE_TEXTS)),
        ("MIT", 2),
    ]
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, []))) == []


def test_sample_data_licenses_match_phrase_search(spark):
    phrases = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    normalized_texts = {
        doc_id: re.sub(r"\W+", " ", text.lower())
        for doc_id, text, *_ in read_input(get_sample_dir("sf0.01"), DOCUMENTS)
    }

    assert collect_sorted_rows(
        queries.document_licenses(spark, get_sample_dir("sf0.01")), "doc_id", "licenses"
    ) == [
        (doc_id, ",".join(name for name, phrase in phrases.items() if phrase in text))
        for doc_id, text in normalized_texts.items()
    ]
