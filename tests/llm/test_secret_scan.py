"""All keys, tokens and passwords in these tests are fake."""

from __future__ import annotations

import re
from dataclasses import replace
from hashlib import sha256
from string import ascii_letters

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import (
    frame,
    append_input_file,
    read_input,
    collect_sorted_rows,
    get_sample_dir,
)
from zonecast.llm import joins, queries
from zonecast.llm.secret_rules import BASE_RULES, FORMAT_RULES
from zonecast.llm.secret_scan import read_scan_cache, redact_secrets, scan_secrets
from zonecast.llm.tables import DOCUMENTS

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "TEST" * 4
EDGE_CASE_SECRETS = [
    f"🙂 é Token = '{HEX}' {ACCESS}",
    f"secret=short passwd:token={HEX}x API_KEY\":  \"{'a' * 12} apikey={'a' * 11}",
    f"{HEX[1:]} {HEX.upper()} x{HEX}{HEX}g AKIA{'1' * 13} AKIA{'1' * 16} paſſword={'z' * 20}",
    f"{EDGE_CASE_TEXTS[-1]} {HEX}",
]


def compute_expected_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches_by_kind.values()),
        sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_sample_and_edge_case_spans_match_regex_reference(spark, tmp_path):
    edge_case_rows = [
        (-i, text, None, None, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_SECRETS, *EDGE_CASE_SECRETS], 1
        )
    ]
    rows = sorted([*read_input(get_sample_dir("sf0.01"), DOCUMENTS), *edge_case_rows])
    append_input_file(tmp_path, DOCUMENTS, rows)

    spans_df = queries.secret_spans(spark, str(tmp_path))

    assert collect_sorted_rows(spans_df) == [
        (doc_id, *compute_expected_base_spans(text or "")) for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_each_blob_is_scanned_once_per_rule_version(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    cache_path = str(tmp_path / "ledger")
    history = [("a.txt", 1, HEX), ("copy.txt", 1, HEX), ("a.txt", 2, "clean")]

    def scan(rules):
        versions_df = frame(spark, "path string, commit int, text string", history)
        findings_df = scan_secrets(
            versions_df, cache_path, ["path", "commit"], rules
        ).selectExpr("path", "commit", "findings.kind")
        rules_per_scan = sorted(
            len(applied_rules)
            for (applied_rules,) in collect_sorted_rows(
                read_scan_cache(spark, cache_path), "rules"
            )
        )
        return collect_sorted_rows(findings_df.filter("size(kind) > 0")), rules_per_scan

    initial_findings = [("a.txt", 1, ["hex"]), ("copy.txt", 1, ["hex"])]
    assert scan(BASE_RULES) == scan(BASE_RULES) == (initial_findings, [3, 3])
    history += [("moved.txt", 3, HEX), ("new.txt", 3, ACCESS)]
    assert scan(BASE_RULES) == (
        [*initial_findings, ("moved.txt", 3, ["hex"]), ("new.txt", 3, ["access"])],
        [3, 3, 3],
    )
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32)]
    assert scan(stricter_rules) == ([("new.txt", 3, ["access"])], [1, 1, 1, 3, 3, 3])


def test_redaction_replaces_only_secrets(spark, tmp_path):
    rows = [
        (None, HEX),
        (1, EDGE_CASE_SECRETS[0]),
        (1, EDGE_CASE_SECRETS[0]),
        (2, None),
        (3, ""),
        (4, "clean"),
    ]
    expected = [
        "[REDACTED]",
        *["🙂 é Token = '[REDACTED]' [REDACTED]"] * 2,
        None,
        "",
        "clean",
    ]

    redacted_df = redact_secrets(
        create_documents_df(spark, rows, "findings", "blob_id"),
        str(tmp_path / "ledger"),
    )

    assert collect_sorted_rows(redacted_df) == [
        (doc_id, text, "extra", "extra") for (doc_id, _), text in zip(rows, expected)
    ]
    assert (
        collect_sorted_rows(
            scan_secrets(create_documents_df(spark, []), str(tmp_path / "other"))
        )
        == []
    )


@pytest.mark.parametrize(
    ("kind", "before", "secret", "after"),
    [
        (
            "private_key",
            "",
            "-----BEGIN TEST PRIVATE KEY-----\nmade-up\n-----END TEST PRIVATE KEY-----",
            "\n",
        ),
        ("jwt", "", f"eyJ{ascii_letters}.eyJ{ascii_letters}.{ascii_letters}", ""),
        ("github", "", f"ghp_{ascii_letters[:36]}", f" ghp_{'x' * 36}"),
        ("slack", "", f"xoxb-{ascii_letters}", ""),
        ("google", "", f"AIza{ascii_letters[:35]}", ""),
        ("stripe", "", f"sk_live_{ascii_letters}", ""),
        ("bearer", "Bearer ", ascii_letters, " bearer of news"),
        (
            "url_password",
            "db://user:",
            "made-up",
            "@host.example and http://host.example:80/a@b",
        ),
    ],
)
def test_detects_known_formats_and_ignores_placeholders(kind, before, secret, after):
    text = f"see {before}{secret}{after} here"

    assert [
        (rule.kind, text[start:end])
        for rule in FORMAT_RULES
        for *_, start, end in rule.find(text)
    ] == [(kind, secret)]
