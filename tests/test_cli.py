from __future__ import annotations

import json

import pytest

from tests.support import (
    MORNING,
    TODAY,
    collect_sorted_rows,
    make_weather_body,
    write_inputs,
)
from zonecast.cli import main
from zonecast.sources.outputs import (
    DELIVERY_FAULTS,
    LOG,
    MAILINGS,
    OUTBOX,
    MAILING_OUTCOMES,
    REFUSED_EDITS,
)
from zonecast.sources.tables import FORECASTS, MEMBERS
from zonecast.sources.warehouse import Warehouse
from zonecast.streaming.monitors import FAILURE_RATES

# Synthetic seed data: one zone, its description and two members.
SEED_RECORDS = [
    ("zones", {"label": "UTC+01", "country": "Ana", "city": "Port Sal"}),
    ("zone_info", {"zone_id": 1, "summary": "S", "image_url": "I", "video_url": "V"}),
    ("members", {"name": "Ada", "email": "ada@mail.example"}),
    ("members", {"name": "Bo", "email": "bo@mail.example"}),
]


@pytest.fixture
def zonecast(spark, tmp_path, setting):
    """Return a CLI runner backed by a fresh warehouse. The session time zone is restored on teardown."""
    setting("spark.sql.session.timeZone", "UTC")
    feeds = {
        "import_lines": [
            (i, dest, json.dumps(fields))
            for i, (dest, fields) in enumerate(SEED_RECORDS)
        ],
        "responses": [(1, 1, MORNING, make_weather_body("Sun", "21"), None)],
    }
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--inputs",
        write_inputs(tmp_path / "inputs", feeds),
    ]
    return lambda *args: main([*common_args, *map(str, args)])


def test_end_to_end_from_seed_data_to_outbox(spark, zonecast, tmp_path, monkeypatch):
    monkeypatch.delenv("ZONECAST_SMTP_PASSWORD", raising=False)
    template = tmp_path / "template.json"
    template.write_text(
        json.dumps({"header": "<div>", "section": "<p>{city}{trivia}: {temp_c}</p>"})
    )

    assert zonecast("load") == 0
    assert (
        zonecast("delete", "members", "SELECT member_id FROM members WHERE name = 'Bo'")
        == 0
    )
    assert (
        zonecast(
            "update",
            "members",
            "SELECT member_id, upper(name) AS name, email FROM members",
        )
        == 0
    )
    assert zonecast("refresh", "--date", TODAY) == 0
    assert zonecast("bulletin", tmp_path / "plain", "--date", TODAY) == 1
    assert (
        zonecast(
            "bulletin",
            tmp_path / "safe",
            "--date",
            TODAY,
            "--safe",
            "--template",
            template,
        )
        == 0
    )
    assert (
        zonecast(
            "dispatch",
            "--subject",
            "Hello",
            "--sender",
            "me@mail.example",
            "--smtp-host",
            "x.example",
        )
        == 0
    )
    assert zonecast("compact") == 0

    document = "".join(
        part.read_text() for part in sorted(tmp_path.glob("safe/*/part-*"))
    )
    assert document == "<div><p>Port Sal: 21</p></div>"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert collect_sorted_rows(warehouse.read(MEMBERS)) == [
        (1, "ADA", "ada@mail.example")
    ]
    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [(1, 1, "Sun", 21, TODAY)]
    assert collect_sorted_rows(warehouse.read(OUTBOX), "name", "sender", "subject") == [
        ("ADA", "me@mail.example", "Hello")
    ]
    assert collect_sorted_rows(warehouse.read(LOG), "message") == [
        ("Forecast added for zone 1",),
        ("Mailing failed: mail credentials are not set",),
    ]


def test_query_results_are_printed_or_written_to_parquet(
    spark, zonecast, tmp_path, capsys
):
    zonecast("query", "parse_observations", "--out", tmp_path / "out")
    zonecast("sql", "SELECT count(*) AS n_messages FROM outbox")

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "error_kind"
    ) == [("unknown_zone",)]
    assert "n_messages" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["ingest"], LOG),
        (["edit"], REFUSED_EDITS),
        (["replay"], MAILINGS),
        (["serve"], LOG),
        (["mail", "--collation", "UNICODE"], MAILINGS),
        (["dispatch", "--landed", "--quiet", "0.5"], MAILINGS),
        (["settle"], MAILING_OUTCOMES),
        (["reconcile"], DELIVERY_FAULTS),
        (["upkeep"], MEMBERS),
        (["merge"], FORECASTS),
        (["query", "failure_rate_stream", "--resume"], FAILURE_RATES),
    ],
)
def test_command_commits_its_output_table(spark, zonecast, tmp_path, command, table):
    assert zonecast(*command) == 0
    assert Warehouse(spark, tmp_path / "warehouse").snapshot().has(table)


def test_archive_dump_and_restore_succeed(spark, zonecast, tmp_path):
    for command, dir_name in [
        ("archive", "archive"),
        ("dump", "dumps"),
        ("restore", "dumps"),
    ]:
        assert zonecast(command, tmp_path / dir_name) == 0

    assert (tmp_path / "archive").is_dir()
    assert Warehouse(spark, tmp_path / "warehouse").snapshot().has(MEMBERS)


def test_deliver_requires_smtp_host(zonecast):
    with pytest.raises(SystemExit, match="--smtp-host"):
        zonecast("deliver")
