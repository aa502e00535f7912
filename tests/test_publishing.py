from __future__ import annotations

import re
from hashlib import md5

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import TODAY, relative_date, collect_sorted_rows, run_sql
from zonecast.functions.html import SAFE_TEMPLATE, Template
from zonecast.jobs.publishing import bulletin_archive, publish_daily_bulletin
from zonecast.operators import archive
from zonecast.plans.sql import equivalent_sql
from zonecast.sources import documents
from zonecast.sources.tables import InputFolder

TABLES = {
    "zones": [
        (1, "UTC-08", "Ana", "A & <B>"),
        (2, "UTC+05:45", None, "Cé"),
        (3, "UTC+00", "Ana", "Undescribed"),
    ],
    "zone_info": [
        (7, 1, "", "", "", ""),
        (5, 1, "", "", "", ""),
        (9, 2, "", "", "", ""),
    ],
    "forecasts": [
        (1, 1, "Old", 1, TODAY),
        (2, 1, "Sun", 2, TODAY),
        (3, 2, "Fog", 3, TODAY),
        (4, 3, "Fog", 3, TODAY),
    ],
}
MINIMAL_TEMPLATE = Template("<ul>", "<li>{info_id} {city}: {conditions}</li>", "</ul>")


def read_bulletin(output_dir, report_date):
    return b"".join(
        part.read_bytes()
        for part in sorted(output_dir.glob(f"report_date={report_date}/part-*"))
    )


def test_sorted_part_files_concatenate_to_full_document(warehouse_of, tmp_path):
    publish_daily_bulletin(
        warehouse_of(**TABLES).snapshot(),
        TODAY,
        str(tmp_path / "out"),
        MINIMAL_TEMPLATE,
    )

    assert read_bulletin(tmp_path / "out", TODAY).decode() == (
        "<ul><li>9 Cé: Fog</li><li>5 A & <B>: Sun</li><li>7 A & <B>: Sun</li></ul>"
    )


def test_bulletin_without_forecasts_has_only_header_and_footer(warehouse_of, tmp_path):
    publish_daily_bulletin(
        warehouse_of(**TABLES).snapshot(),
        relative_date(1),
        str(tmp_path / "out"),
        MINIMAL_TEMPLATE,
    )

    assert read_bulletin(tmp_path / "out", relative_date(1)) == b"<ul></ul>"


def test_null_field_makes_document_null_unless_template_is_null_safe(
    warehouse_of, tmp_path
):
    snapshot = warehouse_of(**TABLES).snapshot()

    assert publish_daily_bulletin(snapshot, TODAY, str(tmp_path / "plain")).is_null
    assert not publish_daily_bulletin(
        snapshot, TODAY, str(tmp_path / "safe"), SAFE_TEMPLATE
    ).is_null

    assert not (tmp_path / "plain").exists()
    assert b"A &amp; &lt;B&gt;" in read_bulletin(tmp_path / "safe", TODAY)


def test_archived_documents_are_intact_when_split_across_tasks_and_files(
    spark, data_dirs, tmp_path, uncoalesced, monkeypatch
):
    monkeypatch.setattr(documents, "_PIECES_PER_FILE", 9)
    expected = collect_sorted_rows(
        run_sql(data_dirs["awkward"], equivalent_sql("bulletin_archive")),
        "report_date",
        "body_md5",
    )

    manifest = bulletin_archive(
        InputFolder(spark, data_dirs["awkward"]), str(tmp_path / "out")
    )

    assert collect_sorted_rows(manifest, "report_date", "body_md5") == expected
    for report_date, digest in expected:
        content = read_bulletin(tmp_path / "out", report_date)
        assert (md5(content).hexdigest() if content else None) == digest


def test_archive_is_rendered_after_final_shuffle(
    warehouse_of, tmp_path, nothing_is_small, monkeypatch, capsys
):
    original_write_text = DataFrameWriter.text

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_write_text(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "text", explain_and_write)

    bulletin_archive(
        warehouse_of(**TABLES).snapshot(), str(tmp_path / "out"), MINIMAL_TEMPLATE
    )

    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert not any("html" in columns for columns in shuffle_inputs)
    (text_shuffle_input,) = (columns for columns in shuffle_inputs if "city" in columns)
    assert "report_date" not in text_shuffle_input


@pytest.mark.parametrize(
    ("collation", "zone_order"), [(None, [3, 2, 4, 1]), ("UNICODE", [2, 4, 3, 1])]
)
def test_archive_preserves_order_across_months_and_tasks_with_nulls_duplicates_and_skew(
    warehouse_of, tmp_path, uncoalesced, monkeypatch, collation, zone_order
):
    monkeypatch.setattr(archive, "_MIN_SECTIONS_PER_TASK", 1)
    info_ids_by_zone = {1: [1], 2: range(10, 70), 3: [2, 2], 4: [3], None: [4]}
    zones_by_date = {
        relative_date(-1): [1, 2, 3, 4],
        TODAY: [2, 4],
        relative_date(1): [],
        relative_date(3): [1, 2, 3],
    }
    forecasts = [
        (9, zone, "Sun", 1, date)
        for date, zones in zones_by_date.items()
        for zone in zones
    ]
    forecasts_with_nulls = [
        (1, 2, None, 1, TODAY),
        (2, 1, None, 1, relative_date(2)),
        (3, None, "Fog", 1, TODAY),
        (4, 1, "Fog", 1, None),
    ]
    snapshot = warehouse_of(
        zones=[
            (zone, label, None, None)
            for zone, label in {1: None, 2: "a", 3: "Z", 4: "é"}.items()
        ],
        zone_info=[
            (info_id, zone, "", "", "", "")
            for zone, info_ids in info_ids_by_zone.items()
            for info_id in info_ids
        ],
        forecasts=forecasts * 2 + forecasts_with_nulls,
    ).snapshot()
    template = Template(
        "<ul>",
        "<li>{report_date} {zone_id} {info_id} {forecast_id} {conditions}</li>",
        "</ul>",
    )
    expected = {relative_date(2): None}
    for date, zones in zones_by_date.items():
        section_keys = [
            (zone, info_id)
            for zone in zone_order
            if zone in zones
            for info_id in info_ids_by_zone[zone]
        ]
        expected[date] = (
            "<ul>"
            + "".join(
                f"<li>{date} {zone} {info_id} 9 Sun</li>"
                for zone, info_id in section_keys
            )
            + "</ul>"
        )

    manifest = bulletin_archive(snapshot, str(tmp_path / "out"), template, collation)

    assert {
        date: read_bulletin(tmp_path / "out", date).decode() or None
        for date in expected
    } == expected
    digests = {
        date: text and md5(text.encode()).hexdigest() for date, text in expected.items()
    }
    assert dict(collect_sorted_rows(manifest, "report_date", "body_md5")) == digests
    assert len(list(tmp_path.glob(f"out/report_date={TODAY}/part-*"))) > 3
