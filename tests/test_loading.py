from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    MORNING,
    TODAY,
    frame,
    sort_rows,
    read_input,
    collect_sorted_rows,
)
from zonecast.jobs.loading import (
    dump_tables,
    import_forecasts,
    import_log_lines,
    restore_tables,
    load_seed_tables,
)
from zonecast.jobs.maintenance import compact, delete_rows, update_rows
from zonecast.plans.tables import restore_table_dumps
from zonecast.sources.outputs import LOG, REFUSED_LINES, REFUSED_ROWS
from zonecast.sources.tables import (
    FORECASTS,
    IMPORT_LINES,
    MEMBERS,
    NOTIFICATIONS,
    STORED_TABLES,
    ZONE_INFO,
    ZONES,
)


def lines(spark, *records):
    return frame(
        spark,
        IMPORT_LINES,
        [
            (line_id, dest, json.dumps(fields))
            for line_id, (dest, fields) in enumerate(records)
        ],
    )


def test_seed_load_truncates_excess_padding_and_quarantines_invalid_lines(
    spark, warehouse_of
):
    warehouse = warehouse_of(zones=[(5, "UTC+00", "Ana", "Old")])
    import_lines = lines(
        spark,
        ("zone_info", {"zone_id": 6, "summary": " as it is "}),
        ("zones", {"label": "UTC+05:45:00"}),
        (
            "zones",
            {"zone_id": 99, "label": "UTC-08       ", "city": "New", "remark": 1},
        ),
        ("zone_info", {"zone_id": 7}),
        ("members", {"name": 5}),
        ("members", {}),
    )

    load_seed_tables(warehouse, import_lines)

    assert collect_sorted_rows(warehouse.read(ZONES)) == [
        (5, "UTC+00", "Ana", "Old"),
        (6, "UTC-08    ", None, "New"),
    ]
    assert collect_sorted_rows(warehouse.read(ZONE_INFO)) == [
        (1, 6, " as it is ", None, None, None)
    ]
    assert collect_sorted_rows(warehouse.read(MEMBERS)) == [(1, None, None)]
    assert collect_sorted_rows(
        warehouse.read(REFUSED_LINES), "line_id", "status", "fields_json"
    ) == [
        (1, "too_long", '{"label": "UTC+05:45:00"}'),
        (3, "unknown_zone", '{"zone_id": 7}'),
        (4, "bad_type", '{"name": 5}'),
    ]


def test_forecast_and_log_imports_apply_defaults(spark, warehouse_of):
    warehouse = warehouse_of(zones=[(1, None, None, None)])
    import_lines = lines(
        spark,
        ("forecasts", {"zone_id": 1, "temp_c": 3}),
        ("forecasts", {"zone_id": 1, "forecast_date": "2024-02-29"}),
        ("forecasts", {"zone_id": 1, "forecast_date": None}),
        ("log_lines", {"message": "now"}),
        ("log_lines", {"message": "then", "logged_at": "2024-03-10 02:30:00"}),
    )

    import_forecasts(warehouse, import_lines, MORNING)
    import_log_lines(warehouse, import_lines, MORNING)

    assert collect_sorted_rows(warehouse.read(FORECASTS)) == [
        (1, 1, None, 3, TODAY),
        (3, 1, None, None, None),
    ]
    assert collect_sorted_rows(warehouse.read(REFUSED_LINES), "line_id", "status") == [
        (1, "zone_day_taken")
    ]
    assert warehouse.read(NOTIFICATIONS).count() == 2
    assert collect_sorted_rows(
        warehouse.read(LOG), "log_id", "message", "logged_at"
    ) == [
        (1, "Forecast added for zone 1", MORNING),
        (2, "Forecast added for zone 1", MORNING),
        (3, "now", MORNING),
        (4, "then", datetime(2024, 3, 10, 2, 30)),
    ]


def test_dump_and_restore_round_trip(warehouse_of, tmp_path):
    tables = generate_edge_case_tables()
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\r",
        "\n",
        "a\r\nb",
        "#",
        "\x00",
        "\ufeff",
        "null",
        " ",
        "x" * 100_000,
    ]
    tables["log_lines"] += [
        (10**6 + i, text, datetime(1, 1, 1, 0, 0, 0, i)) for i, text in enumerate(texts)
    ]
    restored = warehouse_of()

    dump_tables(warehouse_of(**tables), str(tmp_path / "dumps"))
    restore_tables(restored, str(tmp_path / "dumps"))

    for table in STORED_TABLES:
        assert collect_sorted_rows(restored.read(table)) == sort_rows(
            tables[table.name]
        )


def test_restored_table_profiles_match_source(spark, data_dir):
    expected = []
    for table in STORED_TABLES:
        rows = read_input(data_dir, table)
        for i, (name, data_type) in enumerate(table.types.items()):
            values = [row[i] for row in rows if row[i] is not None]
            n_chars = sum(map(len, values)) if data_type == "string" else None
            expected.append(
                (
                    table.name,
                    name,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    n_chars,
                )
            )

    assert collect_sorted_rows(restore_table_dumps(spark, data_dir)) == sort_rows(
        expected
    )


def test_restore_quarantines_null_and_duplicate_ids(warehouse_of, tmp_path):
    members = [
        (1, "Ada", None),
        (2, "Bo", None),
        (2, "Bo", None),
        (2, "Bo", ""),
        (None, None, None),
    ]
    restored = warehouse_of()
    dump_tables(warehouse_of(members=members), str(tmp_path / "dumps"))

    report = restore_tables(restored, str(tmp_path / "dumps"))

    assert collect_sorted_rows(report) == [
        ("members", None, "null_id", 1, 1),
        ("members", 2, "repeated_id", 3, 2),
    ]
    assert collect_sorted_rows(restored.read(MEMBERS)) == members[:1]
    assert collect_sorted_rows(restored.read(REFUSED_ROWS), "row_id", "problem") == [
        (None, "null_id"),
        *[(2, "repeated_id")] * 3,
    ]


def test_restore_fails_atomically_on_malformed_dump(warehouse_of, tmp_path):
    for table in STORED_TABLES:
        (tmp_path / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")
    # Synthetic corrupt row with a non-numeric member_id.
    (tmp_path / "members.csv").write_text("member_id,name,email\nfirst,Ada,\n")
    warehouse = warehouse_of(zones=[(1, None, None, None)])

    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        restore_tables(warehouse, str(tmp_path))

    assert warehouse.read(ZONES).count() == 1


def test_update_rows_enforces_constraints(spark, warehouse_of):
    zones = [(zone, "UTC+00", None, "Old") for zone in (1, 2, 3)]
    warehouse = warehouse_of(zones=zones, zone_info=[(1, 1, None, None, None, None)])
    updates = [
        (1, "UTC+01", None, "New"),
        (2, "x" * 11, None, None),
        zones[2],
        zones[2],
        (4, None, None, None),
    ]

    assert collect_sorted_rows(
        update_rows(warehouse, ZONES, frame(spark, ZONES, updates))
    ) == [
        (1, "updated"),
        (2, "too_long"),
        (3, "repeated_id"),
        (3, "repeated_id"),
        (4, "not_found"),
    ]
    unknown_zone_update = frame(spark, ZONE_INFO, [(1, 9, None, None, None, None)])
    assert collect_sorted_rows(
        update_rows(warehouse, ZONE_INFO, unknown_zone_update)
    ) == [(1, "unknown_zone")]
    assert collect_sorted_rows(warehouse.read(ZONES)) == [updates[0], *zones[1:]]


def test_referenced_zone_cannot_be_deleted(spark, warehouse_of):
    warehouse = warehouse_of(
        zones=[(zone, None, None, None) for zone in (1, 2, 3, 4)],
        forecasts=[(1, 1, None, None, None)],
        zone_info=[(1, 2, None, None, None, None)],
    )
    ids = frame(spark, "zone_id bigint", [(1,), (2,), (3,), (3,), (9,)])

    assert collect_sorted_rows(delete_rows(warehouse, ZONES, ids)) == [
        (1, "in_use"),
        (2, "in_use"),
        (3, "deleted"),
    ]
    assert collect_sorted_rows(warehouse.read(ZONES), "zone_id") == [(1,), (2,), (4,)]
    with pytest.raises(ValueError):
        delete_rows(warehouse, FORECASTS, ids)


def test_compaction_merges_files_and_preserves_rows(spark, warehouse_of):
    warehouse = warehouse_of()
    for member in range(3):
        with warehouse.run("join") as run:
            run.append(MEMBERS, frame(spark, MEMBERS, [(member, None, None)]))

    compact(warehouse, {MEMBERS: "member_id", ZONES: "zone_id"})

    assert collect_sorted_rows(warehouse.read(MEMBERS), "member_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(warehouse.read(MEMBERS).inputFiles()) == 1
