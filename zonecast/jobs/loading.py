"""Load rows into a warehouse from raw import lines or dumps.

Every import returns a report with each line's `status` (`loaded` or the violated constraint)
and its `new_id`. Rejected lines are also quarantined in their raw form.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.times import timestamp_literal
from zonecast.jobs.journal import record_changes
from zonecast.operators.changes import to_insert_changes
from zonecast.operators.edits import validate_inserts
from zonecast.operators.imports import parse_import_lines
from zonecast.operators.rules import (
    truncate_to_limits,
    with_primary_key_check,
    with_zone_check,
)
from zonecast.relational.partitions import collect_partitions
from zonecast.relational.keyed import scalar, union_all
from zonecast.relational.numbering import assign_ids, with_row_number
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.dumps import read_dump, write_dump
from zonecast.sources.outputs import LOAD_REPORT, REFUSED_LINES, REFUSED_ROWS
from zonecast.sources.tables import (
    FORECASTS,
    LOG_LINES,
    SEED_TABLES,
    STORED_TABLES,
    ZONE_INFO,
    ZONES,
    InputFolder,
    Table,
)
from zonecast.sources.warehouse import Run, Snapshot, Warehouse


def load_seed_tables(warehouse: Warehouse, import_lines: DataFrame) -> DataFrame:
    """Load zones, descriptions and members from import lines. A description may reference a zone in the same load."""
    with warehouse.run("seed_load") as run:
        lines = materialize(parse_import_lines(import_lines, SEED_TABLES))
        max_zone_id = _get_max_id(run, ZONES)
        n_new_zones = scalar(
            lines.filter(f"dest = '{ZONES.name}' AND problem IS NULL"), "count(*)"
        )
        is_new_zone = F.col("zone_id").between(
            max_zone_id + 1, max_zone_id + n_new_zones
        )
        is_orphan = (
            (F.col("dest") == ZONE_INFO.name) & F.col("zone_is_unknown") & ~is_new_zone
        )
        checked = with_zone_check(lines, run.read(ZONES), "line_id")
        _append_valid_lines(
            run,
            checked.withColumn(
                "problem", F.coalesce("problem", F.when(is_orphan, "unknown_zone"))
            ),
            SEED_TABLES,
        )
    return warehouse.read(LOAD_REPORT)


def import_log_lines(
    warehouse: Warehouse, import_lines: DataFrame, run_at: datetime
) -> DataFrame:
    """Append log entries from import lines, in line order. A missing timestamp defaults to `run_at`."""
    with warehouse.run("import_log_lines") as run:
        _append_valid_lines(
            run,
            materialize(parse_import_lines(import_lines, [LOG_LINES], run_at)),
            [LOG_LINES],
        )
    return warehouse.read(LOAD_REPORT)


def import_forecasts(
    warehouse: Warehouse, import_lines: DataFrame, run_at: datetime
) -> DataFrame:
    """Insert forecasts from import lines, in line order. A missing date defaults to the date of `run_at`.

    Every well-formed line consumes an id, so lines rejected later leave gaps. Accepted lines produce
    audit entries and notifications like any other insert.
    """
    with warehouse.run("import_forecasts") as run:
        lines = materialize(parse_import_lines(import_lines, [FORECASTS], run_at))
        well_formed = assign_ids(
            lines.filter("problem IS NULL"),
            ["line_id"],
            "forecast_id",
            run.last_id(FORECASTS),
        )
        existing = run.read(FORECASTS, collect_partitions(well_formed, "forecast_date"))
        validated = materialize(
            validate_inserts(
                existing,
                well_formed.withColumn("seq", F.col("line_id")),
                run.read(ZONES),
            )
        )
        accepted = truncate_to_limits(
            validated.filter("broken_rule IS NULL"), FORECASTS
        )
        results = validated.withColumns(
            {
                "problem": F.col("broken_rule"),
                "new_id": F.expr("if(broken_rule IS NULL, forecast_id, NULL)"),
            }
        )
        run_in_parallel(
            run.spark,
            lambda: run.merge(FORECASTS, accepted),
            lambda: record_changes(
                run,
                to_insert_changes(
                    accepted.withColumn("run_at", timestamp_literal(run_at))
                ),
            ),
            lambda: _write_load_report(
                run, union_all([results, lines.filter("problem IS NOT NULL")])
            ),
        )
    return warehouse.read(LOAD_REPORT)


def get_max_id_for_dest(
    source: Snapshot | InputFolder, tables: Sequence[Table]
) -> Column:
    """Return the maximum id of each line's `dest` table among `tables`, or 0 if that table is empty."""
    return F.coalesce(
        *(
            F.when(F.col("dest") == table.name, _get_max_id(source, table))
            for table in tables
        )
    )


def _get_max_id(source: Snapshot | InputFolder, table: Table) -> Column:
    return scalar(source.read(table), f"coalesce(max({table.id_column}), 0)")


def _append_valid_lines(run: Run, lines: DataFrame, tables: Sequence[Table]) -> None:
    """Append lines without a `problem` to their tables with sequential ids, and write a report covering all lines."""
    is_valid = F.isnull("problem")
    new_id = F.when(is_valid, get_max_id_for_dest(run, tables) + F.col("place"))
    numbered = with_row_number(
        lines, ["line_id"], "place", by=["dest", "problem"]
    ).withColumn("new_id", new_id)

    def append_to_table(table: Table) -> None:
        rows = numbered.filter(is_valid & (F.col("dest") == table.name)).withColumn(
            table.id_column, F.col("new_id")
        )
        run.append(table, truncate_to_limits(rows, table))

    run_in_parallel(
        run.spark,
        *(partial(append_to_table, table) for table in tables),
        lambda: _write_load_report(run, numbered),
    )


def _write_load_report(run: Run, lines: DataFrame) -> None:
    report = lines.withColumn("status", F.coalesce("problem", F.lit("loaded")))
    run_in_parallel(
        run.spark,
        lambda: run.append(REFUSED_LINES, report.filter("problem IS NOT NULL")),
        lambda: run.replace(LOAD_REPORT, report),
    )


def dump_tables(warehouse: Warehouse, dump_dir: str) -> None:
    """Dump a consistent snapshot of the five stored tables to CSV."""
    snapshot = warehouse.snapshot()
    run_in_parallel(
        snapshot.spark,
        *(
            partial(write_dump, snapshot.read(table), dump_dir, table)
            for table in STORED_TABLES
        ),
    )


def restore_tables(warehouse: Warehouse, dump_dir: str) -> DataFrame:
    """Atomically replace the five stored tables with their dumps. If any dump is malformed, nothing is restored.

    All rows with a null or duplicate id are quarantined instead. Returns, per table and rejected id, the `problem`,
    `n_rows`, and `n_versions` (the number of distinct rows).
    """

    def restore_table(table: Table) -> DataFrame:
        validated = with_primary_key_check(
            materialize(read_dump(run.spark, dump_dir, table)), table
        )
        run.replace(table, validated.filter("problem IS NULL"))
        return validated.filter("problem IS NOT NULL").select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("row_id"),
            "problem",
            F.to_json(
                F.struct(*table.columns),
                {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
            ).alias("row_json"),
        )

    with warehouse.run("restore_tables") as run:
        rejected = run_in_parallel(
            run.spark, *(partial(restore_table, table) for table in STORED_TABLES)
        )
        run.append(REFUSED_ROWS, union_all(rejected))
    return (
        warehouse.snapshot()
        .written_since(REFUSED_ROWS, run.version)
        .groupBy("table_name", "row_id", "problem")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("row_json").alias("n_versions"),
        )
    )
