"""Warehouse maintenance: update and delete zones, descriptions and members, and compact tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.times import timestamp_literal
from zonecast.jobs.journal import announce
from zonecast.operators.changes import to_zone_move_changes
from zonecast.operators.duplicates import plan_forecast_merge, select_zone_survivors
from zonecast.operators.rules import (
    exceeds_length_limit,
    check_unique,
    truncate_to_limits,
    with_zone_check,
    zone_usage,
)
from zonecast.operators.upkeep import apply_edits, validate_maintenance_edits
from zonecast.relational.keyed import semi_join, union_all
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import (
    FORECAST_CHANGES,
    MERGE_REPORT,
    REFUSED_UPKEEP,
    UPKEEP_REPORT,
    UPKEEP_TALLY,
)
from zonecast.sources.tables import FORECASTS, SEED_TABLES, ZONE_INFO, ZONES, Table
from zonecast.sources.warehouse import Run, Warehouse


def apply_maintenance_edits(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Apply updates and deletes to zones, descriptions and members as if sequentially in `seq` order.

    Edits that violate a constraint are quarantined in full, and edits to nonexistent rows are ignored. Returns
    the number of applied and rejected edits per edited row.
    """

    def rewrite_table(table: Table) -> None:
        run.replace(
            table,
            apply_edits(
                run.read(table), validated.filter("broken_rule IS NULL"), table
            ),
        )

    with warehouse.run("apply_upkeep") as run:
        validated = materialize(
            validate_maintenance_edits(
                edits, *map(run.read, SEED_TABLES), run.read(FORECASTS)
            )
        )
        edit_counts = validated.groupBy(
            F.col("dest").alias("table_name"), "row_id"
        ).agg(
            F.expr("count_if(broken_rule IS NULL) AS n_applied"),
            F.expr("count(broken_rule) AS n_refused"),
        )
        run_in_parallel(
            run.spark,
            *(partial(rewrite_table, table) for table in SEED_TABLES),
            lambda: run.append(
                REFUSED_UPKEEP, validated.filter("broken_rule IS NOT NULL")
            ),
            lambda: run.replace(UPKEEP_TALLY, edit_counts),
        )
    return warehouse.read(UPKEEP_TALLY)


def merge_duplicate_zones(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Merge each group of duplicate zones into the zone with the lowest id.

    Descriptions and forecasts are reassigned to the surviving zone, keeping the latest forecast per day.
    Publishes notifications for forecast changes. Returns every row that was `deleted` or `moved`.
    """
    with warehouse.run("merge_duplicate_zones") as run:
        survivors = materialize(
            select_zone_survivors(run.read(ZONES), run.read(ZONE_INFO))
        )
        duplicates = survivors.filter("zone_id <> survivor_id")
        descriptions = salted_join(
            run.read(ZONE_INFO), duplicates, "zone_id", "info_id"
        )
        affected = {
            ZONES: run.read(ZONES)
            .join(duplicates, "zone_id")
            .withColumn("action", F.lit("deleted")),
            ZONE_INFO: descriptions.withColumn("action", F.lit("moved")),
            FORECASTS: materialize(plan_forecast_merge(run.read(FORECASTS), survivors)),
        }
        is_deleted = F.col("action") == "deleted"

        def merge_changes(table: Table) -> None:
            zone_id = F.when(is_deleted, F.col("zone_id")).otherwise(
                F.col("survivor_id")
            )
            run.merge(table, affected[table].withColumn("zone_id", zone_id), is_deleted)

        changes = to_zone_move_changes(
            affected[FORECASTS].withColumn("run_at", timestamp_literal(run_at))
        )
        report = union_all(
            rows.withColumns(
                {"table_name": F.lit(table.name), "row_id": F.col(table.id_column)}
            )
            for table, rows in affected.items()
        )
        run_in_parallel(
            run.spark,
            *(partial(merge_changes, table) for table in affected),
            lambda: announce(run, run.record(FORECAST_CHANGES, changes)),
            lambda: run.replace(
                MERGE_REPORT, report.withColumnRenamed("zone_id", "old_zone_id")
            ),
        )
    return warehouse.read(MERGE_REPORT)


def update_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite existing rows with `rows`, matching on id.

    Returns each row's `status`: `updated`, or a rejection reason (`not_found`, `repeated_id`, `too_long`, `unknown_zone`).
    """
    _require_editable(table)
    key = table.id_column
    with warehouse.run(f"update-{table.name}") as run:
        checked = rows.join(
            run.read(table).selectExpr(key, "true AS is_stored"), key, "left"
        )
        checked = checked.join(materialize(check_unique(rows, [key])), key, "left")
        status = (
            F.when(F.isnull("is_stored"), "not_found")
            .when(F.isnotnull("n_rows"), "repeated_id")
            .when(exceeds_length_limit(table), "too_long")
        )
        if table is ZONE_INFO:
            checked = with_zone_check(checked, run.read(ZONES), key, sample=rows)
            status = status.when(F.col("zone_is_unknown"), "unknown_zone")
        validated = _write_status_report(
            run, table, checked.withColumn("status", status.otherwise("updated"))
        )
        run.merge(
            table, truncate_to_limits(validated.filter("status = 'updated'"), table)
        )
    return warehouse.read(UPKEEP_REPORT)


def delete_rows(warehouse: Warehouse, table: Table, ids: DataFrame) -> DataFrame:
    """Delete rows by id, except zones still referenced by a forecast or description.

    Returns each matched row's `status`: `deleted` or `in_use`.
    """
    _require_editable(table)
    with warehouse.run(f"delete-{table.name}") as run:
        matched = semi_join(run.read(table), ids, table.key)
        if table is ZONES:
            matched = matched.join(
                zone_usage(matched, run.read(FORECASTS), run.read(ZONE_INFO)), "zone_id"
            )
        status = (
            F.expr("if(deletable, 'deleted', 'in_use')")
            if table is ZONES
            else F.lit("deleted")
        )
        validated = _write_status_report(
            run, table, matched.withColumn("status", status)
        )
        run.merge(table, validated.filter("status = 'deleted'"), deleted=F.lit(True))
    return warehouse.read(UPKEEP_REPORT)


def _require_editable(table: Table) -> None:
    if table not in SEED_TABLES:
        raise ValueError(
            f"{table.name} cannot be changed directly: forecasts take edits, and the log only grows"
        )


def _write_status_report(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    materialized = materialize(rows)
    run.replace(
        UPKEEP_REPORT, materialized.withColumn("row_id", F.col(table.id_column))
    )
    return materialized


def compact(warehouse: Warehouse, sort_columns: Mapping[Table, str]) -> None:
    """Compact the small files left by incremental runs into a few large files per table.

    Each table is sorted by the column its readers filter on, so data skipping stays effective.
    """
    with warehouse.run("compact") as run:
        for table in filter(run.has, sort_columns):
            run.replace(table, run.read(table).orderBy(sort_columns[table]))
