"""Plans for loading the stored tables and validating their constraints."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.jobs import loading, maintenance
from zonecast.jobs.refresh import RUN_TIME
from zonecast.operators import duplicates, rules
from zonecast.operators.imports import trace_defaults
from zonecast.plans.common import REPORT_DATE, create_scratch_warehouse
from zonecast.relational.keyed import union_all
from zonecast.relational.numbering import with_row_number
from zonecast.scratch import new_checkpoint_path
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    IMPORT_LINES,
    LOG_LINES,
    MEMBERS,
    NOTIFICATIONS,
    RESPONSES,
    SEED_TABLES,
    STORED_TABLES,
    UPKEEP_EDITS,
    ZONE_DAY_KEYS,
    ZONE_INFO,
    ZONES,
    InputFolder,
    load_tables,
)
from zonecast.sources.warehouse import Warehouse


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts table with its declared schema."""
    return InputFolder(spark, data_dir).read(FORECASTS)


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw zone, description and member lines, and return each line's status and assigned id."""
    warehouse = create_scratch_warehouse(spark, data_dir, "seed_load")
    return loading.load_seed_tables(warehouse, warehouse.inputs.read(IMPORT_LINES))


def import_forecasts(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Validate and insert raw forecast lines, and return each line's status and assigned id."""
    warehouse = create_scratch_warehouse(spark, data_dir, "import_forecasts")
    lines = warehouse.inputs.read(IMPORT_LINES)
    return loading.import_forecasts(
        warehouse, lines, datetime.combine(run_date, RUN_TIME)
    )


def import_log_lines(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Append raw log lines to the log table, and return each line's status and assigned id."""
    warehouse = create_scratch_warehouse(spark, data_dir, "import_log_lines")
    lines = warehouse.inputs.read(IMPORT_LINES)
    return loading.import_log_lines(
        warehouse, lines, datetime.combine(run_date, RUN_TIME)
    )


def restore_table_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backup: dump the stored tables to CSV, restore them to a new warehouse and profile their columns."""
    dump_dir = new_checkpoint_path(spark, "dumps")
    loading.dump_tables(create_scratch_warehouse(spark, data_dir, "dumped"), dump_dir)
    restored = Warehouse(spark, new_checkpoint_path(spark, "restored"))
    loading.restore_tables(restored, dump_dir)
    return union_all(
        rules.profile_columns(restored.read(table), table) for table in STORED_TABLES
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id each import line would get if none were rejected, or null if its target table is unknown."""
    folder = InputFolder(spark, data_dir)
    numbered = with_row_number(
        folder.read(IMPORT_LINES), ["line_id"], "place", by=["dest"]
    )
    new_id = loading.get_max_id_for_dest(folder, STORED_TABLES) + F.col("place")
    return numbered.select("line_id", "dest", new_id.alias("new_id"))


def apply_defaults(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the date or time of each forecast or log line pending import, and whether the default was applied."""
    lines = InputFolder(spark, data_dir).read(IMPORT_LINES)
    return trace_defaults(
        lines, [FORECASTS, LOG_LINES], datetime.combine(run_date, RUN_TIME)
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored strings that exceed their column's length limit."""
    folder = InputFolder(spark, data_dir)
    return union_all(
        rules.check_lengths(folder.read(table), table)
        for table in STORED_TABLES
        if table.limits
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys: multiple forecasts for a zone and day, and repeated sequence numbers."""
    folder = InputFolder(spark, data_dir)
    unique_keys = {
        FORECASTS: ZONE_DAY_KEYS,
        RESPONSES: ["seq"],
        FORECAST_EDITS: ["seq"],
        NOTIFICATIONS: ["seq"],
    }
    return union_all(
        rules.check_unique(folder.read(table), key_cols).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("/", *key_cols).alias("key_text"),
            "n_rows",
        )
        for table, key_cols in unique_keys.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts and descriptions that reference a nonexistent zone."""
    folder = InputFolder(spark, data_dir)
    return union_all(
        rules.check_references(
            folder.read(table), folder.read(ZONES), "zone_id", table.id_column
        ).selectExpr(
            f"'{table.name}' AS table_name", f"{table.id_column} AS row_id", "zone_id"
        )
        for table in (FORECASTS, ZONE_INFO)
    )


def zone_delete_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zones can be deleted and what still references the others."""
    return rules.zone_usage(*load_tables(spark, data_dir, ZONES, FORECASTS, ZONE_INFO))


def prune_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all unreferenced zones and return the remaining ones."""
    warehouse = create_scratch_warehouse(spark, data_dir, "prune_zones")
    maintenance.delete_rows(warehouse, ZONES, warehouse.read(ZONES))
    return warehouse.read(ZONES)


def apply_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply zone, description and member edits, and return the remaining rows with applied and rejected counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, "apply_upkeep")
    edit_counts = maintenance.apply_maintenance_edits(
        warehouse, warehouse.inputs.read(UPKEEP_EDITS)
    )
    rows = union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("row_id"),
            *table.value_types,
        )
        for table in SEED_TABLES
    )
    return rows.join(edit_counts, ["table_name", "row_id"], "left").fillna(
        0, ["n_applied", "n_refused"]
    )


def check_media_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image and video links that are invalid or would break the bulletin."""
    return rules.check_media_links(InputFolder(spark, data_dir).read(ZONE_INFO))


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who share a mailbox and therefore receive duplicate bulletins."""
    return duplicates.duplicate_addresses(InputFolder(spark, data_dir).read(MEMBERS))


def conditions_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of weather conditions to their canonical spelling."""
    return duplicates.find_conditions_variants(
        InputFolder(spark, data_dir).read(FORECASTS)
    )


def duplicate_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate zones, which cause redundant fetches and bulletin entries."""
    return duplicates.duplicate_zone_groups(
        *load_tables(spark, data_dir, ZONES, ZONE_INFO)
    )


def merge_duplicate_zones(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Merge duplicate zones and return each deleted or reassigned row."""
    warehouse = create_scratch_warehouse(spark, data_dir, "merge_duplicate_zones")
    return maintenance.merge_duplicate_zones(
        warehouse, datetime.combine(run_date, RUN_TIME)
    )
