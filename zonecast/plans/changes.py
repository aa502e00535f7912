"""Queries for forecast edits and change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.jobs import edits
from zonecast.operators import changes, logs
from zonecast.operators.forecasts import stored_weather
from zonecast.operators.observations import parse_observations
from zonecast.plans.common import create_scratch_warehouse
from zonecast.relational.keyed import filter_to_range
from zonecast.scratch import materialize
from zonecast.sources.outputs import FORECAST_CHANGES, FORECAST_VERSIONS
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    RESPONSES,
    ZONES,
    load_tables,
)


def apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edits subject to the table's constraints and return each forecast with its accepted write count."""
    warehouse = create_scratch_warehouse(spark, data_dir, "apply_edits")
    edits.apply_edits(warehouse, warehouse.inputs.read(FORECAST_EDITS))
    writes = warehouse.read(FORECAST_CHANGES).filter("op <> 'DELETE'")
    return (
        warehouse.read(FORECASTS)
        .join(
            writes.groupBy("forecast_id").agg(F.count("*").alias("n_applied")),
            "forecast_id",
            "left",
        )
        .selectExpr(
            "forecast_id", *changes.VALUE_COLUMNS, "coalesce(n_applied, 0) AS n_applied"
        )
    )


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one change event per edit, with the row's before and after images."""
    return changes.capture_changes(
        *load_tables(spark, data_dir, FORECASTS, FORECAST_EDITS)
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change event for each valid response, flagging no-op updates."""
    responses, zones, forecasts = load_tables(
        spark, data_dir, RESPONSES, ZONES, FORECASTS
    )
    valid_observations = parse_observations(responses, zones).filter(
        "error_kind IS NULL"
    )
    valid_observations = materialize(
        valid_observations.select("seq", "run_at", *changes.VALUE_COLUMNS)
    )
    targets = stored_weather(
        filter_to_range(forecasts, valid_observations, "forecast_date")
    )
    return changes.refresh_changes(targets, valid_observations).selectExpr(
        "seq",
        "new_zone_id AS zone_id",
        "new_forecast_date AS forecast_date",
        "op",
        "old_conditions",
        "old_temp_c",
        "new_conditions AS conditions",
        "new_temp_c AS temp_c",
        "unchanged",
    )


def insert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log entry for each edit that inserts a row."""
    entries = logs.insert_audit(capture_changes(spark, data_dir))
    return entries.select("seq", "forecast_id", "message", "logged_at")


def forecast_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full version history of every forecast, including overwritten versions."""
    warehouse = create_scratch_warehouse(spark, data_dir, "forecast_versions")
    with warehouse.run("forecast_versions") as run:
        history = changes.forecast_versions(
            run.read(FORECASTS), warehouse.inputs.read(FORECAST_EDITS)
        )
        run.replace(FORECAST_VERSIONS, history)
    return warehouse.read(FORECAST_VERSIONS)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the edit feed into the minimal set of changes needed to sync a replica of the forecasts table."""
    return changes.net_changes(*load_tables(spark, data_dir, FORECASTS, FORECAST_EDITS))
