"""Data quality reports for incomplete, blank or outdated bulletins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.bulletin import INFO_FIELDS, WEATHER_FIELDS, ZONE_FIELDS
from zonecast.operators.changes import get_latest_edits
from zonecast.operators.forecasts import build_date_spine, latest_per_zone
from zonecast.relational.keyed import semi_join, scalar, union_all
from zonecast.sources.tables import FORECASTS, ZONE_DAY_KEYS, ZONE_INFO, ZONES, Table


def bulletin_coverage(
    zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame
) -> DataFrame:
    """Count, per day, the zones shown and the zones missing a forecast, a description or both."""
    zones_with_info = (
        zone_info.select("zone_id").distinct().withColumn("has_info", F.lit(True))
    )
    flagged_zones = zones.select("zone_id").join(zones_with_info, "zone_id", "left")
    zone_forecasts = latest_per_zone(forecasts).join(flagged_zones, "zone_id")
    # Date spine rows have a null zone, so they keep empty days in the report without affecting the counts.
    return (
        union_all(
            [
                zone_forecasts.selectExpr(
                    "forecast_date AS report_date", "zone_id", "has_info"
                ),
                build_date_spine(forecasts),
            ]
        )
        .groupBy("report_date")
        .agg(
            F.expr("count(has_info) AS n_shown"),
            F.expr("count(zone_id) - count(has_info) AS n_no_info"),
        )
        .withColumn(
            "total",
            scalar(
                flagged_zones, "struct(count(has_info) AS described, count(*) AS zones)"
            ),
        )
        .selectExpr(
            "report_date",
            "n_shown",
            "total.described - n_shown AS n_no_forecast",
            "n_no_info",
            "total.zones - total.described - n_no_info AS n_neither",
        )
    )


def bulletin_blockers(
    zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame
) -> DataFrame:
    """Find null section values that make a bulletin blank, with the count and range of affected days."""
    zones_with_info = semi_join(zones, zone_info, ["zone_id"])
    latest_forecasts = latest_per_zone(forecasts)
    zone_date_ranges = latest_forecasts.groupBy("zone_id").agg(
        F.count("*").alias("n_days"),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
    )
    dimension_nulls = _find_null_cells(zones_with_info, ZONES, ZONE_FIELDS).unionByName(
        _find_null_cells(zone_info, ZONE_INFO, INFO_FIELDS).join(
            zones, "zone_id", "left_semi"
        )
    )
    single_day_exprs = [
        "1L AS n_days",
        "forecast_date AS first_date",
        "forecast_date AS last_date",
    ]
    forecast_nulls = _find_null_cells(
        latest_forecasts, FORECASTS, WEATHER_FIELDS, *single_day_exprs
    ).join(zones_with_info, "zone_id", "left_semi")
    return (
        dimension_nulls.join(zone_date_ranges, "zone_id")
        .unionByName(forecast_nulls)
        .select(
            "table_name",
            "row_id",
            "column_name",
            "zone_id",
            "n_days",
            "first_date",
            "last_date",
        )
    )


def _find_null_cells(
    df: DataFrame, table: Table, fields: Sequence[str], *extra_exprs: str
) -> DataFrame:
    null_names_sql = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in fields)
    return (
        df.filter(" OR ".join(f"{name} IS NULL" for name in fields))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"explode(array({null_names_sql})) AS column_name",
            "zone_id",
            *extra_exprs,
        )
        .filter("column_name IS NOT NULL")
    )


def outdated_bulletins(
    zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame, edits: DataFrame
) -> DataFrame:
    """Find the days whose bulletin is affected by the edits, with counts of added, removed and changed zones."""
    latest_edits = get_latest_edits(edits)
    existing = forecasts.join(
        latest_edits.select("forecast_id", "seq"), "forecast_id", "left"
    ).selectExpr(
        *FORECASTS.columns,
        "forecast_id AS id_before",
        "if(seq IS NULL, forecast_id, NULL) AS id_after",
    )
    upserts = latest_edits.filter("NOT is_delete").selectExpr(
        *FORECASTS.columns, "forecast_id AS id_after"
    )
    return (
        union_all([existing, upserts])
        .filter("zone_id IS NOT NULL AND forecast_date IS NOT NULL")
        .groupBy(ZONE_DAY_KEYS)
        .agg(
            *(
                F.expr(f"max_by(struct(conditions, temp_c), id_{state}) AS {state}")
                for state in ("before", "after")
            )
        )
        .filter("NOT before <=> after")
        .join(semi_join(zones, zone_info, ["zone_id"]), "zone_id", "left_semi")
        .groupBy(F.col("forecast_date").alias("report_date"))
        .agg(
            F.expr("count_if(before IS NULL) AS n_added"),
            F.expr("count_if(after IS NULL) AS n_removed"),
            F.expr("count_if(before IS NOT NULL AND after IS NOT NULL) AS n_changed"),
        )
    )
