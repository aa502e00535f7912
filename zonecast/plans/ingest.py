"""Queries for ingesting weather service responses into the forecasts table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import refresh
from zonecast.operators import forecasts, logs, observations
from zonecast.plans.common import REPORT_DATE, create_scratch_warehouse
from zonecast.sources import weather_service
from zonecast.sources.tables import RESPONSES, ZONES, load_table, load_tables


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather service request URL for each zone."""
    return weather_service.request_urls(
        load_table(spark, data_dir, ZONES), weather_service.WeatherService()
    )


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response into a weather observation, setting `error_kind` for invalid responses."""
    parsed = observations.parse_observations(
        *load_tables(spark, data_dir, RESPONSES, ZONES)
    )
    return parsed.select(
        "seq", "zone_id", "forecast_date", "conditions", "temp_c", "error_kind"
    )


def failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry with the city and failure cause for each invalid response."""
    responses, zones = load_tables(spark, data_dir, RESPONSES, ZONES)
    entries = logs.failure_log(
        observations.parse_observations(responses, zones), zones, sample=responses
    )
    return entries.select("seq", "zone_id", "error_kind", "message", "logged_at")


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run the daily refresh on the day's landed responses and return the outcome for each zone."""
    warehouse = create_scratch_warehouse(spark, data_dir, "daily_refresh")
    return refresh.run_daily_refresh(
        warehouse, run_date, warehouse.inputs.read(RESPONSES)
    )


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into forecasts by zone and day, and return the merged table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "upsert_forecasts")
    return refresh.upsert_forecasts(warehouse, warehouse.inputs.read(RESPONSES))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts that a late-arriving response would overwrite with stale data, so they can be refetched."""
    responses, zones = load_tables(spark, data_dir, RESPONSES, ZONES)
    return forecasts.stale_overwrites(
        observations.parse_response_bodies(responses)
    ).join(zones, "zone_id", "left_semi")


def local_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecasts keyed by each zone's local date instead of the UTC date."""
    return observations.local_day_forecasts(
        *load_tables(spark, data_dir, RESPONSES, ZONES)
    )
