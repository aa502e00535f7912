"""Weather statistics and models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast.models import climates, failure_risk, outlook, temperature, trends
from zonecast.operators import weather_stats
from zonecast.operators.forecasts import get_valid_readings
from zonecast.sources.tables import FORECASTS, RESPONSES, ZONES, load_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_readings(load_table(spark, data_dir, FORECASTS))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five warmest and five coldest zones for the bulletin highlights."""
    return weather_stats.daily_extremes(
        _readings(spark, data_dir), load_table(spark, data_dir, ZONES)
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against each zone's recent temperatures, which may indicate unusual weather or bad data."""
    return weather_stats.temperature_anomalies(_readings(spark, data_dir))


def zone_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by zone and month for a monthly bulletin."""
    return weather_stats.zone_monthly_weather(_readings(spark, data_dir))


def country_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperatures by country and month, including totals."""
    return weather_stats.country_weather_rollup(
        _readings(spark, data_dir), load_table(spark, data_dir, ZONES)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature quantiles per time-zone label and month."""
    zones = load_table(spark, data_dir, ZONES)
    return weather_stats.approx_temperature_quantiles(_readings(spark, data_dir), zones)


def zone_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's warming or cooling trend."""
    return trends.zone_temperature_trends(_readings(spark, data_dir))


def conditions_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transition probabilities between weather conditions, one to seven days ahead."""
    return outlook.conditions_outlook(load_table(spark, data_dir, FORECASTS))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into five climate clusters."""
    return climates.climate_clusters(_readings(spark, data_dir))


def next_day_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 15)
) -> DataFrame:
    """Predict next-day temperatures from `cutoff` onward, using a model trained on earlier days."""
    return temperature.next_day_temperature(_readings(spark, data_dir), cutoff)


def fetch_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Predict the failure risk of each request from `cutoff` onward, using a model trained on earlier runs."""
    return failure_risk.fetch_failure_risk(
        load_table(spark, data_dir, RESPONSES), cutoff
    )
