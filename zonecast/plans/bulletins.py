"""Queries for bulletin content, HTML rendering and data quality checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.html import SAFE_TEMPLATE
from zonecast.jobs import publishing
from zonecast.operators import bulletin, bulletin_health, forecasts
from zonecast.plans.common import REPORT_DATE
from zonecast.scratch import new_checkpoint_path
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    ZONE_INFO,
    ZONES,
    InputFolder,
    load_table,
    load_tables,
)


def _load_bulletin_inputs(
    spark: SparkSession, data_dir: str, report_date: date | None
) -> list[DataFrame]:
    zones, stored_forecasts, zone_info = load_tables(
        spark, data_dir, ZONES, FORECASTS, ZONE_INFO
    )
    return [zones, forecasts.latest_per_zone(stored_forecasts, report_date), zone_info]


def latest_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each zone and day."""
    return forecasts.latest_per_zone(load_table(spark, data_dir, FORECASTS))


def bulletin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulletin rows for each stored day, in display order."""
    return bulletin.bulletin_rows(*_load_bulletin_inputs(spark, data_dir, None))


def render_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sections for every stored day. A section's HTML is null if any of its values is null."""
    rendered = bulletin.render_sections(
        bulletin.join_sections(*_load_bulletin_inputs(spark, data_dir, None))
    )
    return rendered.selectExpr(
        "forecast_date AS report_date", "info_id", "zone_id", "html"
    )


def render_safe_sections(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE - timedelta(days=1),
) -> DataFrame:
    """Render a day's sections with values escaped and nulls left blank, so that no row can break the email."""
    sections = bulletin.join_sections(
        *_load_bulletin_inputs(spark, data_dir, report_date)
    )
    return bulletin.render_sections(sections, SAFE_TEMPLATE).select(
        "info_id", "zone_id", "html", "n_blank"
    )


def assemble_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's bulletin as numbered fragments, including days with only a header and a footer."""
    date_spine = forecasts.build_date_spine(load_table(spark, data_dir, FORECASTS))
    return bulletin.numbered_pieces(bulletin_rows(spark, data_dir), date_spine)


def daily_bulletin(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Write a day's HTML bulletin and return its fragments in order."""
    published = publishing.publish_daily_bulletin(
        InputFolder(spark, data_dir),
        report_date,
        new_checkpoint_path(spark, "bulletin"),
    )
    return published.pieces.drop("report_date")


def bulletin_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bulletin for every day in the forecast history and return each one's size and digest."""
    return publishing.bulletin_archive(
        InputFolder(spark, data_dir), new_checkpoint_path(spark, "archive")
    )


def bulletin_pages(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    page_size: int = 20,
) -> DataFrame:
    """Paginate a day's bulletin into email-sized documents, with one series of pages per time-zone label."""
    return bulletin.paginate(
        bulletin.join_sections(*_load_bulletin_inputs(spark, data_dir, report_date)),
        page_size,
    )


def bulletin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones included in each day's bulletin, and the excluded zones by reason."""
    return bulletin_health.bulletin_coverage(
        *load_tables(spark, data_dir, ZONES, FORECASTS, ZONE_INFO)
    )


def bulletin_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null values that cause blank bulletins."""
    return bulletin_health.bulletin_blockers(
        *load_tables(spark, data_dir, ZONES, FORECASTS, ZONE_INFO)
    )


def outdated_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose bulletin content is changed by the edits, so that only those are republished."""
    tables = load_tables(spark, data_dir, ZONES, FORECASTS, ZONE_INFO, FORECAST_EDITS)
    return bulletin_health.outdated_bulletins(*tables)


def last_known_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily forecast, forward-filling missing days."""
    return forecasts.last_known_forecasts(
        *load_tables(spark, data_dir, FORECASTS, ZONES)
    )


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's missing date ranges for backfilling."""
    return forecasts.forecast_gaps(*load_tables(spark, data_dir, FORECASTS, ZONES))
