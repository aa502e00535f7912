"""Queries for logs, weather service health and data reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import journal
from zonecast.operators import logs, reconcile, service_health
from zonecast.operators.changes import capture_changes
from zonecast.operators.debounce import debounce
from zonecast.operators.notifications import filter_by_channel
from zonecast.operators.observations import parse_observations
from zonecast.operators.receipts import delivery_outcomes
from zonecast.plans.common import create_scratch_warehouse
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import LOG
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    LOG_LINES,
    MEMBERS,
    NOTIFICATIONS,
    RECEIPTS,
    RESPONSES,
    ZONES,
    load_table,
    load_tables,
)


def append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetch failures, insert audits and mailing outcomes to the log, and return the full log."""
    warehouse = create_scratch_warehouse(spark, data_dir, "append_log")
    read = warehouse.inputs.read
    responses, zones = read(RESPONSES), read(ZONES)
    # Assigning IDs requires a sort, which scans its input twice, so materialize the expensive entries first.
    entries = run_in_parallel(
        spark,
        lambda: materialize(
            logs.failure_log(
                parse_observations(responses, zones), zones, sample=responses
            )
        ),
        lambda: materialize(
            logs.insert_audit(capture_changes(read(FORECASTS), read(FORECAST_EDITS)))
        ),
        lambda: materialize(
            logs.outcome_log(delivery_outcomes(read(RECEIPTS), read(MEMBERS)))
        ),
    )
    with warehouse.run("append_log") as run:
        journal.append_log(run, *entries)
    return warehouse.read(LOG).selectExpr(
        "log_id", "coalesce(kind, 'stored') AS kind", "message", "logged_at"
    )


def log_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free-text log entries by day and kind."""
    return logs.log_daily_summary(load_table(spark, data_dir, LOG_LINES))


def logged_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most affected cities for each logged cause of fetch failures."""
    return logs.logged_failure_causes(load_table(spark, data_dir, LOG_LINES))


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zones and days where stored forecasts do not match the audit log."""
    return reconcile.audit_reconcile(
        *load_tables(spark, data_dir, FORECASTS, LOG_LINES)
    )


def unnotified_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored forecasts with no insert notification on the mail channel."""
    forecasts, notifications = load_tables(spark, data_dir, FORECASTS, NOTIFICATIONS)
    return reconcile.unnotified_forecasts(forecasts, filter_by_channel(notifications))


def mailing_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mail channel burst to its logged outcomes to detect missing mailings."""
    notifications, log_lines = load_tables(spark, data_dir, NOTIFICATIONS, LOG_LINES)
    return reconcile.mailing_log_reconcile(
        debounce(filter_by_channel(notifications)), log_lines
    )


def approx_notification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and worst-case lag between a change and its arrival at the listener."""
    return reconcile.approx_notification_lag(load_table(spark, data_dir, NOTIFICATIONS))


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid responses, failures by cause and skipped zones for each run."""
    return service_health.refresh_run_report(
        *load_tables(spark, data_dir, RESPONSES, ZONES)
    )


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs per zone, with their recovery times."""
    return service_health.zone_outages(load_table(spark, data_dir, RESPONSES))


def response_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and types in service responses, and when each was first and last seen."""
    return service_health.response_shape_drift(load_table(spark, data_dir, RESPONSES))


def approx_failing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of affected zones per day and error, to separate widespread outages from isolated failures."""
    return service_health.approx_failing_zones(load_table(spark, data_dir, RESPONSES))


def heavy_request_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zones that account for a disproportionate share of each day's responses."""
    return service_health.heavy_request_zones(load_table(spark, data_dir, RESPONSES))
