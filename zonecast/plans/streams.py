"""Queries that run a streaming job over all available input files and return its output table.

Pass the `warehouse` from an earlier call to resume from its checkpoint and process only new files.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.jobs.mailing import (
    MailSettings,
    get_active_mailings,
    read_outbox_with_body_stats,
)
from zonecast.jobs.refresh import RUN_TIME
from zonecast.operators.forecasts import stored_weather
from zonecast.operators.notifications import filter_by_channel
from zonecast.plans.common import REPORT_DATE, create_scratch_warehouse
from zonecast.relational.keyed import scalar, filter_to_range
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    LOG_LINES,
    NOTIFICATIONS,
    RECEIPTS,
    RESPONSES,
    ZONE_DAY_KEYS,
)
from zonecast.sources.warehouse import Warehouse
from zonecast.streaming import audit, forecasts, listener, monitors, service


def refresh_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest responses incrementally and return each zone and day written, with its write count."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "refresh_stream")
    forecasts.refresh_stream(
        warehouse, warehouse.inputs.stream(RESPONSES)
    ).awaitTermination()
    valid_observations = warehouse.read(forecasts.OBSERVATIONS).filter(
        "error_kind IS NULL"
    )
    partition_dates = warehouse.snapshot().partitions(forecasts.OBSERVATIONS)
    is_preexisting = F.col("forecast_id") <= scalar(
        warehouse.inputs.read(FORECASTS), "max(forecast_id)"
    )
    return (
        stored_weather(
            filter_to_range(warehouse.read(FORECASTS), partition_dates, "forecast_date")
        )
        .join(
            valid_observations.groupBy(ZONE_DAY_KEYS).agg(
                F.count("*").alias("n_writes")
            ),
            ZONE_DAY_KEYS,
        )
        .withColumn("stored_id", F.when(is_preexisting, F.col("forecast_id")))
        .select(*ZONE_DAY_KEYS, "stored.*", "stored_id", "n_writes")
    )


def forecast_replica_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync a replica of the forecasts table from the edit stream and return it."""
    warehouse = warehouse or create_scratch_warehouse(
        spark, data_dir, "forecast_replica"
    )
    forecasts.forecast_replica_stream(
        warehouse, warehouse.inputs.stream(FORECAST_EDITS)
    ).awaitTermination()
    replica = forecasts.read_forecast_replica(warehouse.snapshot())
    return replica.select(
        "forecast_id", *ZONE_DAY_KEYS, "conditions", "temp_c", "last_seq"
    )


def debounce_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Debounce the notification stream and return each channel's bursts."""
    warehouse = warehouse or create_scratch_warehouse(
        spark, data_dir, "debounce_stream"
    )
    listener.debounce_stream(
        warehouse, warehouse.inputs.stream(NOTIFICATIONS)
    ).awaitTermination()
    return warehouse.read(listener.BURSTS).drop("day")


def dispatch_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Listen on the mail channel and return the outbox message for each burst and member."""
    warehouse = warehouse or create_scratch_warehouse(
        spark, data_dir, "dispatch_stream"
    )
    listener.dispatch_stream(
        warehouse, warehouse.inputs.stream(NOTIFICATIONS), MailSettings()
    )
    messages = read_outbox_with_body_stats(warehouse.snapshot())
    return messages.select(
        "fire_at",
        "member_id",
        "send_order",
        "recipient",
        "report_date",
        "n_sections",
        "body_chars",
    )


def live_bulletin_service(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Run the writers and listener concurrently from the morning of `run_date` and summarize the resulting mailings."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "live_service")
    input_streams = [
        warehouse.inputs.stream(table) for table in (RESPONSES, FORECAST_EDITS)
    ]
    service.serve(
        warehouse,
        *input_streams,
        MailSettings(),
        clock=service.clock_from(datetime.combine(run_date, RUN_TIME)),
    )
    return get_active_mailings(warehouse.snapshot()).drop("channel", "body_id")


def latest_weather_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each zone's latest valid observation and the number of failures since."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "latest_weather")
    monitors.latest_weather_stream(
        warehouse, warehouse.inputs.stream(RESPONSES)
    ).awaitTermination()
    return warehouse.read(monitors.LATEST_WEATHER).drop("seq")


def failure_rate_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the service's error rate over a one-day sliding window, with alerts."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "failure_rate")
    monitors.failure_rate_stream(
        warehouse, warehouse.inputs.stream(RESPONSES)
    ).awaitTermination()
    return warehouse.read(monitors.FAILURE_RATES)


def outage_alert_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the number of failing zones per hour, with alerts for widespread outages."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "outage_alerts")
    monitors.outage_alert_stream(
        warehouse, warehouse.inputs.stream(RESPONSES)
    ).awaitTermination()
    return warehouse.read(monitors.OUTAGE_ALERTS).select(
        "hour_start", "approx_asked", "approx_failing", "alert"
    )


def delivery_progress_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each mailing's delivery progress as its receipts arrive."""
    warehouse = warehouse or create_scratch_warehouse(
        spark, data_dir, "delivery_progress"
    )
    monitors.delivery_progress_stream(
        warehouse, warehouse.inputs.stream(RECEIPTS)
    ).awaitTermination()
    return warehouse.read(monitors.DELIVERY_PROGRESS)


def audit_match_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each insert notification to its audit log entries to detect inserts that were never logged."""
    warehouse = warehouse or create_scratch_warehouse(spark, data_dir, "audit_match")
    mail_notifications = filter_by_channel(warehouse.inputs.stream(NOTIFICATIONS))
    audit.audit_match_stream(
        warehouse, mail_notifications, warehouse.inputs.stream(LOG_LINES)
    ).awaitTermination()
    return warehouse.read(audit.AUDIT_MATCHES).drop("arrival_date")
