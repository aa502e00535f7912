"""Queries for encoding and decoding notifications and debouncing them into bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import debounce as bursts
from zonecast.operators import max_wait, notifications
from zonecast.operators.changes import capture_changes
from zonecast.scratch import new_checkpoint_path
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    MEMBERS,
    NOTIFICATIONS,
    load_table,
    load_tables,
)

# From half a second to an hour.
QUIET_PERIODS_MS = (500, 2_000, 10_000, 60_000, 3_600_000)


def encode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the edits' change events as JSON notifications to a new input directory that a listener can consume."""
    changes = capture_changes(*load_tables(spark, data_dir, FORECASTS, FORECAST_EDITS))
    encoded = notifications.encode_notifications(changes)
    path = f"{new_checkpoint_path(spark, 'announced')}/{NOTIFICATIONS.name}.parquet"
    encoded.write.parquet(path)
    return spark.read.schema(encoded.schema).parquet(path)


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mail channel's notifications, keeping those with empty or malformed payloads."""
    mail_notifications = notifications.filter_by_channel(
        load_table(spark, data_dir, NOTIFICATIONS)
    )
    return (
        notifications.decode_notifications(mail_notifications)
        .drop("channel")
        .distinct()
    )


def debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce each channel's notifications into bursts that fire after two seconds of inactivity."""
    return bursts.debounce(load_table(spark, data_dir, NOTIFICATIONS))


def debounce_max_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce each channel's notifications into bursts with a maximum wait of ten seconds."""
    return max_wait.debounce_max_wait(load_table(spark, data_dir, NOTIFICATIONS))


def quiet_period_sweep(
    spark: SparkSession, data_dir: str, periods_ms: Sequence[int] = QUIET_PERIODS_MS
) -> DataFrame:
    """Compare debounce quiet periods by the resulting email volume and latency."""
    return bursts.quiet_period_sweep(
        *load_tables(spark, data_dir, NOTIFICATIONS, MEMBERS), periods_ms
    )


def burst_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the notifications that triggered each mailing, and whether any relate to that day's bulletin."""
    mail_notifications = notifications.filter_by_channel(
        load_table(spark, data_dir, NOTIFICATIONS)
    )
    return bursts.burst_contents(mail_notifications).drop("channel")
