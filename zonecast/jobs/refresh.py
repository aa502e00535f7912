"""Refresh forecasts from weather service responses."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.times import timestamp_literal, is_on_utc_date, utc_date
from zonecast.jobs.journal import record_changes
from zonecast.operators.changes import as_upserts, refresh_changes
from zonecast.operators.forecasts import (
    get_latest_observations,
    stored_weather,
    upsert_rows,
)
from zonecast.operators.logs import failure_log
from zonecast.operators.observations import observation_per_zone, parse_response_bodies
from zonecast.relational.partitions import collect_partitions
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import FETCHED_RESPONSES, REFRESH_REPORT, UPSERT_REPORT
from zonecast.sources.tables import FORECASTS, ZONE_DAY_KEYS, ZONES
from zonecast.sources.warehouse import Run, Warehouse
from zonecast.sources.weather_service import (
    WeatherService,
    fetch_responses,
    request_urls,
)

# Scheduled time of the daily run, in UTC.
RUN_TIME = time(7)


def fetch_and_store_responses(
    run: Run, zones: DataFrame, service: WeatherService, run_at: datetime
) -> DataFrame:
    """Fetch each zone's weather and persist the responses, so later reads do not call the service again."""
    responses = fetch_responses(request_urls(zones, service), service)
    return run.record(
        FETCHED_RESPONSES,
        responses.withColumns(
            {"seq": F.col("zone_id"), "run_at": timestamp_literal(run_at)}
        ),
    )


def run_daily_refresh(
    warehouse: Warehouse,
    run_date: date,
    source: WeatherService | DataFrame,
    run_time: time = RUN_TIME,
    only_missing: bool = False,
) -> DataFrame:
    """Upsert each zone's weather for `run_date`, log failures and inserts, and publish notifications for all writes.

    `source` is the service to call or a DataFrame of landed responses, where each zone's latest that day is used.
    A rerun updates the same rows or, with `only_missing`, retries only the zones that still have no
    forecast for the day. Returns each zone's `action` and resulting forecast.
    """
    run_at = datetime.combine(run_date, run_time)
    with warehouse.run(f"daily_refresh-{run_date}") as run:
        zones, existing = run.read(ZONES), run.read(FORECASTS, {str(run_date)})
        if only_missing:
            zones = zones.join(
                existing.select("zone_id").distinct(), "zone_id", "left_anti"
            )
        if isinstance(source, WeatherService):
            responses = fetch_and_store_responses(run, zones, source, run_at)
        else:
            responses = source.filter(is_on_utc_date(F.col("run_at"), run_date))
        observations = materialize(
            observation_per_zone(responses, zones, timestamp_literal(run_at))
        )
        valid_observations = observations.filter("error_kind IS NULL").withColumn(
            "first_seq", F.col("seq")
        )
        upserts = upsert_rows(existing, valid_observations, run.last_id(FORECASTS))
        changes = as_upserts(
            upserts.selectExpr(
                "*", "stored AS old", "struct(conditions, temp_c) AS new"
            )
        )
        run_in_parallel(
            run.spark,
            lambda: run.merge(FORECASTS, upserts),
            lambda: record_changes(run, changes, failure_log(observations, zones)),
            lambda: run.replace(
                REFRESH_REPORT, _build_refresh_report(observations, existing)
            ),
        )
    return warehouse.read(REFRESH_REPORT)


def _build_refresh_report(observations: DataFrame, existing: DataFrame) -> DataFrame:
    return observations.join(
        stored_weather(existing), ZONE_DAY_KEYS, "left"
    ).selectExpr(
        "zone_id",
        """CASE WHEN error_kind IS NOT NULL THEN 'failed'
                WHEN forecast_id IS NULL THEN 'inserted'
                ELSE 'updated' END AS action""",
        "error_kind",
        "forecast_id AS stored_id",
        "if(error_kind IS NULL, conditions, stored.conditions) AS conditions",
        "if(error_kind IS NULL, temp_c, stored.temp_c) AS temp_c",
    )


def upsert_forecasts(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert a backlog of responses into forecasts without writing log entries or notifications.

    Returns the merged table, with each row's previous id as `stored_id` and the `action` taken on it.
    """
    with warehouse.run("upsert_forecasts") as run:
        existing = run.read(
            FORECASTS, collect_partitions(responses, utc_date("run_at"))
        )
        latest = get_latest_observations(parse_response_bodies(responses)).join(
            run.read(ZONES), "zone_id", "left_semi"
        )
        upserts = upsert_rows(existing, latest, run.last_id(FORECASTS))
        run_in_parallel(
            run.spark,
            lambda: run.merge(FORECASTS, upserts),
            lambda: run.replace(
                UPSERT_REPORT, upserts.withColumn("is_new", F.isnull("stored"))
            ),
        )
    snapshot = warehouse.snapshot()
    return (
        snapshot.read(FORECASTS)
        .join(snapshot.read(UPSERT_REPORT), "forecast_id", "left")
        .selectExpr(
            "forecast_id",
            "if(is_new, NULL, forecast_id) AS stored_id",
            *ZONE_DAY_KEYS,
            "conditions",
            "temp_c",
            "CASE is_new WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'kept' END AS action",
        )
    )


def apply_observations(
    run: Run,
    observations: DataFrame,
    *extra_log_entries: DataFrame,
    days: DataFrame | None = None,
) -> None:
    """Upsert materialized observations in `seq` order, recording a change per write and a log entry per failure.

    `days` is a cheaper DataFrame for partition pruning. It must include every valid observation's `forecast_date`.
    """
    valid_observations = observations.filter("error_kind IS NULL")
    existing = run.read(
        FORECASTS,
        collect_partitions(
            valid_observations if days is None else days, "forecast_date"
        ),
    )
    upserts, failed_observations = run_in_parallel(
        run.spark,
        lambda: upsert_rows(
            existing,
            get_latest_observations(valid_observations),
            run.last_id(FORECASTS),
        ),
        # Materialize failures: log entries are sampled before sorting, which would otherwise scan all observations twice.
        lambda: materialize(observations.filter("error_kind IS NOT NULL")),
    )
    failure_entries = failure_log(failed_observations, run.read(ZONES))
    run_in_parallel(
        run.spark,
        lambda: run.merge(FORECASTS, upserts),
        lambda: record_changes(
            run,
            refresh_changes(upserts, valid_observations),
            failure_entries,
            *extra_log_entries,
        ),
    )
