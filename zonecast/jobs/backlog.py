"""End-to-end backlog replay: from responses to forecasts, notifications, bursts, bulletins and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.times import micros_to_date, to_micros, utc_date
from zonecast.jobs.mailing import (
    MailSettings,
    issue_mailings,
    build_no_recipient_logs,
    new_body_id,
    filter_unissued_bursts,
)
from zonecast.jobs.refresh import apply_observations
from zonecast.operators.debounce import aggregate_bucket_spans, join_spans, merge_spans
from zonecast.operators.forecasts import stored_weather
from zonecast.operators.observations import parse_observations
from zonecast.relational.keyed import latest_per_key, union_all, filter_to_range
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel, shuffle_width
from zonecast.sources.outputs import MAILINGS
from zonecast.sources.tables import FORECASTS, MEMBERS, ZONE_DAY_KEYS, ZONES
from zonecast.sources.warehouse import Warehouse


def replay_backlog(
    warehouse: Warehouse, responses: DataFrame, settings: MailSettings
) -> None:
    """Apply a backlog of responses and issue the mailings it would have triggered, with point-in-time bulletins.

    Each valid response counts as a write, with a notification at its `run_at`. Existing mailings are not reissued.
    """
    with warehouse.run("weather_to_outbox") as run:
        observations = materialize(parse_observations(responses, run.read(ZONES)))
        writes = observations.filter("error_kind IS NULL").withColumns(
            {"channel": F.lit(settings.channel), "at_us": F.unix_micros("run_at")}
        )
        bursts = materialize(_build_numbered_bursts(writes, settings))
        body_id = new_body_id(run, "report_date", "burst_no")
        mailings = filter_unissued_bursts(run, bursts).withColumn("body_id", body_id)
        weather = _get_forecasts_as_of_bursts(
            run.read(FORECASTS), writes, bursts, settings
        ).withColumn("body_id", body_id)
        if run.has(MAILINGS):
            weather = salted_join(
                weather, mailings.select("body_id"), "body_id", "zone_id", "left_semi"
            )
        burst_dates = _explode_burst_dates(bursts)
        run_in_parallel(
            run.spark,
            lambda: apply_observations(
                run,
                observations,
                *build_no_recipient_logs(mailings, run.read(MEMBERS)),
                days=burst_dates,
            ),
            lambda: issue_mailings(run, mailings, weather, settings),
        )


def _build_numbered_bursts(writes: DataFrame, settings: MailSettings) -> DataFrame:
    """Debounce writes into bursts, numbered per day by `burst_no`. The quiet period bounds the bursts per day."""
    quiet_us = to_micros(settings.quiet)
    return (
        merge_spans(aggregate_bucket_spans(writes, settings.quiet), quiet_us)
        .withColumn("fire_at", F.timestamp_micros(F.col("last_us") + quiet_us))
        .withColumn("report_date", utc_date("fire_at"))
        .withColumn(
            "burst_no",
            F.row_number().over(Window.partitionBy("report_date").orderBy("fire_at")),
        )
    )


def _explode_burst_dates(bursts: DataFrame) -> DataFrame:
    """Return one row per `forecast_date` from each burst's first write to its last, inclusive."""
    dates = F.sequence(
        micros_to_date(F.col("first_us")), micros_to_date(F.col("last_us"))
    )
    return bursts.select(F.explode(dates).alias("forecast_date"))


def _get_forecasts_as_of_bursts(
    forecasts: DataFrame, writes: DataFrame, bursts: DataFrame, settings: MailSettings
) -> DataFrame:
    """Return each zone's forecast for the day as of each burst's fire time.

    To avoid rebuilding the table for every burst, each forecast version is computed once and exploded over
    its validity range: from the burst that wrote it up to, but excluding, the burst that wrote the next.
    """
    same_day_writes = join_spans(writes, bursts, settings.quiet).filter(
        "report_date = forecast_date"
    )
    latest_writes = latest_per_key(same_day_writes, [*ZONE_DAY_KEYS, "burst_no"], "seq")
    last_bursts = bursts.groupBy(F.col("report_date").alias("forecast_date")).agg(
        F.max("burst_no").alias("last_no")
    )
    existing = stored_weather(
        filter_to_range(forecasts, last_bursts, "forecast_date")
    ).selectExpr("*", "stored.*", "0 AS burst_no")
    zone_day_window = Window.partitionBy(ZONE_DAY_KEYS).orderBy("burst_no")
    # `last_bursts` has only one row per day. Pin the partition count because these narrow rows expand into documents.
    return (
        union_all([latest_writes, existing])
        .join(F.broadcast(last_bursts), "forecast_date")
        .repartition(shuffle_width(writes.sparkSession), *ZONE_DAY_KEYS)
        .withColumn(
            "shown",
            F.max(F.struct("seq", "conditions", "temp_c")).over(zone_day_window),
        )
        .withColumn(
            "until_no",
            F.coalesce(F.lead("burst_no").over(zone_day_window) - 1, "last_no"),
        )
        .filter("until_no > 0")
        .selectExpr(
            "forecast_date AS report_date",
            "explode(sequence(greatest(burst_no, 1), until_no)) AS burst_no",
            "zone_id",
            "shown.conditions",
            "shown.temp_c",
        )
    )
