"""Trailing-edge debounce: sessionize each channel's notifications into bursts that fire after a quiet period.

Notifications are heavily skewed to one channel, so a window or `session_window` per channel would sort nearly
all of them in one task. Instead they are pre-aggregated into time buckets one quiet period wide, so all
events in a bucket belong to the same burst. Later steps operate on *spans* (`first_us`, `last_us` in
epoch microseconds, and `n_events`), whose count is bounded by elapsed time rather than event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.times import DAY_MICROS, floor_div, to_micros, utc_date
from zonecast.operators.notifications import extract_payload_fields
from zonecast.relational.keyed import scalar
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize

QUIET_PERIOD = timedelta(seconds=2)

# Bin width, in quiet periods, for joining events to bursts. It also bounds the number of bursts per bin.
_LOOKUP_PERIODS = 16


def deduplicate_arrivals(notifications: DataFrame) -> DataFrame:
    """Return distinct notifications as `seq`, `channel` and `at_us`."""
    return notifications.selectExpr(
        "seq", "channel", "unix_micros(ts) AS at_us"
    ).distinct()


def aggregate_bucket_spans(events: DataFrame, quiet: timedelta) -> DataFrame:
    """Aggregate events (`channel`, `at_us`) to one span per channel and time bucket."""
    if to_micros(quiet) <= 0:
        raise ValueError("the quiet period must be positive")
    return (
        events.groupBy(
            "channel", floor_div(F.col("at_us"), to_micros(quiet)).alias("cell")
        )
        .agg(
            F.min("at_us").alias("first_us"),
            F.max("at_us").alias("last_us"),
            F.count("*").alias("n_events"),
        )
        .drop("cell")
    )


def merge_spans(
    spans: DataFrame, quiet_us: Column | int, by: Sequence[str] = ("channel",)
) -> DataFrame:
    """Merge spans that overlap or are less than the quiet period apart.

    Spans are merged within each day first; only those near midnight are then merged across days.
    """
    day = F.explode(
        F.sequence(
            floor_div(F.col("first_us"), DAY_MICROS),
            floor_div(F.col("last_us"), DAY_MICROS),
        )
    )
    day_start = f"day * {DAY_MICROS}"
    day_end = f"(day + 1) * {DAY_MICROS}"
    clipped = spans.withColumn("day", day).selectExpr(
        *by,
        "day",
        f"greatest(first_us, {day_start}) AS first_us",
        f"least(last_us, {day_end}) AS last_us",
        f"if(first_us < {day_start}, 0, n_events) AS n_events",
    )
    daily_spans = _merge_spans_by_key(clipped, [*by, "day"], quiet_us)
    is_final = F.expr(f"least(first_us - {day_start}, {day_end} - last_us)") >= quiet_us
    return _merge_spans_by_key(
        daily_spans.withColumn("day", F.when(is_final, F.col("day"))),
        [*by, "day"],
        quiet_us,
    ).drop("day")


def _merge_spans_by_key(
    spans: DataFrame, keys: Sequence[str], quiet_us: Column | int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_us")
    previous_max_end = F.max("last_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("first_us") - previous_max_end >= quiet_us)
        .withColumn("burst_no", F.count_if("opens").over(window))
        .groupBy(*keys, "burst_no")
        .agg(
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("burst_no")
    )


def spans_to_bursts(spans: DataFrame, quiet: timedelta) -> DataFrame:
    """Convert merged spans to bursts: `channel`, `fire_at`, `first_at`, `last_at` and `n_events`."""
    return spans.selectExpr(
        "channel",
        f"timestamp_micros(last_us + {to_micros(quiet)}) AS fire_at",
        "timestamp_micros(first_us) AS first_at",
        "timestamp_micros(last_us) AS last_at",
        "n_events",
    )


def bursts_to_spans(bursts: DataFrame) -> DataFrame:
    """Convert bursts back to spans so that later events can be merged into them."""
    return bursts.selectExpr(
        "channel",
        "unix_micros(first_at) AS first_us",
        "unix_micros(last_at) AS last_us",
        "n_events",
    )


def debounce(notifications: DataFrame, quiet: timedelta = QUIET_PERIOD) -> DataFrame:
    """Group notifications into bursts per channel, ignoring payloads. A gap of at least `quiet` starts a new burst."""
    return spans_to_bursts(
        merge_spans(
            aggregate_bucket_spans(deduplicate_arrivals(notifications), quiet),
            to_micros(quiet),
        ),
        quiet,
    )


def join_spans(events: DataFrame, spans: DataFrame, quiet: timedelta) -> DataFrame:
    """Join events (`seq`, `channel`, `at_us`) to their enclosing merged span, using time bins to avoid a range join.

    Materialize both inputs: the events are read twice, and Spark needs accurate size statistics for the spans.
    """
    bin_width_us = to_micros(quiet) * _LOOKUP_PERIODS
    binned_events = events.withColumn(
        "stretch", floor_div(F.col("at_us"), bin_width_us)
    )
    span_bins = F.explode(
        F.sequence(
            floor_div(F.col("first_us"), bin_width_us),
            floor_div(F.col("last_us"), bin_width_us),
        )
    )
    joined = salted_join(
        binned_events,
        spans.withColumn("stretch", span_bins),
        ["channel", "stretch"],
        "seq",
    )
    return joined.filter("at_us BETWEEN first_us AND last_us").drop("stretch")


def quiet_period_sweep(
    notifications: DataFrame, members: DataFrame, periods_ms: Sequence[int]
) -> DataFrame:
    """Compute the burst count, message count, largest burst and maximum wait per channel and quiet period.

    Notifications are read once, since the buckets for the shortest period can be reused for longer ones.
    """
    bucket_spans = aggregate_bucket_spans(
        deduplicate_arrivals(notifications), timedelta(milliseconds=min(periods_ms))
    )
    spans_by_period = bucket_spans.withColumn(
        "quiet_ms", F.explode(F.lit(sorted(set(periods_ms))))
    )
    return (
        merge_spans(
            spans_by_period, F.expr("quiet_ms * 1000L"), by=["channel", "quiet_ms"]
        )
        .groupBy("channel", "quiet_ms")
        .agg(
            F.expr("count(*) AS n_bursts"),
            F.expr("max(n_events) AS max_events"),
            F.expr("max(last_us - first_us + quiet_ms * 1000L) AS max_wait_us"),
        )
        .withColumn("n_messages", F.col("n_bursts") * scalar(members, "count(*)"))
    )


def burst_contents(
    notifications: DataFrame, quiet: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Summarize each burst's payloads. A burst is `needless` if no `forecast_date` matches the UTC date it fired."""
    events = materialize(
        extract_payload_fields(notifications, "op", "zone_id", "forecast_date")
    )
    events = events.withColumn("at_us", F.unix_micros("ts"))
    spans = materialize(
        merge_spans(aggregate_bucket_spans(events, quiet), to_micros(quiet))
    )
    fire_at = F.timestamp_micros(F.col("last_us") + to_micros(quiet))
    return (
        join_spans(events, spans, quiet)
        .groupBy("channel", fire_at.alias("fire_at"))
        .agg(
            F.expr("count_if(op = 'INSERT') AS n_inserts"),
            F.expr("count_if(op = 'UPDATE') AS n_updates"),
            F.expr("count_if(op = 'DELETE') AS n_deletes"),
            F.expr(
                "count_if(op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS n_other"
            ),
            F.expr("count(DISTINCT zone_id) AS n_zones"),
            F.count_if(F.col("forecast_date") == utc_date(fire_at)).alias("n_today"),
        )
        .withColumn("needless", F.expr("n_today = 0"))
    )
