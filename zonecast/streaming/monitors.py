"""Streaming queries that maintain small status tables: weather, error rates, outages and delivery progress."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.sketches import distinct_sketch
from zonecast.functions.times import MINUTE_MICROS, floor_div, utc_date
from zonecast.operators.observations import parse_response_bodies
from zonecast.operators.outbox import MAILING_KEYS
from zonecast.operators.receipts import delivery_progress, aggregate_member_results
from zonecast.relational.keyed import semi_join, union_all, filter_to_range
from zonecast.relational.partitions import collect_partitions
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.tables import MEMBERS, ZONES, Table
from zonecast.sources.warehouse import Run, Warehouse
from zonecast.streaming.batches import start_foreach_batch, append_unseen_rows

LATEST_WEATHER = Table(
    "latest_weather",
    "zone_id bigint, observed_at timestamp, seq bigint, conditions string, temp_c int, n_failures_since bigint",
    key=("zone_id",),
)
# Failures newer than their zone's latest valid observation. Older ones can never count again and are dropped.
OPEN_FAILURES = Table("open_failures", "seq bigint, zone_id bigint, run_at timestamp")

CALLS = Table(
    "calls",
    "seq bigint, run_at timestamp, failed boolean, day date",
    partition_by="day",
)
FAILURE_RATES = Table(
    "failure_rates",
    "window_start timestamp, n_responses bigint, n_errors bigint, error_rate double, alert boolean",
    key=("window_start",),
)
OUTAGE_ALERTS = Table(
    "outage_alerts",
    "hour_start timestamp, approx_asked bigint, approx_failing bigint, alert boolean, "
    "asked_sketch binary, failing_sketch binary, day date",
    partition_by="day",
)

# Each batch's receipts, aggregated by mailing and member.
MEMBER_RESULTS = Table(
    "member_results",
    "channel string, fire_at timestamp, member_id bigint, accepted boolean, last_sent_at timestamp",
)
DELIVERY_PROGRESS = Table(
    "delivery_progress",
    "channel string, fire_at timestamp, n_accepted bigint, n_refused bigint, n_waiting bigint, "
    "last_sent_at timestamp",
    key=tuple(MAILING_KEYS),
)


def latest_weather_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each known zone's latest valid observation and the number of invalid responses since then."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        parsed = materialize(batch.drop("error", "forecast_date"))
        latest_expr = "max(struct(observed_at, seq, conditions, temp_c)) FILTER (WHERE error_kind IS NULL) AS newest"
        weather = materialize(
            union_all(
                [
                    parsed.withColumnRenamed("run_at", "observed_at"),
                    run.read(LATEST_WEATHER),
                ]
            )
            .groupBy("zone_id")
            .agg(F.expr(latest_expr))
            .join(run.read(ZONES), "zone_id", "left_semi")
            .select("zone_id", "newest.*")
        )
        failures = (
            parsed.filter("error_kind IS NOT NULL")
            .select(OPEN_FAILURES.columns)
            .union(run.read(OPEN_FAILURES))
        )
        failures_with_weather = salted_join(
            failures.distinct(), weather.drop("seq"), "zone_id", "seq", sample=failures
        )
        open_failures = materialize(
            failures_with_weather.filter("observed_at IS NULL OR run_at > observed_at")
        )
        counts = open_failures.groupBy("zone_id").agg(
            F.count("*").alias("n_failures_since")
        )
        run_in_parallel(
            run.spark,
            lambda: run.replace(OPEN_FAILURES, open_failures),
            lambda: run.replace(
                LATEST_WEATHER,
                weather.join(counts, "zone_id", "left").fillna(0, "n_failures_since"),
            ),
        )

    return start_foreach_batch(
        parse_response_bodies(responses),
        warehouse,
        "latest_weather",
        process_batch,
        trigger_interval,
    )


def failure_rate_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    trigger_interval: timedelta | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    alert_threshold: float = 0.2,
) -> StreamingQuery:
    """Maintain the service's error rate per sliding window, setting `alert` when it exceeds `alert_threshold`."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        increments = append_unseen_rows(run, CALLS, batch.distinct()).select(
            F.window("run_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
            F.expr("1L AS n_responses"),
            F.expr("bigint(failed) AS n_errors"),
        )
        totals = (
            union_all(
                [
                    increments,
                    semi_join(run.read(FAILURE_RATES), increments, ["window_start"]),
                ]
            )
            .groupBy("window_start")
            .agg(
                F.sum("n_responses").alias("n_responses"),
                F.sum("n_errors").alias("n_errors"),
            )
        )
        error_rate = F.expr("n_errors / n_responses")
        run.merge(
            FAILURE_RATES,
            totals.withColumns(
                {"error_rate": error_rate, "alert": error_rate > alert_threshold}
            ),
        )

    calls = responses.selectExpr(
        "seq", "run_at", "error IS NOT NULL AS failed"
    ).withColumn("day", utc_date("run_at"))
    return start_foreach_batch(
        calls, warehouse, "failure_rate", process_batch, trigger_interval
    )


def outage_alert_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    trigger_interval: timedelta | None = None,
    alert_threshold: float = 0.2,
) -> StreamingQuery:
    """Maintain approximate hourly distinct counts of polled and failing zones.

    Sets `alert` when the fraction of failing zones exceeds `alert_threshold`. Counting distinct zones prevents one
    frequently polled zone from triggering or masking an alert. The table stores two HyperLogLog sketches per hour,
    which are merged with each batch's sketches, so duplicates are ignored and early or late rows are still counted.
    """
    hour_us = 60 * MINUTE_MICROS
    calls = responses.select(
        F.timestamp_micros(floor_div(F.unix_micros("run_at"), hour_us) * hour_us).alias(
            "hour_start"
        ),
        utc_date("run_at").alias("day"),
        F.col("zone_id").alias("asked"),
        F.when(F.isnotnull("error"), F.col("zone_id")).alias("failing"),
    )
    metrics = ("asked", "failing")

    def process_batch(run: Run, batch: DataFrame) -> None:
        sketch_exprs = (
            distinct_sketch(metric).alias(f"{metric}_sketch") for metric in metrics
        )
        batch_sketches = materialize(
            batch.groupBy("hour_start", "day").agg(*sketch_exprs)
        )
        partitions = collect_partitions(batch_sketches, "day")
        hourly_stats = (
            union_all([batch_sketches, run.read(OUTAGE_ALERTS, partitions)])
            .groupBy("hour_start", "day")
            .agg(
                *(
                    F.hll_union_agg(f"{metric}_sketch").alias(f"{metric}_sketch")
                    for metric in metrics
                )
            )
            .withColumns(
                {
                    f"approx_{metric}": F.hll_sketch_estimate(f"{metric}_sketch")
                    for metric in metrics
                }
            )
            .withColumn(
                "alert", F.expr(f"approx_failing > {alert_threshold} * approx_asked")
            )
        )
        run.replace(OUTAGE_ALERTS, hourly_stats, partitions)

    return start_foreach_batch(
        calls, warehouse, "outage_alerts", process_batch, trigger_interval
    )


def delivery_progress_stream(
    warehouse: Warehouse, receipts: DataFrame, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain the counts of accepted, refused and waiting members for each mailing.

    Merging a member's results is idempotent, so duplicate receipts need no deduplication state. Each batch
    recomputes the counts only for the mailings it has receipts for.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        results = run.record(MEMBER_RESULTS, aggregate_member_results(batch))
        if run.has(MEMBER_RESULTS):
            existing = semi_join(
                filter_to_range(run.read(MEMBER_RESULTS), results, "fire_at"),
                results,
                MAILING_KEYS,
            )
            results = (
                results.unionByName(existing)
                .groupBy(*MAILING_KEYS, "member_id")
                .agg(
                    F.bool_or("accepted").alias("accepted"),
                    F.max("last_sent_at").alias("last_sent_at"),
                )
            )
        run.merge(DELIVERY_PROGRESS, delivery_progress(results, run.read(MEMBERS)))

    return start_foreach_batch(
        receipts, warehouse, "delivery_progress", process_batch, trigger_interval
    )
