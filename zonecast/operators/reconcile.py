"""Reconciliation checks across forecasts, the log and notifications."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.sketches import approx_quantiles
from zonecast.functions.times import floor_div, to_micros, utc_date, ntz_to_micros
from zonecast.operators.logs import INSERT_AUDIT, extract_audit_zone_id, classify_lines
from zonecast.operators.notifications import extract_payload_fields
from zonecast.relational.keyed import fan_out, scalar, union_all, filter_to_range
from zonecast.relational.running import (
    running_max,
    running_min,
    with_running_columns,
    total,
)
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize

# Maximum time by which an insert's audit line may precede its notification.
AUDIT_LOOKBACK = timedelta(minutes=30)


def audit_reconcile(forecasts: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return the zones and dates, within the log's date range, where forecast and audit line counts differ."""
    log_keys = log_lines.select(
        extract_audit_zone_id().alias("zone_id"),
        F.expr("date(logged_at) AS audit_date"),
        "log_id",
    )
    forecast_keys = forecasts.selectExpr(
        "zone_id", "forecast_date AS audit_date", "forecast_id"
    )
    return (
        union_all([filter_to_range(forecast_keys, log_keys, "audit_date"), log_keys])
        .filter("zone_id IS NOT NULL AND audit_date IS NOT NULL")
        .groupBy("zone_id", "audit_date")
        .agg(
            F.count("forecast_id").alias("n_forecasts"),
            F.count("log_id").alias("n_lines"),
        )
        .filter("n_forecasts <> n_lines")
    )


def unnotified_forecasts(forecasts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the forecasts within the notifications' date range that have no INSERT notification.

    `n_other` counts the other notifications that reference the forecast.
    """
    notification_stats = (
        extract_payload_fields(notifications, "op", "forecast_id")
        .groupBy("forecast_id")
        .agg(
            F.expr("bool_or(op = 'INSERT') AS is_announced"),
            F.count("*").alias("n_other"),
        )
    )
    notification_dates = notifications.select(utc_date("ts").alias("forecast_date"))
    return (
        filter_to_range(forecasts, notification_dates, "forecast_date")
        .join(notification_stats, "forecast_id", "left")
        .filter("is_announced IS NOT TRUE")
        .selectExpr(
            "forecast_id", "zone_id", "forecast_date", "coalesce(n_other, 0) AS n_other"
        )
    )


def mailing_log_reconcile(bursts: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Count the mailing outcomes logged between each burst's `fire_at` and the next, for a single channel.

    Exactly one is expected. A `finding` of `unlogged` suggests that the listener was down, and `repeated`
    that a second listener sent a duplicate mailing.
    """
    return (
        _assign_events_to_bursts(bursts, _outcome_lines(log_lines))
        .groupBy("fire_at")
        .agg(
            F.expr("max(n_events) AS n_events"),
            F.expr("count_if(kind = 'send_success') AS n_successes"),
            F.expr("count_if(kind = 'send_failure') AS n_failures"),
            F.expr("min(logged_at) AS first_logged_at"),
            F.expr(
                "CASE count(kind) WHEN 0 THEN 'unlogged' WHEN 1 THEN 'logged' ELSE 'repeated' END AS finding"
            ),
        )
    )


def _outcome_lines(log_lines: DataFrame) -> DataFrame:
    lines = classify_lines(log_lines).filter(
        "kind IN ('send_success', 'send_failure') AND logged_at IS NOT NULL"
    )
    return lines.select(
        "kind", "recipients", "logged_at", ntz_to_micros("logged_at").alias("at_us")
    )


def _assign_events_to_bursts(bursts: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each event (`kind`, `at_us`) to the latest burst's `fire_at`, also returning a row per burst."""
    timeline = union_all(
        [
            bursts.select(
                "fire_at", "n_events", F.unix_micros("fire_at").alias("at_us")
            ),
            events,
        ]
    )
    assigned = with_running_columns(
        materialize(timeline), [], ["at_us", "kind"], fire_at=running_max("fire_at")
    )
    return assigned.filter("fire_at IS NOT NULL")


def attempts_by_burst(bursts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute `n_accepted` and `n_errors` per burst and attempted member.

    Each send pass is assigned to the latest burst that fired at or before the start of the pass.
    """
    receipts = receipts.withColumn("at_us", F.unix_micros("started_at"))
    send_passes = _assign_events_to_bursts(
        bursts, receipts.selectExpr("at_us", "'pass' AS kind").distinct()
    ).filter("kind IS NOT NULL")
    send_passes = materialize(send_passes.select("at_us", "fire_at"))
    return (
        salted_join(
            receipts.distinct(), send_passes, "at_us", "member_id", sample=receipts
        )
        .groupBy("fire_at", "member_id")
        .agg(
            F.expr("count_if(error IS NULL) AS n_accepted"),
            F.expr("count(error) AS n_errors"),
        )
    )


def find_delivery_faults(
    bursts: DataFrame, attempts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members without exactly one delivery per burst, labeled `untried`, `refused` or `doubled`."""
    expected_deliveries = fan_out(
        bursts.select("fire_at"), members.select("member_id"), "member_id"
    )
    fault_expr = "CASE WHEN n_accepted IS NULL THEN 'untried' WHEN n_accepted = 0 THEN 'refused' ELSE 'doubled' END AS fault"
    faults = expected_deliveries.join(
        attempts, ["fire_at", "member_id"], "left"
    ).filter("NOT n_accepted <=> 1")
    return faults.selectExpr("fire_at", "member_id", fault_expr)


def delivery_reconcile(
    bursts: DataFrame, attempts: DataFrame, members: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return delivery counts per burst, with a `verdict` on whether they match the logged outcome."""
    member_attempts = attempts.join(
        members.selectExpr("member_id", "true AS is_member"), "member_id", "left"
    )
    return (
        union_all(
            [
                _assign_events_to_bursts(bursts, _outcome_lines(log_lines)),
                member_attempts,
            ]
        )
        .groupBy("fire_at")
        .agg(
            F.expr("count_if(is_member AND n_accepted = 1) AS n_once"),
            F.expr("count_if(is_member AND n_accepted > 1) AS n_doubled"),
            F.expr("count_if(is_member AND n_accepted = 0) AS n_refused"),
            F.expr("count(is_member) AS n_tried"),
            F.expr("count(member_id) - count(is_member) AS n_strangers"),
            F.expr("coalesce(sum(n_accepted), 0) AS n_accepted"),
            F.expr("coalesce(sum(n_errors), 0) AS n_errors"),
            F.expr("coalesce(sum(recipients), 0) AS logged_recipients"),
            F.expr("bool_or(kind = 'send_failure') AS logged_failure"),
        )
        .withColumn("n_members", scalar(members, "count(*)"))
        .selectExpr(
            "fire_at",
            "n_once",
            "n_doubled",
            "n_refused",
            "n_members - n_tried AS n_untried",
            "n_strangers",
            "n_accepted",
            "n_errors",
            "logged_recipients",
            """CASE WHEN logged_failure IS NULL THEN if(n_accepted + n_errors = 0, 'silent', 'unlogged')
                    WHEN n_accepted + n_errors = 0 THEN 'no_receipts'
                    WHEN if(logged_failure, n_errors > 0, n_errors = 0 AND logged_recipients = n_accepted) THEN 'agrees'
                    ELSE 'differs' END AS verdict""",
        )
    )


def approx_notification_lag(notifications: DataFrame) -> DataFrame:
    """Compute the approximate p50 and p99, and the maximum, of change-to-arrival lag per channel and day."""
    return (
        extract_payload_fields(notifications, "recorded_at")
        .filter("recorded_at IS NOT NULL")
        .withColumn("lag_us", F.expr("unix_micros(ts) - unix_micros(recorded_at)"))
        .groupBy("channel", utc_date("ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("n_events"),
            F.max("lag_us").alias("max_lag_us"),
            approx_quantiles("lag_us", [0.5, 0.99]).alias("lags"),
        )
        .selectExpr("* EXCEPT (lags)", "lags[0] AS p50_lag_us", "lags[1] AS p99_lag_us")
    )


def extract_audit_lines(log_lines: DataFrame) -> DataFrame:
    """Return `log_id`, `zone_id` and `at_us` for timestamped lines that exactly match the audit format."""
    zone_text = F.substr("message", F.lit(len(INSERT_AUDIT) + 1))
    return (
        log_lines.filter(
            F.col("message").startswith(INSERT_AUDIT) & F.isnotnull("logged_at")
        )
        .filter(zone_text.try_cast("bigint").cast("string") == zone_text)
        .select(
            "log_id",
            zone_text.try_cast("bigint").alias("zone_id"),
            ntz_to_micros("logged_at").alias("at_us"),
        )
    )


def match_audit_lines(
    inserts: DataFrame, audit_lines: DataFrame, lookback: timedelta = AUDIT_LOOKBACK
) -> DataFrame:
    """Match each insert (`seq`, `zone_id`, `at_us`) to its zone's audit lines within `lookback`.

    Adds `n_lines` and `first_log_id`. A range join would pair every insert of a hot zone with each of
    its lines, so time is instead bucketed into blocks of length `lookback`. An insert's window then
    covers a prefix of its own block and a suffix of the previous one. Both are running aggregates: one
    forward in time, one backward.
    """
    lookback_us = to_micros(lookback)
    # A run's audit lines share a timestamp, as do its inserts. Reduce each side to one row per zone and timestamp.
    timeline = union_all(
        [
            audit_lines.groupBy("zone_id", "at_us").agg(
                F.count("*").alias("n"), F.min("log_id").alias("log_id")
            ),
            inserts.select("zone_id", "at_us").distinct(),
        ]
    )
    is_insert = F.isnull("log_id")
    boundary_us = F.when(
        is_insert & (F.col("direction") == -1), F.col("at_us") - lookback_us
    ).otherwise(F.col("at_us"))
    bidirectional = materialize(timeline).withColumn(
        "direction", F.expr("explode(array(1, -1))")
    )
    # Audit lines sort before inserts on ties, which makes both window bounds inclusive.
    partial_aggregates = with_running_columns(
        bidirectional.withColumn("block", floor_div(boundary_us, lookback_us)),
        ["zone_id", "block", "direction"],
        [boundary_us * F.col("direction"), is_insert],
        n_lines=total("n"),
        first_log_id=running_min("log_id"),
    )
    matches = partial_aggregates.filter(is_insert & F.isnotnull("n_lines")).groupBy(
        "zone_id", "at_us"
    )
    matches = matches.agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_log_id").alias("first_log_id")
    )
    return salted_join(inserts, matches, ["zone_id", "at_us"], "seq", "left").fillna(
        0, "n_lines"
    )
