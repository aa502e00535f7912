"""Build, parse and summarize the lines of the shared job log.

An *entry* is a log line that has not been assigned an ID yet. It consists of the source row plus `kind`,
`message`, `logged_at`, and a `seq` that orders lines with the same timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.text import extract_number_after
from zonecast.functions.times import to_utc_ntz
from zonecast.relational.skew import salted_join

# Message prefixes for the four kinds of log line.
INSERT_AUDIT = "Forecast added for zone "
FETCH_FAILURE = "Fetch failed for "
SEND_SUCCESS = "Mailing done, recipients: "
SEND_FAILURE = "Mailing failed: "


def failure_log(
    observations: DataFrame, zones: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Build a log entry with the city and cause for each failed observation.

    Skewed zone keys are detected from `sample` (e.g. the raw responses), or from the observations by default.
    """
    failed = observations.filter("error_kind IS NOT NULL")
    message = F.concat(
        F.lit(FETCH_FAILURE),
        F.expr("coalesce(city, '') || ': ' || coalesce(error, error_kind)"),
    )
    return salted_join(
        failed, zones.select("zone_id", "city"), "zone_id", "seq", "left", sample
    ).withColumns(
        {
            "kind": F.lit("fetch_failure"),
            "message": message,
            "logged_at": to_utc_ntz("run_at"),
        }
    )


def insert_audit(changes: DataFrame) -> DataFrame:
    """Build an audit entry for each inserted forecast. The message is null if the zone ID is null."""
    message = F.concat(F.lit(INSERT_AUDIT), F.col("new_zone_id").cast("string"))
    return changes.filter("op = 'INSERT'").withColumns(
        {
            "kind": F.lit("insert_audit"),
            "message": message,
            "logged_at": to_utc_ntz("run_at"),
        }
    )


def outcome_log(outcomes: DataFrame) -> DataFrame:
    """Build a log entry with the recipient count or failure reason for each non-pending mailing."""
    is_sent = F.col("status") == "sent"
    success_message = F.concat(F.lit(SEND_SUCCESS), F.col("n_sent").cast("string"))
    failure_message = F.concat(F.lit(SEND_FAILURE), F.coalesce("first_error", "status"))
    return outcomes.filter("status <> 'pending'").withColumns(
        {
            "seq": F.lit(0),
            "kind": F.when(is_sent, "send_success").otherwise("send_failure"),
            "message": F.when(is_sent, success_message).otherwise(failure_message),
            "logged_at": to_utc_ntz("fire_at"),
        }
    )


def extract_audit_zone_id() -> Column:
    """Extract the zone ID from an insert audit `message`, or return null for any other message."""
    return extract_number_after("message", INSERT_AUDIT, max_digits=18)


def classify_lines(log_lines: DataFrame) -> DataFrame:
    """Add `kind`, inferred from the message alone, and the `recipients` count for successful mailings."""
    message = F.col("message")
    recipients = extract_number_after(message, SEND_SUCCESS, max_digits=9)
    kind = (
        F.when(extract_audit_zone_id().isNotNull(), "insert_audit")
        .when(message.startswith(FETCH_FAILURE), "fetch_failure")
        .when(recipients.isNotNull(), "send_success")
        .when(message.startswith(SEND_FAILURE), "send_failure")
        .otherwise("other")
    )
    return log_lines.withColumns({"kind": kind, "recipients": recipients})


def log_daily_summary(log_lines: DataFrame) -> DataFrame:
    """Count log lines per day and kind, and sum the recipients of successful mailings."""
    return (
        classify_lines(log_lines)
        .groupBy(F.expr("date(logged_at) AS log_date"), "kind")
        .agg(F.count("*").alias("n_lines"), F.sum("recipients").alias("n_recipients"))
    )


def logged_failure_causes(log_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cities by fetch failure count for each cause (the first line of the error text)."""
    counts = (
        log_lines.filter(F.col("message").startswith(FETCH_FAILURE))
        .selectExpr(
            f"split(substr(message, {len(FETCH_FAILURE) + 1}), ': ', 2) AS parts"
        )
        .filter("size(parts) = 2")
        .groupBy(
            F.expr(r"substring_index(get(parts, 1), '\n', 1) AS cause"),
            F.expr("get(parts, 0) AS city"),
        )
        .agg(F.count("*").alias("n_lines"))
    )
    # Aggregate totals separately: Spark applies a window's top-N limit before the shuffle, but not if it also sums.
    rank = F.row_number().over(
        Window.partitionBy("cause").orderBy(F.desc("n_lines"), "city")
    )
    totals = counts.groupBy("cause").agg(F.sum("n_lines").alias("cause_total"))
    return (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(totals, "cause")
        .select("cause", "place", "city", "n_lines", "cause_total")
    )
