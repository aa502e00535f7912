"""Aggregate delivery receipts by mailing, member and mail domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.sketches import distinct_sketch
from zonecast.functions.text import normalize_text, matches_fully
from zonecast.functions.times import utc_date
from zonecast.operators.outbox import MAILING_KEYS, ordered_recipients
from zonecast.relational.keyed import fan_out, scalar
from zonecast.relational.running import with_running_columns, total

NO_DOMAIN = "(none)"


def aggregate_member_results(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts to one row per mailing and attempted member.

    Each row has whether any attempt was `accepted`, the last send time, and the first and last errors.
    """
    error_filter = "FILTER (WHERE error IS NOT NULL)"
    return receipts.groupBy(*MAILING_KEYS, "member_id").agg(
        F.expr("bool_or(error IS NULL) AS accepted"),
        F.expr("max(sent_at) AS last_sent_at"),
        F.expr(f"(min(struct(sent_at, error)) {error_filter}).error AS first_error"),
        F.expr(
            f"(min(struct(-unix_micros(sent_at), error)) {error_filter}).error AS last_error"
        ),
    )


def delivery_outcomes(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Classify each mailing as `no_members`, `failed`, `pending` or `sent`.

    Any refusal fails the mailing, even if a retry succeeded. The first failure in send order is reported.
    """
    send_orders = ordered_recipients(members).select("member_id", "send_order")
    return (
        aggregate_member_results(receipts)
        .join(send_orders, "member_id", "left")
        .withColumn("failed_order", F.expr("if(first_error IS NULL, NULL, send_order)"))
        .groupBy(MAILING_KEYS)
        .agg(
            F.expr("count_if(accepted AND send_order IS NOT NULL) AS n_sent"),
            F.expr("min(failed_order) AS failed_order"),
            F.expr("min_by(first_error, failed_order) AS first_error"),
        )
        .withColumn("n_members", scalar(members, "count(*)"))
        .selectExpr(
            *MAILING_KEYS,
            """CASE WHEN n_members = 0 THEN 'no_members'
                    WHEN failed_order IS NOT NULL THEN 'failed'
                    WHEN n_sent < n_members THEN 'pending'
                    ELSE 'sent' END AS status""",
            "n_sent",
            "failed_order",
            "first_error",
        )
    )


def delivery_progress(member_results: DataFrame, members: DataFrame) -> DataFrame:
    """Count accepted, refused and pending members per mailing in the output of `aggregate_member_results`."""
    return (
        member_results.join(
            members.selectExpr("member_id", "true AS is_member"), "member_id", "left"
        )
        .groupBy(MAILING_KEYS)
        .agg(
            F.expr("count_if(is_member AND accepted) AS n_accepted"),
            F.expr("count_if(is_member AND NOT accepted) AS n_refused"),
            F.expr("max(last_sent_at) FILTER (WHERE is_member) AS last_sent_at"),
        )
        .withColumn(
            "n_waiting", scalar(members, "count(*)") - F.expr("n_accepted + n_refused")
        )
    )


def resend_list(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members each mailing was not delivered to, with the `reason`: `refused` or `no_receipt`."""
    expected_deliveries = fan_out(
        receipts.select(MAILING_KEYS).distinct(),
        members.select("member_id"),
        "member_id",
    )
    return (
        expected_deliveries.join(
            aggregate_member_results(receipts), [*MAILING_KEYS, "member_id"], "left"
        )
        .filter("accepted IS NOT TRUE")
        .join(members, "member_id")
        .selectExpr(
            *MAILING_KEYS,
            "member_id",
            "email AS recipient",
            "if(accepted IS NULL, 'no_receipt', 'refused') AS reason",
            "last_error",
        )
    )


def address_health(
    receipts: DataFrame, members: DataFrame, suspend_after: int = 3
) -> DataFrame:
    """Summarize refusals per member, setting `suspend` if the last `suspend_after` mailings were all refused."""
    numbered = with_running_columns(
        aggregate_member_results(receipts),
        ["member_id"],
        [F.unix_micros("fire_at"), "channel"],
        sample=receipts,
        mailing_no=total(F.lit(1)),
    )
    member_stats = numbered.groupBy("member_id").agg(
        F.expr("count(*) AS n_mailings"),
        F.expr("count_if(NOT accepted) AS n_refused"),
        F.expr("count(*) - max(if(accepted, mailing_no, 0)) AS refused_streak"),
        F.expr("max(fire_at) FILTER (WHERE accepted) AS last_accepted_at"),
    )
    return (
        members.select("member_id")
        .join(member_stats, "member_id", "left")
        .fillna(0)
        .withColumn("suspend", F.col("refused_streak") >= suspend_after)
    )


def mail_domain_report(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Report attempt and member counts, refusal rate and mean send delay per mail domain and week."""
    # Sum delays as decimals, because microseconds over a trillion attempts overflow a 64-bit integer.
    per_member = (
        receipts.distinct()
        .groupBy("member_id", F.trunc(utc_date("fire_at"), "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count(error) AS refusals"),
            F.expr(
                "sum(CAST(unix_micros(sent_at) - unix_micros(fire_at) AS DECIMAL(28))) AS delay_us"
            ),
        )
    )
    address = normalize_text("email")
    domain = F.when(
        matches_fully(address, "[^@]+@[^@]+"), F.substring_index(address, "@", -1)
    )
    return (
        per_member.join(
            members.select("member_id", domain.alias("domain")), "member_id", "left"
        )
        .groupBy(F.coalesce("domain", F.lit(NO_DOMAIN)).alias("domain"), "week_start")
        .agg(
            F.expr("sum(attempts) AS n_attempts"),
            F.expr("count(*) AS n_members"),
            F.expr("sum(refusals) AS n_refused"),
            F.expr("sum(refusals) / sum(attempts) AS refusal_rate"),
            F.expr("double(sum(delay_us)) / sum(attempts) / 1e6 AS mean_delay_s"),
        )
    )


def approx_mail_reach(receipts: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate the distinct addresses reached per day and, by merging daily HLL sketches, per trailing week."""
    addresses = members.select(
        "member_id", normalize_text("email").alias("address")
    ).filter("address IS NOT NULL")
    delivered = (
        receipts.filter("error IS NULL")
        .select("member_id", utc_date("fire_at").alias("day"))
        .distinct()
    )
    return (
        delivered.join(addresses, "member_id")
        .groupBy("day")
        .agg(distinct_sketch("address").alias("sketch"))
        .withColumn("days_later", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.expr("date_add(day, days_later) AS mail_date"))
        .agg(
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_later = 0) AS approx_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_week"),
        )
        .filter("approx_day IS NOT NULL")
    )
