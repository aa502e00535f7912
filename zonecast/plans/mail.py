"""Queries for building the outbox and tracking email delivery."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.jobs import backlog, delivery
from zonecast.jobs.mailing import (
    MailSettings,
    get_active_mailings,
    mail_bulletin,
    mail_bursts,
    read_outbox_with_body_stats,
)
from zonecast.jobs.refresh import RUN_TIME
from zonecast.operators import outbox, receipts
from zonecast.operators.bulletin import SECTION
from zonecast.operators.debounce import debounce
from zonecast.operators.notifications import filter_by_channel
from zonecast.plans.common import REPORT_DATE, create_scratch_warehouse
from zonecast.relational.numbering import with_row_number
from zonecast.scratch import materialize
from zonecast.sources.mail import Transport, dry_run_transport
from zonecast.sources.outputs import SEND_ATTEMPTS, BODIES, OUTBOX
from zonecast.sources.tables import (
    BURST_RECEIPTS,
    MEMBERS,
    NOTIFICATIONS,
    RECEIPTS,
    RESPONSES,
    load_table,
    load_tables,
)


def ordered_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members in send order."""
    return outbox.ordered_recipients(load_table(spark, data_dir, MEMBERS))


def check_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid addresses that would abort a mailing, so they can be fixed before sending."""
    return outbox.check_addresses(load_table(spark, data_dir, MEMBERS))


def build_outbox(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Queue a day's bulletin for every member and return the outbox."""
    warehouse = create_scratch_warehouse(spark, data_dir, "build_outbox")
    mail_bulletin(warehouse, datetime.combine(report_date, RUN_TIME), MailSettings())
    messages = read_outbox_with_body_stats(warehouse.snapshot())
    return messages.select(
        "member_id",
        "send_order",
        "name",
        "recipient",
        "sender",
        "subject",
        "body_chars",
    )


def collated_mailing(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    collation: str | None = "UNICODE",
) -> DataFrame:
    """Queue a day's bulletin sorted with `collation` and return the position of each section and recipient."""
    warehouse = create_scratch_warehouse(spark, data_dir, "collated_mailing")
    mail_bulletin(
        warehouse,
        datetime.combine(report_date, RUN_TIME),
        MailSettings(collation=collation),
    )
    stored_sections = (
        warehouse.read(BODIES)
        .filter(F.col("part") == SECTION)
        .select("info_id", "label", "place")
    )
    sections = with_row_number(stored_sections, ["place"], "position").selectExpr(
        "'section'", "info_id", "label", "position"
    )
    recipients = warehouse.read(OUTBOX).selectExpr(
        "'recipient'", "member_id", "name", "send_order"
    )
    return sections.union(recipients).toDF("kind", "row_id", "sort_text", "position")


def weather_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from responses to the outbox and summarize each mailing."""
    warehouse = create_scratch_warehouse(spark, data_dir, "weather_to_outbox")
    backlog.replay_backlog(warehouse, warehouse.inputs.read(RESPONSES), MailSettings())
    return get_active_mailings(warehouse.snapshot()).select(
        "fire_at",
        "report_date",
        F.col("n_events").alias("n_writes"),
        "n_sections",
        "body_chars",
        "n_messages",
    )


def deliver_outbox(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = dry_run_transport,
    sending: delivery.Sending = delivery.Sending(),
) -> DataFrame:
    """Send a mailing per burst (dry run by default) and return each message as `sent`, `refused` or `skipped`."""
    warehouse = create_scratch_warehouse(spark, data_dir, "deliver_outbox")
    bursts = materialize(
        debounce(filter_by_channel(warehouse.inputs.read(NOTIFICATIONS)))
    )
    with warehouse.run("mail_bursts") as run:
        mail_bursts(run, bursts, MailSettings())
    delivery.deliver_outbox(warehouse, transport, sending)
    message_keys = [*outbox.MAILING_KEYS, "member_id", "send_order"]
    status = "CASE WHEN sent_at IS NULL THEN 'skipped' WHEN error IS NULL THEN 'sent' ELSE 'refused' END AS status"
    outbox_with_attempts = warehouse.read(OUTBOX).join(
        warehouse.read(SEND_ATTEMPTS), message_keys, "left"
    )
    return outbox_with_attempts.selectExpr(*message_keys, "recipient", status, "error")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine and log each mailing's outcome from its delivery receipts."""
    warehouse = create_scratch_warehouse(spark, data_dir, "delivery_outcomes")
    return delivery.settle_mailings(warehouse, warehouse.inputs.read(RECEIPTS))


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single, duplicate and missed deliveries per mail channel burst, and reconcile them with the log."""
    warehouse = create_scratch_warehouse(spark, data_dir, "delivery_reconcile")
    notifications, burst_receipts = load_tables(
        spark, data_dir, NOTIFICATIONS, BURST_RECEIPTS
    )
    return delivery.reconcile_deliveries(
        warehouse,
        debounce(filter_by_channel(notifications)),
        filter_by_channel(burst_receipts),
    )


def resend_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members each bulletin mailing missed, so it can be retried without duplicate sends."""
    all_receipts, members = load_tables(spark, data_dir, RECEIPTS, MEMBERS)
    return receipts.resend_list(filter_by_channel(all_receipts), members).drop(
        "channel"
    )


def address_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose email is repeatedly rejected, since one rejection fails the whole mailing."""
    return receipts.address_health(*load_tables(spark, data_dir, RECEIPTS, MEMBERS))


def mail_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly rejection rates and send latency per email domain."""
    return receipts.mail_domain_report(*load_tables(spark, data_dir, RECEIPTS, MEMBERS))


def approx_mail_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct mailboxes reached per day and over the trailing week."""
    return receipts.approx_mail_reach(*load_tables(spark, data_dir, RECEIPTS, MEMBERS))
