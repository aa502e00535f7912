"""Create mailings from bulletins: store the bodies and write one outbox row per member."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.html import DEFAULT_TEMPLATE, Template
from zonecast.functions.times import timestamp_literal, utc_date
from zonecast.jobs.journal import append_log
from zonecast.operators.bulletin import (
    assemble_bulletin,
    measure_documents,
    rank_descriptions,
)
from zonecast.operators.debounce import QUIET_PERIOD
from zonecast.operators.forecasts import latest_per_zone
from zonecast.operators.logs import outcome_log
from zonecast.operators.notifications import MAIL_CHANNEL
from zonecast.operators.outbox import (
    MAILING_KEYS,
    Envelope,
    build_outbox,
    ordered_recipients,
)
from zonecast.relational.keyed import scalar
from zonecast.relational.partitions import collect_partitions
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import BODIES, MAILINGS, OUTBOX, WITHDRAWN_MAILINGS
from zonecast.sources.tables import FORECASTS, MEMBERS, ZONE_INFO, ZONES
from zonecast.sources.warehouse import Run, Snapshot, Warehouse


@dataclass(frozen=True)
class MailSettings:
    """Mailing configuration: the trigger channel, debounce period and message format.

    `collation` is a Spark collation for sorting labels and names, e.g. `UNICODE` or `de`. Defaults to code point order.
    """

    channel: str = MAIL_CHANNEL
    quiet: timedelta = QUIET_PERIOD
    envelope: Envelope = Envelope()
    template: Template = DEFAULT_TEMPLATE
    collation: str | None = None


def get_active_mailings(snapshot: Snapshot) -> DataFrame:
    """Return the issued mailings that have not been withdrawn."""
    return snapshot.read(MAILINGS).join(
        snapshot.read(WITHDRAWN_MAILINGS), MAILING_KEYS, "left_anti"
    )


def filter_unissued_bursts(snapshot: Snapshot, bursts: DataFrame) -> DataFrame:
    """Return the bursts that have no mailing yet."""
    return (
        materialize(bursts.join(snapshot.read(MAILINGS), MAILING_KEYS, "left_anti"))
        if snapshot.has(MAILINGS)
        else bursts
    )


def withdraw_mailings(run: Run, bursts: DataFrame) -> None:
    """Mark any mailings issued for these bursts as withdrawn and delete their messages from the outbox."""
    if not run.has(MAILINGS):
        return
    issued = materialize(run.read(MAILINGS).join(bursts, MAILING_KEYS, "left_semi"))
    if partitions := collect_partitions(issued, "report_date"):
        run.append(WITHDRAWN_MAILINGS, issued)
        run.replace(
            OUTBOX,
            salted_join(
                run.read(OUTBOX, partitions),
                issued,
                MAILING_KEYS,
                "member_id",
                "left_anti",
            ),
            partitions,
        )


def read_outbox_with_body_stats(snapshot: Snapshot) -> DataFrame:
    """Return every outbox message with the `n_sections` and `body_chars` of its body."""
    body_stats = snapshot.read(MAILINGS).select(
        *MAILING_KEYS, "n_sections", "body_chars"
    )
    return salted_join(
        snapshot.read(OUTBOX), body_stats, MAILING_KEYS, "member_id", "left"
    )


def create_single_burst(
    snapshot: Snapshot, settings: MailSettings, fire_at: Column, n_events: int
) -> DataFrame:
    """Return a single-row DataFrame describing a burst on the mail channel."""
    columns = {
        "channel": F.lit(settings.channel),
        "fire_at": fire_at,
        "n_events": F.lit(n_events),
    }
    return snapshot.spark.range(1, numPartitions=1).withColumns(columns).drop("id")


def mail_bulletin(
    warehouse: Warehouse, fire_at: datetime, settings: MailSettings
) -> None:
    """Queue the bulletin for the date of `fire_at` to all members. The call is idempotent."""
    with warehouse.run("mail_bulletin") as run:
        mail_bursts(
            run,
            create_single_burst(run, settings, timestamp_literal(fire_at), n_events=0),
            settings,
        )


def new_body_id(run: Run, *key_columns: str) -> Column:
    """Build a body id from the run version and `key_columns`. Ids from later runs sort after earlier ones."""
    return F.concat_ws("/", F.lit(f"{run.version:08d}"), *key_columns)


def mail_bursts(run: Run, bursts: DataFrame, settings: MailSettings) -> None:
    """Issue a mailing for each unissued burst, using its day's current bulletin. Same-day bursts share a body."""
    body_id = new_body_id(run, "report_date")
    mailings = (
        filter_unissued_bursts(run, bursts)
        .withColumn("report_date", utc_date("fire_at"))
        .withColumn("body_id", body_id)
    )
    forecasts = latest_per_zone(
        run.read(FORECASTS, collect_partitions(mailings, "report_date"))
    )
    weather = forecasts.withColumnRenamed("forecast_date", "report_date").withColumn(
        "body_id", body_id
    )
    issue_mailings(run, mailings, weather, settings)
    if failure_entries := build_no_recipient_logs(mailings, run.read(MEMBERS)):
        append_log(run, *failure_entries)


def issue_mailings(
    run: Run, mailings: DataFrame, weather: DataFrame, settings: MailSettings
) -> None:
    """Write mailings with their bodies and outbox messages. `weather` holds one forecast per `body_id` and zone."""
    zone_info = run.read(ZONE_INFO)
    members = run.read(MEMBERS)

    def write_bodies() -> DataFrame:
        descriptions = rank_descriptions(run.read(ZONES), zone_info, settings.collation)
        sections = salted_join(
            descriptions, weather, "zone_id", "info_id", sample=zone_info
        )
        body_ids = mailings.select("body_id").distinct()
        return run.record(
            BODIES,
            assemble_bulletin(sections, body_ids, settings.template, kept=["place"]),
        )

    def write_outbox() -> None:
        recipients = ordered_recipients(members, settings.collation)
        mailing_refs = mailings.select(*MAILING_KEYS, "body_id", "report_date")
        run.record(OUTBOX, build_outbox(mailing_refs, recipients, settings.envelope))

    bodies, _ = run_in_parallel(run.spark, write_bodies, write_outbox)
    mailings_with_stats = mailings.join(measure_documents(bodies, "body_id"), "body_id")
    # Each mailing has one message per member, so count members to avoid scanning the much larger outbox.
    run.append(
        MAILINGS,
        mailings_with_stats.withColumn("n_messages", scalar(members, "count(*)")),
    )


def build_no_recipient_logs(mailings: DataFrame, members: DataFrame) -> list[DataFrame]:
    """Return failure log entries for mailings with no recipients, or an empty list if there are members."""
    if not members.isEmpty():
        return []
    outcomes = mailings.selectExpr(
        "fire_at",
        "'no_members' AS status",
        "0L AS n_sent",
        "string(NULL) AS first_error",
    )
    return [outcome_log(outcomes)]
