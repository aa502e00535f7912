"""Send outbox messages and record mailing outcomes from delivery receipts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.jobs.journal import append_log
from zonecast.jobs.mailing import get_active_mailings
from zonecast.operators.logs import outcome_log
from zonecast.operators.outbox import MAILING_KEYS
from zonecast.operators.receipts import delivery_outcomes
from zonecast.operators.reconcile import (
    attempts_by_burst,
    find_delivery_faults,
    delivery_reconcile,
)
from zonecast.relational.keyed import filter_to_range
from zonecast.relational.partitions import collect_partitions
from zonecast.relational.skew import salted_join
from zonecast.scratch import (
    materialize,
    materialize_by_partition,
    scratch_path,
    scratch_scope,
)
from zonecast.session import run_in_parallel
from zonecast.sources.documents import document_files, write_documents
from zonecast.sources.mail import Transport, send_messages
from zonecast.sources.outputs import (
    SEND_ATTEMPTS,
    BODIES,
    DELIVERY_FAULTS,
    DELIVERY_REPORT,
    OUTBOX,
    MAILING_OUTCOMES,
)
from zonecast.sources.tables import LOG_LINES, MEMBERS
from zonecast.sources.warehouse import Run, Snapshot, Warehouse


@dataclass(frozen=True)
class Sending:
    """Delivery batch size: up to `messages_per_connection` on each of `connections` concurrent connections.

    With one connection, a mailing stops at the first rejected recipient. With more, each handles a contiguous
    range of the send order and stops at its own first error, after which no further batch starts.
    """

    connections: int = 1
    messages_per_connection: int = 100_000


def deliver_outbox(
    warehouse: Warehouse, transport: Transport, settings: Sending = Sending()
) -> None:
    """Send each mailing's messages in name order until its first error, record the receipts and log the outcome.

    Mailings are sent concurrently. Each body is streamed in full to the transport, and only the transport can
    reject a message. Receipts are committed after every batch, so a later call resumes where this one stopped,
    and losing an executor resends at most its share of one batch.
    """
    with scratch_scope(warehouse.spark):
        snapshot = warehouse.snapshot()
        outcomes = materialize(_get_pending_outcomes(snapshot))
        if outcomes.isEmpty():
            return
        pending = outcomes.filter("status = 'pending'")
        in_progress = pending.join(
            _write_body_files(snapshot, pending),
            F.md5("body_id") == F.col("document"),
            "left",
        )
        for batch in _iter_unsent_batches(snapshot, pending, settings):
            if (in_progress := materialize(in_progress)).isEmpty():
                break
            receipts = _send_wave(batch, in_progress, transport)
            warehouse.run_until_committed(
                "deliver_outbox",
                partial(Run.append, table=SEND_ATTEMPTS, rows=receipts),
            )
            in_progress = in_progress.join(
                receipts.filter("error IS NOT NULL"), MAILING_KEYS, "left_anti"
            )
        warehouse.run_until_committed(
            "settle_mailings",
            lambda run: _record_outcomes(run, materialize(_get_pending_outcomes(run))),
        )


def _get_pending_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return mailings with no final outcome recorded, each with a status derived from its send attempts so far."""
    final_outcomes = snapshot.read(MAILING_OUTCOMES).filter("status <> 'pending'")
    mailings = (
        get_active_mailings(snapshot)
        .filter("n_messages > 0")
        .join(final_outcomes, MAILING_KEYS, "left_anti")
    )
    attempts = snapshot.read(SEND_ATTEMPTS)
    if snapshot.has(MAILING_OUTCOMES):
        attempts = filter_to_range(attempts, mailings, "fire_at")
    progress = attempts.groupBy(MAILING_KEYS).agg(
        F.expr("count_if(error IS NULL) AS n_sent"),
        F.expr("min(send_order) FILTER (WHERE error IS NOT NULL) AS failed_order"),
        F.expr(
            "min_by(error, send_order) FILTER (WHERE error IS NOT NULL) AS first_error"
        ),
    )
    status = "CASE WHEN failed_order IS NOT NULL THEN 'failed' WHEN n_sent < n_messages THEN 'pending' ELSE 'sent' END"
    return (
        mailings.join(progress, MAILING_KEYS, "left")
        .fillna(0, "n_sent")
        .withColumn("status", F.expr(status))
    )


def _write_body_files(snapshot: Snapshot, mailings: DataFrame) -> DataFrame:
    """Write the mailings' non-null bodies to shared scratch storage and return the `files` of each `document`."""
    body_ids = mailings.filter("body_chars IS NOT NULL").select("body_id")
    fragments = salted_join(
        filter_to_range(snapshot.read(BODIES), body_ids, "body_id"),
        body_ids,
        "body_id",
        "place",
        "left_semi",
    )
    output_dir = scratch_path(snapshot.spark)
    write_documents(
        fragments.withColumn("document", F.md5("body_id")),
        ["part", "place"],
        output_dir,
        "document",
    )
    return document_files(snapshot.spark, output_dir, "document")


def _iter_unsent_batches(
    snapshot: Snapshot, mailings: DataFrame, settings: Sending
) -> Iterator[DataFrame]:
    """Iterate over batches of unattempted messages. The outbox is scanned once; each batch reads only its partition."""
    outbox = snapshot.read(OUTBOX, collect_partitions(mailings, "report_date"))
    if snapshot.has(SEND_ATTEMPTS):
        attempts = filter_to_range(snapshot.read(SEND_ATTEMPTS), mailings, "fire_at")
        outbox = outbox.join(attempts, [*MAILING_KEYS, "send_order"], "left_anti")
    unsent = salted_join(
        outbox, mailings.select(*MAILING_KEYS, "n_sent"), MAILING_KEYS, "send_order"
    )
    connection_sql = (
        f"((send_order - n_sent - 1) div {settings.messages_per_connection})"
    )
    batched = unsent.selectExpr(
        "*",
        f"{connection_sql} AS connection",
        f"{connection_sql} div {settings.connections} AS wave",
    )
    return materialize_by_partition(batched, "wave")


def _send_wave(
    messages: DataFrame, mailings: DataFrame, transport: Transport
) -> DataFrame:
    """Send one batch of messages for the mailings still in progress and materialize the receipts."""
    connections = (
        messages.select(*MAILING_KEYS, "connection")
        .distinct()
        .join(mailings.select(*MAILING_KEYS, "files"), MAILING_KEYS)
    )
    return materialize(send_messages(messages, connections, transport))


def settle_mailings(warehouse: Warehouse, receipts: DataFrame) -> DataFrame:
    """Record outcomes from an external mailer's receipts and return every mailing's outcome."""
    with warehouse.run("settle_mailings") as run:
        _record_outcomes(
            run, materialize(delivery_outcomes(receipts, run.read(MEMBERS)))
        )
    return warehouse.read(MAILING_OUTCOMES)


def reconcile_deliveries(
    warehouse: Warehouse, bursts: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Reconcile the expected deliveries of one channel's bursts against an external mailer's receipts and the log.

    Stores the members with missed or duplicate deliveries, and returns each burst's counts and verdict.
    """
    with warehouse.run("reconcile_deliveries") as run:
        bursts, members = materialize(bursts), run.read(MEMBERS)
        attempts = materialize(attempts_by_burst(bursts, receipts))
        run_in_parallel(
            run.spark,
            lambda: run.replace(
                DELIVERY_FAULTS, find_delivery_faults(bursts, attempts, members)
            ),
            lambda: run.replace(
                DELIVERY_REPORT,
                delivery_reconcile(bursts, attempts, members, run.read(LOG_LINES)),
            ),
        )
    return warehouse.read(DELIVERY_REPORT)


def _record_outcomes(run: Run, outcomes: DataFrame) -> None:
    """Upsert outcomes and log each new final status, e.g. when a late rejection changes `sent` to `failed`."""
    changed = outcomes.join(
        run.read(MAILING_OUTCOMES), [*MAILING_KEYS, "status"], "left_anti"
    )
    run_in_parallel(
        run.spark,
        lambda: append_log(run, outcome_log(changed)),
        lambda: run.merge(MAILING_OUTCOMES, outcomes),
    )
