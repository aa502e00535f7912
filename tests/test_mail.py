"""Mail delivery tests. All members, addresses and credentials are synthetic."""

from __future__ import annotations

import re
import smtplib
from contextlib import contextmanager
from datetime import UTC
from email import message_from_bytes, policy
from time import time_ns
from unittest.mock import MagicMock
from uuid import uuid4

import pytest

from tests.support import (
    MORNING,
    TODAY,
    at,
    frame,
    collect_sorted_rows,
    run_sql,
    make_weather_body,
)
from zonecast.functions.html import Template
from zonecast.jobs import delivery
from zonecast.jobs.backlog import replay_backlog
from zonecast.jobs.delivery import Sending, deliver_outbox, settle_mailings
from zonecast.jobs.mailing import MailSettings, mail_bulletin
from zonecast.operators.outbox import Envelope
from zonecast.plans import mail as plans
from zonecast.plans.sql import equivalent_sql
from zonecast.sources.mail import Mail, SmtpTransport
from zonecast.sources.outputs import SEND_ATTEMPTS, BODIES, LOG, OUTBOX
from zonecast.sources.tables import RECEIPTS, RESPONSES

SETTINGS = MailSettings(
    envelope=Envelope(subject="Manhã"),
    template=Template("<ul>", "<li>{city}</li>", "</ul>"),
)
NAMES = ["Ada", "Bo", "Cy", "Di", "Ed"]
TABLES = {
    "zones": [
        (1, None, None, "Last"),
        (2, "UTC-08", None, "São"),
        (3, "UTC+01", None, "First"),
    ],
    "zone_info": [(zone, zone, None, None, None, None) for zone in (1, 2, 3)],
    "forecasts": [(zone, zone, None, None, TODAY) for zone in (1, 2, 3)],
    "members": [(-i, name, f"{name}@mail.example") for i, name in enumerate(NAMES)],
}


class FakeTransport:
    """Transport that writes messages to .eml files and optionally rejects one recipient."""

    def __init__(self, output_dir, refuses=None):
        self.folder = output_dir
        self.refuses = refuses

    @contextmanager
    def __call__(self):
        yield self.accept

    def accept(self, mail):
        if mail.recipient == f"{self.refuses}@mail.example":
            raise RuntimeError("550 no such mailbox")
        (self.folder / f"{time_ns()}-{uuid4().hex}.eml").write_bytes(
            b"".join(mail.wire_chunks())
        )

    def messages(self):
        files = sorted(self.folder.glob("*.eml"))
        return [
            message_from_bytes(file.read_bytes(), policy=policy.default)
            for file in files
        ]

    def names(self):
        return [message["To"].partition("@")[0] for message in self.messages()]


@pytest.fixture
def addressed(warehouse_of):
    """Return a warehouse with one mailing in its outbox."""
    warehouse = warehouse_of(**TABLES)
    mail_bulletin(warehouse, MORNING, SETTINGS)
    return warehouse


def read_log_messages(warehouse):
    return [
        message
        for _, message in collect_sorted_rows(warehouse.read(LOG), "log_id", "message")
    ]


def test_delivers_bulletin_once_per_member_in_name_order(addressed, tmp_path):
    transport = FakeTransport(tmp_path)

    for _ in range(2):
        mail_bulletin(addressed, MORNING, SETTINGS)
        deliver_outbox(addressed, transport)

    assert transport.names() == NAMES
    message = transport.messages()[0]
    assert (message["From"], message["Subject"]) == ("desk@bulletin.example", "Manhã")
    assert message.get_content_type() == "text/html"
    assert message.get_content() == "<ul><li>First</li><li>São</li><li>Last</li></ul>"
    assert read_log_messages(addressed) == ["Mailing done, recipients: 5"]


def test_first_rejection_aborts_mailing(addressed, tmp_path):
    transport = FakeTransport(tmp_path, refuses="Cy")

    deliver_outbox(addressed, transport, Sending(messages_per_connection=2))

    assert transport.names() == ["Ada", "Bo"]
    attempts = collect_sorted_rows(addressed.read(SEND_ATTEMPTS), "send_order", "error")
    assert attempts == [(1, None), (2, None), (3, "550 no such mailbox")]
    assert read_log_messages(addressed) == ["Mailing failed: 550 no such mailbox"]


def test_rejection_lets_other_connections_finish_but_skips_later_batches(
    addressed, tmp_path
):
    transport = FakeTransport(tmp_path, refuses="Ada")

    deliver_outbox(
        addressed, transport, Sending(connections=2, messages_per_connection=2)
    )

    assert transport.names() == ["Cy", "Di"]
    assert all("São" in message.get_content() for message in transport.messages())
    assert read_log_messages(addressed) == ["Mailing failed: 550 no such mailbox"]


def test_interrupted_delivery_resumes_after_last_completed_batch(
    addressed, tmp_path, monkeypatch
):
    transport = FakeTransport(tmp_path)
    delivery_settings = Sending(messages_per_connection=3)
    batch_senders = iter([delivery._send_wave])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(delivery, "_send_wave", lambda *args: next(batch_senders)(*args))
        deliver_outbox(addressed, transport, delivery_settings)
    assert transport.names() == NAMES[:3]

    deliver_outbox(addressed, transport, delivery_settings)

    assert transport.names() == NAMES


def test_large_body_is_delivered_intact_in_bounded_chunks(warehouse_of, tmp_path):
    summaries = [f"{i} é " * 200_000 for i in range(30)]
    zone_info_rows = [
        (i, 1, summary, None, None, None) for i, summary in enumerate(summaries)
    ]
    warehouse = warehouse_of(
        **TABLES | {"zone_info": zone_info_rows, "members": TABLES["members"][:1]}
    )
    mail_bulletin(
        warehouse,
        MORNING,
        MailSettings(template=Template("<ul>", "<li>{summary}</li>", "</ul>")),
    )

    class ChunkSizeLimitedTransport(FakeTransport):
        def accept(self, mail):
            if max(map(len, mail.wire_chunks())) < 2_000_000:
                FakeTransport.accept(self, mail)

    deliver_outbox(warehouse, ChunkSizeLimitedTransport(tmp_path))

    expected = f"<ul>{''.join(f'<li>{summary}</li>' for summary in summaries)}</ul>"
    assert len(expected) > 25_000_000
    assert [
        message.get_content() == expected
        for message in FakeTransport(tmp_path).messages()
    ] == [True]


def test_each_batch_scans_only_its_own_messages(addressed, tmp_path, monkeypatch):
    scanned_rows = []
    original_send_wave = delivery._send_wave

    def spy(messages, *args):
        scanned_rows.append(
            collect_sorted_rows(
                addressed.spark.read.parquet(*messages.inputFiles()), "send_order"
            )
        )
        return original_send_wave(messages, *args)

    monkeypatch.setattr(delivery, "_send_wave", spy)
    deliver_outbox(
        addressed, FakeTransport(tmp_path), Sending(messages_per_connection=2)
    )

    assert scanned_rows == [[(1,), (2,)], [(3,), (4,)], [(5,)]]


def test_backlog_replay_is_idempotent(warehouse_of, tmp_path):
    warehouse = warehouse_of(
        **TABLES, responses=[(1, 1, MORNING, make_weather_body(), None)]
    )
    transport = FakeTransport(tmp_path)

    for _ in range(2):
        replay_backlog(warehouse, warehouse.inputs.read(RESPONSES), SETTINGS)
    deliver_outbox(warehouse, transport)

    assert collect_sorted_rows(warehouse.read(OUTBOX), "fire_at", "name") == [
        (at(2), name) for name in NAMES
    ]
    assert warehouse.read(BODIES).count() == 5
    assert transport.names() == NAMES
    assert read_log_messages(warehouse) == ["Mailing done, recipients: 5"]


def test_null_document_is_sent_as_empty_body(warehouse_of, tmp_path):
    warehouse = warehouse_of(**TABLES)
    transport = FakeTransport(tmp_path)
    mail_bulletin(warehouse, MORNING, MailSettings())

    deliver_outbox(warehouse, transport)

    assert [message.get_content() for message in transport.messages()] == [""] * 5


def test_missing_credentials_fail_mailing_before_connecting(addressed):
    deliver_outbox(addressed, SmtpTransport("mail.example", "desk", password=""))

    assert read_log_messages(addressed) == [
        "Mailing failed: mail credentials are not set"
    ]


def test_each_mailing_stops_at_first_malformed_address(spark, data_dir):
    outbox = collect_sorted_rows(
        run_sql(data_dir, equivalent_sql("dispatch_stream")),
        "fire_at",
        "send_order",
        "recipient",
    )
    expected, failed_mailings = [], set()
    for fire_at, send_order, recipient in outbox:
        if fire_at in failed_mailings:
            expected.append((fire_at, send_order, "skipped"))
        elif re.fullmatch(r"\s*[^@\s]+@[^@\s]+\s*", recipient or ""):
            expected.append((fire_at, send_order, "sent"))
        else:
            expected.append((fire_at, send_order, "refused"))
            failed_mailings.add(fire_at)

    assert (
        collect_sorted_rows(
            plans.deliver_outbox(spark, data_dir), "fire_at", "send_order", "status"
        )
        == expected
    )


def test_mailing_without_members_logs_failure(warehouse_of):
    warehouse = warehouse_of()

    mail_bulletin(warehouse, MORNING, SETTINGS)

    assert warehouse.read(OUTBOX).isEmpty()
    assert read_log_messages(warehouse) == ["Mailing failed: no_members"]


def test_mailing_is_finalized_once_all_external_receipts_arrive(spark, warehouse_of):
    warehouse = warehouse_of(members=[(1, "Ada", None), (2, "Bo", None)])
    receipts = [(member, "mail", MORNING, at(1), None) for member in (1, 2)]

    for received, status in [
        (receipts[:1], "pending"),
        (receipts, "sent"),
        (receipts, "sent"),
    ]:
        assert collect_sorted_rows(
            settle_mailings(warehouse, frame(spark, RECEIPTS, received)), "status"
        ) == [(status,)]

    assert read_log_messages(warehouse) == ["Mailing done, recipients: 2"]
    assert collect_sorted_rows(
        settle_mailings(warehouse_of(), frame(spark, RECEIPTS, receipts)), "status"
    ) == [("no_members",)]


def test_late_bounce_is_logged_once(spark, warehouse_of):
    warehouse = warehouse_of(members=[(1, "Ada", None)])
    receipts = [
        (1, "mail", MORNING, at(1), None),
        (1, "mail", MORNING, at(2), "550 bounced"),
    ]

    for received in (receipts[:1], receipts, receipts):
        settle_mailings(warehouse, frame(spark, RECEIPTS, received))

    assert read_log_messages(warehouse) == [
        "Mailing done, recipients: 1",
        "Mailing failed: 550 bounced",
    ]


def test_smtp_transport_starts_tls_before_login_and_propagates_rejections(monkeypatch):
    mock_smtp = MagicMock()
    monkeypatch.setattr(smtplib, "SMTP", mock_smtp)
    connection = mock_smtp.return_value.__enter__.return_value
    connection.mail.return_value = connection.rcpt.return_value = (250, b"ok")
    connection.docmd.return_value = (354, b"go on")
    connection.getreply.side_effect = [(250, b"ok"), (552, b"too large")]
    mail = Mail(
        "desk@mail.example",
        "ada@mail.example",
        "Hi",
        MORNING.replace(tzinfo=UTC),
        "<1@x>",
        lambda: [b"<p>"],
    )

    with SmtpTransport("mail.example", "desk", "made-up password")() as send:
        send(mail)
        sent_bytes = b"".join(call.args[0] for call in connection.send.call_args_list)
        with pytest.raises(smtplib.SMTPException, match="552 too large"):
            send(mail)

    mock_smtp.assert_called_once_with("mail.example", 587, timeout=30)
    assert [name for name, *_ in connection.method_calls][:5] == [
        "starttls",
        "login",
        "mail",
        "rcpt",
        "docmd",
    ]
    assert sent_bytes.endswith(b"\r\n\r\nPHA+\r\n.\r\n")


def test_rejects_header_injection_in_recipient():
    mail = Mail(
        "desk@mail.example",
        "a@mail.example\nBcc: b@mail.example",
        "Hi",
        MORNING,
        "<1@x>",
        list,
    )

    with pytest.raises(ValueError):
        mail.wire_chunks()
