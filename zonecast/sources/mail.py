"""Send outbox messages through a mail transport on the executors."""

from __future__ import annotations

import re
import smtplib
import ssl
from base64 import encodebytes
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.policy import SMTP
from functools import partial
from itertools import chain
from time import time_ns
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import shuffle_width
from zonecast.sources.documents import read_chunks

# Minimal address syntax required by any mail server: a single @ with whitespace-free text on both sides.
ADDRESS_PATTERN = r" *[^@\x00-\x20]+@[^@\x00-\x20]+ *"

_CONNECTION_KEYS = ["channel", "fire_us", "connection"]
_BYTES_PER_BASE64_LINE = 57
_RECEIPT_SCHEMA = "member_id bigint, channel string, fire_us bigint, send_order bigint, sent_us bigint, error string"

Body = Callable[[], Iterable[bytes]]


@dataclass(frozen=True)
class Mail:
    """An email message. Each call to `body` streams the HTML as UTF-8 chunks, so it need not fit in memory."""

    sender: str
    recipient: str
    subject: str
    date: datetime
    message_id: str
    body: Body

    def wire_chunks(self) -> Iterator[bytes]:
        """Serialize the message as chunks of complete lines. Raises `ValueError` if a header has a line break."""
        headers = {
            "From": self.sender,
            "To": self.recipient,
            "Subject": self.subject,
            "Date": self.date,
            "Message-ID": self.message_id,
            "MIME-Version": "1.0",
            "Content-Type": "text/html; charset=utf-8",
            "Content-Transfer-Encoding": "base64",
        }
        lines = (
            SMTP.fold_binary(*SMTP.header_store_parse(name, value))
            for name, value in headers.items()
        )
        return chain([b"".join([*lines, b"\r\n"])], _base64_lines(self.body()))


def _base64_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        aligned_length = len(buffer) - len(buffer) % _BYTES_PER_BASE64_LINE
        yield encodebytes(buffer[:aligned_length]).replace(b"\n", b"\r\n")
        buffer = buffer[aligned_length:]
    yield encodebytes(buffer).replace(b"\n", b"\r\n")


# Entered once per connection. Yields a function that sends one message and raises if it is rejected.
Transport = Callable[[], AbstractContextManager[Callable[[Mail], object]]]


@dataclass(frozen=True)
class SmtpTransport:
    """Transport for an SMTP server that supports STARTTLS and requires authentication."""

    host: str
    user: str
    password: str = field(repr=False)
    port: int = 587
    timeout_seconds: float = 30

    @contextmanager
    def __call__(self) -> Iterator[Callable[[Mail], object]]:
        if not (self.user and self.password):
            raise ValueError("mail credentials are not set")
        with smtplib.SMTP(
            self.host, self.port, timeout=self.timeout_seconds
        ) as connection:
            connection.starttls(context=ssl.create_default_context())
            connection.login(self.user, self.password)
            yield partial(_send_streamed, connection)


def _send_streamed(connection: smtplib.SMTP, mail: Mail) -> None:
    """Send a message like `sendmail`, but in chunks. No line starts with a dot, so dot-stuffing is unnecessary."""

    def check_reply(reply: tuple[int, bytes], *expected_codes: int) -> None:
        if reply[0] not in expected_codes:
            raise smtplib.SMTPException(
                f"{reply[0]} {reply[1].decode(errors='replace')}"
            )

    chunks = mail.wire_chunks()
    check_reply(connection.mail(mail.sender), 250)
    check_reply(connection.rcpt(mail.recipient), 250, 251)
    check_reply(connection.docmd("DATA"), 354)
    for chunk in chain(chunks, [b".\r\n"]):
        connection.send(chunk)
    check_reply(connection.getreply(), 250)


@contextmanager
def dry_run_transport() -> Iterator[Callable[[Mail], object]]:
    """Yield a send function that rejects malformed addresses but sends nothing."""

    def validate_recipient(mail: Mail) -> None:
        if not re.fullmatch(ADDRESS_PATTERN, mail.recipient):
            raise ValueError("553 malformed address")

    yield validate_recipient


def send_messages(
    messages: DataFrame, connections: DataFrame, transport: Transport
) -> DataFrame:
    """Send messages in order per mailing and `connection` until the first error, and return a receipt per attempt.

    `connections` lists the connections to open, each with its body `files`. With no files (e.g. a null document),
    the body is empty. A connection's messages are loaded into one task, so the caller must limit their number.
    Every action on the result resends the messages, so write it once and read it back.
    """

    def send_group(outbox: pa.Table, connection: pa.Table) -> pa.Table:
        outbox, attempts = outbox.sort_by("send_order"), []
        if len(connection):
            attempts = _attempt_sends(
                outbox,
                partial(read_chunks, connection["files"][0].as_py() or []),
                transport,
            )
        return (
            outbox.slice(0, len(attempts))
            .select(["member_id", "channel", "fire_us", "send_order"])
            .append_column(
                "sent_us", pa.array([sent_us for sent_us, _ in attempts], pa.int64())
            )
            .append_column(
                "error", pa.array([error for _, error in attempts], pa.string())
            )
        )

    # Pass timestamps to Python as epoch microseconds so the session time zone cannot shift them.
    keys = ["channel", F.unix_micros("fire_at").alias("fire_us"), "connection"]
    outboxes = messages.select(
        *keys, "member_id", "send_order", "recipient", "sender", "subject"
    )
    bodies = connections.select(*keys, "files").toDF(*_CONNECTION_KEYS, "files")
    # Set the partition count explicitly, or Spark would coalesce all connections into one task as the rows are small.
    num_partitions = shuffle_width(messages.sparkSession)
    return (
        outboxes.repartition(num_partitions, *_CONNECTION_KEYS)
        .groupBy(_CONNECTION_KEYS)
        .cogroup(
            bodies.repartition(num_partitions, *_CONNECTION_KEYS).groupBy(
                _CONNECTION_KEYS
            )
        )
        .applyInArrow(send_group, _RECEIPT_SCHEMA)
        .withColumns(
            {
                "fire_at": F.timestamp_micros("fire_us"),
                "sent_at": F.timestamp_micros("sent_us"),
            }
        )
        .drop("fire_us", "sent_us")
    )


def _attempt_sends(
    outbox: pa.Table, body: Body, transport: Transport
) -> list[tuple[int, str | None]]:
    """Send messages and return each attempt's time and error. A failure to connect is recorded on the first message."""
    attempts = []
    # Ignore errors on disconnect: they affect no message, and a task retry would resend everything.
    with suppress(Exception), ExitStack() as connection:
        try:
            send = connection.enter_context(transport())
            for batch in outbox.to_batches(max_chunksize=256):
                for message in batch.to_pylist():
                    send(_compose_mail(message, body))
                    attempts.append((time_ns() // 1000, None))
        except Exception as error:
            attempts.append((time_ns() // 1000, str(error) or type(error).__name__))
    return attempts


def _compose_mail(message: dict, body: Body) -> Mail:
    if not message["recipient"]:
        raise ValueError("member has no address")
    fire_at = datetime.fromtimestamp(message["fire_us"] // 1_000_000, UTC)
    # Use a deterministic Message-ID so receivers can deduplicate messages resent by a task retry.
    mail_uuid = uuid5(
        NAMESPACE_URL,
        f"{message['channel']}/{message['fire_us']}/{message['member_id']}",
    )
    return Mail(
        message["sender"],
        message["recipient"],
        message["subject"],
        fire_at,
        f"<{mail_uuid}@zonecast>",
        body,
    )
