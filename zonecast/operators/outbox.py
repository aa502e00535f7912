"""Order recipients, validate their addresses and build the bulletin outbox."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import normalize_text, matches_fully
from zonecast.relational.keyed import fan_out, scalar
from zonecast.relational.numbering import nulls_last, with_row_number
from zonecast.sources.mail import ADDRESS_PATTERN

# Composite key of a mailing.
MAILING_KEYS = ["channel", "fire_at"]


@dataclass(frozen=True)
class Envelope:
    """Settings shared by all messages in a mailing. An empty `sender` falls back to `account`."""

    subject: str = "Morning bulletin"
    sender: str = ""
    account: str = "desk@bulletin.example"


def ordered_recipients(members: DataFrame, collation: str | None = None) -> DataFrame:
    """Assign each member a `send_order` by name, then ID. Invalid and duplicate addresses are retained."""
    numbered = with_row_number(
        members, [nulls_last("name", collation), "member_id"], "send_order"
    )
    return numbered.selectExpr("member_id", "send_order", "name", "email AS recipient")


def check_addresses(members: DataFrame) -> DataFrame:
    """Return the members whose address is `missing` or `malformed`.

    `n_behind` is the number of later recipients that would be skipped if the address were refused.
    """
    address = F.col("recipient")
    problem = F.when(normalize_text(address).isNull(), "missing").when(
        ~matches_fully(address, ADDRESS_PATTERN), "malformed"
    )
    n_remaining = scalar(members, "count(*)") - F.col("send_order")
    return (
        ordered_recipients(members)
        .select(
            "member_id",
            "send_order",
            "recipient",
            problem.alias("problem"),
            n_remaining.alias("n_behind"),
        )
        .filter("problem IS NOT NULL")
    )


def build_outbox(
    mailings: DataFrame, recipients: DataFrame, envelope: Envelope
) -> DataFrame:
    """Build one message per mailing and recipient. Mailings should reference their body rather than embed it."""
    return fan_out(mailings, recipients, "member_id").withColumns(
        {
            "sender": F.lit(envelope.sender or envelope.account),
            "subject": F.lit(envelope.subject),
        }
    )
