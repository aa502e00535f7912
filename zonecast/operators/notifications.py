"""Announcing changes as JSON on a channel, and reading such announcements."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.json import strict_cast, with_json_fields
from zonecast.functions.times import to_utc_ntz
from zonecast.relational.keyed import select_with_pushdown_barrier
from zonecast.sources.tables import FORECASTS

MAIL_CHANNEL = "bulletin_mail"

# The keys of a payload, and their types.
PAYLOAD_TYPES = {
    "op": "string",
    "table_name": "string",
    "zone_id": "bigint",
    "forecast_id": "bigint",
    "forecast_date": "date",
    "recorded_at": "timestamp",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}


def encode_notifications(changes: DataFrame, channel: str = MAIL_CHANNEL) -> DataFrame:
    """One notification per change; identical ones of one transaction collapse into the lowest `seq`.

    Zone and date each fall back on the old value, so that a delete still says what it concerned.
    """
    announced = changes.groupBy(
        F.col("run_at").alias("ts"),
        "op",
        "forecast_id",
        F.coalesce("new_zone_id", "old_zone_id").alias("zone_id"),
        F.coalesce("new_forecast_date", "old_forecast_date").alias("forecast_date"),
    ).agg(F.min("seq").alias("seq"))
    return announced.withColumns(
        {"table_name": F.lit(FORECASTS.name), "recorded_at": to_utc_ntz("ts")}
    ).select(
        "seq",
        F.lit(channel).alias("channel"),
        "ts",
        "op",
        "forecast_id",
        "zone_id",
        "forecast_date",
        F.to_json(F.struct(*PAYLOAD_TYPES), _JSON_OPTIONS).alias("payload"),
    )


def filter_by_channel(
    notifications: DataFrame, channel: str = MAIL_CHANNEL
) -> DataFrame:
    """The notifications of one channel. Names are case-sensitive."""
    return notifications.filter(F.col("channel") == channel)


def decode_notifications(
    notifications: DataFrame, fields: Iterable[str] = PAYLOAD_TYPES
) -> DataFrame:
    """Replace each payload by its `status` and the wanted `fields`, row by row, in a batch or a stream.

    Nothing is dropped: the status is `empty`, `raw` (not JSON; kept as `raw_payload`) or `ok`, and a
    field that is absent or of the wrong form is null on its own.
    """
    parsed = with_json_fields(notifications, "payload", {name: name for name in fields})
    status = F.expr(
        "CASE WHEN is_json THEN 'ok' WHEN payload <> '' THEN 'raw' ELSE 'empty' END"
    )
    values = {name: strict_cast(name, PAYLOAD_TYPES[name]) for name in fields}
    raw_payload = F.when(status == "raw", F.col("payload"))
    return select_with_pushdown_barrier(
        parsed,
        ["seq", "channel", "ts"],
        {"status": status, **values, "raw_payload": raw_payload},
    )


def extract_payload_fields(notifications: DataFrame, *fields: str) -> DataFrame:
    """Each notification once, with some fields in place of its payload, which is thus never shuffled."""
    return (
        decode_notifications(notifications, fields)
        .select("seq", "channel", "ts", *fields)
        .distinct()
    )
