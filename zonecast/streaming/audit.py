"""Match the stream of insert notifications against the stream of audit lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.times import micros_to_date, to_micros, utc_date
from zonecast.operators.notifications import decode_notifications
from zonecast.operators.reconcile import (
    AUDIT_LOOKBACK,
    extract_audit_lines,
    match_audit_lines,
)
from zonecast.relational.keyed import semi_join, union_all
from zonecast.relational.partitions import collect_partitions
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.tables import Table
from zonecast.sources.warehouse import Run, Warehouse
from zonecast.streaming.batches import start_foreach_batch, append_unseen_rows

ANNOUNCED_INSERTS = Table(
    "announced_inserts",
    "seq bigint, zone_id bigint, at_us bigint, day date",
    partition_by="day",
)
AUDIT_LINES = Table(
    "audit_lines",
    "log_id bigint, zone_id bigint, at_us bigint, day date",
    partition_by="day",
)
AUDIT_MATCHES = Table(
    "audit_matches",
    "seq bigint, zone_id bigint, ts timestamp, n_lines bigint, first_log_id bigint, arrival_date date",
    key=("seq",),
    partition_by="arrival_date",
)


def audit_match_stream(
    warehouse: Warehouse,
    notifications: DataFrame,
    log_lines: DataFrame,
    every: timedelta | None = None,
    lookback: timedelta = AUDIT_LOOKBACK,
) -> StreamingQuery:
    """Match each insert notification to its zone's audit lines in the preceding `lookback` window.

    Inserts are written immediately, with `n_lines` 0 if unmatched, and updated when late audit lines arrive.
    A stream-stream outer join would delay unmatched inserts until the watermark passed, then drop late lines.
    """
    lookback_us = to_micros(lookback)

    def process_batch(run: Run, batch: DataFrame) -> None:
        batch = materialize(batch.withColumn("day", micros_to_date(F.col("at_us"))))
        inserts, lines = run_in_parallel(
            run.spark,
            lambda: append_unseen_rows(
                run, ANNOUNCED_INSERTS, batch.filter("seq IS NOT NULL").distinct()
            ),
            lambda: run.record(AUDIT_LINES, batch.filter("log_id IS NOT NULL")),
        )
        if run.has(AUDIT_MATCHES):
            inserts = materialize(
                inserts.unionByName(
                    _read_rows_in_time_range(
                        run, ANNOUNCED_INSERTS, lines, 0, lookback_us
                    )
                )
            )
            lines = materialize(
                lines.unionByName(
                    _read_rows_in_time_range(run, AUDIT_LINES, inserts, lookback_us, 0)
                )
            )
            run.merge(
                AUDIT_MATCHES,
                materialize(_build_audit_matches(inserts, lines, lookback)),
            )
        else:
            run.replace(AUDIT_MATCHES, _build_audit_matches(inserts, lines, lookback))

    insert_events = (
        decode_notifications(notifications, ["op", "zone_id"])
        .filter("op = 'INSERT' AND zone_id IS NOT NULL")
        .selectExpr("seq", "zone_id", "unix_micros(ts) AS at_us")
    )
    return start_foreach_batch(
        union_all([insert_events, extract_audit_lines(log_lines)]),
        warehouse,
        "audit_match",
        process_batch,
        every,
    )


def _build_audit_matches(
    inserts: DataFrame, lines: DataFrame, lookback: timedelta
) -> DataFrame:
    ts = F.timestamp_micros("at_us")
    return match_audit_lines(inserts, lines, lookback).withColumns(
        {"ts": ts, "arrival_date": utc_date(ts)}
    )


def _read_rows_in_time_range(
    run: Run, table: Table, new_rows: DataFrame, before_us: int, after_us: int
) -> DataFrame:
    """Read stored rows for the zones in `new_rows` from the day partitions overlapping any new row's time range."""
    days = F.sequence(
        micros_to_date(F.col("at_us") - before_us),
        micros_to_date(F.col("at_us") + after_us),
    )
    return semi_join(
        run.read(table, collect_partitions(new_rows, F.explode(days))),
        new_rows,
        ["zone_id"],
    )
