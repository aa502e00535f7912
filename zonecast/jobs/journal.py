"""Shared helpers for writing change records, log entries and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.operators.logs import insert_audit
from zonecast.operators.notifications import encode_notifications
from zonecast.relational.keyed import union_all
from zonecast.relational.numbering import assign_ids
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import FORECAST_CHANGES, LOG
from zonecast.sources.tables import NOTIFICATIONS
from zonecast.sources.warehouse import Run


def append_log(run: Run, *entries: DataFrame) -> None:
    """Append entries to the log, assigning ids in timestamp order above all existing ids."""
    lines = union_all(
        entry.select("seq", "kind", "message", "logged_at") for entry in entries
    )
    run.append(LOG, assign_ids(lines, ["logged_at", "seq"], "log_id", run.last_id(LOG)))


def announce(run: Run, changes: DataFrame) -> None:
    """Publish notifications for the changes.

    Notifications get a new `seq` because listeners deduplicate on it, and sequence numbers from
    different feeds may collide.
    """
    without_weather = changes.drop(
        "old_conditions", "old_temp_c", "new_conditions", "new_temp_c"
    )
    renumbered = assign_ids(without_weather, ["seq"], "seq", run.last_id(NOTIFICATIONS))
    run.append(NOTIFICATIONS, encode_notifications(renumbered))


def record_changes(run: Run, changes: DataFrame, *extra_log_entries: DataFrame) -> None:
    """Record forecast changes, publish their notifications, and log the inserts along with `extra_log_entries`."""
    recorded = run.record(FORECAST_CHANGES, changes)
    run_in_parallel(
        run.spark,
        lambda: append_log(run, insert_audit(recorded), *extra_log_entries),
        lambda: announce(run, recorded),
    )
