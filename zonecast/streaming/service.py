"""Live service that runs the writer streams and the listener concurrently against one warehouse."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame

from zonecast.jobs.mailing import MailSettings
from zonecast.sources.warehouse import Warehouse
from zonecast.streaming.forecasts import edit_stream, refresh_stream
from zonecast.streaming.listener import Clock, listen, wall_clock


def clock_from(start: datetime) -> Clock:
    """Return a clock that starts at the UTC time `start` and advances in real time, for replaying a past day."""
    started_at = monotonic()
    return lambda: start.replace(tzinfo=UTC) + timedelta(
        seconds=monotonic() - started_at
    )


def serve(
    warehouse: Warehouse,
    responses: DataFrame,
    edits: DataFrame,
    settings: MailSettings,
    trigger_interval: timedelta | None = None,
    keep_going: Callable[[], bool] = lambda: True,
    after_firing: Callable[[], None] = lambda: None,
    clock: Clock = wall_clock,
) -> None:
    """Apply responses and edits while the listener mails bulletins for the resulting notifications.

    A burst does not fire until all available input files are processed, however many batches that takes, and its
    bulletin shows the forecasts committed by then. With `trigger_interval` set, this runs until a writer fails or
    `keep_going` returns False. Otherwise it stops once all available input has been applied and mailed.
    """
    with ExitStack() as stack:
        writers = []
        for start_stream, source in ((refresh_stream, responses), (edit_stream, edits)):
            writers.append(start_stream(warehouse, source, trigger_interval))
            stack.callback(writers[-1].stop)

        def drain_writers() -> None:
            for writer in writers:
                writer.processAllAvailable()

        def poll_writers() -> bool:
            if not keep_going():
                drain_writers()
                for writer in writers:
                    writer.stop()
            any_active = any(writer.isActive for writer in writers)
            for writer in writers:
                if error := writer.exception():
                    raise error
            return any_active

        listen(
            warehouse, settings, None, poll_writers, drain_writers, after_firing, clock
        )
