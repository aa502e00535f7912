"""Debouncing notifications as they land, and mailing each burst once it has fallen silent.

`dispatch_stream` goes by the notifications' own times, so its mailings never depend on how the rows landed.
`listen` goes by the clock: all that it has heard since the last mailing is one burst. In both, firing is a step
of its own, because a stream only runs when rows arrive and could never fire the last burst.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.times import (
    micros_to_date,
    epoch_micros,
    timestamp_literal,
    to_micros,
    utc_date,
)
from zonecast.jobs.mailing import (
    MailSettings,
    mail_bursts,
    create_single_burst,
    withdraw_mailings,
)
from zonecast.operators.debounce import (
    QUIET_PERIOD,
    deduplicate_arrivals,
    spans_to_bursts,
    bursts_to_spans,
    aggregate_bucket_spans,
    merge_spans,
)
from zonecast.operators.notifications import filter_by_channel
from zonecast.operators.outbox import MAILING_KEYS
from zonecast.relational.partitions import collect_partitions
from zonecast.sources.tables import NOTIFICATIONS, Table
from zonecast.sources.warehouse import Run, Snapshot, Warehouse
from zonecast.streaming.batches import start_foreach_batch, append_unseen_rows

ARRIVALS = Table(
    "arrivals", "seq bigint, channel string, at_us bigint, day date", partition_by="day"
)
# A burst's `day` is null if a notification of another day could join it, so a batch reads its own days and null.
BURSTS = Table(
    "bursts",
    "channel string, fire_at timestamp, first_at timestamp, last_at timestamp, n_events bigint, day date",
    partition_by="day",
)

# How often the listener looks for new notifications and a due burst.
POLL_INTERVAL = timedelta(milliseconds=500)

Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    """The present moment."""
    return datetime.now(UTC)


def debounce_stream(
    warehouse: Warehouse,
    notifications: DataFrame,
    quiet: timedelta = QUIET_PERIOD,
    every: timedelta | None = None,
    job: str = "debounce",
) -> StreamingQuery:
    """Keep the table of bursts current, pending ones included. A notification counts at its `ts`, however late."""

    def apply(run: Run, batch: DataFrame) -> None:
        events = _append_unseen_arrivals(run, batch)
        days = collect_partitions(events, "day") | {None} if run.has(BURSTS) else None
        stored = run.read(BURSTS, days)
        merged = spans_to_bursts(
            merge_spans(
                aggregate_bucket_spans(events, quiet).unionByName(
                    bursts_to_spans(stored)
                ),
                to_micros(quiet),
            ),
            quiet,
        )
        first_day = micros_to_date(F.unix_micros("first_at") - to_micros(quiet))
        day = F.when(first_day == utc_date("fire_at"), first_day)
        bursts = run.replace(BURSTS, merged.withColumn("day", day), days)
        withdraw_mailings(run, stored.join(bursts, MAILING_KEYS, "left_anti"))

    return start_foreach_batch(
        notifications.drop("payload"), warehouse, job, apply, every
    )


def _append_unseen_arrivals(run: Run, notifications: DataFrame) -> DataFrame:
    return append_unseen_rows(
        run,
        ARRIVALS,
        deduplicate_arrivals(notifications).withColumn(
            "day", micros_to_date(F.col("at_us"))
        ),
    )


def dispatch_stream(
    warehouse: Warehouse,
    notifications: DataFrame,
    settings: MailSettings,
    clock: Clock = wall_clock,
) -> None:
    """Work off the notifications that have landed, and mail every burst whose time has come.

    A burst that is due within the quiet period is waited for once; a later one is left to a later call. If a late
    notification extends a burst that an earlier call mailed, that mailing is withdrawn in favour of the longer
    burst's. Payloads are never read, so a broken one counts like any other.
    """

    def hear_all() -> datetime:
        began = clock()
        heard = filter_by_channel(notifications, settings.channel)
        debounce_stream(
            warehouse, heard, settings.quiet, job=f"dispatch-{settings.channel}"
        ).awaitTermination()
        return began

    def due(tables: Snapshot, moment: datetime) -> DataFrame:
        return filter_by_channel(tables.read(BURSTS), settings.channel).filter(
            F.col("fire_at") <= timestamp_literal(moment)
        )

    now = hear_all()
    if (
        not due(warehouse.snapshot(), now + settings.quiet)
        .filter(F.col("fire_at") > timestamp_literal(now))
        .isEmpty()
    ):
        sleep(settings.quiet.total_seconds())
        now = hear_all()
    warehouse.run_until_committed(
        "dispatch", lambda run: mail_bursts(run, due(run, now), settings)
    )


def listen(
    warehouse: Warehouse,
    settings: MailSettings,
    landed: DataFrame | None = None,
    keep_going: Callable[[], bool] = lambda: True,
    before_firing: Callable[[], None] = lambda: None,
    after_firing: Callable[[], None] = lambda: None,
    clock: Clock = wall_clock,
) -> None:
    """Mail a bulletin whenever the notifications have been silent for the quiet period, by the clock.

    It follows what the warehouse's own writers announce, or else the stream of `landed` files. Time spent on a backlog
    is no silence: `before_firing` can let writers finish, and all that is waiting is heard before a burst fires.
    `after_firing` is the place to deliver the mail. Once `keep_going` turns false, the last burst is still mailed.
    """
    burst = _PendingBurst(settings, clock)
    with _consume_notifications(warehouse, burst, landed) as hear_all:
        while True:
            is_ending = not keep_going()
            was_due = burst.is_due(warehouse.snapshot())
            if was_due:
                before_firing()
            hear_all()
            tables = warehouse.snapshot()
            if was_due and burst.is_due(tables):
                warehouse.run_until_committed("fire_burst", burst.fire)
                after_firing()
            elif is_ending and not burst.n_events(tables):
                return
            else:
                sleep(POLL_INTERVAL.total_seconds())


class _PendingBurst:
    """What a listener has heard and not yet mailed: two numbers that the warehouse notes, so a poll runs no job."""

    def __init__(self, settings: MailSettings, clock: Clock) -> None:
        self.job = f"listen-{settings.channel}"
        self._settings = settings
        self._clock = clock

    def n_events(self, tables: Snapshot) -> int:
        return tables.noted(f"{self.job}/n_events")

    def is_due(self, tables: Snapshot) -> bool:
        return self.n_events(tables) > 0 and tables.noted(
            f"{self.job}/fire_us"
        ) <= epoch_micros(self._clock())

    def hear(self, run: Run, notifications: DataFrame) -> None:
        if n_heard := _append_unseen_arrivals(
            run, filter_by_channel(notifications, self._settings.channel)
        ).count():
            run.note(f"{self.job}/n_events", self.n_events(run) + n_heard)
            run.note(
                f"{self.job}/fire_us",
                epoch_micros(self._clock() + self._settings.quiet),
            )

    def fire(self, run: Run) -> None:
        if self.is_due(run):
            fire_at = F.timestamp_micros(F.lit(run.noted(f"{self.job}/fire_us")))
            mail_bursts(
                run,
                create_single_burst(run, self._settings, fire_at, self.n_events(run)),
                self._settings,
            )
            run.note(f"{self.job}/n_events", 0)


@contextmanager
def _consume_notifications(
    warehouse: Warehouse, burst: _PendingBurst, landed: DataFrame | None
) -> Iterator[Callable[[], None]]:
    """Give a function that returns once all waiting notifications are part of the burst."""

    def announced(tables: Snapshot) -> DataFrame | None:
        return tables.written_since(NOTIFICATIONS, tables.noted(f"{burst.job}/version"))

    def hear_announced(run: Run) -> None:
        if (news := announced(run)) is not None:
            burst.hear(run, news)
        run.note(f"{burst.job}/version", run.version)

    def poll() -> None:
        if announced(warehouse.snapshot()) is not None:
            warehouse.run_until_committed(burst.job, hear_announced)

    if landed is None:
        yield poll
        return
    query = start_foreach_batch(
        landed.drop("payload"), warehouse, burst.job, burst.hear, POLL_INTERVAL
    )
    try:
        yield query.processAllAvailable
    finally:
        query.stop()
