"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from inspect import signature
from pathlib import Path
from signal import SIGINT, SIGTERM, signal

from pyspark.sql import DataFrame

from zonecast.functions.html import Template
from zonecast.jobs import backlog, delivery, loading, maintenance, publishing
from zonecast.jobs.mailing import MailSettings, mail_bulletin
from zonecast.jobs.refresh import run_daily_refresh
from zonecast.operators.debounce import debounce
from zonecast.operators.notifications import filter_by_channel
from zonecast.operators.outbox import Envelope
from zonecast.plans.catalog import QUERIES
from zonecast.session import build_session
from zonecast.sources import outputs, tables
from zonecast.sources.mail import SmtpTransport
from zonecast.sources.tables import (
    FORECAST_EDITS,
    IMPORT_LINES,
    NOTIFICATIONS,
    RECEIPTS,
    RESPONSES,
)
from zonecast.sources.warehouse import Warehouse
from zonecast.sources.weather_service import WeatherService
from zonecast.streaming import forecasts, listener, service

# Read from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "ZONECAST_SMTP_PASSWORD"

_EDITABLE_TABLES = {table.name: table for table in tables.SEED_TABLES}
# Tables that accumulate small files on every run, mapped to their lookup column.
_COMPACTION_SORT_COLUMNS = {
    outputs.LOG: "log_id",
    outputs.FORECAST_CHANGES: "forecast_id",
    outputs.MAILINGS: "fire_at",
    outputs.WITHDRAWN_MAILINGS: "fire_at",
    forecasts.OBSERVATIONS: "seq",
    forecasts.PROCESSED_EDITS: "seq",
    listener.ARRIVALS: "seq",
}


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch the weather for every zone and store the day's forecasts. Schedule this daily."""
    if args.service_url:
        source = WeatherService(base_url=args.service_url)
    else:
        source = warehouse.inputs.read(RESPONSES)
    report = run_daily_refresh(
        warehouse, args.date, source, datetime.now(UTC).time(), args.only_missing
    )
    _show_counts(report, "action", "error_kind")


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest the responses that have landed since the last run."""
    forecasts.refresh_stream(
        warehouse, warehouse.inputs.stream(RESPONSES), args.every
    ).awaitTermination()


def edit(warehouse: Warehouse, args: Namespace) -> None:
    """Apply the forecast edits that have landed since the last run."""
    forecasts.edit_stream(
        warehouse, warehouse.inputs.stream(FORECAST_EDITS), args.every
    ).awaitTermination()


def replay(warehouse: Warehouse, args: Namespace) -> None:
    """Replay all landed responses and issue the mailings they would have triggered at the time."""
    backlog.replay_backlog(
        warehouse, warehouse.inputs.read(RESPONSES), _build_mail_settings(args)
    )


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Load the raw import lines into their tables and quarantine those that fail validation."""
    lines = warehouse.inputs.read(IMPORT_LINES)
    now = datetime.now(UTC)
    _show_counts(loading.load_seed_tables(warehouse, lines), "dest", "status")
    _show_counts(loading.import_forecasts(warehouse, lines, now), "dest", "status")
    _show_counts(loading.import_log_lines(warehouse, lines, now), "dest", "status")


def update(warehouse: Warehouse, args: Namespace) -> None:
    """Update zones, descriptions or members from the rows of a SELECT, matching on id."""
    _show_counts(
        maintenance.update_rows(
            warehouse, _EDITABLE_TABLES[args.table], _run_select(warehouse, args)
        ),
        "status",
    )


def delete(warehouse: Warehouse, args: Namespace) -> None:
    """Delete the zones, descriptions or members whose ids a SELECT returns. Referenced zones are kept."""
    _show_counts(
        maintenance.delete_rows(
            warehouse, _EDITABLE_TABLES[args.table], _run_select(warehouse, args)
        ),
        "status",
    )


def upkeep(warehouse: Warehouse, args: Namespace) -> None:
    """Apply the input folder's updates and deletes to zones, descriptions and members, in order."""
    edit_counts = maintenance.apply_maintenance_edits(
        warehouse, warehouse.inputs.read(tables.UPKEEP_EDITS)
    )
    edit_counts.groupBy("table_name").sum("n_applied", "n_refused").show()


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge duplicate zones, along with their forecasts and descriptions."""
    _show_counts(
        maintenance.merge_duplicate_zones(warehouse, datetime.now(UTC)),
        "table_name",
        "action",
    )


def bulletin(warehouse: Warehouse, args: Namespace) -> int:
    """Write a day's HTML bulletin. Fails if a null value makes the document null."""
    result = publishing.publish_daily_bulletin(
        warehouse.snapshot(),
        args.date,
        args.folder,
        _build_template(args),
        args.collation,
    )
    return int(result.is_null)


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Write the bulletin for every stored date."""
    publishing.bulletin_archive(
        warehouse.snapshot(), args.folder, _build_template(args), args.collation
    )


def mail(warehouse: Warehouse, args: Namespace) -> None:
    """Queue today's bulletin in the outbox immediately, without waiting for a change."""
    mail_bulletin(warehouse, datetime.now(UTC), _build_mail_settings(args))
    _build_sender(warehouse, args)()


def dispatch(warehouse: Warehouse, args: Namespace) -> None:
    """Mail a bulletin for each burst of notifications published since the last run, then exit."""
    notifications = (warehouse.inputs if args.landed else warehouse).stream(
        NOTIFICATIONS
    )
    listener.dispatch_stream(warehouse, notifications, _build_mail_settings(args))
    _build_sender(warehouse, args)()


def listen(warehouse: Warehouse, args: Namespace) -> None:
    """Consume notifications continuously and mail a bulletin after each debounced burst."""
    send_outbox = _build_sender(warehouse, args)
    # A previous listener run may have left unsent mail in the outbox.
    send_outbox()
    landed_notifications = (
        warehouse.inputs.stream(NOTIFICATIONS) if args.landed else None
    )
    with _graceful_shutdown() as should_continue:
        listener.listen(
            warehouse,
            _build_mail_settings(args),
            landed_notifications,
            should_continue,
            after_firing=send_outbox,
        )


def serve(warehouse: Warehouse, args: Namespace) -> None:
    """Run the response stream, edit stream and notification listener in one process."""
    input_streams = [
        warehouse.inputs.stream(table) for table in (RESPONSES, FORECAST_EDITS)
    ]
    with _graceful_shutdown() as should_continue:
        service.serve(
            warehouse,
            *input_streams,
            _build_mail_settings(args),
            args.every,
            should_continue,
            _build_sender(warehouse, args),
        )


def deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Send the pending messages in the outbox."""
    if not args.smtp_host:
        raise SystemExit("deliver needs --smtp-host")
    _build_sender(warehouse, args)()


def settle(warehouse: Warehouse, args: Namespace) -> None:
    """Finalize and log mailings using the receipts landed by an external mailer."""
    _show_counts(
        delivery.settle_mailings(warehouse, warehouse.inputs.read(RECEIPTS)), "status"
    )


def reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile the deliveries expected from landed notifications against an external mailer's receipts and the log."""
    bursts = debounce(filter_by_channel(warehouse.inputs.read(NOTIFICATIONS)))
    receipts = filter_by_channel(warehouse.inputs.read(tables.BURST_RECEIPTS))
    _show_counts(delivery.reconcile_deliveries(warehouse, bursts, receipts), "verdict")


def dump(warehouse: Warehouse, args: Namespace) -> None:
    """Dump the five stored tables as CSV."""
    loading.dump_tables(warehouse, args.folder)


def restore(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the five stored tables from CSV dumps and quarantine rows with null or duplicate ids."""
    _show_counts(
        loading.restore_tables(warehouse, args.folder), "table_name", "problem"
    )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the tables that accumulate small files."""
    maintenance.compact(warehouse, _COMPACTION_SORT_COLUMNS)


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query over the input folder."""
    query_fn = QUERIES[args.name]
    available_kwargs = {
        "run_date": args.date,
        "report_date": args.date,
        "warehouse": warehouse if args.resume else None,
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in signature(query_fn).parameters
    }
    _write_or_show(
        query_fn(warehouse.spark, warehouse.inputs.path, **query_kwargs), args
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SELECT against the current warehouse snapshot."""
    _write_or_show(_run_select(warehouse, args), args)


@contextmanager
def _graceful_shutdown() -> Iterator[Callable[[], bool]]:
    """Yield a callable that returns False after SIGINT or SIGTERM, so the caller can finish pending mail and exit."""
    received_signals = []
    previous_handlers = {
        signum: signal(signum, lambda *_: received_signals.append(True))
        for signum in (SIGINT, SIGTERM)
    }
    try:
        yield lambda: not received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal(signum, handler)


def _run_select(warehouse: Warehouse, args: Namespace) -> DataFrame:
    snapshot = warehouse.snapshot()
    for table in (*tables.STORED_TABLES, NOTIFICATIONS, *outputs.PUBLISHED_TABLES):
        snapshot.read(table).createOrReplaceTempView(table.name)
    return warehouse.spark.sql(args.select)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show()


def _build_template(args: Namespace) -> Template:
    markup = (
        json.loads(args.template.read_text(encoding="utf-8")) if args.template else {}
    )
    return Template(**markup, escape=args.safe, blank_nulls=args.safe)


def _build_mail_settings(args: Namespace) -> MailSettings:
    envelope = Envelope(args.subject, args.sender, args.account)
    return MailSettings(
        args.channel, args.quiet, envelope, _build_template(args), args.collation
    )


def _build_sender(warehouse: Warehouse, args: Namespace) -> Callable[[], None]:
    """Return a callable that sends the outbox. Without an SMTP host it is a no-op, leaving delivery to an external mailer."""
    if not args.smtp_host:
        return lambda: None
    transport = SmtpTransport(
        args.smtp_host,
        args.account,
        os.environ.get(PASSWORD_ENV_VAR, ""),
        args.smtp_port,
    )
    delivery_settings = delivery.Sending(args.connections)
    return lambda: delivery.deliver_outbox(warehouse, transport, delivery_settings)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_option_parser(*flags: str, **kwargs: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _build_parser() -> ArgumentParser:
    date_arg = _build_option_parser(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today in UTC",
    )
    interval_arg = _build_option_parser(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and look for files this often",
    )
    folder_arg = _build_option_parser("folder")
    output_arg = _build_option_parser(
        "--out",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its first rows",
    )
    select_arg = _build_option_parser("select", help="a SELECT statement in Spark SQL")
    table_arg = _build_option_parser("table", choices=_EDITABLE_TABLES)
    landed_arg = _build_option_parser(
        "--landed",
        action="store_true",
        help="follow the input folder's notifications; a warehouse keeps to one source",
    )
    render_args = [
        _build_option_parser(
            "--safe", action="store_true", help="escape values, and leave nulls blank"
        ),
        _build_option_parser(
            "--template",
            type=Path,
            metavar="FILE",
            help="JSON with your own header, section and footer",
        ),
        _build_option_parser(
            "--collation",
            help="how labels and names sort, such as UNICODE or de; default: by code points",
        ),
    ]
    smtp_args = [
        _build_option_parser(
            "--account",
            default=Envelope.account,
            help=f"the mail login; its password is ${PASSWORD_ENV_VAR}",
        ),
        _build_option_parser(
            "--smtp-host",
            help="the mail server; without one, messages stay in the outbox",
        ),
        _build_option_parser("--smtp-port", type=int, default=SmtpTransport.port),
        _build_option_parser(
            "--connections",
            type=int,
            default=delivery.Sending.connections,
            help="how many per mailing at once",
        ),
    ]
    mailing_args = [
        *render_args,
        _build_option_parser("--channel", default=MailSettings.channel),
        _build_option_parser(
            "--quiet",
            type=_seconds,
            default=MailSettings.quiet,
            metavar="SECONDS",
            help="silence before mailing",
        ),
        _build_option_parser("--subject", default=Envelope.subject),
        _build_option_parser(
            "--sender", default=Envelope.sender, help="default: the account"
        ),
    ]
    commands = {
        refresh: [
            date_arg,
            _build_option_parser(
                "--service-url",
                help="the weather service's base URL; default: use the landed responses",
            ),
            _build_option_parser(
                "--only-missing",
                action="store_true",
                help="skip the zones that have the day's forecast",
            ),
        ],
        ingest: [interval_arg],
        edit: [interval_arg],
        replay: [*mailing_args, smtp_args[0]],
        load: [],
        update: [table_arg, select_arg],
        delete: [table_arg, select_arg],
        upkeep: [],
        merge: [],
        bulletin: [folder_arg, date_arg, *render_args],
        archive: [folder_arg, *render_args],
        mail: [*mailing_args, *smtp_args],
        dispatch: [landed_arg, *mailing_args, *smtp_args],
        listen: [landed_arg, *mailing_args, *smtp_args],
        serve: [interval_arg, *mailing_args, *smtp_args],
        deliver: smtp_args,
        settle: [],
        reconcile: [],
        dump: [folder_arg],
        restore: [folder_arg],
        compact: [],
        query: [
            _build_option_parser(
                "name",
                choices=sorted(QUERIES),
                metavar="name",
                help="one of %(choices)s",
            ),
            _build_option_parser(
                "--resume",
                action="store_true",
                help="run a stream on the warehouse, from where it last stopped",
            ),
            date_arg,
            output_arg,
        ],
        sql: [select_arg, output_arg],
    }
    parser = ArgumentParser(
        prog="zonecast",
        description="Weather ingestion and bulletin mailing on Apache Spark.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables that jobs write"
    )
    parser.add_argument(
        "--inputs", help="the folder of landed feeds, and of the tables to start from"
    )
    parser.add_argument("--master", help="default: the one given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, parent_parsers in commands.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__,
            parents=parent_parsers,
            help=help_text,
            description=help_text,
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return (
        args.command(
            Warehouse(build_session(args.master), args.warehouse, args.inputs), args
        )
        or 0
    )
