"""Definitions of the output tables that jobs write to a warehouse."""

from __future__ import annotations

from zonecast.sources.tables import (
    FORECAST_EDITS,
    IMPORT_LINES,
    LOG_LINES,
    RECEIPTS,
    RESPONSES,
    UPKEEP_EDITS,
    Table,
)

# Output schema of the log. `kind` identifies the producer and is null for pre-existing lines.
LOG = Table(LOG_LINES.name, f"{LOG_LINES.schema}, kind string", key=LOG_LINES.key)

# Raw responses from the weather service.
FETCHED_RESPONSES = Table(
    "fetched", f"{RESPONSES.schema}, url string, error_kind string"
)

# Quarantine tables for rejected records.
REFUSED_LINES = Table("refused_lines", f"{IMPORT_LINES.schema}, status string")
REFUSED_EDITS = Table("refused_edits", f"{FORECAST_EDITS.schema}, broken_rule string")
REFUSED_UPKEEP = Table("refused_upkeep", f"{UPKEEP_EDITS.schema}, broken_rule string")
REFUSED_ROWS = Table(
    "refused_rows", "table_name string, row_id bigint, problem string, row_json string"
)

# Results per row, line or zone from the latest run of each job type.
UPKEEP_REPORT = Table("upkeep_report", "row_id bigint, status string")
UPKEEP_TALLY = Table(
    "upkeep_tally",
    "table_name string, row_id bigint, n_applied bigint, n_refused bigint",
)
MERGE_REPORT = Table(
    "merge_report",
    "table_name string, row_id bigint, action string, old_zone_id bigint, survivor_id bigint",
)
DELIVERY_REPORT = Table(
    "delivery_report",
    "fire_at timestamp, n_once bigint, n_doubled bigint, n_refused bigint, n_untried bigint, n_strangers bigint, "
    "n_accepted bigint, n_errors bigint, logged_recipients bigint, verdict string",
)
UPSERT_REPORT = Table("upsert_report", "forecast_id bigint, is_new boolean")
LOAD_REPORT = Table(
    "load_report", "line_id bigint, dest string, status string, new_id bigint"
)
REFRESH_REPORT = Table(
    "refresh_report",
    "zone_id bigint, action string, error_kind string, stored_id bigint, conditions string, temp_c int",
)

FORECAST_CHANGES = Table(
    "forecast_changes",
    "seq bigint, run_at timestamp, op string, forecast_id bigint, "
    "old_zone_id bigint, old_forecast_date date, old_conditions string, old_temp_c int, "
    "new_zone_id bigint, new_forecast_date date, new_conditions string, new_temp_c int",
)
FORECAST_VERSIONS = Table(
    "forecast_versions",
    "forecast_id bigint, version_no bigint, zone_id bigint, forecast_date date, conditions string, "
    "temp_c int, from_seq bigint, valid_from timestamp, to_seq bigint, valid_to timestamp",
)

# A mailing has one message per member. Both reference the body by `body_id`; it is stored once, in fragments.
MAILINGS = Table(
    "mailings",
    "channel string, fire_at timestamp, report_date date, n_events bigint, body_id string, "
    "n_sections bigint, body_chars bigint, n_messages bigint",
)
OUTBOX = Table(
    "outbox",
    "channel string, fire_at timestamp, member_id bigint, send_order bigint, name string, "
    "recipient string, sender string, subject string, body_id string, report_date date",
    partition_by="report_date",
)
# Body fragments are ordered by `part`, then by `place`, which is increasing but not consecutive.
BODIES = Table(
    "bodies",
    "body_id string, part int, place bigint, label string, zone_id bigint, info_id bigint, html string, n_chars int",
)
# Mailings whose burst was extended by a late notification. Their messages have been removed from the outbox.
WITHDRAWN_MAILINGS = Table("withdrawn", "channel string, fire_at timestamp")
# One receipt per send attempt, and the current status of each mailing.
SEND_ATTEMPTS = Table(RECEIPTS.name, f"{RECEIPTS.schema}, send_order bigint")
MAILING_OUTCOMES = Table(
    "outcomes",
    "channel string, fire_at timestamp, status string, n_sent bigint, failed_order bigint, first_error string",
    key=("channel", "fire_at"),
)
# Members who did not receive a burst's email exactly once.
DELIVERY_FAULTS = Table(
    "delivery_faults", "fire_at timestamp, member_id bigint, fault string"
)

# Tables intended for users and downstream systems.
PUBLISHED_TABLES = (
    LOG,
    FETCHED_RESPONSES,
    REFUSED_LINES,
    REFUSED_EDITS,
    REFUSED_UPKEEP,
    REFUSED_ROWS,
    FORECAST_CHANGES,
    MAILINGS,
    OUTBOX,
    BODIES,
    WITHDRAWN_MAILINGS,
    SEND_ATTEMPTS,
    MAILING_OUTCOMES,
    DELIVERY_FAULTS,
)
