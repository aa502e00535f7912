"""Streaming jobs that update forecasts from responses or edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.times import utc_date
from zonecast.jobs.edits import write_edits
from zonecast.jobs.refresh import apply_observations
from zonecast.operators.changes import get_latest_edits
from zonecast.operators.forecasts import get_latest_observations
from zonecast.operators.observations import to_observations, parse_response_bodies
from zonecast.relational.keyed import upsert
from zonecast.relational.partitions import (
    Partitions,
    id_block_partition,
    collect_partitions,
)
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.sizes import is_broadcastable
from zonecast.sources.tables import (
    FORECAST_EDITS,
    FORECASTS,
    ZONE_DAY_KEYS,
    ZONES,
    Table,
)
from zonecast.sources.warehouse import Run, Snapshot, Warehouse
from zonecast.streaming.batches import start_foreach_batch, append_unseen_rows

# All responses and edits processed so far, deduplicated.
OBSERVATIONS = Table(
    "observations",
    "seq bigint, zone_id bigint, run_at timestamp, forecast_date date, conditions string, "
    "temp_c int, error string, error_kind string",
    partition_by="forecast_date",
)
PROCESSED_EDITS = Table(
    "taken_edits", f"{FORECAST_EDITS.schema}, day date", partition_by="day"
)
# The latest accepted edit per row. Both tables keep tombstones so that a late edit cannot restore a deleted row.
LAST_EDITS = Table(
    "last_edits",
    "forecast_id bigint, last_seq bigint, id_block int",
    key=FORECASTS.key,
    partition_by="id_block",
)
REPLICA = Table(
    "forecast_replica",
    f"{FORECASTS.schema}, last_seq bigint, is_delete boolean, id_block int",
    key=FORECASTS.key,
    partition_by="id_block",
)


def refresh_stream(
    warehouse: Warehouse, responses: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert incoming responses, log failures and inserts, and emit a change record and notification per write."""

    def process_batch(run: Run, batch: DataFrame) -> None:
        unique_responses = batch.distinct()
        zones = run.read(ZONES)
        if not is_broadcastable(zones.select("zone_id", "city")):
            # A non-broadcast join samples the responses first, so materialize them to avoid parsing twice.
            unique_responses = materialize(unique_responses)
        observations = append_unseen_rows(
            run, OBSERVATIONS, to_observations(unique_responses, zones)
        )
        days = run.new_partitions(OBSERVATIONS)
        if run.has(OBSERVATIONS):
            existing = run.read(OBSERVATIONS, collect_partitions(days, "forecast_date"))
            observations = materialize(
                _override_late_observations(observations, existing)
            )
        apply_observations(run, observations, days=days)

    return start_foreach_batch(
        parse_response_bodies(responses), warehouse, "refresh", process_batch, every
    )


def _override_late_observations(
    observations: DataFrame, existing: DataFrame
) -> DataFrame:
    """Replace a late observation's values with those of the higher stored `seq`, so its write changes no values."""
    latest = get_latest_observations(existing).selectExpr(
        *ZONE_DAY_KEYS, "struct(seq, conditions, temp_c) AS winner"
    )
    overrides = {
        name: F.expr(f"if(winner.seq > seq, winner.{name}, {name})")
        for name in ("conditions", "temp_c")
    }
    return (
        salted_join(observations, latest, ZONE_DAY_KEYS, "seq", "left")
        .withColumns(overrides)
        .drop("winner")
    )


def edit_stream(
    warehouse: Warehouse, edits: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Apply edits as they arrive, enforcing the table's constraints.

    An edit is quarantined as `superseded` if its row already has an accepted edit or delete with a higher `seq`.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        new_edits = append_unseen_rows(
            run, PROCESSED_EDITS, batch.distinct().withColumn("day", utc_date("run_at"))
        ).drop("day")
        id_blocks = (
            collect_partitions(new_edits, id_block_partition("forecast_id"))
            if run.has(LAST_EDITS)
            else None
        )
        last_edits = run.read(LAST_EDITS, id_blocks)
        with_last_seq = salted_join(
            new_edits, last_edits.drop("id_block"), "forecast_id", "seq", "left"
        )
        is_late = F.expr("(seq < last_seq) IS TRUE")
        superseded = with_last_seq.filter(is_late).withColumn(
            "broken_rule", F.lit("superseded")
        )
        accepted = write_edits(
            run, with_last_seq.filter(~is_late).select(new_edits.columns), superseded
        )
        latest_seqs = accepted.groupBy("forecast_id").agg(
            F.max("seq").alias("last_seq")
        )
        run.replace(
            LAST_EDITS,
            upsert(last_edits, _with_id_block(latest_seqs), LAST_EDITS.key),
            id_blocks,
        )

    return start_foreach_batch(edits, warehouse, "edits", process_batch, every)


def read_forecast_replica(snapshot: Snapshot) -> DataFrame:
    """Read the replica's non-deleted rows, falling back to the forecasts table before the first batch."""
    return (
        _read_replica_blocks(snapshot, None)
        .filter("NOT is_delete")
        .drop("is_delete", "id_block")
    )


def forecast_replica_stream(
    warehouse: Warehouse, edits: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain an unvalidated forecasts replica where the highest `seq` per row wins, regardless of arrival order.

    The replica is partitioned by id block, and each batch reads and rewrites only the blocks its edits affect.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        latest = materialize(_with_id_block(get_latest_edits(batch)))
        id_blocks = collect_partitions(latest, "id_block") if run.has(REPLICA) else None
        existing = _read_replica_blocks(run, id_blocks)
        updates = (
            latest.join(
                existing.select("forecast_id", "last_seq").filter(
                    "last_seq IS NOT NULL"
                ),
                "forecast_id",
                "left",
            )
            .filter("last_seq IS NULL OR seq > last_seq")
            .withColumn("last_seq", F.col("seq"))
        )
        run.replace(REPLICA, upsert(existing, updates, REPLICA.key), id_blocks)

    return start_foreach_batch(edits, warehouse, "replica", process_batch, every)


def _read_replica_blocks(snapshot: Snapshot, id_blocks: Partitions | None) -> DataFrame:
    if snapshot.has(REPLICA):
        return snapshot.read(REPLICA, id_blocks)
    return _with_id_block(
        snapshot.read(FORECASTS).selectExpr(
            "*", "bigint(NULL) AS last_seq", "false AS is_delete"
        )
    )


def _with_id_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id_block", id_block_partition("forecast_id"))
