"""Validate direct edits against the constraints of the forecasts table.

Length and zone checks apply to each edit independently. The unique constraint on zone and day is order-dependent:
whether a (zone, day) key, or *slot*, is free depends on every earlier edit and on whether it was rejected.
To check it, edits are reduced to *moves*: a row claims a slot or, if the slot is null, releases its current one.

1. A claim is rejected if the slot's existing rows are never edited, and accepted if no other row ever
   claims the slot. Plain joins resolve both cases, which cover nearly all claims.
2. While many moves remain, parallel passes resolve all claims within the hold interval of a slot's
   initial holders. This handles hot slots and frequently edited rows in bulk.
3. The remaining moves form connected components (`chain`), replayed in parallel, each in `seq` order.
   Large components are split into bounded batches, with a state table tracking slot holders between batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.rules import exceeds_length_limit, with_zone_check
from zonecast.relational.components import connected_components
from zonecast.relational.keyed import (
    semi_join,
    latest_per_key,
    union_all,
    upsert,
    filter_to_range,
)
from zonecast.relational.numbering import with_row_number
from zonecast.relational.running import running_min, running_lag, with_running_columns
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize, materialize_by_partition
from zonecast.sources.tables import FORECASTS, ZONE_DAY_KEYS

# Up to this many moves, replaying in a single task is faster than distributing the work.
MOVES_PER_TASK = 500_000
# A pass has stalled if it leaves more than this fraction of the moves unresolved.
_STALL_RATIO = 0.95

# Sentinel `seq` values that sort before and after all edits. An existing row is a claim that precedes every edit.
_STORED_SEQ = -(2**63)
_MAX_SEQ = 2**63 - 1

_MOVE_COLUMNS = ["seq", "forecast_id", "slot"]
_SLOT_KEY_EXPR = "concat(zone_id, '/', unix_date(forecast_date))"


def validate_edits(
    forecasts: DataFrame,
    edits: DataFrame,
    zones: DataFrame,
    moves_per_task: int = MOVES_PER_TASK,
) -> DataFrame:
    """Deduplicate edits and add `broken_rule`: `too_long`, `unknown_zone`, `zone_day_taken` or null."""
    broken_rule = (
        F.when(F.col("is_delete"), None)
        .when(exceeds_length_limit(FORECASTS), "too_long")
        .when(F.col("zone_is_unknown"), "unknown_zone")
    )
    checked = with_zone_check(edits.distinct(), zones, "seq", sample=edits)
    checked = materialize(
        checked.select(*edits.columns, broken_rule.alias("broken_rule"))
    )
    moves = _build_moves(forecasts, checked.filter("broken_rule IS NULL"))
    unresolved = moves.filter("never_free IS NULL").drop("never_free")
    rejected = (
        moves.filter("never_free")
        .select("seq")
        .union(_find_rejected_moves(unresolved, moves_per_task))
    )
    return checked.join(
        rejected.selectExpr("seq", "'zone_day_taken' AS conflict"), "seq", "left"
    ).selectExpr(*edits.columns, "coalesce(broken_rule, conflict) AS broken_rule")


def validate_inserts(
    forecasts: DataFrame, rows: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add `broken_rule` to new rows: `unknown_zone`, `zone_day_taken` or null.

    Inserts never release a slot, so it belongs to its existing row, if any, or to the insert with the lowest `seq`.
    """
    claims = union_all([rows, forecasts.withColumn("seq", F.lit(_STORED_SEQ))])
    first_claims = claims.groupBy(ZONE_DAY_KEYS).agg(F.min("seq").alias("first_seq"))
    checked = salted_join(
        with_zone_check(rows, zones, "seq"),
        first_claims,
        ZONE_DAY_KEYS,
        "seq",
        "left",
        sample=rows,
    )
    broken_rule = "CASE WHEN zone_is_unknown THEN 'unknown_zone' WHEN seq > first_seq THEN 'zone_day_taken' END"
    return checked.select(*rows.columns, F.expr(broken_rule).alias("broken_rule"))


def _build_moves(forecasts: DataFrame, edits: DataFrame) -> DataFrame:
    """Convert edits to moves, flag those targeting `never_free` slots, and add the other target slots' existing rows."""
    matched = semi_join(
        filter_to_range(forecasts, edits, "forecast_date"),
        edits.filter("NOT is_delete"),
        ZONE_DAY_KEYS,
    )
    edited_ids = edits.selectExpr("forecast_id", "forecast_id AS edited_id").distinct()
    # One representative is enough for all of a slot's unedited rows.
    holders = materialize(
        matched.join(edited_ids, "forecast_id", "left")
        .groupBy(F.expr(f"{_SLOT_KEY_EXPR} AS slot"), "edited_id")
        .agg(F.min("forecast_id").alias("forecast_id"))
    )
    blocked_slots = (
        holders.groupBy("slot")
        .agg(F.expr("count(edited_id) = 0 AS never_free"))
        .filter("never_free")
    )
    moves = edits.selectExpr(
        "seq", "forecast_id", f"if(is_delete, NULL, {_SLOT_KEY_EXPR}) AS slot"
    )
    existing_claims = holders.join(blocked_slots, "slot", "left_anti").selectExpr(
        f"{_STORED_SEQ} AS seq", "forecast_id", "slot"
    )
    return materialize(
        union_all(
            [salted_join(moves, blocked_slots, "slot", "seq", "left"), existing_claims]
        )
    )


def _find_rejected_moves(moves: DataFrame, moves_per_task: int) -> DataFrame:
    """Return the `seq` of every move whose target slot is held by another row."""
    if moves.count() <= moves_per_task:
        return _replay_components(moves.selectExpr("*", "0L AS chain"))
    rejected = []
    moves = _filter_contested_moves(moves)
    n_moves, n_stalled = moves.count(), 0
    # A change of slot holder stalls a pass or two. Allow more stalled passes when more moves remain to replay.
    while (
        n_moves > moves_per_task
        and n_stalled <= (n_moves // moves_per_task).bit_length()
    ):
        evaluated = _resolve_initial_conflicts(moves)
        rejected.append(evaluated.filter("verdict = 'refused'").select("seq"))
        moves = _filter_contested_moves(
            evaluated.filter("verdict IS NULL").drop("verdict")
        )
        n_moves, n_before = moves.count(), n_moves
        n_stalled = n_stalled + 1 if n_moves > _STALL_RATIO * n_before else 0
    if n_moves <= moves_per_task:
        return union_all(
            [*rejected, _replay_components(moves.selectExpr("*", "0L AS chain"))]
        )
    return union_all(
        [
            *rejected,
            *_replay_in_batches(_with_component(moves, moves_per_task), moves_per_task),
        ]
    )


def _replay_components(moves: DataFrame) -> DataFrame:
    return (
        moves.repartition("chain")
        .sortWithinPartitions("chain", "seq")
        .mapInArrow(_replay, "seq bigint")
    )


def _replay_in_batches(moves: DataFrame, moves_per_task: int) -> Iterator[DataFrame]:
    """Replay all components in successive bounded batches, yielding each batch's rejected `seq` values."""
    moves = materialize(moves.select("chain", *_MOVE_COLUMNS))
    holders = moves.filter(f"seq = {_STORED_SEQ} AND slot IS NOT NULL")
    numbered = with_row_number(
        moves.filter(f"seq > {_STORED_SEQ}"), ["seq"], "place", by=["chain"]
    )
    # Each move needs at most two state rows: its own, and one representing its slot's holders outside the batch.
    batch_no = F.expr(f"(place - 1) div {max(moves_per_task // 3, 1)}")
    for batch in materialize_by_partition(
        numbered.withColumn("step", batch_no).drop("place"), "step"
    ):
        unmoved_holders = (
            semi_join(holders, batch, ["slot"])
            .join(batch, "forecast_id", "left_anti")
            .dropDuplicates(["slot"])
        )
        rejected = materialize(
            _replay_components(
                union_all(
                    [batch, semi_join(holders, batch, ["forecast_id"]), unmoved_holders]
                )
            )
        )
        yield rejected
        holder_updates = latest_per_key(
            batch.join(rejected, "seq", "left_anti"), ["forecast_id"], "seq"
        ).withColumn("seq", F.lit(_STORED_SEQ))
        holders = materialize(
            upsert(holders, holder_updates, ["forecast_id"], deleted=F.isnull("slot"))
        )


def _filter_contested_moves(moves: DataFrame) -> DataFrame:
    """Keep moves into or out of a contested slot, adding the row's previous slot as `slot_before`.

    A claim on an uncontested slot is treated as a release, and consecutive releases are collapsed into one.
    """
    claims = moves.filter("slot IS NOT NULL")
    slots = claims.groupBy("slot").agg(
        F.expr("min(forecast_id) < max(forecast_id) AS is_contested")
    )
    flagged = salted_join(moves, slots.filter("is_contested"), "slot", "seq", "left")
    flagged = flagged.selectExpr(
        "seq", "forecast_id", "if(is_contested, slot, NULL) AS slot"
    )
    transitions = with_running_columns(
        flagged, ["forecast_id"], ["seq"], sample=moves, slot_before=running_lag("slot")
    )
    return materialize(
        transitions.filter("slot IS NOT NULL OR slot_before IS NOT NULL")
    )


def _with_hold_interval(moves: DataFrame) -> DataFrame:
    """Add `until`, the `seq` of the row's next attempted slot change, and `surely_leaves`, true if it cannot fail."""
    transition = F.expr(
        "if(slot <=> slot_before, NULL, struct(seq, slot IS NULL AS is_sure))"
    )
    with_next_transition = with_running_columns(
        moves,
        ["forecast_id"],
        [F.bitwise_not("seq")],
        turn=running_min(transition, inclusive=False),
    )
    until_expr = f"coalesce(turn.seq, {_MAX_SEQ}) AS until"
    return materialize(
        with_next_transition.selectExpr(
            *_MOVE_COLUMNS, until_expr, "turn.is_sure AS surely_leaves"
        )
    )


def _resolve_initial_conflicts(moves: DataFrame) -> DataFrame:
    """Set `verdict` for each claim made while the slot is guaranteed to be occupied by its initial holders.

    The initial holders are the slot's existing rows or, if there are none, its earliest claimant. Once an
    initial holder's interval can resolve no further claims, its claim is converted to a release, so the next
    claimant becomes the initial holder in the next pass.
    """
    hold_intervals = _with_hold_interval(moves)
    claims = hold_intervals.filter("slot IS NOT NULL")
    slots = claims.groupBy("slot").agg(
        F.expr("min(seq) AS first_seq"),
        F.expr(
            f"coalesce(max(until) FILTER (WHERE seq = {_STORED_SEQ}), min_by(until, seq)) AS taken_until"
        ),
        F.expr(f"count_if(seq = {_STORED_SEQ}) > 1 AS is_shared"),
    )
    claims = salted_join(claims, slots, "slot", "seq")
    initial_holders = claims.filter("seq = first_seq").selectExpr(
        "slot", "forecast_id", "until AS own_until"
    )
    can_release = (
        "seq = first_seq AND surely_leaves AND (until < taken_until OR NOT is_shared)"
    )
    evaluated = salted_join(
        claims,
        initial_holders,
        ["slot", "forecast_id"],
        "seq",
        "left",
        sample=hold_intervals,
    ).selectExpr(
        "seq",
        "forecast_id",
        f"if({can_release}, NULL, slot) AS slot",
        """CASE WHEN seq > first_seq AND seq < own_until THEN 'accepted'
                WHEN own_until IS NULL AND seq < taken_until THEN 'refused' END AS verdict""",
    )
    return materialize(
        union_all(
            [evaluated, hold_intervals.filter("slot IS NULL").select(_MOVE_COLUMNS)]
        )
    )


def _with_component(moves: DataFrame, links_per_task: int) -> DataFrame:
    """Add `chain`, the connected component id of rows linked by claims on the same slots."""
    claims = moves.filter("slot IS NOT NULL")
    min_id_per_slot = claims.groupBy("slot").agg(F.min("forecast_id").alias("b"))
    edges = salted_join(claims, min_id_per_slot, "slot", "seq").selectExpr(
        "forecast_id AS a", "b"
    )
    components = connected_components(edges, links_per_task).selectExpr(
        "node AS forecast_id", "component AS chain"
    )
    return salted_join(moves, components, "forecast_id", "seq")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rejected `seq` values from moves sorted by `chain` and `seq`, keeping state for one component at a time."""
    current_component = None
    slot_by_id = {}
    holder_counts = Counter()
    for batch in batches:
        rejected = []
        columns = (
            batch[name].to_pylist() for name in ("chain", "seq", "forecast_id", "slot")
        )
        for component, seq, forecast_id, slot in zip(*columns):
            if component != current_component:
                current_component = component
                slot_by_id = {}
                holder_counts = Counter()
            # Existing rows were never validated, so several of them may hold the same slot.
            if (
                slot in holder_counts
                and slot != slot_by_id.get(forecast_id)
                and seq != _STORED_SEQ
            ):
                rejected.append(seq)
                continue
            if (released_slot := slot_by_id.pop(forecast_id, None)) is not None:
                holder_counts[released_slot] -= 1
                if not holder_counts[released_slot]:
                    del holder_counts[released_slot]
            if slot is not None:
                slot_by_id[forecast_id] = slot
                holder_counts[slot] += 1
        yield pa.record_batch({"seq": pa.array(rejected, pa.int64())})
