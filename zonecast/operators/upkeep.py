"""Validate updates and deletes of zones, descriptions and members as if they were applied sequentially.

Length checks are independent per edit, and a description or member is removed by its first delete. Zones are
harder: a zone is removed by the first delete at which nothing references it. That depends on which descriptions
have moved, and a move in turn depends on whether its target zone has been deleted. Each result depends only on
earlier ones, so fixed-point iteration converges to the unique solution: start with no rejected moves, then
re-evaluate all of them in parallel. The number of iterations is the length of the longest chain of cascading
rejections, and only zones without forecasts are involved.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import exceeds_length
from zonecast.operators.rules import with_zone_check
from zonecast.relational.keyed import union_all
from zonecast.relational.running import running_lag, with_running_columns, total
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize
from zonecast.sources.tables import SEED_TABLES, ZONE_INFO, ZONES, Table

# Composite key of the row that an edit targets.
TARGET_KEYS = ["dest", "row_id"]


def validate_maintenance_edits(
    edits: DataFrame,
    zones: DataFrame,
    zone_info: DataFrame,
    members: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Return the deduplicated edits that match an existing row, with `row_id` and `broken_rule` added.

    `broken_rule` is `too_long`, `unknown_zone`, `zone_in_use`, or null for an accepted edit.
    """
    row_id = F.coalesce(
        *(
            F.when(_targets_table(table), F.col(table.id_column))
            for table in SEED_TABLES
        )
    )
    keyed_edits = edits.withColumn("row_id", row_id)
    stored_keys = union_all(
        df.selectExpr(f"'{table.name}' AS dest", f"{table.id_column} AS row_id")
        for table, df in zip(SEED_TABLES, (zones, zone_info, members))
    )
    matched = salted_join(
        keyed_edits.distinct(),
        stored_keys,
        TARGET_KEYS,
        "seq",
        "left_semi",
        sample=keyed_edits,
    )
    too_long = [
        _sets_column(table, name) & exceeds_length(name, limit)
        for table in SEED_TABLES
        for name, limit in table.limits.items()
    ]
    violation = F.when(reduce(or_, too_long), "too_long").when(
        _is_zone_move() & F.col("zone_is_unknown"), "unknown_zone"
    )
    checked = materialize(
        with_zone_check(matched, zones, "seq", sample=edits).withColumn(
            "flaw", violation
        )
    )

    first_deletes = (
        checked.filter(F.col("is_delete") & ~_targets_table(ZONES))
        .groupBy(TARGET_KEYS)
        .agg(F.min("seq").alias("gone_at"))
    )
    applicable = salted_join(checked, first_deletes, TARGET_KEYS, "seq", "left").filter(
        "gone_at IS NULL OR seq <= gone_at"
    )
    zone_deletions = _find_zone_deletions(
        applicable.filter("flaw IS NULL"), zone_info, forecasts
    )
    after_zone_deletion = F.col("seq") > F.col("zone_gone_at")
    broken_rule = (
        F.when(F.isnotnull("flaw"), F.col("flaw"))
        .when(_is_zone_move() & after_zone_deletion, "unknown_zone")
        .when(
            _targets_table(ZONES) & F.expr("is_delete AND NOT seq <=> zone_gone_at"),
            "zone_in_use",
        )
    )
    return (
        salted_join(
            applicable, zone_deletions, "zone_id", "seq", "left", sample=checked
        )
        .filter(~(_targets_table(ZONES) & after_zone_deletion).eqNullSafe(True))
        .select(*keyed_edits.columns, broken_rule.alias("broken_rule"))
    )


def apply_edits(
    stored: DataFrame, accepted_edits: DataFrame, table: Table
) -> DataFrame:
    """Apply accepted edits to a table, dropping deleted rows and keeping the last value written to each column."""
    latest_values = {
        name: F.max_by(F.struct(name), F.when(_sets_column(table, name), F.col("seq")))
        for name in table.value_types
    }
    net_changes = (
        accepted_edits.filter(_targets_table(table))
        .groupBy(table.id_column)
        .agg(
            F.bool_or("is_delete").alias("is_gone"),
            *(value.alias(f"new_{name}") for name, value in latest_values.items()),
        )
    )

    def merge_column(name: str) -> Column:
        new_value = F.col(f"new_{name}.{name}")
        truncated = (
            F.substring(new_value, 1, table.limits[name])
            if name in table.limits
            else new_value
        )
        return (
            F.when(F.isnull(f"new_{name}"), F.col(name))
            .otherwise(truncated)
            .alias(name)
        )

    remaining = stored.join(net_changes, table.id_column, "left").filter(
        "is_gone IS NOT TRUE"
    )
    return remaining.select(table.id_column, *map(merge_column, table.value_types))


def _targets_table(table: Table) -> Column:
    return F.col("dest") == table.name


def _sets_column(table: Table, column: str) -> Column:
    return (
        _targets_table(table)
        & ~F.col("is_delete")
        & F.array_contains("set_columns", column)
    )


def _is_zone_move() -> Column:
    return _sets_column(ZONE_INFO, "zone_id")


def _find_zone_deletions(
    edits: DataFrame, zone_info: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each deleted zone with the `seq` of its successful delete as `zone_gone_at`."""
    deletes = edits.filter(_targets_table(ZONES) & F.col("is_delete")).select(
        "zone_id", "seq"
    )
    delete_attempts = materialize(
        salted_join(
            deletes,
            forecasts.select("zone_id").distinct(),
            "zone_id",
            "seq",
            "left_anti",
        )
    )
    # Model a deleted description as a move to a null zone, and a stored one as a move that precedes every `seq`.
    info_edits = edits.filter(
        _is_zone_move() | (_targets_table(ZONE_INFO) & F.col("is_delete"))
    )
    info_edits = info_edits.selectExpr(
        "info_id", "seq", "if(is_delete, NULL, zone_id) AS zone_id"
    )
    moves = union_all([info_edits, zone_info.select("info_id", "zone_id")])
    moves = moves.withColumn("move_id", F.xxhash64("info_id", "seq"))
    inbound_moves = salted_join(
        moves,
        delete_attempts.select("zone_id").distinct(),
        "zone_id",
        "move_id",
        "left_semi",
    )
    moves = materialize(
        salted_join(
            moves,
            inbound_moves.select("info_id").distinct(),
            "info_id",
            "move_id",
            "left_semi",
        )
    )

    rejected = moves.select("seq").limit(0)
    while True:
        deletions = materialize(
            _first_unreferenced_deletes(
                delete_attempts, moves.join(rejected, "seq", "left_anti")
            )
        )
        next_rejected = (
            salted_join(moves, deletions, "zone_id", "move_id")
            .filter("seq > zone_gone_at")
            .select("seq")
        )
        if (
            next_rejected.union(rejected)
            .groupBy("seq")
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return deletions
        rejected = next_rejected


def _first_unreferenced_deletes(
    delete_attempts: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return each zone's first delete attempt at which no description references it."""
    transitions = with_running_columns(
        moves, ["info_id"], ["seq"], zone_before=running_lag("zone_id")
    )
    ref_deltas = transitions.selectExpr(
        "seq", "stack(2, zone_id, 1, zone_before, -1) AS (zone_id, inflow)"
    )
    ref_deltas = ref_deltas.filter("zone_id IS NOT NULL")
    timeline = union_all(
        [
            ref_deltas.groupBy("zone_id", "seq").agg(F.sum("inflow").alias("inflow")),
            delete_attempts,
        ]
    )
    return (
        with_running_columns(
            timeline,
            ["zone_id"],
            ["seq"],
            sample=union_all([moves, delete_attempts]),
            n_referring=total("inflow"),
        )
        .filter("inflow IS NULL AND coalesce(n_referring, 0) = 0")
        .groupBy("zone_id")
        .agg(F.min("seq").alias("zone_gone_at"))
    )
