"""Apply direct inserts, updates and deletes to forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.jobs.journal import record_changes
from zonecast.operators.changes import capture_changes, get_latest_edits
from zonecast.operators.edits import validate_edits
from zonecast.operators.rules import truncate_to_limits
from zonecast.relational.keyed import union_all
from zonecast.scratch import materialize
from zonecast.session import run_in_parallel
from zonecast.sources.outputs import REFUSED_EDITS
from zonecast.sources.tables import FORECASTS, ZONES
from zonecast.sources.warehouse import Run, Warehouse


def apply_edits(warehouse: Warehouse, edits: DataFrame) -> None:
    """Apply edits as if sequentially in `seq` order, quarantining only those that violate a constraint."""
    with warehouse.run("apply_edits") as run:
        write_edits(run, edits)


def write_edits(run: Run, edits: DataFrame, *already_rejected: DataFrame) -> DataFrame:
    """Merge valid edits into forecasts, quarantine the rest, and record changes, audit entries and notifications.

    Returns the accepted edits. Edits in `already_rejected` are only appended to the quarantine table.
    """
    forecasts = run.read(FORECASTS)
    validated = materialize(validate_edits(forecasts, edits, run.read(ZONES)))
    accepted = truncate_to_limits(
        validated.filter("broken_rule IS NULL"), FORECASTS
    ).drop("broken_rule")
    run_in_parallel(
        run.spark,
        lambda: run.merge(
            FORECASTS,
            get_latest_edits(accepted),
            deleted=F.col("is_delete"),
            may_move=True,
        ),
        lambda: run.append(
            REFUSED_EDITS,
            union_all([validated.filter("broken_rule IS NOT NULL"), *already_rejected]),
        ),
        lambda: record_changes(run, capture_changes(forecasts, accepted)),
    )
    return accepted
