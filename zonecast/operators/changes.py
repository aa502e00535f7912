"""Change data capture (CDC) for the forecasts table.

Changes are derived from writes rather than snapshot diffs, because a no-op update still triggers a
notification. A change record has `seq`, `run_at`, `op` (INSERT, UPDATE or DELETE),
`forecast_id`, and the row's before and after images as `old_...` and `new_...` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.relational.keyed import semi_join, latest_per_key, union_all
from zonecast.relational.running import (
    running_max,
    running_lag,
    with_running_columns,
    total,
)
from zonecast.scratch import materialize
from zonecast.sources.tables import ZONE_DAY_KEYS

VALUE_COLUMNS = ["zone_id", "forecast_date", "conditions", "temp_c"]

_IMAGE = f"struct({', '.join(VALUE_COLUMNS)})"
_EDITED_IMAGE = f"if(is_delete, NULL, {_IMAGE})"


def _row_history(forecasts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return deduplicated edits with `old` and `new` row images. The existing row comes first, with a null `seq`."""
    existing_images = semi_join(forecasts, edits, ["forecast_id"]).selectExpr(
        "forecast_id", f"{_IMAGE} AS new"
    )
    edit_images = edits.distinct().selectExpr(
        "forecast_id", "seq", "run_at", f"{_EDITED_IMAGE} AS new"
    )
    return with_running_columns(
        union_all([edit_images, existing_images]),
        ["forecast_id"],
        ["seq"],
        sample=edits,
        old=running_lag("new"),
    )


def capture_changes(forecasts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one change record per edit, applied by id in `seq` order. Deletes of missing rows are ignored."""
    return (
        _row_history(forecasts, edits)
        .filter("seq IS NOT NULL AND (old IS NOT NULL OR new IS NOT NULL)")
        .selectExpr(
            "seq",
            "run_at",
            "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op",
            "forecast_id",
            *(
                f"{image}.{name} AS {image}_{name}"
                for image in ("old", "new")
                for name in VALUE_COLUMNS
            ),
        )
    )


def refresh_changes(targets: DataFrame, valid_observations: DataFrame) -> DataFrame:
    """Return the change records from upserting each valid observation by zone and day, in `seq` order.

    `targets` maps each zone and day to its `forecast_id` and `stored` weather, which is null for a
    new row. `unchanged` flags no-op updates, which still trigger a mailing.
    """
    history = union_all(
        [
            valid_observations.selectExpr(
                "seq", "run_at", *ZONE_DAY_KEYS, "struct(conditions, temp_c) AS new"
            ),
            targets.selectExpr(*ZONE_DAY_KEYS, "forecast_id", "stored AS new"),
        ]
    )
    return (
        with_running_columns(
            history,
            ZONE_DAY_KEYS,
            ["seq"],
            sample=valid_observations,
            old=running_lag("new"),
            forecast_id=running_max("forecast_id"),
        )
        .filter("seq IS NOT NULL")
        .transform(as_upserts)
    )


def as_upserts(writes: DataFrame) -> DataFrame:
    """Convert writes with `old` and `new` weather to INSERT or UPDATE change records. Zone and day are unchanged."""
    return writes.selectExpr(
        "seq",
        "run_at",
        "if(old IS NULL, 'INSERT', 'UPDATE') AS op",
        "forecast_id",
        *(f"if(old IS NULL, NULL, {name}) AS old_{name}" for name in ZONE_DAY_KEYS),
        *(f"{name} AS new_{name}" for name in ZONE_DAY_KEYS),
        *(
            f"{image}.{name} AS {image}_{name}"
            for image in ("old", "new")
            for name in ("conditions", "temp_c")
        ),
        "old <=> new AS unchanged",
    )


def to_insert_changes(rows: DataFrame) -> DataFrame:
    """Convert new rows, each with a `seq` and `run_at`, to INSERT change records."""
    image_exprs = [f"NULL AS old_{name}" for name in VALUE_COLUMNS] + [
        f"{name} AS new_{name}" for name in VALUE_COLUMNS
    ]
    return rows.selectExpr(
        "seq", "run_at", "'INSERT' AS op", "forecast_id", *image_exprs
    )


def to_zone_move_changes(rows: DataFrame) -> DataFrame:
    """Convert existing rows with `run_at` and `action` to changes: UPDATE if `moved` to `survivor_id`, else DELETE."""
    new_values = {name: name for name in VALUE_COLUMNS} | {"zone_id": "survivor_id"}
    return rows.selectExpr(
        "forecast_id AS seq",
        "run_at",
        "if(action = 'moved', 'UPDATE', 'DELETE') AS op",
        "forecast_id",
        *(f"{name} AS old_{name}" for name in VALUE_COLUMNS),
        *(
            f"if(action = 'moved', {value}, NULL) AS new_{name}"
            for name, value in new_values.items()
        ),
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the edit with the highest `seq` for each `forecast_id`."""
    return latest_per_key(edits, ["forecast_id"], "seq")


def net_changes(forecasts: DataFrame, edits: DataFrame) -> DataFrame:
    """Compact the edits to at most one net change per row. A DELETE carries the existing row's values."""
    latest_edits = latest_per_key(
        edits.distinct(), ["forecast_id"], "seq", F.count("*").alias("n_edits")
    )
    return (
        latest_edits.selectExpr("forecast_id", "n_edits", f"{_EDITED_IMAGE} AS new")
        .join(
            forecasts.selectExpr("forecast_id", f"{_IMAGE} AS old"),
            "forecast_id",
            "left",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "forecast_id",
            "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op",
            *(f"coalesce(new, old).{name} AS {name}" for name in VALUE_COLUMNS),
            "n_edits",
        )
    )


def forecast_versions(forecasts: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: all row versions, numbered per id, with the edits that opened and closed them.

    A pre-existing version has no opening edit, and a current version has no closing edit. No-op updates
    do not create a version.
    """
    changes = materialize(
        _row_history(forecasts, edits)
        .filter("NOT old <=> new")
        .selectExpr("forecast_id", "seq", "run_at", "new", "old IS NOT NULL AS ends")
    )
    numbered = with_running_columns(
        changes, ["forecast_id"], ["seq"], n_begun=total(F.expr("int(new IS NOT NULL)"))
    )
    # A change opens a version, closes one, or both. Start and end boundaries are paired by version number.
    boundaries = numbered.selectExpr(
        "*", "explode(array(true, false)) AS is_beginning"
    ).filter("if(is_beginning, new IS NOT NULL, ends)")
    version_no = F.expr(
        "n_begun - int(NOT is_beginning AND new IS NOT NULL) AS version_no"
    )
    edited_versions = boundaries.groupBy("forecast_id", version_no).agg(
        *(
            F.expr(f"max(new.{name}) FILTER (WHERE is_beginning) AS {name}")
            for name in VALUE_COLUMNS
        ),
        F.expr("max(seq) FILTER (WHERE is_beginning) AS from_seq"),
        F.expr("max(run_at) FILTER (WHERE is_beginning) AS valid_from"),
        F.expr("max(seq) FILTER (WHERE NOT is_beginning) AS to_seq"),
        F.expr("max(run_at) FILTER (WHERE NOT is_beginning) AS valid_to"),
    )
    unedited = forecasts.join(
        changes.filter("seq IS NULL").select("forecast_id"), "forecast_id", "left_anti"
    )
    return union_all(
        [
            edited_versions,
            unedited.selectExpr("forecast_id", "1L AS version_no", *VALUE_COLUMNS),
        ]
    )
