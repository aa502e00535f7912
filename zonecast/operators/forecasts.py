"""Derive views of the forecasts table and upsert observations into it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.relational.keyed import latest_per_key, scalar
from zonecast.relational.numbering import assign_ids
from zonecast.relational.skew import find_hot_keys
from zonecast.scratch import materialize
from zonecast.sources.tables import ZONE_DAY_KEYS

# Temperatures outside this range, in degrees Celsius, are treated as data errors.
PLAUSIBLE_TEMP_RANGE_C = (-90, 60)


def latest_per_zone(forecasts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest forecast (highest id) for each zone and day.

    If `as_of` is set, only that day is read, with no fallback to earlier days. Rows are partitioned
    by zone only, so downstream per-zone windows, aggregations and joins reuse the shuffle. Hot zones are
    deduplicated first to limit skew, so no task receives more than one row per day for such a zone.
    """
    keyed = _select_keyed_forecasts(
        forecasts
        if as_of is None
        else forecasts.filter(F.col("forecast_date") == as_of)
    )
    if hot_keys := find_hot_keys(keyed, ["zone_id"], F.col("forecast_id")):
        keyed = keyed.filter(~hot_keys.is_hot).unionByName(
            latest_per_key(keyed.filter(hot_keys.is_hot), ZONE_DAY_KEYS, "forecast_id")
        )
    next_date = F.lead("forecast_date").over(
        Window.partitionBy("zone_id").orderBy("forecast_date", "forecast_id")
    )
    return (
        keyed.withColumn("next_date", next_date)
        .filter("NOT next_date <=> forecast_date")
        .drop("next_date")
    )


def _select_keyed_forecasts(forecasts: DataFrame) -> DataFrame:
    keyed = forecasts.filter("zone_id IS NOT NULL AND forecast_date IS NOT NULL")
    return keyed.select(*ZONE_DAY_KEYS, "forecast_id", "conditions", "temp_c")


def get_valid_readings(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecasts, filtered to plausible temperatures. All statistics are based on these rows."""
    return latest_per_zone(forecasts).filter(
        F.col("temp_c").between(*PLAUSIBLE_TEMP_RANGE_C)
    )


def build_date_spine(forecasts: DataFrame) -> DataFrame:
    """Generate one row per `report_date` from the earliest forecast date to the latest."""
    return forecasts.selectExpr(
        "explode(sequence(min(forecast_date), max(forecast_date))) AS report_date"
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the valid observation with the highest `seq` per zone and day, with the lowest `seq` as `first_seq`."""
    valid_observations = observations.filter("error_kind IS NULL").select(
        *ZONE_DAY_KEYS, "seq", "conditions", "temp_c"
    )
    return latest_per_key(
        valid_observations, ZONE_DAY_KEYS, "seq", F.min("seq").alias("first_seq")
    )


def stale_overwrites(observations: DataFrame) -> DataFrame:
    """Find zones and days where a late-arriving observation (highest `seq`) overwrites newer, different weather."""
    fields = ["run_at", "conditions", "temp_c"]
    return (
        observations.filter("error_kind IS NULL")
        .groupBy(ZONE_DAY_KEYS)
        .agg(
            F.max(F.struct("seq", *fields)).alias("kept"),
            F.max(F.struct("run_at", "seq", "conditions", "temp_c")).alias("newest"),
        )
        .filter(
            "NOT (kept.conditions <=> newest.conditions AND kept.temp_c <=> newest.temp_c)"
        )
        .selectExpr(
            *ZONE_DAY_KEYS,
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("kept", "newest")
                for name in fields
            ),
        )
    )


def stored_weather(forecasts: DataFrame) -> DataFrame:
    """Return the upsert target for each zone and day: its `forecast_id` and its weather as the `stored` struct."""
    latest_forecasts = latest_per_key(
        _select_keyed_forecasts(forecasts), ZONE_DAY_KEYS, "forecast_id"
    )
    return latest_forecasts.selectExpr(
        *ZONE_DAY_KEYS, "forecast_id", "struct(conditions, temp_c) AS stored"
    )


def upsert_rows(forecasts: DataFrame, updates: DataFrame, last_id: int) -> DataFrame:
    """Return the forecast rows inserted or updated by upserting `updates`, which has one row per zone and day.

    Matched rows keep their id and take the new values, including nulls; their previous weather is
    returned as `stored`. Unmatched rows are assigned ids after `last_id`, in order of first arrival.
    """
    joined = materialize(updates.join(stored_weather(forecasts), ZONE_DAY_KEYS, "left"))
    inserted = assign_ids(
        joined.filter("forecast_id IS NULL"), ["first_seq"], "forecast_id", last_id
    )
    return joined.filter("forecast_id IS NOT NULL").unionByName(inserted)


def last_known_forecasts(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Forward-fill each zone's forecast until its next forecast or the table's last date, adding `age_days`."""
    next_date = F.lead("forecast_date").over(
        Window.partitionBy("zone_id").orderBy("forecast_date")
    )
    return (
        latest_per_zone(forecasts)
        .join(zones, "zone_id", "left_semi")
        .withColumn(
            "holds_until",
            F.coalesce(
                F.date_sub(next_date, 1), scalar(forecasts, "max(forecast_date)")
            ),
        )
        .withColumn(
            "age_days",
            F.expr("explode(sequence(0, datediff(holds_until, forecast_date)))"),
        )
        .selectExpr(
            "zone_id",
            "date_add(forecast_date, age_days) AS report_date",
            "forecast_id",
            "conditions",
            "temp_c",
            "age_days",
        )
    )


def forecast_gaps(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Find each zone's missing date ranges between the table's first and last dates."""
    existing_dates = (
        latest_per_zone(forecasts)
        .select(ZONE_DAY_KEYS)
        .join(zones, "zone_id", "left_semi")
    )
    # A sentinel one day after the last date closes each zone's trailing gap, even for zones with no forecasts.
    sentinel_dates = zones.select(
        "zone_id", scalar(forecasts, "max(forecast_date) + 1").alias("forecast_date")
    )
    previous_date = F.lag("forecast_date").over(
        Window.partitionBy("zone_id").orderBy("forecast_date")
    )
    return (
        existing_dates.unionByName(sentinel_dates)
        .select(
            "zone_id",
            F.coalesce(
                F.date_add(previous_date, 1), scalar(forecasts, "min(forecast_date)")
            ).alias("gap_start"),
            F.date_sub("forecast_date", 1).alias("gap_end"),
        )
        .withColumn("n_days", F.expr("datediff(gap_end, gap_start) + 1"))
        .filter("n_days > 0")
    )
