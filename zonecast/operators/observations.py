"""Parse raw weather service responses into observations, recording an error kind for each invalid one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.json import strict_cast, is_number, with_json_fields
from zonecast.functions.text import exceeds_length, matches_fully
from zonecast.functions.times import (
    MINUTE_MICROS,
    micros_to_date,
    parse_offset_minutes,
    utc_date,
)
from zonecast.operators.rules import with_zone_check
from zonecast.relational.keyed import select_with_pushdown_barrier, latest_per_key
from zonecast.relational.skew import salted_join
from zonecast.sources.tables import FORECASTS

# JSON paths to the current conditions, description and temperature in a response body.
CURRENT_PATH = "current_condition[0]"
DESCRIPTION_PATH = "current_condition[0].lang_pt[0].value"
TEMPERATURE_PATH = "current_condition[0].temp_C"

# Error kinds that do not depend on the zone, in order of precedence. The first match is reported.
BODY_ERRORS = ("transport", "bad_json", "missing_field", "bad_temperature", "too_long")


def _parse_temperature(col_name: str) -> Column:
    """Parse a JSON number (truncated toward zero) or integer string; null otherwise or on 32-bit overflow."""
    text = strict_cast(col_name, "string")
    return F.when(
        matches_fully(text, " *[+-]?[0-9]+ *"), F.trim(text).try_cast("int")
    ).when(is_number(col_name), F.try_variant_get(col_name, "$", "int"))


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse each `body` into `forecast_date`, `conditions`, `temp_c` and `error_kind`, row by row.

    This runs before any shuffle, so that the large bodies never cross the network. Deduplication and
    zone lookup are left to callers, which can do both on far fewer rows after aggregating.
    """
    body = F.when(F.isnull("error"), F.col("body"))
    parsed = with_json_fields(
        responses, body, {"description": DESCRIPTION_PATH, "degrees": TEMPERATURE_PATH}
    )
    typed = parsed.withColumns(
        {
            "text": strict_cast("description", "string"),
            "number": _parse_temperature("degrees"),
        }
    )
    has_description = F.isnotnull("text") | F.is_variant_null("description")
    error_kind = (
        F.when(F.isnotnull("error"), "transport")
        .when(~F.col("is_json"), "bad_json")
        .when(~has_description | F.isnull("degrees"), "missing_field")
        .when(F.isnull("number"), "bad_temperature")
        .when(exceeds_length("text", FORECASTS.limits["conditions"]), "too_long")
    )
    is_valid = F.isnull("error_kind")
    return select_with_pushdown_barrier(
        typed.withColumn("error_kind", error_kind),
        [
            "seq",
            "zone_id",
            "run_at",
            "error",
            utc_date("run_at").alias("forecast_date"),
        ],
        {
            "conditions": F.when(
                is_valid, F.substring("text", 1, FORECASTS.limits["conditions"])
            ),
            "temp_c": F.when(is_valid, F.col("number")),
            "error_kind": F.col("error_kind"),
        },
    )


def parse_observations(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one observation per `seq`. Invalid observations have an `error_kind` and null values."""
    return to_observations(
        parse_response_bodies(responses).distinct(), zones, sample=responses
    )


def to_observations(
    parsed_responses: DataFrame, zones: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Convert the output of `parse_response_bodies` to observations, marking unknown zones as failed."""
    values = {
        name: F.expr(f"if(zone_is_unknown, NULL, {name})")
        for name in ("conditions", "temp_c")
    }
    error_kind = F.expr(
        "coalesce(error_kind, if(zone_is_unknown, 'unknown_zone', NULL))"
    )
    validated = with_zone_check(parsed_responses, zones, "seq", sample).withColumns(
        {**values, "error_kind": error_kind}
    )
    return validated.select(parsed_responses.columns)


def observation_per_zone(
    responses: DataFrame, zones: DataFrame, run_at: Column
) -> DataFrame:
    """Return one observation per zone for a run, using the zone's highest-`seq` response.

    A zone without a city cannot be queried and fails as `missing_city`; one without a response fails
    as `transport`. The zone ID is used as `seq`, because a run processes zones in ID order.
    """
    latest_responses = latest_per_key(
        parse_response_bodies(responses), ["zone_id"], "seq"
    )
    error_kind = "CASE WHEN city IS NULL THEN 'missing_city' WHEN seq IS NULL THEN 'transport' ELSE error_kind END"
    return zones.join(latest_responses, "zone_id", "left").select(
        F.col("zone_id").alias("seq"),
        "zone_id",
        run_at.alias("run_at"),
        utc_date(run_at).alias("forecast_date"),
        *(
            F.expr(f"if(city IS NULL, NULL, {name}) AS {name}")
            for name in ("error", "conditions", "temp_c")
        ),
        F.expr(error_kind).alias("error_kind"),
    )


def local_day_forecasts(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the latest valid observation per zone and local date. Invalid offset labels default to UTC."""
    offsets = zones.select(
        "zone_id", parse_offset_minutes("label").alias("offset_minutes")
    )
    local_date = micros_to_date(
        F.expr(f"unix_micros(run_at) + coalesce(offset_minutes, 0) * {MINUTE_MICROS}L")
    )
    valid = (
        parse_response_bodies(responses)
        .filter("error_kind IS NULL")
        .drop("error", "error_kind", "forecast_date")
        .distinct()
    )
    localized = salted_join(
        valid, offsets, "zone_id", "seq", sample=responses
    ).withColumn("local_date", local_date)
    daily_latest = latest_per_key(
        localized, ["zone_id", "local_date"], "seq", F.count("*").alias("n_responses")
    )
    return daily_latest.select(
        "zone_id", "local_date", "offset_minutes", "conditions", "temp_c", "n_responses"
    )
