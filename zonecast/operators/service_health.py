"""Weather service health metrics: failures, outages, request load and response schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.json import json_type, with_json_fields
from zonecast.functions.sketches import distinct_sketch
from zonecast.functions.times import utc_date
from zonecast.operators.observations import (
    BODY_ERRORS,
    CURRENT_PATH,
    parse_response_bodies,
)
from zonecast.relational.keyed import select_with_pushdown_barrier, scalar
from zonecast.relational.running import running_min, with_running_columns

# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
_ZONES_TRACKED = 10_000


def refresh_run_report(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Count responses by outcome, zones written and zones never requested for each run."""
    # Aggregate per zone first so that frequently polled zones do not skew the join.
    zone_counts = (
        parse_response_bodies(responses)
        .select("seq", "run_at", "zone_id", "error_kind")
        .distinct()
        .groupBy("run_at", "zone_id")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count_if(error_kind IS NULL) AS readable"),
            *(
                F.expr(f"count_if(error_kind = '{kind}') AS {kind}")
                for kind in BODY_ERRORS
            ),
        )
    )
    return (
        zone_counts.join(
            zones.selectExpr("zone_id", "true AS is_known"), "zone_id", "left"
        )
        .groupBy("run_at")
        .agg(
            F.expr("sum(total) AS n_responses"),
            F.expr("sum(if(is_known, readable, 0)) AS n_usable"),
            *(F.expr(f"sum({kind}) AS n_{kind}") for kind in BODY_ERRORS),
            F.expr("sum(if(is_known, 0, readable)) AS n_unknown_zone"),
            F.expr("count_if(is_known AND readable > 0) AS n_zones_written"),
            F.expr("count(is_known) AS n_zones_asked"),
        )
        .withColumn(
            "n_zones_skipped", scalar(zones, "count(*)") - F.col("n_zones_asked")
        )
        .drop("n_zones_asked")
    )


def zone_outages(responses: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least `min_runs` runs in which every request for a zone failed, with their recovery times.

    Failed runs are grouped into streaks by their next successful run, found with a running minimum in reverse time order.
    """
    runs = responses.groupBy("zone_id", "run_at").agg(
        F.expr("bool_and(error IS NOT NULL) AS is_down")
    )
    next_success_at = running_min(F.expr("if(is_down, NULL, run_at)"))
    return (
        with_running_columns(
            runs,
            ["zone_id"],
            [-F.unix_micros("run_at")],
            sample=responses,
            recovered_at=next_success_at,
        )
        .filter("is_down")
        .groupBy("zone_id", "recovered_at")
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count("*").alias("n_runs"),
        )
        .filter(F.col("n_runs") >= min_runs)
        .select("zone_id", "first_run_at", "last_run_at", "n_runs", "recovered_at")
    )


def response_shape_drift(responses: DataFrame) -> DataFrame:
    """Return the response count and first and last run for each field and JSON type in the current weather object."""
    parsed = with_json_fields(
        responses.filter("error IS NULL"), "body", {"current": CURRENT_PATH}
    )
    fields = F.try_variant_get("current", "$", "map<string, variant>")
    schema_json = F.to_json(
        F.transform_values(fields, lambda _, value: json_type(value))
    )
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        select_with_pushdown_barrier(parsed, ["seq", "run_at"], {"shape": schema_json})
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("n"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    )
    return (
        schema_counts.selectExpr(
            "*",
            "explode(from_json(shape, 'map<string, string>')) AS (field_name, json_type)",
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n").alias("n_responses"),
            F.min("first_run_at").alias("first_run_at"),
            F.max("last_run_at").alias("last_run_at"),
        )
    )


def approx_failing_zones(responses: DataFrame) -> DataFrame:
    """Estimate the number of distinct zones affected per day and error."""
    return (
        responses.filter("error IS NOT NULL")
        .groupBy(utc_date("run_at").alias("run_date"), "error")
        .agg(F.hll_sketch_estimate(distinct_sketch("zone_id")).alias("approx_zones"))
    )


def heavy_request_zones(responses: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find zones with an estimated `min_share` or more of a day's rows. Shuffles only one sketch per day and task."""
    top_zones = F.expr(
        f"approx_top_k(zone_id, {int(1 / min_share) + 1}, {_ZONES_TRACKED})"
    )
    return (
        responses.groupBy(utc_date("run_at").alias("run_date"))
        .agg(top_zones.alias("heaviest"), F.count("*").alias("n_day"))
        .selectExpr("run_date", "inline(heaviest) AS (zone_id, approx_rows)", "n_day")
        .filter(F.col("approx_rows") >= F.col("n_day") * min_share)
    )
