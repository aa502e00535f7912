"""Duplicate detection for members, weather conditions and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import normalize_text
from zonecast.relational.components import LINKS_PER_TASK, connected_components
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize


def _find_duplicates_by_key(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return rows with a duplicate key, adding the group's size as `n_sharing` and its `lowest_id`."""
    groups = df.groupBy(key).agg(
        F.count("*").alias("n_sharing"), F.min(id_column).alias("lowest_id")
    )
    return salted_join(df, groups.filter("n_sharing > 1"), key, id_column)


def duplicate_addresses(members: DataFrame) -> DataFrame:
    """Find members with duplicate emails, ignoring case and surrounding spaces. The lowest id is the survivor."""
    addresses = members.select(
        "member_id", normalize_text("email").alias("address")
    ).filter("address IS NOT NULL")
    return _find_duplicates_by_key(addresses, "address", "member_id").selectExpr(
        "member_id", "address", "n_sharing AS n_members", "lowest_id AS keep_member_id"
    )


def find_conditions_variants(forecasts: DataFrame) -> DataFrame:
    """Find conditions that differ from the most frequent `usual_spelling` only in case, accents or surrounding spaces."""
    counts = (
        forecasts.filter("trim(conditions) <> ''")
        .groupBy("conditions")
        .agg(F.count("*").alias("n_rows"))
    )
    # Collated comparisons are slow, so run them on distinct spellings rather than on every row.
    spellings = counts.withColumn(
        "phrase", F.collate(F.trim("conditions"), "UNICODE_CI_AI")
    )
    canonical = spellings.groupBy("phrase").agg(
        F.expr("min(struct(-n_rows, conditions)).conditions AS usual_spelling")
    )
    variants = spellings.join(canonical, "phrase").filter(
        "conditions <> usual_spelling"
    )
    return variants.select("conditions", "usual_spelling", "n_rows")


def duplicate_zone_groups(
    zones: DataFrame, zone_info: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Group zones that match on label and city, or on image URL, either directly or transitively.

    Each zone is linked only to the lowest zone id with the same match key, so a key shared by n zones
    produces n edges instead of one per pair.
    """
    locations = zones.select(
        "zone_id", "label", normalize_text("city").alias("city")
    ).dropna()
    images = salted_join(
        zone_info.filter("image_url <> ''"), zones, "zone_id", "info_id", "left_semi"
    )
    match_keys = locations.unionByName(images, allowMissingColumns=True)
    match_keys = materialize(
        match_keys.selectExpr(
            "zone_id", "struct(label, city, image_url) AS mark"
        ).distinct()
    )
    edges = _find_duplicates_by_key(match_keys, "mark", "zone_id").selectExpr(
        "zone_id AS a", "lowest_id AS b"
    )
    components = _find_duplicates_by_key(
        connected_components(edges, links_per_task), "component", "node"
    )
    return zones.join(components, F.expr("zone_id = node"), "left").selectExpr(
        "zone_id",
        "coalesce(lowest_id, zone_id) AS group_id",
        "coalesce(n_sharing, 1) AS group_size",
    )


def select_zone_survivors(zones: DataFrame, zone_info: DataFrame) -> DataFrame:
    """Map each zone in a duplicate group to its `survivor_id`, the lowest zone id in the group."""
    groups = duplicate_zone_groups(zones, zone_info)
    return groups.filter("group_size > 1").selectExpr(
        "zone_id", "group_id AS survivor_id"
    )


def plan_forecast_merge(forecasts: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return the forecasts affected by a zone merge, with their `survivor_id` and `action` (`deleted` or `moved`).

    The forecast with the highest id is kept per group and day. Forecasts with a null date are all kept.
    """
    group_day_keys = ["survivor_id", "forecast_date"]
    candidates = materialize(
        salted_join(forecasts, survivors, "zone_id", "forecast_id")
    )
    latest_ids = candidates.groupBy(group_day_keys).agg(
        F.max("forecast_id").alias("newest_id")
    )
    action = "CASE WHEN forecast_id < newest_id THEN 'deleted' WHEN zone_id <> survivor_id THEN 'moved' END"
    merge_plan = salted_join(
        candidates, latest_ids, group_day_keys, "forecast_id", "left"
    ).withColumn("action", F.expr(action))
    return merge_plan.filter("action IS NOT NULL").drop("newest_id")
