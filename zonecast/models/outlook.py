"""A Markov chain of weather conditions. Conditions are free text, so transitions are stored sparsely in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.text import normalize_text
from zonecast.operators.forecasts import latest_per_zone
from zonecast.relational.keyed import union_all
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize


def transition_matrix(forecasts: DataFrame) -> DataFrame:
    """Return the transition `probability` from `from_state` to `to_state`. States with no successor are absorbing."""
    next_day_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("forecast_date"))
        .rangeBetween(1, 1)
    )
    counts = materialize(
        latest_per_zone(forecasts)
        .withColumn("from_state", normalize_text("conditions"))
        .withColumn("to_state", F.first("from_state").over(next_day_window))
        .filter("from_state IS NOT NULL")
        .groupBy("from_state", "to_state")
        .agg(F.count("to_state").alias("n"))
    )
    totals = counts.groupBy("from_state").agg(F.sum("n").alias("total"))
    return (
        salted_join(_with_pair_id(counts), totals, "from_state", "pair_id")
        .filter("n > 0 OR total = 0")
        .selectExpr(
            "from_state",
            "coalesce(to_state, from_state) AS to_state",
            "coalesce(try_divide(n, total), 1D) AS probability",
        )
    )


def conditions_outlook(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Return the transition probabilities between weather conditions for 1 to `days` days ahead."""
    transitions = materialize(transition_matrix(forecasts))
    next_step = transitions.selectExpr(
        "from_state AS to_state", "to_state AS next_state", "probability AS chance"
    )
    horizons = [transitions]
    for _ in range(days - 1):
        paths = salted_join(
            _with_pair_id(horizons[-1]), next_step, "to_state", "pair_id"
        )
        grouped_paths = paths.groupBy(
            "from_state", F.col("next_state").alias("to_state")
        )
        horizons.append(
            materialize(
                grouped_paths.agg(F.expr("sum(probability * chance) AS probability"))
            )
        )
    return union_all(
        horizon.select(
            "from_state", F.lit(day).alias("days_ahead"), "to_state", "probability"
        )
        for day, horizon in enumerate(horizons, 1)
    )


def _with_pair_id(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("pair_id", F.xxhash64("from_state", "to_state"))
