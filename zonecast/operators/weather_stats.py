"""Weather statistics for bulletin editors. The `readings` input has one row per zone and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.sketches import approx_quantiles
from zonecast.functions.text import normalize_text


def _month_start() -> Column:
    return F.trunc("forecast_date", "month").alias("month_start")


def daily_extremes(readings: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` warmest and coldest zones. Each task shuffles only its local top rows."""
    rank_window = Window.partitionBy("forecast_date", "side").orderBy(
        F.expr("if(side = 'warmest', -temp_c, temp_c)"), "zone_id"
    )
    return (
        readings.join(zones, "zone_id")
        .withColumn("side", F.expr("explode(array('warmest', 'coldest'))"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("forecast_date", "side", "place", "zone_id", "label", "city", "temp_c")
    )


def temperature_anomalies(
    readings: DataFrame,
    lookback_days: int = 14,
    min_baseline: int = 7,
    min_degrees: int = 8,
) -> DataFrame:
    """Find readings that deviate by at least `min_degrees` from their zone's mean over the previous `lookback_days`."""
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("forecast_date"))
        .rangeBetween(-lookback_days, -1)
    )
    # Compare using integer arithmetic so that a deviation of exactly `min_degrees` is always included.
    return (
        readings.withColumns(
            {
                "n_baseline": F.count("*").over(baseline_window).cast("int"),
                "total_c": F.sum("temp_c").over(baseline_window),
            }
        )
        .filter(
            f"n_baseline >= {min_baseline} AND abs(temp_c * n_baseline - total_c) >= {min_degrees} * n_baseline"
        )
        .selectExpr(
            "zone_id",
            "forecast_date",
            "temp_c",
            "n_baseline",
            "total_c / n_baseline AS baseline_c",
            "if(temp_c * n_baseline > total_c, 'warm', 'cold') AS direction",
        )
    )


def zone_monthly_weather(readings: DataFrame) -> DataFrame:
    """Compute the min, max, mean and median temperature and the most frequent conditions per zone and month."""
    return readings.groupBy("zone_id", _month_start()).agg(
        F.count("*").cast("int").alias("n_days"),
        F.min("temp_c").alias("min_c"),
        F.max("temp_c").alias("max_c"),
        F.avg("temp_c").alias("mean_c"),
        F.median("temp_c").alias("median_c"),
        F.mode(normalize_text("conditions"), deterministic=True).alias(
            "usual_conditions"
        ),
    )


def country_weather_rollup(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up temperatures by country and month, by country, and overall.

    A zone that spans several countries counts towards each, but only once in the grand total.
    Pre-aggregating by zone leaves one row per zone in each group, which avoids a distinct count.
    """
    countries = zones.selectExpr(
        "zone_id",
        "array_remove(array_distinct(transform(split(country, '/'), name -> trim(name))), '') AS names",
    ).filter("size(names) > 0")
    zone_stats = (
        readings.select("zone_id", "temp_c", _month_start())
        .groupingSets(
            [["zone_id", "month_start"], ["zone_id"]], "zone_id", "month_start"
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("temp_c").alias("total_c"),
            F.min("temp_c").alias("min_c"),
            F.max("temp_c").alias("max_c"),
        )
    )
    level = "CASE WHEN country IS NULL THEN 'all' WHEN month_start IS NULL THEN 'country' ELSE 'country_month' END"
    return (
        zone_stats.join(countries, "zone_id")
        .withColumn(
            "country",
            F.expr(
                "explode(if(month_start IS NULL, array_append(names, NULL), names))"
            ),
        )
        .groupBy(F.expr(level).alias("level"), "country", "month_start")
        .agg(
            F.expr("count(*) AS n_zones"),
            F.expr("sum(n) AS n_readings"),
            F.expr("min(min_c) AS min_c"),
            F.expr("max(max_c) AS max_c"),
            F.expr("sum(total_c) / sum(n) AS mean_c"),
        )
    )


def approx_temperature_quantiles(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per time-zone label and month."""
    return (
        readings.join(zones.filter("label IS NOT NULL"), "zone_id")
        .groupBy("label", _month_start())
        .agg(
            F.count("*").alias("n_readings"),
            approx_quantiles("temp_c", [0.05, 0.5, 0.95]).alias("temps"),
        )
        .selectExpr(
            "* EXCEPT (temps)",
            "temps[0] AS p05_c",
            "temps[1] AS p50_c",
            "temps[2] AS p95_c",
        )
    )
