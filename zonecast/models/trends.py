"""Fit a least-squares temperature trend for every zone in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_temperature_trends(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Return each zone's daily trend slope, its prediction for the day after the last reading, and its RMSE.

    Days and temperatures are integers, so the moments are computed exactly. In floating point, the residual
    of a near-perfect fit would be lost to catastrophic cancellation when subtracting two large terms.
    """
    moment_exprs = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    return (
        readings.selectExpr(
            "zone_id", "bigint(unix_date(forecast_date)) AS x", "bigint(temp_c) AS y"
        )
        .groupBy("zone_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(x) + 1 AS next_x"),
            *(
                F.expr(f"CAST(sum({term}) AS DECIMAL(19)) AS sum_{name}")
                for name, term in moment_exprs.items()
            ),
        )
        .filter(F.col("n") >= max(min_readings, 2))
        .withColumns(
            {
                a + b: F.expr(f"n * sum_{a}{b} - sum_{a} * sum_{b}")
                for a, b in ("xx", "xy", "yy")
            }
        )
        .withColumn("slope", F.expr("double(xy) / double(xx)"))
        .selectExpr(
            "zone_id",
            "n AS n_readings",
            "slope AS slope_c_per_day",
            "(sum_y + slope * (n * next_x - sum_x)) / n AS next_day_c",
            "sqrt(double(xx * yy - xy * xy) / double(xx)) / n AS rmse_c",
        )
    )
