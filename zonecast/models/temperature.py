"""Predict next-day temperature from the current day's deviation from the zone's moving averages."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.scratch import materialize

_MEAN_DAYS = (7, 28)


def next_day_temperature(readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on readings before `cutoff`, then predict each remaining reading that has one on the previous day.

    The model is a ridge regression of the day-over-day change, which captures reversion to the
    zone's mean. With no training data, it predicts no change.
    """
    window = Window.partitionBy("zone_id").orderBy(F.unix_date("forecast_date"))
    prev_temp = F.max("temp_c").over(window.rangeBetween(-1, -1))
    features = {
        f"to_mean_{n}": F.avg("temp_c").over(window.rangeBetween(-n, -1)) - prev_temp
        for n in _MEAN_DAYS
    }
    examples = materialize(
        readings.select("zone_id", "forecast_date", "temp_c")
        .withColumns(
            {
                "previous_c": prev_temp,
                "change_c": F.col("temp_c") - prev_temp,
                **features,
            }
        )
        .filter("previous_c IS NOT NULL")
    )
    training = examples.filter(F.col("forecast_date") < cutoff)
    predicted = F.col("previous_c").cast("double")
    if not training.isEmpty():
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        model = LinearRegression(
            labelCol="change_c", regParam=0.01, solver="normal"
        ).fit(vectors)
        predicted += model.intercept
        for name, weight in zip(features, model.coefficients):
            predicted += F.col(name) * float(weight)
    return examples.filter(F.col("forecast_date") >= cutoff).select(
        "zone_id",
        "forecast_date",
        F.col("temp_c").alias("actual_c"),
        "previous_c",
        predicted.alias("predicted_c"),
    )
