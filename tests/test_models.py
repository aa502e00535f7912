from __future__ import annotations

from datetime import date, datetime
from math import dist, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    relative_date,
    frame,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
)
from zonecast.functions.times import timestamp_literal
from zonecast.models.climates import climate_clusters
from zonecast.models.failure_risk import fetch_failure_risk
from zonecast.models.temperature import next_day_temperature
from zonecast.models.trends import zone_temperature_trends
from zonecast.operators.forecasts import get_valid_readings
from zonecast.plans import weather
from zonecast.plans.sql import equivalent_sql
from zonecast.sources.tables import FORECASTS, RESPONSES, load_table

READINGS_SCHEMA = "zone_id bigint, forecast_date date, temp_c int"


def test_temperature_model_predicts_every_holdout_day_with_previous_day_reading(
    spark, data_dir
):
    expected = collect_sorted_rows(
        run_sql(data_dir, equivalent_sql("held_out_temperatures"))
    )

    predictions = collect_sorted_rows(weather.next_day_temperature(spark, data_dir))

    assert [row[:4] for row in predictions] == expected
    assert all(isfinite(row[4]) for row in predictions)


def test_temperature_model_beats_persistence_baseline_without_leakage(spark, data_dirs):
    readings = get_valid_readings(load_table(spark, data_dirs["sample"], FORECASTS))
    perturbed = readings.withColumn(
        "temp_c", F.expr("if(forecast_date >= '2024-02-20', 0, temp_c)")
    )

    predictions, perturbed_predictions = (
        next_day_temperature(history, date(2024, 2, 15))
        for history in (readings, perturbed)
    )

    actual, previous, predicted = np.array(
        collect_sorted_rows(predictions, "actual_c", "previous_c", "predicted_c")
    ).T
    assert np.abs(predicted - actual).mean() < 0.97 * np.abs(previous - actual).mean()
    predictions_to_cutoff = [
        collect_sorted_rows(
            result.filter("forecast_date <= '2024-02-20'"), "predicted_c"
        )
        for result in (predictions, perturbed_predictions)
    ]
    assert np.allclose(*predictions_to_cutoff)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_meets_auc_and_calibration_thresholds_without_leakage(spark, scale):
    """The larger scale factor is included because it gives distinct examples much higher sample weights."""
    responses = load_table(spark, get_sample_dir(scale), RESPONSES)
    cutoff = timestamp_literal(
        next(
            run_at
            for (run_at,) in collect_sorted_rows(responses, "run_at")
            if run_at > datetime(2024, 3, 20)
        )
    )
    perturbed = responses.withColumn(
        "error", F.when(F.col("run_at") >= cutoff, "down").otherwise(F.col("error"))
    )

    predictions, perturbed_predictions = (
        fetch_failure_risk(history, datetime(2024, 3, 15))
        for history in (responses, perturbed)
    )

    failed, risk = np.array(collect_sorted_rows(predictions, "failed", "risk")).T
    roc_auc = (
        1 + np.sign(np.subtract.outer(risk[failed == 1], risk[failed == 0])).mean()
    ) / 2
    assert roc_auc >= 0.7
    assert abs(risk.mean() - failed.mean()) <= 0.06
    assert np.allclose(
        *(
            collect_sorted_rows(result.filter(F.col("run_at") <= cutoff), "risk")
            for result in (predictions, perturbed_predictions)
        )
    )


def test_climate_clustering_converges(spark, data_dir):
    expected = collect_sorted_rows(run_sql(data_dir, equivalent_sql("climate_points")))

    rows = collect_sorted_rows(weather.climate_clusters(spark, data_dir))

    assert np.allclose([row[:3] for row in rows], expected)
    centers = dict(sorted((row[3], row[4:]) for row in rows))
    assert list(centers) == ([1, 2, 3, 4, 5] if rows else [])
    assert list(centers.values()) == sorted(centers.values())
    for cluster, center in centers.items():
        points = [row[1:3] for row in rows if row[3] == cluster]
        assert np.abs(np.mean(points, axis=0) - center).max() <= 0.1
        assert all(
            dist(point, center) <= dist(point, other) + 1e-9
            for point in points
            for other in centers.values()
        )


def test_climate_clusters_explain_most_variance(spark, data_dirs):
    rows = np.array(
        collect_sorted_rows(weather.climate_clusters(spark, data_dirs["sample"]))
    )
    points, centers = rows[:, 1:3], rows[:, 4:]

    assert ((points - centers) ** 2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("levels", "n_clusters"),
    [([7] * 30 + [8, 9], 3), ([7] * 90 + [8, 9, 10, 11, 40], 5)],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, levels, n_clusters):
    rows = [
        (zone, relative_date(offset), temp_c)
        for zone, temp_c in enumerate(levels)
        for offset in range(10)
    ]

    assert (
        climate_clusters(frame(spark, READINGS_SCHEMA, rows))
        .select("cluster_no")
        .distinct()
        .count()
        == n_clusters
    )


def test_linear_trend_fits_with_zero_error(spark):
    rows = [(1, relative_date(offset), 2 * offset - 20) for offset in (*range(9), 30)]

    assert collect_sorted_rows(
        zone_temperature_trends(frame(spark, READINGS_SCHEMA, rows))
    ) == [(1, 10, 2.0, 42.0, 0.0)]
