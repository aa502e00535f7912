"""Cluster zones into climates using k-means on the mean and standard deviation of their temperatures."""

from __future__ import annotations

from math import dist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.scratch import materialize

# K-means has converged when every center is within this many degrees of its cluster's mean.
_TOLERANCE = 0.05
# Squared distances below this are treated as floating-point rounding error.
_SAME_POINT_EPSILON = 1e-18

Point = tuple[float, float]


def climate_clusters(
    readings: DataFrame, k: int = 5, min_readings: int = 10
) -> DataFrame:
    """Return the climate cluster (numbered from the coldest) and its center for each zone with enough readings.

    Centers are initialized at quantiles of the mean temperature rather than at random, so cluster labels are
    stable across runs. There are fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    points = materialize(
        readings.groupBy("zone_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(temp_c) AS total"),
            F.expr("sum(temp_c * temp_c) AS squares"),
        )
        .filter(F.col("n") >= min_readings)
        .selectExpr(
            "zone_id",
            "total / n AS mean_c",
            "sqrt((n * squares - total * total) / (n * n)) AS spread_c",
        )
    )
    quantiles = [(i + 0.5) / k for i in range(k)]
    initial_means, avg_stddev = points.select(
        F.percentile_approx("mean_c", quantiles), F.avg("spread_c")
    ).first()
    centers = (
        _fit_kmeans(points, [(mean, avg_stddev) for mean in initial_means], k)
        if initial_means
        else [(0.0, 0.0)]
    )
    return _with_nearest_center(points, centers).drop("squared_distance")


def _with_nearest_center(points: DataFrame, centers: list[Point]) -> DataFrame:
    candidates = ", ".join(
        f"""struct(pow(mean_c - {mean}D, 2) + pow(spread_c - {stddev}D, 2) AS squared_distance,
                   {cluster_no} AS cluster_no, {mean}D AS center_mean_c, {stddev}D AS center_spread_c)"""
        for cluster_no, (mean, stddev) in enumerate(sorted(centers), 1)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates}))))")


def _fit_kmeans(points: DataFrame, centers: list[Point], k: int) -> list[Point]:
    """Fit cluster centers with Lloyd's algorithm. Each iteration is one aggregation that returns a row per center."""
    while True:
        clusters = (
            _with_nearest_center(points, centers)
            .groupBy(F.struct("center_mean_c", "center_spread_c").alias("center"))
            .agg(
                F.expr("struct(avg(mean_c), avg(spread_c)) AS middle"),
                F.expr("max(squared_distance) AS reach"),
                F.expr(
                    "struct(max_by(mean_c, squared_distance), max_by(spread_c, squared_distance)) AS farthest"
                ),
            )
            .collect()
        )
        centers = [tuple(cluster.middle) for cluster in clusters]
        widest_cluster = max(clusters, key=lambda cluster: cluster.reach)
        if len(clusters) < k and widest_cluster.reach > _SAME_POINT_EPSILON:
            centers.append(tuple(widest_cluster.farthest))
        elif all(
            dist(cluster.center, cluster.middle) <= _TOLERANCE for cluster in clusters
        ):
            return [tuple(cluster.center) for cluster in clusters]
