"""Weighted k-means on plain numeric columns."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = list[float]


def fit_centroids(
    points: DataFrame, cols: Sequence[str], weight_col: str, k: int, tolerance: float
) -> list[Centroid]:
    """Fit at most ``k`` centroids, each within ``tolerance`` of its cluster's weighted mean."""
    kmeans = KMeans(k=k, weightCol=weight_col, tol=tolerance, maxIter=100, seed=1)
    model = kmeans.fit(
        points.select(array_to_vector(F.array(*cols)).alias("features"), weight_col)
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    # k-means stops after one small update, but the next could be larger, so verify convergence.
    weighted_mean = F.array(
        *(F.sum(F.col(c) * F.col(weight_col)) / F.sum(weight_col) for c in cols)
    )
    while True:
        clusters = points.groupBy(nearest_centroid(cols, centroids)["number"])
        means = dict(clusters.agg(weighted_mean).collect())
        if all(
            math.dist(centroids[index], mean) <= tolerance
            for index, mean in means.items()
        ):
            return centroids
        centroids = sorted(means.values())


def nearest_centroid(cols: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return ``struct<distance, number, centre>`` for the nearest centroid; distance is squared."""

    def distance_to(centroid: Column, index: Column) -> Column:
        distance = sum((F.col(c) - centroid[i]) ** 2 for i, c in enumerate(cols))
        return F.struct(
            distance.alias("distance"), index.alias("number"), centroid.alias("centre")
        )

    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, distance_to))
