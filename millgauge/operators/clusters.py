"""Multi-start k-means for low-dimensional points.

A single k-means start often converges to a poor local optimum, and each start needs dozens of
passes over the data. All starts therefore share their passes: one aggregation over all points
advances every start by one iteration, and only the centroids are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_STARTS = 64

# A start has converged once an iteration reduces its cost by less than this fraction.
TOLERANCE = 1e-4

Centroids = list[list[float]]


def _squared_distances(feature_cols: Sequence[str], k: int) -> Column:
    """Return a point's squared distance to each of the ``k`` centroids in column ``centres``."""
    distance_exprs = (
        " + ".join(
            f"power(`{name}` - centres[{cluster}][{dim}], 2)"
            for dim, name in enumerate(feature_cols)
        )
        for cluster in range(k)
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids_by_start: Mapping[int, Centroids],
) -> DataFrame:
    """Return a row per point and ``start``, with its nearest ``cluster`` and squared ``distance``."""
    centroids_json = json.dumps(
        [
            {"start": start, "centres": centroids}
            for start, centroids in centroids_by_start.items()
        ]
    )
    centroids_literal = F.from_json(
        F.lit(centroids_json), "array<struct<start int, centres array<array<double>>>>"
    )
    k = max(map(len, centroids_by_start.values()))
    distances = _squared_distances(feature_cols, k) if k else F.array(F.lit(1.0))
    min_distance = F.array_min(distances)
    return points.select("*", F.inline(centroids_literal)).withColumns(
        {"cluster": F.array_position(distances, min_distance), "distance": min_distance}
    )


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> dict[int, Centroids]:
    """Initialize centroids with k-means++, sampling points in proportion to squared distance.

    The weighted sampling picks the smallest exponential random key, so each draw takes a single
    aggregation.
    """
    centroids_by_start = {start: [] for start in range(N_STARTS)}
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(step), "start", *feature_cols), 11)
            + 1
        ) / 2.0**53
        keyed_point = F.struct(
            (-F.log(uniform) / F.col("distance")), F.array(*feature_cols).alias("point")
        )
        candidates = _assign_clusters(points, feature_cols, centroids_by_start).filter(
            F.col("distance") > 0
        )
        for start, centroid in (
            candidates.groupBy("start").agg(F.min(keyed_point)["point"]).collect()
        ):
            centroids_by_start[start].append(centroid)
    return centroids_by_start


def _fit_best_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids_by_start: Mapping[int, Centroids],
) -> Centroids:
    """Run Lloyd's algorithm from every start and return the lowest-cost centroids.

    A start stops iterating when it converges or one of its clusters becomes empty.
    """
    results: dict[int, tuple[float, Centroids]] = {}
    means = F.array(*(F.avg(name) for name in feature_cols)).alias("mean")
    while centroids_by_start:
        assigned = _assign_clusters(points, feature_cols, centroids_by_start)
        clusters_by_start = defaultdict(list)
        cluster_stats = assigned.groupBy("start", "cluster").agg(
            F.sum("distance").alias("cost"), means
        )
        for row in sorted(cluster_stats.collect()):
            clusters_by_start[row.start].append(row)
        next_centroids = {}
        for start, clusters in clusters_by_start.items():
            cost = sum(row.cost for row in clusters)
            if len(clusters) == len(centroids_by_start[start]):
                if start not in results or cost < (1 - TOLERANCE) * results[start][0]:
                    next_centroids[start] = [row.mean for row in clusters]
                results[start] = (cost, centroids_by_start[start])
        centroids_by_start = next_centroids
    return min(results.values())[1]


def with_cluster(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add a 1-based ``cluster`` column to ``points``, which should be cheap to scan repeatedly.

    There are ``k`` clusters, or one per distinct point if there are fewer than ``k`` of those.
    """
    centroids_by_start = _init_centroids(points, feature_cols, k)
    centroids = (
        _fit_best_centroids(points, feature_cols, centroids_by_start)
        if centroids_by_start[0]
        else [[0.0] * len(feature_cols)]
    )
    return _assign_clusters(points, feature_cols, {0: centroids}).select(
        *points.columns, "cluster"
    )
