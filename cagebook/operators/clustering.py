"""Cluster animals into genotype profiles with k-means.

The points are the distinct genotypes, weighted by animal count. Each initialization step and each
Lloyd iteration is a single aggregation shared by all random starts, and only the centroids are
collected. MLlib would need dozens of passes per start, and its initialization ignores weights.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    log1p,
    min_by,
    posexplode,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from cagebook.functions.genotypes import COUNT_COLUMNS
from cagebook.sinks.scratch import materialize, release_materialized

Centroids = list[list[float]]

_MIN_IMPROVEMENT = 2e-3


def cluster_by_counts(
    counts_df: DataFrame, num_clusters: int, num_starts: int = 16
) -> DataFrame:
    """Add ``cluster_no`` by fitting k-means on the four unscaled genotype counts."""
    points = materialize(
        counts_df.groupBy(*COUNT_COLUMNS).agg(count("*").cast("double").alias("weight"))
    )
    if points.isEmpty():
        return counts_df.withColumn("cluster_no", lit(0))
    centroids = _fit_kmeans(points, _init_centroids(points, num_clusters, num_starts))
    release_materialized(points)
    return _assign_nearest_centroid(counts_df, [sorted(centroids)]).select(
        *counts_df.columns, "cluster_no"
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean counts."""
    means = [avg(name).alias(f"mean_{name}") for name in COUNT_COLUMNS]
    return clustered.groupBy("cluster_no").agg(count("*").alias("animals"), *means)


def _assign_nearest_centroid(
    points: DataFrame, centroid_sets: list[Centroids]
) -> DataFrame:
    """Return one row per point and ``start``, with its ``cluster_no`` and squared ``distance``."""

    def squared_distance(cluster_no: int) -> Column:
        diffs = (
            f"({name} - centres[{cluster_no}][{axis}])"
            for axis, name in enumerate(COUNT_COLUMNS)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    # Pass the centroids as a single literal, so new values reuse the generated code.
    all_centroids = from_json(
        lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    return (
        points.select("*", posexplode(all_centroids).alias("start", "centres"))
        .withColumn(
            "distances", array(*map(squared_distance, range(len(centroid_sets[0]))))
        )
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster_no", array_position("distances", col("distance")).cast("int") - 1
        )
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, num_starts: int
) -> list[Centroids]:
    """Initialize the centroids of each start with k-means++.

    Weighted sampling is done by picking the point with the smallest exponential draw / weight.
    """
    centroid_sets = [
        [[0.0] * len(COUNT_COLUMNS)] * num_clusters for _ in range(num_starts)
    ]
    for cluster_no in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64(lit(cluster_no), "start", *COUNT_COLUMNS), 11)
            / 2.0**53
        )
        sample_weight = col("weight") * col("distance") if cluster_no else col("weight")
        sampled = min_by(
            array(*COUNT_COLUMNS), try_divide(-log1p(-uniform), sample_weight)
        )
        for start, point in (
            _assign_nearest_centroid(points, centroid_sets)
            .groupBy("start")
            .agg(sampled)
            .collect()
        ):
            # Pad the remaining centroids with this point. They keep it if no points are left to sample.
            if point:
                centroid_sets[start][cluster_no:] = [point] * (
                    num_clusters - cluster_no
                )
    return centroid_sets


def _fit_kmeans(points: DataFrame, centroid_sets: list[Centroids]) -> Centroids:
    """Run Lloyd iterations until every start converges, and return the lowest-cost centroids."""
    weight = col("weight")
    weighted_mean = array(
        *(F.sum(col(name) * weight) / F.sum(weight) for name in COUNT_COLUMNS)
    )
    costs = [float("inf")] * len(centroid_sets)
    while True:
        prev_costs, costs = costs, [0.0] * len(centroid_sets)
        by_cluster = _assign_nearest_centroid(points, centroid_sets).groupBy(
            "start", "cluster_no"
        )
        updates = by_cluster.agg(
            weighted_mean, F.sum(weight * col("distance"))
        ).collect()
        for start, cluster_no, centroid, cost in sorted(updates):
            centroid_sets[start][cluster_no] = centroid
            costs[start] += cost
        if all(
            cost >= prev * (1 - _MIN_IMPROVEMENT)
            for cost, prev in zip(costs, prev_costs)
        ):
            return centroid_sets[costs.index(min(costs))]
