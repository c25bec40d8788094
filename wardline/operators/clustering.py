"""Deterministic k-means clustering that is independent of partitioning.

Spark's built-in k-means samples initial centroids per partition and runs only once, so its clusters change with the
file layout and may be a poor local optimum. This implementation initialises from the best of several restarts on a
fixed-size, hash-based weighted sample (a lightweight coreset; Bachem, Lucic and Krause, 2018). Lloyd's algorithm
then runs over all rows, with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from wardline.functions.numbers import spread
from wardline.functions.text import literal_array

_STRATA, _POINTS_PER_STRATUM = 32, 250
_N_RESTARTS = 12
_MAX_SEEDING_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005
# Sums of doubles differ in their last digits between runs; rounding to single precision masks the difference.
_ROUNDING_DTYPE = np.float32


def k_means(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Return an expression that assigns each row of a materialized DataFrame a cluster ID from 0 to ``k - 1``.

    Uses Euclidean distance over standardised features and ignores constant features. No cluster is empty if there
    are at least ``k`` distinct points. Points and centroids keep their original units and only differences are
    scaled, so an extreme outlier cannot cause precision loss in the distances between other points.
    """
    means, spreads = points.agg(
        array(*map(avg, features)), array(*map(spread, features))
    ).first()
    varying_indices = [i for i, scale in enumerate(spreads) if scale]
    if not varying_indices:
        return lit(0)
    features = [features[i] for i in varying_indices]
    global_mean, scales = (
        np.array(stats, _ROUNDING_DTYPE)[varying_indices].astype(float)
        for stats in (means, spreads)
    )
    sample, weights = _weighted_sample(
        points, features, _squared_distances(features, scales, global_mean[None])[0]
    )
    return run_lloyd_iterations(
        points, features, scales, _select_initial_centres(sample, weights, scales, k)
    )


def run_lloyd_iterations(
    points: DataFrame,
    features: Sequence[str],
    scales: np.ndarray,
    centroids: np.ndarray,
) -> Column:
    """Run Lloyd's algorithm until no cluster is empty and at most 0.5% of rows would be reassigned.

    Requires at least as many distinct points as centroids. An empty cluster is reseeded at the point farthest
    from its nearest centroid.
    """
    centroids = centroids.copy()
    previous_assignment = None
    while True:
        distances = _squared_distances(features, scales, centroids)
        assignment = (array_position(distances, array_min(distances)) - 1).cast("int")
        coordinates = literal_array(centroids.ravel().tolist())
        offsets = (
            col(name) - coordinates[col("cluster") * len(features) + i]
            for i, name in enumerate(features)
        )
        assigned = points.select(
            assignment.alias("cluster"),
            lit(previous_assignment).alias("earlier"),
            *features,
        )
        metrics = count("*").alias("size"), count_if(expr("cluster != earlier")).alias(
            "moved"
        )
        shift = array(*map(avg, offsets)).alias("shift")
        clusters = sorted(assigned.groupBy("cluster").agg(*metrics, shift).collect())
        if empty_clusters := set(range(len(centroids))) - {
            row.cluster for row in clusters
        }:
            centroids[min(empty_clusters)] = (
                points.orderBy(array_min(distances).desc(), *features)
                .select(*features)
                .first()
            )
            previous_assignment = None
        elif (
            previous_assignment is not None
            and sum(row.moved - _CONVERGENCE_TOLERANCE * row.size for row in clusters)
            <= 0
        ):
            return previous_assignment
        else:
            centroids = centroids + np.array(
                [row.shift for row in clusters], _ROUNDING_DTYPE
            )
            previous_assignment = assignment


def _squared_distances(
    features: Sequence[str], scales: np.ndarray, centroids: np.ndarray
) -> Column:
    """Return an array of the row's squared distances to each centroid.

    Centroids are passed as a single array literal so that iterations reuse the same generated code.
    """
    coordinates = literal_array(centroids.ravel().tolist())
    axes = list(enumerate(zip(features, scales.tolist())))
    return array(
        *(
            sum(
                F.pow((col(name) - coordinates[cluster * len(axes) + i]) / scale, 2)
                for i, (name, scale) in axes
            )
            for cluster in range(len(centroids))
        )
    )


def _weighted_sample(
    points: DataFrame, features: Sequence[str], squared_distance: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct points and unbiased weights, using priority sampling that favours frequent points and outliers.

    Points are ranked within strata to avoid merging every partition's top candidates in a single task.
    """
    point_counts = points.groupBy(
        array(*features).alias("point"), squared_distance.alias("remoteness")
    ).count()
    importance = col("count") * (1 + col("remoteness") / len(features))
    uniform = (shiftrightunsigned(xxhash64("point"), 11) + 1) / 2.0**53
    candidates = point_counts.withColumns(
        {
            "importance": importance,
            "priority": importance / uniform,
            "stratum": pmod(F.hash("point"), _STRATA),
        }
    )
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy(desc("priority"), "point")
    )
    top_rows = sorted(
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= _POINTS_PER_STRATUM + 1)
        .collect()
    )
    thresholds = {
        row.stratum: row.priority for row in top_rows if row.rank > _POINTS_PER_STRATUM
    }
    sampled_rows = [row for row in top_rows if row.rank <= _POINTS_PER_STRATUM]
    weights = [
        row["count"] * max(1, thresholds.get(row.stratum, 0) / row.importance)
        for row in sampled_rows
    ]
    return np.array([row.point for row in sampled_rows], float), np.array(
        weights, float
    )


def _select_initial_centres(
    sample: np.ndarray, weights: np.ndarray, scales: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on the sample, sorted for stable cluster IDs."""
    rng = np.random.default_rng(0)

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            ((sample[:, [axis]] - centroids[:, axis]) / scale) ** 2
            for axis, scale in enumerate(scales)
        )

    def seed_centroids() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < k and sampling_weights.any():
            seed_indices.append(
                rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * compute_distances(sample[seed_indices]).min(
                axis=1
            )
        return sample[seed_indices]

    def refine_centroids(centroids: np.ndarray) -> np.ndarray:
        labels = compute_distances(centroids).argmin(axis=1)
        for _ in range(_MAX_SEEDING_ITERATIONS):
            member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
            centroids = centroids + member_weights @ (
                sample - centroids[labels]
            ) / np.maximum(member_weights.sum(axis=1, keepdims=True), 1)
            previous_labels = labels
            labels = compute_distances(centroids).argmin(axis=1)
            if (labels == previous_labels).all():
                break
        return centroids

    candidates = (refine_centroids(seed_centroids()) for _ in range(_N_RESTARTS))
    best = min(
        candidates,
        key=lambda centroids: weights @ compute_distances(centroids).min(axis=1),
    )
    return best[np.lexsort(best.T[::-1])]
