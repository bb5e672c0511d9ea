"""Behavioural user segmentation with k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import store

FEATURES = ("log_transactions", "log_gmv", "credit_share")
# Grid steps per feature in the histogram used to initialise the centroids: at most 25^3 bins.
GRID_STEPS = 24
RESTARTS = 20
MAX_ITERATIONS = 30
# Iteration stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def cluster_users(transaction_features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each user's three behaviour features and ``cluster``, numbered by ascending transaction count."""
    features_df = transaction_features.select(
        "user_id",
        F.log1p("no_of_transactions").alias("log_transactions"),
        F.log1p(F.greatest("amount_of_total_transactions", F.lit(0.0))).alias(
            "log_gmv"
        ),
        (F.col("no_of_credits") / F.col("no_of_transactions")).alias("credit_share"),
    )
    features_df = store(features_df, "behaviour")
    return features_df.withColumn(
        "cluster", fit_k_means(features_df, FEATURES, num_clusters)
    )


def fit_k_means(df: DataFrame, features: Sequence[str], num_clusters: int) -> Column:
    """Fit k-means on features scaled to unit variance and return a column with each row's cluster id.

    A single run can converge to a poor local optimum, and Spark ML's initialisation depends on
    partitioning. Instead, multiple restarts run on a fixed-size histogram of the data, and the best
    result is refined on the full dataset. The clusters are deterministic for a given set of rows.
    """
    stats_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
        for name in features
    ]
    scaled_features, bins = [], []
    for name, (mean, stddev, value_range) in zip(
        features, df.agg(*stats_exprs).first()
    ):
        if value_range:
            scaled_features.append(
                (F.col(name) - _round_for_determinism(mean))
                / _round_for_determinism(stddev)
            )
            bins.append(
                F.floor(F.col(name) / _round_for_determinism(value_range) * GRID_STEPS)
            )
    if not scaled_features:
        return F.lit(0)

    histogram = _compute_centroids(df, F.struct(*bins), scaled_features)
    weights = np.array([size for size, _ in histogram])
    points = np.array([mean for _, mean in histogram])
    centroids = _initialize_centroids(points, weights, min(num_clusters, len(points)))
    for _ in range(MAX_ITERATIONS):
        new_centroids = np.array(
            [
                mean
                for _, mean in _compute_centroids(
                    df,
                    _find_nearest_centroid(scaled_features, centroids)["cluster"],
                    scaled_features,
                )
            ]
        )
        if len(new_centroids) < num_clusters:
            new_centroids = _add_farthest_centroid(df, scaled_features, new_centroids)
        converged = (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() <= CONVERGENCE_TOLERANCE
        )
        if converged:
            break
        centroids = new_centroids
    return _find_nearest_centroid(
        scaled_features, np.array(sorted(centroids.tolist()))
    )["cluster"]


def _compute_centroids(
    df: DataFrame, group_key: Column, scaled_features: Sequence[Column]
) -> list[tuple[int, list[float]]]:
    group_stats = (
        df.groupBy(group_key.alias("group"))
        .agg(F.count("*"), F.array(*map(F.avg, scaled_features)))
        .collect()
    )
    return [
        (size, [round(value, 9) for value in mean])
        for _, size, mean in sorted(group_stats)
    ]


def _find_nearest_centroid(
    scaled_features: Sequence[Column], centroids: np.ndarray
) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(scaled_features, centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))


def _add_farthest_centroid(
    df: DataFrame, scaled_features: Sequence[Column], centroids: np.ndarray
) -> np.ndarray:
    distance, point = df.agg(
        F.max(
            F.struct(
                _find_nearest_centroid(scaled_features, centroids)["distance"],
                F.array(*scaled_features),
            )
        )
    ).first()[0]
    return np.vstack([centroids, point]) if distance > 1e-15 else centroids


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_k_means() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < num_clusters:
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            cluster_masks = [
                assignments == cluster_id for cluster_id in np.unique(assignments)
            ]
            centroids = np.array(
                [
                    np.average(points[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
        return centroids

    return min(
        (run_k_means() for _ in range(RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _round_for_determinism(value: float) -> float:
    """Round to 10 significant digits, since the trailing digits vary with Spark's summation order."""
    return float(f"{value:.10g}")
