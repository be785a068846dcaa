"""Low-dimensional k-means whose result does not depend on how the rows are partitioned.

Sampling-based initialization, as in MLlib, depends on the partitioning. Instead, one aggregation
bins all points into a small grid, and the best clustering of that grid gives the initial centers.
Lloyd iterations over all points then refine them, usually in two or three scans.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRID_CELLS = 8_000
_NUM_INITS = 12
_GRID_ITERATIONS = 40

# Round results because floating-point sums vary in their last bits with the order of addition.
_DECIMALS = 9


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1; a constant feature becomes 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name)).alias(
                name
            )
            for name in features
        ]
    ).first()

    def scale_feature(name: str) -> Column:
        mean, stddev, has_variance = stats[name]
        if not has_variance:
            return F.lit(0.0)
        return (F.col(name) - float(f"{mean:.12g}")) / float(f"{stddev:.12g}")

    return df.withColumns({name: scale_feature(name) for name in features})


def nearest_center(features: Sequence[str], centers: np.ndarray) -> Column:
    """Return a struct of the nearest center's squared ``distance`` and ``cluster`` index."""

    def build_candidate(index: int, center: np.ndarray) -> Column:
        deltas = [F.col(name) - float(value) for name, value in zip(features, center)]
        distance = reduce(operator.add, (delta * delta for delta in deltas))
        return F.struct(distance.alias("distance"), F.lit(index).alias("cluster"))

    return F.array_min(
        F.array(*[build_candidate(*pair) for pair in enumerate(centers)])
    )


def fit_centers(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.01
) -> np.ndarray:
    """Fit up to ``k`` cluster centers.

    Converges when another iteration would reassign at most a ``tolerance`` fraction of the points.
    Returns fewer than ``k`` centers only if there are fewer than ``k`` distinct points.
    """
    cells, weights = _aggregate_to_grid(points, features)
    if len(cells) == 0:
        return np.zeros((1, len(features)))
    previous_centers = None
    centers = _init_centers(cells, weights, min(k, len(cells)))
    seen_states = []
    while (
        state := (np.asarray(previous_centers).tolist(), centers.tolist())
    ) not in seen_states:
        seen_states.append(state)
        clusters = _run_lloyd_iteration(points, features, centers, previous_centers)
        means = np.round([row["mean"] for row in clusters], _DECIMALS)
        max_distance, farthest_point = max(tuple(row["farthest"]) for row in clusters)
        if len(means) < k and max_distance > 10.0**-_DECIMALS:
            previous_centers = None
            centers = np.vstack([means, farthest_point])
            continue
        reassigned_count = sum(row["moved"] for row in clusters)
        if (
            previous_centers is not None
            and reassigned_count <= tolerance * weights.sum()
        ):
            return previous_centers
        previous_centers, centers = centers, means
    raise RuntimeError(
        f"k-means goes in circles without reaching the tolerance {tolerance}"
    )


def _aggregate_to_grid(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty cell (at most about ``_GRID_CELLS``)."""
    num_bins = int(_GRID_CELLS ** (1 / len(features)))
    ranges = points.agg(
        *[F.struct(F.min(name), F.max(name)) for name in features]
    ).first()
    bin_indices = [
        (
            F.floor((F.col(name) - low) / (high - low) * num_bins)
            if low != high
            else F.lit(0)
        )
        for name, (low, high) in zip(features, ranges)
    ]
    cell_stats = points.groupBy(F.array(*bin_indices)).agg(
        _mean_vector(features), F.count("*").alias("size")
    )
    rows = sorted(cell_stats.collect())
    means = np.round([row["mean"] for row in rows], _DECIMALS)
    return means, np.array([row["size"] for row in rows], dtype=float)


def _mean_vector(features: Sequence[str]) -> Column:
    return F.array(*[F.avg(name) for name in features]).alias("mean")


def _run_lloyd_iteration(
    points: DataFrame,
    features: Sequence[str],
    centers: np.ndarray,
    previous_centers: np.ndarray | None,
) -> list:
    """Return each cluster's mean, farthest point and number of newly assigned points."""
    previous_cluster = nearest_center(
        features, centers if previous_centers is None else previous_centers
    )["cluster"]
    clusters = (
        points.withColumn("_nearest", nearest_center(features, centers))
        .groupBy("_nearest.cluster")
        .agg(
            _mean_vector(features),
            F.max(F.struct("_nearest.distance", F.array(*features))).alias("farthest"),
            F.count_if(previous_cluster != F.col("_nearest.cluster")).alias("moved"),
        )
    )
    return sorted(clusters.collect())


def _init_centers(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centers of several seeded k-means++ runs on the weighted cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centers, sampling_weights = cells[:0], weights
        while len(centers) < k and sampling_weights.sum() > 0:
            centers = np.vstack(
                [
                    centers,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centers).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centers).argmin(axis=1)
            masks = [labels == index for index in np.unique(labels)]
            new_centers = np.array(
                [np.average(cells[m], axis=0, weights=weights[m]) for m in masks]
            )
            if np.array_equal(new_centers, centers):
                break
            centers = new_centers
        return centers

    runs = (run_kmeans() for _ in range(_NUM_INITS))
    return min(
        runs, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )
