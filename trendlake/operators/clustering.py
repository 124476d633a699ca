"""k-means clustering for low-dimensional data."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_GRID_CELLS = 64_000
_MAX_GRID_RESOLUTION = 2**53
_NUM_RESTARTS = 48

# Convergence tolerance for grid refinement and Lloyd's algorithm, as a fraction of the cost.
_ERROR_TOLERANCE = 0.01


class _GroupStats(NamedTuple):
    """The centroid, row count and sum of squared distances of each grid cell or cluster."""

    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def with_cluster(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Add each row's zero-based k-means cluster id, computed on the standardized ``features``.

    Produces ``k`` clusters whenever there are at least ``k`` distinct points. Lloyd's algorithm
    runs one aggregation per iteration until the cost converges. It is sensitive to initialization,
    and restarts on the full data would take hundreds of scans, so they run on per-cell aggregates
    of a grid instead. ``df`` is read several times, so it should be a plain scan.
    """
    stat_exprs = [
        F.struct(F.avg(f), F.stddev_pop(f), F.min(f), F.max(f)) for f in features
    ]
    count, *feature_stats = df.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return df.withColumn(output_col, F.lit(0))

    coords, minmax_coords = [], []
    for feature, (mean, stddev, low, high) in zip(features, feature_stats, strict=True):
        coords.append((feature - mean) / stddev if low < high else F.lit(0.0))
        minmax_coords.append(
            (feature - low) / (high - low) if low < high else F.lit(0.0)
        )

    centroids, cost = _start(df, coords, minmax_coords, k)
    while True:
        clusters = _compute_group_stats(
            df, _nearest_centroid(centroids, coords)["id"], coords
        )
        previous_cost, cost = cost, clusters.costs.sum()
        if len(clusters.means) < k and clusters.costs.any():
            centroids = _reseed_empty_cluster(clusters.means, df, coords)
            cost = math.inf
        elif cost >= previous_cost * (1 - _ERROR_TOLERANCE):
            return df.withColumn(output_col, _nearest_centroid(centroids, coords)["id"])
        else:
            centroids = clusters.means


def _start(
    df: DataFrame, coords: Sequence[Column], minmax_coords: Sequence[Column], k: int
) -> tuple[np.ndarray, float]:
    """Fit initial centroids on grid cell aggregates and return them with their cost.

    If the points are concentrated in a few cells, the grid is refined while the within-cell cost is
    significant and the number of occupied cells is guaranteed not to exceed ``_MAX_GRID_CELLS``.
    """
    num_bins, num_occupied = 1, 1
    while (
        refinement_factor := int((_MAX_GRID_CELLS / num_occupied) ** (1 / len(coords)))
    ) > 1:
        num_bins = min(num_bins * refinement_factor, _MAX_GRID_RESOLUTION)
        cell_key = F.array(
            [
                F.least(F.floor(coord * num_bins), F.lit(num_bins - 1))
                for coord in minmax_coords
            ]
        )
        cells = _compute_group_stats(df, cell_key, coords)
        centroids = _fit_best_centres(cells.means, cells.sizes, k)
        grid_inertia = _weighted_inertia(cells.means, cells.sizes, centroids)
        num_occupied = len(cells.sizes)
        if (
            cells.costs.sum() <= _ERROR_TOLERANCE * grid_inertia
            or num_bins == _MAX_GRID_RESOLUTION
        ):
            break
    return centroids, grid_inertia + cells.costs.sum()


def _compute_group_stats(
    df: DataFrame, group_key: Column, coords: Sequence[Column]
) -> _GroupStats:
    means = F.array([F.avg(coord) for coord in coords])
    variance = sum(
        F.when(F.min(x) < F.max(x), F.var_pop(x)).otherwise(0.0) for x in coords
    )
    groups = df.groupBy(group_key.alias("id")).agg(
        means, F.count("*"), variance * F.count("*")
    )
    _, *stats = zip(*sorted(groups.collect()), strict=True)
    return _GroupStats(*map(np.array, stats))


def _nearest_centroid(centroids: np.ndarray, coords: Sequence[Column]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(coord - centroid_coord, 2)
            for coord, centroid_coord in zip(coords, centroid, strict=True)
        )

    candidates = [
        F.struct(squared_distance(centroid), F.lit(i))
        for i, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(candidates)).cast("struct<distance: double, id: int>")


def _reseed_empty_cluster(
    centroids: np.ndarray, df: DataFrame, coords: Sequence[Column]
) -> np.ndarray:
    """Replace an empty cluster by adding the point farthest from its nearest centroid."""
    candidate = F.struct(
        _nearest_centroid(centroids, coords)["distance"],
        F.array(*coords).alias("point"),
    )
    return np.vstack([centroids, df.agg(F.max(candidate)["point"]).first()[0]])


def _fit_best_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)
    solutions = [
        _run_lloyd_iterations(points, weights, _init_centres(points, weights, k, rng))
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        solutions, key=lambda centroids: _weighted_inertia(points, weights, centroids)
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centroids with k-means++, sampling in proportion to weighted squared distance."""
    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    return points[seed_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    cost = math.inf
    while True:
        distances = _squared_distances(points, centroids)
        previous_cost = cost
        cost = weights @ distances.min(axis=1)
        if cost >= previous_cost * (1 - _ERROR_TOLERANCE**2):
            return centroids
        labels = distances.argmin(axis=1)
        membership_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )


def _weighted_inertia(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> float:
    return weights @ _squared_distances(points, centroids).min(axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [dim]] - centroids[:, dim]) ** 2 for dim in range(points.shape[1])
    )
