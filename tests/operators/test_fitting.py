"""Tests for least-squares regression and k-means clustering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.frames import make_df
from trendlake.operators.clustering import with_cluster
from trendlake.operators.regression import fit_least_squares


def test_least_squares_handles_constant_and_collinear_features(spark):
    rng = np.random.default_rng(5)
    x, z = rng.normal(1e6, 1, 50), rng.normal(size=50)
    y = 3 * (x - 1e6) - z + rng.normal(size=50)
    data = np.column_stack([x, z, 2 * z, np.full(50, 0.1), y])
    df = make_df(
        spark, "x double, z double, twice double, same double, y double", data.tolist()
    )

    model = fit_least_squares(df, ["x", "z", "twice", "same"], "y")

    design_matrix = np.column_stack([np.ones(50), x - 1e6, z])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    predictions = [value for (value,) in df.select(model.prediction()).collect()]
    assert predictions == pytest.approx(expected, abs=1e-6)


def test_k_means_finds_imbalanced_clusters(spark):
    rng = np.random.default_rng(6)
    blob_sizes = {(0, 0): 300, (50, 0): 20, (0, 50): 5, (50, 50): 2}
    points = [
        (blob_id, *rng.normal(centre, 0.5).tolist())
        for blob_id, (centre, size) in enumerate(blob_sizes.items())
        for _ in range(size)
    ]
    df = make_df(spark, "blob int, x double, y double", points)
    clustered_df = with_cluster(df, [F.col("x"), F.col("y")], 4, "cluster").select(
        "blob", "cluster"
    )
    assert sorted(cluster for _, cluster in clustered_df.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    df = make_df(spark, "x double, y double", [(1.0, 2.0)] * 3 + [(4.0, 2.0)])
    assignments = (
        with_cluster(df, [F.col("x"), F.col("y")], 5, "cluster").distinct().collect()
    )
    assert sorted(row.cluster for row in assignments) == [0, 1]
