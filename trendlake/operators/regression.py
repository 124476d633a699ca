"""Ordinary least squares regression computed from a single aggregation."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative cutoff below which singular values of the feature correlation matrix are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """The coefficients of a fitted linear model and its training row count."""

    intercept: float
    slopes: dict[str, float]
    rows: int

    def prediction(self) -> Column:
        """Return an expression that computes the predicted value from the feature columns."""
        products = (slope * F.col(feature) for feature, slope in self.slopes.items())
        return sum(products, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit:
    """Regress ``target_col`` on the non-null ``feature_cols``, with an intercept.

    Spark aggregates the rows into means and covariances. Solving by pseudo-inverse stays exact
    when features are constant or collinear, where MLlib would fall back to an approximation.
    """
    columns = [*feature_cols, target_col]
    index_pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    row_count, means, has_variance, moments = df.agg(
        F.count("*"),
        F.array([F.avg(name) for name in columns]),
        F.array([F.min(name) < F.max(name) for name in feature_cols]),
        F.array([F.covar_pop(columns[i], columns[j]) for i, j in index_pairs]),
    ).first()
    if row_count == 0:
        return LinearFit(0.0, dict.fromkeys(feature_cols, 0.0), 0)

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment
    active_idx = np.flatnonzero(has_variance)
    stddevs = np.sqrt(np.diag(covariance)[active_idx])
    correlation = covariance[np.ix_(active_idx, active_idx)] / np.outer(
        stddevs, stddevs
    )
    scaled_slopes, *_ = np.linalg.lstsq(
        correlation, covariance[active_idx, -1] / stddevs, _RANK_TOLERANCE
    )
    slopes = np.zeros(len(feature_cols))
    slopes[active_idx] = scaled_slopes / stddevs
    intercept = means[-1] - float(slopes @ means[:-1])
    return LinearFit(
        intercept, dict(zip(feature_cols, slopes.tolist(), strict=True)), row_count
    )
