"""Compare moment-based iterative imputation with a row-level reference implementation."""

import numpy as np
import pytest
from clinmart.plans import cleaning
from clinmart.schema import FEATURES, NUMERIC_FEATURES
from tests.helpers import read_encoded_features


def fit_bayesian_ridge(x, y):
    x_mean, y_mean = x.mean(axis=0), y.mean()
    x, y = x - x_mean, y - y_mean
    noise_precision = 1 / y.var()
    prior_precision = 1.0
    gram = x.T @ x
    for _ in range(1000):
        covariance = np.linalg.inv(
            noise_precision * gram + prior_precision * np.eye(x.shape[1])
        )
        weights = noise_precision * covariance @ (x.T @ y)
        effective_dof = x.shape[1] - prior_precision * np.trace(covariance)
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y - x @ weights) ** 2).sum() + 2e-6
        )
    return lambda rows: (rows - x_mean) @ weights + y_mean


def impute_row_by_row(points, target_indices):
    missing = np.isnan(points)
    imputed = np.where(missing, np.nanmean(points, axis=0), points)
    for iteration in range(1, 11):
        previous = imputed.copy()
        for target in sorted(
            (i for i in target_indices if missing[:, i].any()),
            key=lambda i: missing[:, i].sum(),
        ):
            x = np.delete(imputed, target, axis=1)
            is_missing = missing[:, target]
            imputed[is_missing, target] = fit_bayesian_ridge(
                x[~is_missing], imputed[~is_missing, target]
            )(x[is_missing])
        if np.abs(imputed - previous).sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(points)
        ):
            break
    return imputed[:, target_indices], iteration


def test_iterative_imputation_matches_row_level_reference(spark, folder):
    ids, points = read_encoded_features(folder)
    expected, num_iterations = impute_row_by_row(
        points, [FEATURES.index(name) for name in NUMERIC_FEATURES]
    )
    actual = (
        cleaning.impute_iterative(spark, folder).toArrow().to_pandas().sort_values("id")
    )
    np.testing.assert_allclose(
        actual[list(NUMERIC_FEATURES)], expected[np.argsort(ids)], rtol=1e-7, atol=1e-7
    )
    assert set(actual["rounds"]) == {num_iterations}
