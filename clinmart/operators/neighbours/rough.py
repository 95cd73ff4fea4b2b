"""Pairwise distances computed as matrix products by expanding (x - y)^2, trading some precision for speed."""

import numpy as np

from clinmart.operators.neighbours.kdtree import ROUNDING_MARGIN

# Values are clipped to this magnitude so that their squares do not overflow.
_MAX_MAGNITUDE = 1e150


@np.errstate(divide="ignore")
def rough_distances(
    points: np.ndarray, offers: np.ndarray, queries: np.ndarray, wants: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an approximate distance matrix of shape (queries, points) and an error margin for each query.

    A distance is NaN if the pair shares no non-missing axis, or if `offers[point, wants[query]]` is false.
    """
    num_features = points.shape[1]
    x, y = (
        values.T.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE, order="C")
        for values in (queries, points)
    )
    origin = np.fmin.reduce(x, axis=1, keepdims=True)
    axes = ~np.isnan(origin[:, 0])
    x = x[axes] - origin[axes]
    y = y[axes] - origin[axes]
    x_missing, y_missing = np.isnan(x), np.isnan(y)
    x[x_missing], y[y_missing] = 0, 0
    # A squared term counts only where the other operand is present. Axes where it is never missing share one term.
    x_has_nan = x_missing.any(axis=1)
    y_has_nan = y_missing.any(axis=1)
    x_squares = x * x
    y_squares = y * y
    query_terms = [
        -2 * x,
        x_squares[y_has_nan],
        ~y_has_nan @ x_squares,
        ~x_missing[x_has_nan],
        np.ones(len(queries)),
    ]
    point_terms = [
        y,
        ~y_missing[y_has_nan],
        np.ones(len(points)),
        y_squares[x_has_nan],
        ~x_has_nan @ y_squares,
    ]
    distances = np.vstack(query_terms).T @ np.vstack(point_terms)

    # Queries with the same missingness pattern and target column share one row of scale factors.
    bits = 1 << np.arange(len(x))
    patterns, pattern_idx = np.unique(bits @ ~x_missing, return_inverse=True)
    group_keys, group_idx = np.unique(
        wants * len(patterns) + pattern_idx, return_inverse=True
    )
    num_shared = np.bitwise_count(
        patterns[group_keys % len(patterns), None] & bits @ ~y_missing
    )
    factors = np.where(
        offers.T[group_keys // len(patterns)] & (num_shared > 0),
        num_features / num_shared,
        np.nan,
    )
    distances *= factors.take(group_idx, axis=0) if len(group_keys) > 1 else factors
    return distances, ROUNDING_MARGIN + 1e-13 * num_features * x_squares.sum(axis=0)
