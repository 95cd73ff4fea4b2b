"""A k-d tree over points with missing values. It lazily splits one task's donors, expanding only queried nodes."""

from collections.abc import Iterator

import numpy as np

# Distances that differ by less than this may round to a tie.
ROUNDING_MARGIN = 2e-6

# Query-point pair budget per leaf. Each point or query adds an overhead equivalent to `_ENTRY_PAIRS` pairs.
LEAF_PAIRS = 300_000
_ENTRY_PAIRS = 50

# Queries missing the split axis get their own subtree if there are at least this many; fewer search both children.
OWN_TREE_QUERIES = 200


def find_widest_split(
    points: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis with the largest weighted spread and a threshold near its median, or None if no split exists."""
    sample = points[rows[:: 1 + len(rows) // 200]]
    present = ~np.isnan(sample)
    values = np.where(present, sample, 0.0)
    deviations = (
        values - values.sum(axis=0) / np.maximum(present.sum(axis=0), 1)
    ) * present
    axes = np.argsort(-(deviations**2).sum(axis=0) * weights, kind="stable")
    for axis in axes[weights[axes] > 0]:
        ordered = np.sort(points[:, axis][rows])
        ordered = ordered[: np.searchsorted(ordered, np.nan)]
        if len(ordered) and ordered[0] < ordered[-1]:
            split_idx = (
                min(len(ordered) // 2, np.searchsorted(ordered, ordered[-1])) - 1
            )
            low = float(ordered[split_idx])
            high = float(ordered[np.searchsorted(ordered, ordered[split_idx], "right")])
            return axis, (
                midpoint if low < (midpoint := low / 2 + high / 2) < high else low
            )
    return None


def _sampled_cut(
    points: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> tuple[int, float] | None:
    """Choose a split from a small sample of rows, falling back to `find_widest_split` if the sample has no spread."""
    sample = np.sort(points.take(rows[:: 1 + len(rows) // 64], axis=0).T)
    counts = (sample == sample).sum(axis=1)
    axes = np.arange(len(sample))
    low, median, high = (
        sample[axes, (counts - 1) * octile // 8] for octile in (1, 4, 7)
    )
    scores = np.fmax((high - low) ** 2 * counts * weights, 0)
    if not scores[axis := scores.argmax()]:
        return find_widest_split(points, rows, weights)
    return axis, median[axis] if median[axis] < high[axis] else low[axis]


def squared_distance_to_range(
    values: np.ndarray, low: np.ndarray | float, high: np.ndarray | float
) -> np.ndarray:
    """Return the squared distance from each value to a range, or 0 where the value or the range is NaN."""
    return np.fmax(np.fmax(low - values, values - high), 0.0) ** 2


def leaves_within(
    points: np.ndarray,
    rows: np.ndarray,
    queries: np.ndarray,
    query_idx: np.ndarray,
    radius: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split `rows` into leaves and yield each with the queries in `query_idx` that may have a match within `radius`.

    The caller may shrink `radius` in place between leaves. Without a radius, each query is routed to a single leaf.
    Points missing the split axis form a third child, visited first because that axis cannot prune it for any query.
    """
    present = ~np.isnan(queries)
    point_axes = points.T.copy()
    query_axes = queries.T.copy()
    scale = queries.shape[1] * (1 - 1e-9) / np.maximum(present.sum(axis=1), 1)
    # Each entry holds a node's rows, their bounds per split axis, its queries, and their squared-distance lower bounds.
    stack = [(rows, {}, query_idx, np.zeros(len(query_idx)))]
    while stack:
        rows, bounds, query_idx, min_dist = stack.pop()
        if radius is not None:
            (in_radius,) = (
                min_dist * scale.take(query_idx)
                <= radius.take(query_idx) + ROUNDING_MARGIN
            ).nonzero()
            query_idx = query_idx.take(in_radius)
            min_dist = min_dist.take(in_radius)
        if not len(query_idx) or not len(rows):
            continue
        split = None
        if (
            len(rows) > _ENTRY_PAIRS
            and (len(rows) + _ENTRY_PAIRS) * (len(query_idx) + _ENTRY_PAIRS)
            > LEAF_PAIRS
        ):
            split = _sampled_cut(
                points,
                rows,
                present.take(query_idx[:: 1 + len(query_idx) // 50], axis=0).sum(
                    axis=0
                ),
            )
        if not split:
            yield rows, query_idx
            continue
        axis, threshold = split
        point_vals = point_axes[axis].take(rows)
        query_vals = query_axes[axis].take(query_idx)
        if np.count_nonzero(is_missing := np.isnan(query_vals)) >= OWN_TREE_QUERIES:
            stack.append((rows, bounds, query_idx[is_missing], min_dist[is_missing]))
            query_idx = query_idx[~is_missing]
            min_dist = min_dist[~is_missing]
            query_vals = query_vals[~is_missing]
        other_axes_dist = (
            min_dist - squared_distance_to_range(query_vals, *bounds[axis])
            if axis in bounds
            else min_dist
        )
        for point_mask, query_mask in (
            (point_vals <= threshold, ~(query_vals > threshold)),
            (point_vals > threshold, query_vals > threshold),
        ):
            child_idx = np.flatnonzero(point_mask)
            if radius is None:
                stack.append(
                    (
                        rows.take(child_idx),
                        bounds,
                        query_idx[query_mask],
                        min_dist[query_mask],
                    )
                )
            else:
                span = (values := point_vals.take(child_idx)).min(), values.max()
                stack.append(
                    (
                        rows.take(child_idx),
                        bounds | {axis: span},
                        query_idx,
                        other_axes_dist + squared_distance_to_range(query_vals, *span),
                    )
                )
        if radius is not None:
            stack.append((rows[np.isnan(point_vals)], bounds, query_idx, min_dist))
