"""Task-local k-nearest-neighbour search of one block's donors for the queries routed to that block.

Donors are split into small leaves. Each query scans its own leaf to get an initial radius, and then
only the leaves within that radius. Scans use fast approximate distances with an error margin;
the few resulting candidate pairs are then ranked by exact distance.
"""

from collections.abc import Iterator

import numpy as np

from clinmart.operators.batches import group_indices
from clinmart.operators.neighbours.kdtree import LEAF_PAIRS, leaves_within
from clinmart.operators.neighbours.rough import rough_distances

_PAIRS_PER_BATCH = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _group_searches(
    offers: np.ndarray, wants: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield eligible point indices and query indices per target column. Dense columns share one search."""
    is_sparse = offers.mean(axis=0) < 0.5
    for _, query_idx in group_indices(np.where(is_sparse[wants], wants, -1)):
        yield np.flatnonzero(
            offers[:, np.unique(wants[query_idx])].any(axis=1)
        ), query_idx


def _slice_minima(distances: np.ndarray, num_slices: int) -> np.ndarray:
    """Return each row's minimum per column slice. The k-th smallest minimum is an upper bound on the row's k-th."""
    num_slices = min(distances.shape[1], num_slices)
    slice_size = distances.shape[1] // num_slices
    return np.fmin.reduce(
        distances[:, : slice_size * num_slices].reshape(
            len(distances), slice_size, num_slices
        ),
        axis=1,
        initial=np.inf,
    )


def _find_candidate_pairs(
    points: np.ndarray,
    offers: np.ndarray,
    queries: np.ndarray,
    wants: np.ndarray,
    radius: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return candidate (query, point) index pairs that include each query's `k` nearest points within its radius."""
    radius, candidates = radius.copy(), [
        (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    ]
    top_k = np.full((len(queries), k), np.inf)

    def scan_leaf(rows: np.ndarray, leaf_queries: np.ndarray, collect: bool) -> None:
        """Tighten each query's radius using one leaf and, if `collect` is set, record the points still within it."""
        batch_size = max(16, LEAF_PAIRS // len(rows))
        leaf = (points.take(rows, axis=0), offers.take(rows, axis=0))
        for batch in (
            leaf_queries[start : start + batch_size]
            for start in range(0, len(leaf_queries), batch_size)
        ):
            approx_dist, margin = rough_distances(
                *leaf, queries.take(batch, axis=0), wants[batch]
            )
            hits = np.flatnonzero(
                np.fmin.reduce(approx_dist, axis=1)
                <= radius[batch] * (1 + 1e-12) + margin
            )
            if len(hits) < len(batch):
                approx_dist = approx_dist.take(hits, axis=0)
                batch = batch[hits]
                margin = margin[hits]
            bounds = _slice_minima(approx_dist, 11 * k) * (1 + 1e-12) + margin[:, None]
            bounds = np.sort(
                np.concatenate((top_k.take(batch, axis=0), bounds), axis=1)
            )[:, :k]
            radius[batch] = np.fmin(radius[batch], bounds[:, -1])
            if collect:
                top_k[batch] = bounds
                in_radius = np.flatnonzero(
                    approx_dist <= (radius[batch] * (1 + 1e-12) + margin)[:, None]
                )
                query_idx, point_idx = np.divmod(in_radius, len(rows))
                candidates.append(
                    (
                        batch[query_idx],
                        rows[point_idx],
                        approx_dist.take(in_radius) - margin[query_idx],
                    )
                )

    for rows, group_queries in _group_searches(offers, wants):
        for leaf, leaf_queries in leaves_within(
            points, rows, queries, group_queries[radius[group_queries] == np.inf], None
        ):
            scan_leaf(leaf, leaf_queries, collect=False)
        for leaf, leaf_queries in leaves_within(
            points, rows, queries, group_queries, radius
        ):
            scan_leaf(leaf, leaf_queries, collect=True)
    query_idx, point_idx, min_dist = map(np.concatenate, zip(*candidates))
    return np.array([query_idx, point_idx])[
        :, min_dist <= radius[query_idx] * (1 + 1e-12)
    ]


@np.errstate(divide="ignore", invalid="ignore", over="ignore")
def nearest(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    k: int,
    offers: np.ndarray | None = None,
    wants: np.ndarray | None = None,
) -> Pairs:
    """Find up to `k` nearest points within each query's radius, breaking ties by the smaller id.

    `offers` is an optional eligibility mask with one row per point; `wants` selects its column for each query.
    Returns query indices, point indices and distances, sorted by query and then by rank.
    """
    if offers is None:
        offers = np.ones((len(points), 1), bool)
        wants = np.zeros(len(queries), np.intp)
    pairs = _find_candidate_pairs(points, offers, queries, wants, radius, k)
    matches = []
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    batch_starts = np.unique(
        np.searchsorted(pairs[0], pairs[0, :: _PAIRS_PER_BATCH // points.shape[1]])
    )
    for query_idx, point_idx in np.split(pairs, batch_starts[1:], axis=1):
        squares = (
            queries.take(query_idx, axis=0) - points.take(point_idx, axis=0)
        ).T.copy() ** 2
        distance = (
            np.fmax(squares, 0.0).sum(axis=0)
            * points.shape[1]
            / (squares >= 0).sum(axis=0)
        ).round(6)
        order = np.lexsort((ids[point_idx], distance, query_idx))
        point_idx = point_idx[order]
        distance = distance[order]
        is_match = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ) & (distance <= radius[query_idx])
        matches.append((query_idx[is_match], point_idx[is_match], distance[is_match]))
    return tuple(map(np.concatenate, zip(*matches)))
