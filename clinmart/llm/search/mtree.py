"""Bulk loading and best-first search for a single shard's M-tree (Ciaccia, Patella and Zezula, 1997).

The tree uses Euclidean distance d as its metric. An inner product equals (|q|^2 + |x|^2 - d^2) / 2, so the
minimum distance to a subtree and its maximum squared norm give an upper bound on its scores.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clinmart.operators.batches import group_indices, to_lists, to_matrix

# Each entry is one vector in a page. Leaf entries have no `child`. Routing entries point to page `child`,
# whose subtree has covering radius `radius` and maximum squared norm `square`.
ENTRIES_SCHEMA = "page int, child int, vec_id long, vector array<long>, parent_distance double, radius double, square double"
NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min + 1

# Bounds are widened by this fraction of the squared norms, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _distances_from_products(
    products: np.ndarray, left_sq_norms: np.ndarray, right_sq_norms: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.maximum(left_sq_norms[:, None] + right_sq_norms - 2.0 * products, 0)
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every row of `left` to every row of `right`."""
    return _distances_from_products(
        left.astype(float) @ right.astype(float).T, squares(left), squares(right)
    )


def score_upper_bound(
    query_sq_norms: np.ndarray, max_sq_norms: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product for each (query, subtree) pair."""
    return (
        (query_sq_norms[:, None] + max_sq_norms) * (1 + _TOLERANCE)
        - np.maximum(min_distances, 0) ** 2
    ) / 2


def _cluster_vectors(
    vectors: np.ndarray, page_size: int
) -> list[tuple[int, np.ndarray]]:
    """Cluster vectors by their nearest sampled pivot and return (pivot index, member indices) pairs."""
    fanout = min(page_size, -(-2 * len(vectors) // page_size))
    pivots = np.random.default_rng(len(vectors)).choice(
        len(vectors), fanout, replace=False
    )
    nearest = pairwise_distances(vectors, vectors[pivots]).argmin(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(vectors):
        # Duplicate vectors cannot be separated by distance, so split them evenly.
        return [
            (members[0], members)
            for members in np.array_split(np.argsort(nearest, kind="stable"), fanout)
        ]
    return [(pivots[pivot], members) for pivot, members in group_indices(nearest)]


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> pa.Table:
    """Build an M-tree and return its entries, at most `page_size` per page. Page 0 is the root."""
    sq_norms, pages = squares(vectors), []
    queue = [(None, np.argsort(ids))]
    for page, (parent, rows) in enumerate(queue):
        if len(rows) <= page_size:
            entry_rows = rows
            children = np.full(len(rows), NO_CHILD)
            radii = np.zeros(len(rows))
            max_sq_norms = sq_norms[rows]
        else:
            subtrees = [
                (rows[pivot], rows[members])
                for pivot, members in _cluster_vectors(vectors[rows], page_size)
            ]
            entry_rows = np.array([pivot for pivot, _ in subtrees])
            children = len(queue) + np.arange(len(subtrees))
            radii = [
                pairwise_distances(vectors[[pivot]], vectors[members]).max()
                for pivot, members in subtrees
            ]
            max_sq_norms = [sq_norms[members].max() for _, members in subtrees]
            queue += subtrees
        parent_dists = (
            np.zeros(len(entry_rows))
            if parent is None
            else pairwise_distances(vectors[[parent]], vectors[entry_rows])[0]
        )
        pages.append(
            (
                np.full(len(entry_rows), page),
                children,
                entry_rows,
                parent_dists,
                radii,
                max_sq_norms,
            )
        )
    page_ids, children, entry_rows, parent_dists, radii, max_sq_norms = map(
        np.concatenate, zip(*pages)
    )
    return pa.table(
        {
            "page": page_ids.astype(np.int32),
            "child": children.astype(np.int32),
            "vec_id": ids[entry_rows],
            "vector": to_lists(vectors[entry_rows]),
            "parent_distance": parent_dists,
            "radius": radii,
            "square": max_sq_norms,
        }
    )


@dataclass
class TopKResults:
    """Running top-k results per query, in descending score order, and the number of inner products computed."""

    scores: np.ndarray
    ids: np.ndarray
    computed: int = 0

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        can_improve = scores.max(axis=1) >= self.scores[queries, -1]
        queries = queries[can_improve]
        scores = np.hstack((self.scores[queries], scores[can_improve]))
        ids = np.hstack(
            (self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids))))
        )
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def search(
    entries: pa.Table, queries: np.ndarray, min_scores: np.ndarray, k: int
) -> TopKResults:
    """Return each query's top k scores, breaking ties by ascending id. Scores below `min_scores` may be omitted.

    All queries in a block share one priority queue of pages, nearest first, so each page is read once
    for all its active queries. Entries and queries are pruned using the triangle inequality on the
    stored parent distances before any inner products are computed.
    """
    results = TopKResults(
        np.full((len(queries), k), NO_SCORE), np.zeros((len(queries), k), np.int64)
    )
    if not len(entries) or not len(queries):
        return results
    entries = entries.sort_by("page")
    columns = ("page", "child", "vec_id", "parent_distance", "radius", "square")
    pages, children, ids, parent_dists, radii, max_sq_norms = (
        entries[name].to_numpy() for name in columns
    )
    page_offsets = np.searchsorted(pages, np.arange(pages[-1] + 2))
    vectors = to_matrix(entries["vector"], queries.shape[1])
    sq_norms = squares(vectors)
    query_sq_norms = squares(queries)
    if max(sq_norms.max(), query_sq_norms.max()) < _EXACT_DOUBLE_LIMIT:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    def get_candidate_mask(
        active: np.ndarray, rows: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        thresholds = np.maximum(min_scores[active], results.scores[active, -1])
        return (
            score_upper_bound(
                query_sq_norms[active], max_sq_norms[rows], distances - radii[rows]
            )
            >= thresholds[:, None]
        )

    queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)))]
    while queue:
        _, page, active, query_parent_dists = heapq.heappop(queue)
        rows = np.arange(page_offsets[page], page_offsets[page + 1])
        is_candidate = get_candidate_mask(
            active, rows, np.abs(query_parent_dists[:, None] - parent_dists[rows])
        )
        active, rows = active[is_candidate.any(axis=1)], rows[is_candidate.any(axis=0)]
        if not len(rows):
            continue
        products = (queries[active] @ vectors[rows].T).astype(np.int64)
        results.computed += products.size
        if children[rows[0]] == NO_CHILD:
            results.offer(active, products, ids[rows])
            continue
        distances = _distances_from_products(
            products, query_sq_norms[active], sq_norms[rows]
        )
        for row, query_dists, mask in zip(
            rows, distances.T, get_candidate_mask(active, rows, distances).T
        ):
            if mask.any():
                heapq.heappush(
                    queue,
                    (
                        query_dists[mask].min() - radii[row],
                        children[row],
                        active[mask],
                        query_dists[mask],
                    ),
                )
    return results
