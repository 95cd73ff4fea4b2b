"""A space-partitioning tree that splits a block of donors and finds the sub-blocks each query must search.

A query is the feature vector of a row with a missing value; its target is the column to impute.
"""

from collections.abc import Callable

import numpy as np

from clinmart.operators.neighbours.kdtree import (
    ROUNDING_MARGIN,
    squared_distance_to_range,
    find_widest_split,
)

# Donors missing the split feature are replicated to both children if they make up at most this fraction of the node.
REPLICATION_FRACTION = 0.4

Placement = tuple[np.ndarray, np.ndarray]


class CellTree:
    """A k-d tree where node i has children `left[i]`, for values up to `cut[i]` on `axis[i]`, and `left[i] + 1`.

    A donor missing the split feature can be near queries on either side, so it is replicated to both. If
    there are many such donors, a node with a NaN threshold isolates them in its right child instead, and
    queries search both children. `low` and `high` define each node's bounding box. Leaf i maps to block
    `first_block + i`.
    """

    def __init__(
        self, sample: np.ndarray, weights: np.ndarray, leaf_size: int, first_block: int
    ):
        unbounded = np.full(len(weights), np.inf)
        nodes = []
        queue = [(np.arange(len(sample)), -unbounded, unbounded)]
        for node, (rows, low, high) in enumerate(queue):
            queue[node] = None
            if len(rows) <= leaf_size or not (
                split := find_widest_split(sample, rows, weights)
            ):
                nodes.append((0, np.nan, 0, low, high))
                continue
            axis, threshold = split
            values = sample[rows, axis]
            axis_mask = np.arange(len(weights)) == axis
            if (is_missing := np.isnan(values)).mean() > REPLICATION_FRACTION:
                threshold = np.nan
                children = [
                    (rows[~is_missing], low, high),
                    (rows[is_missing], low, high),
                ]
            else:
                left_high = np.where(axis_mask, threshold, high)
                right_low = np.where(axis_mask, threshold, low)
                children = [
                    (rows[~(values > threshold)], low, left_high),
                    (rows[~(values <= threshold)], right_low, high),
                ]
            nodes.append((axis, threshold, len(queue), low, high))
            queue += children
        self.axis, self.cut, self.left, self.low, self.high = map(np.array, zip(*nodes))
        self.first_block = first_block
        self.have = np.zeros((len(nodes), 0))

    def measure(self, blocks: np.ndarray, donor_counts: np.ndarray) -> None:
        """Store the exact count of non-missing donor values per block and column, and aggregate it up the tree."""
        self.have = np.zeros((len(self.left), donor_counts.shape[1]))
        self.have[blocks - self.first_block] = donor_counts
        for node in np.flatnonzero(self.left)[::-1]:
            self.have[node] = (
                self.have[self.left[node]] + self.have[self.left[node] + 1]
            )

    def _descend(
        self,
        num_rows: int,
        should_visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> Placement:
        """Route each row into every child accepted by `should_visit` and return the paired row and leaf indices."""
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        assignments = [np.empty((2, 0), np.intp)]
        while len(rows):
            is_internal = self.left[nodes] > 0
            assignments.append(np.stack((rows[~is_internal], nodes[~is_internal])))
            rows = np.repeat(rows[is_internal], 2)
            parents = np.repeat(nodes[is_internal], 2)
            nodes = self.left[parents] + np.arange(len(rows)) % 2
            visit_mask = should_visit(rows, parents, nodes)
            rows, nodes = rows[visit_mask], nodes[visit_mask]
        return tuple(np.hstack(assignments))

    def leaves_holding(self, donors: np.ndarray) -> Placement:
        """Pair each donor with every leaf it is stored in."""

        def should_visit(
            rows: np.ndarray, parents: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            values = donors[rows, self.axis[parents]]
            thresholds = self.cut[parents]
            is_right = nodes > self.left[parents]
            return np.where(
                np.isnan(values),
                is_right | ~np.isnan(thresholds),
                (values > thresholds) == is_right,
            )

        return self._descend(len(donors), should_visit)

    def home_leaves(
        self, queries: np.ndarray, targets: np.ndarray, k: int
    ) -> Placement:
        """Pair each query with its containing leaf, or a nearby one if that has fewer than k donors for its target."""

        def should_visit(
            rows: np.ndarray, parents: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            values = queries[rows, self.axis[parents]]
            left = self.left[parents]
            left_counts = self.have[left, targets[rows]]
            right_counts = self.have[left + 1, targets[rows]]
            use_larger_child = (np.minimum(left_counts, right_counts) < k) | np.isnan(
                values
            )
            return np.where(
                use_larger_child, right_counts > left_counts, values > self.cut[parents]
            ) == (nodes > left)

        return self._descend(len(queries), should_visit)

    def least_distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the scaled squared distance from each query to the corresponding node's bounding box.

        This is a lower bound on a donor's distance for at least one of its leaves: the one reached by
        following the query's values wherever the donor's are missing.
        """
        scale = (
            queries.shape[1]
            * (1 - 1e-9)
            / np.maximum((~np.isnan(queries)).sum(axis=1), 1)
        )
        return (
            squared_distance_to_range(queries, self.low[nodes], self.high[nodes]).sum(
                axis=1
            )
            * scale
        )

    def leaves_within(
        self, queries: np.ndarray, targets: np.ndarray, radius: np.ndarray
    ) -> Placement:
        """Pair each query with every leaf within its search radius that has donors for its target."""

        def should_visit(
            rows: np.ndarray, _: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            within_radius = (
                self.least_distances(queries[rows], nodes)
                <= radius[rows] + ROUNDING_MARGIN
            )
            return within_radius & (self.have[nodes, targets[rows]] > 0)

        return self._descend(len(queries), should_visit)
