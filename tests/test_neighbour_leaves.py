"""Test nearest neighbour search within a single block, using synthetic points."""

import numpy as np
import pytest

from clinmart.operators.neighbours import kdtree
from clinmart.operators.neighbours.nearest import nearest
from tests.test_neighbours import brute_force_knn, random_points, distances


@pytest.mark.parametrize(
    "gap_share, levels, offset",
    [(0, 40, 0), (0.05, 3, 0), (0.3, 40, 1e9), (0.6, 40, 0)],
)
def test_single_search_handles_multiple_target_columns(
    monkeypatch, gap_share, levels, offset
):
    monkeypatch.setattr(kdtree, "LEAF_PAIRS", 6000)
    monkeypatch.setattr(kdtree, "OWN_TREE_QUERIES", 10)
    rng = np.random.default_rng(levels)
    points, queries = np.split(
        random_points(rng, 2300, 5, gap_share, levels) + offset, [2000]
    )
    donor_mask = rng.random((2000, 4)) < [0, 0.2, 0.6, 0.9]
    target_indices = rng.integers(0, 4, 300)
    ids = rng.permutation(2000)
    radius = rng.choice([0, 30, np.inf], 300)

    query_indices, neighbours, _ = nearest(
        points, ids, queries, radius, 5, donor_mask, target_indices
    )

    for i, query in enumerate(queries):
        eligible = np.flatnonzero(
            donor_mask[:, target_indices[i]] & (distances(points, query) <= radius[i])
        )
        assert list(neighbours[query_indices == i]) == list(
            eligible[brute_force_knn(points[eligible], ids[eligible], query)]
        )


def test_kdtree_splits_only_nodes_reached_by_queries(monkeypatch):
    split_calls, sampled_cut = [], kdtree._sampled_cut
    monkeypatch.setattr(
        kdtree,
        "_sampled_cut",
        lambda *args: split_calls.append(1) or sampled_cut(*args),
    )
    points = np.random.default_rng(0).random((200_000, 3))
    ids = np.arange(len(points))
    corner_query = np.zeros((1, 3))
    _, neighbours, _ = nearest(points, ids, corner_query, np.array([0.01]), 5)
    assert list(neighbours) == brute_force_knn(points, ids, corner_query[0])
    assert len(split_calls) < 10
