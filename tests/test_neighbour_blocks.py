"""Test how large tables of donors are partitioned into blocks, using small synthetic tables."""

import numpy as np

from clinmart.operators.frames import create_local_df
from clinmart.operators.neighbours import NeighbourSearch, nearest, search, slices
from tests.test_neighbours import brute_force_knn, distances


def test_large_table_partitioning_limits_donor_replication(spark, monkeypatch):
    donor_counts = []
    cut_into_blocks = search.cut_into_blocks

    def cut_into_blocks_spy(*args):
        donors_df, levels = cut_into_blocks(*args)
        donor_counts.append(donors_df.count())
        return donors_df, levels

    monkeypatch.setattr(search, "cut_into_blocks", cut_into_blocks_spy)
    for name in ("MIN_CELL_ROWS", "MAX_CELL_ROWS", "PROBED_CELL_ROWS"):
        monkeypatch.setattr(search, name, 400, raising=False)
    # Feature a has the wider range but is often missing; b has a narrower range and is never missing.
    rng = np.random.default_rng(4)
    points = np.where(
        rng.random((3200, 3)) < [0.2, 0, 0.3],
        np.nan,
        rng.integers(0, [2000, 200, 4], (3200, 3)),
    )
    ids = np.arange(len(points))
    df = create_local_df(
        spark, zip(ids, *points.T), "id bigint, a double, b double, c double"
    )

    imputations = NeighbourSearch("abc", "ac").donors_of(df, df, "id").collect()

    assert donor_counts[0] < 1.3 * len(points)
    assert len(imputations) == np.isnan(points).sum()
    for row in imputations:
        eligible = ~np.isnan(points[:, "abc".index(row.column_name)])
        assert row.donor_ids == sorted(
            ids[eligible][
                brute_force_knn(points[eligible], ids[eligible], points[row.id])
            ]
        )


def test_probe_returns_exact_distances_while_pruning_most_pairs(monkeypatch):
    pair_counts = []
    rough_distances = nearest.rough_distances

    def rough_distances_spy(points, donor_mask, queries, target_indices):
        pair_counts.append(len(points) * len(queries))
        return rough_distances(points, donor_mask, queries, target_indices)

    monkeypatch.setattr(nearest, "rough_distances", rough_distances_spy)
    rng = np.random.default_rng(6)
    points = rng.integers(0, 300, (120_000, 3)).astype(float)
    queries = rng.integers(0, 300, (1000, 2)).astype(float)
    points[::3, :2], points[::3, 2], points[1::7, 2] = queries[0], 1, np.nan

    actual = slices._k_smallest_distances(
        np.split(points, 2), queries, np.full(1000, 2), 5
    )

    eligible_points = points[~np.isnan(points[:, 2]), :2]
    assert actual[:40].tolist() == [
        np.sort(distances(eligible_points, query))[:5].tolist()
        for query in queries[:40]
    ]
    assert 0 < sum(pair_counts) < len(points) * len(queries) / 5
