"""Compare nearest neighbour search with a brute-force reference implementation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinmart.operators.frames import create_local_df
from clinmart.operators.neighbours import NeighbourSearch, blocks, search
from clinmart.operators.neighbours.nearest import nearest
from clinmart.plans import cleaning
from clinmart.schema import FEATURES, NUMERIC_FEATURES
from tests.helpers import read_encoded_features, collect_column


def distances(points, query):
    differences = points - query
    num_shared_features = (~np.isnan(differences)).sum(axis=1)
    with np.errstate(invalid="ignore"):
        return np.round(
            np.nansum(differences**2, axis=1) * len(query) / num_shared_features, 6
        )


def brute_force_knn(points, ids, query, k=5):
    """Return the indices of the k nearest points, skipping NaN distances and breaking ties by id."""
    query_distances = distances(points, query)
    return [
        index
        for index in np.lexsort((ids, query_distances))
        if not np.isnan(query_distances[index])
    ][:k]


def random_points(rng, num_rows, num_features, missing_rate, cardinality):
    points = rng.integers(0, cardinality, (num_rows, num_features)) * rng.choice(
        [0.1, 1.0, 25.0], num_features
    )
    return np.where(rng.random(points.shape) < missing_rate, np.nan, points)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    rows=st.sampled_from([1, 4, 300, 2500]),
    width=st.integers(1, 6),
    gap_share=st.sampled_from([0, 0.05, 0.6]),
    levels=st.sampled_from([1, 3, 40]),
    offset=st.sampled_from([0, 1e9]),
)
def test_tree_search_matches_brute_force(seed, rows, width, gap_share, levels, offset):
    rng = np.random.default_rng(seed)
    points, queries = np.split(
        random_points(rng, rows + 25, width, gap_share, levels) + offset, [rows]
    )
    ids = rng.permutation(rows)
    query_indices, neighbours, _ = nearest(
        points, ids, queries, np.full(len(queries), np.inf), 5
    )
    for i, query in enumerate(queries):
        assert list(neighbours[query_indices == i]) == brute_force_knn(
            points, ids, query
        )


@pytest.fixture
def tiny_cells(monkeypatch):
    monkeypatch.setattr(search, "MIN_CELL_ROWS", 10)
    monkeypatch.setattr(search, "MAX_CELL_ROWS", 40)


@pytest.mark.parametrize(
    "as_if_huge", [False, True], ids=["one broadcast level", "several shuffled levels"]
)
def test_search_across_many_cells_matches_brute_force(
    spark, tiny_cells, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(blocks, "MAX_SAMPLE_ROWS", 80)
        monkeypatch.setattr(blocks, "BROADCAST_TREE_BYTES", 0)
    rng = np.random.default_rng(3)
    points = np.where(
        rng.random((900, 4)) < 0.08,
        np.nan,
        rng.integers(0, 30, (900, 4)) * [9.0, 8.0, 1.0, 1.0],
    )
    points[:300, :2] = np.nan
    points = np.vstack(
        [
            points,
            np.tile([50.0, 40.0, np.nan, 3.0], (450, 1)),
            [[1e6, 0, 0, np.nan]],
            [[np.nan] * 4],
        ]
    )
    ids = rng.permutation(len(points))
    df = create_local_df(
        spark, zip(ids, *points.T), "id bigint, a double, b double, c double, d double"
    )

    imputations = NeighbourSearch("abcd", "abcd").donors_of(df, df, "id").collect()

    assert len(imputations) == np.isnan(points).sum()
    for row in imputations:
        eligible = ~np.isnan(points[:, "abcd".index(row.column_name)])
        expected_indices = brute_force_knn(
            points[eligible], ids[eligible], points[ids == row.id][0]
        )
        assert row.donor_ids == sorted(ids[eligible][expected_indices])


def impute(spark, rows, **options):
    df = create_local_df(
        spark,
        [(id_, *row) for id_, row in enumerate(rows)],
        "id bigint, x double, y double",
    )
    return collect_column(
        NeighbourSearch(["x"], ["y"], **options).impute(df, df, "id").orderBy("id"), "y"
    )


def test_impute_ignores_distant_rows_and_falls_back_to_mean_without_shared_features(
    spark,
):
    imputed = impute(
        spark,
        [
            (1, 10),
            (2, 20),
            (3, 30),
            (4, 40),
            (5, 50),
            (100, 1050),
            (3, None),
            (None, None),
        ],
    )
    assert imputed == [10, 20, 30, 40, 50, 1050, 30, 200]


def test_impute_breaks_ties_by_smallest_key(spark):
    assert impute(spark, [(4, 7), (2, 9), (3, None)], k=1)[-1] == 7


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, None)], [(1, 5), (2, 6)]],
    ids=["empty", "no donors", "no gaps"],
)
def test_impute_is_noop_without_nulls_or_donors(spark, rows):
    assert impute(spark, rows) == [y for _, y in rows]


@pytest.fixture
def visits(monkeypatch):
    """Record the mean block visits per missing value for each search, using a fixed block size."""
    mean_visits = []
    original_visited = NeighbourSearch._visited

    def visited_spy(*args):
        visits_df = original_visited(*args)
        mean_visits.append(
            visits_df.agg(F.count("*") / F.count_if(F.col("depth") < 0)).first()[0]
        )
        return visits_df

    monkeypatch.setattr(NeighbourSearch, "_visited", visited_spy)
    monkeypatch.setattr(search, "MIN_CELL_ROWS", 1000)
    monkeypatch.setattr(search, "MAX_CELL_ROWS", 1000)
    return mean_visits


def donor_tolerance_rates(folder, imputations):
    """Return the fraction of imputations within tolerance for each column.

    An imputation is within tolerance if its farthest donor is within 1.5 times the exact
    fifth-nearest distance. Up to 1,000 evenly spaced imputations are sampled per column.
    """
    ids, points = read_encoded_features(folder)
    expected = {
        (id_, name)
        for name in NUMERIC_FEATURES
        for id_ in ids[np.isnan(points[:, FEATURES.index(name)])]
    }
    assert sorted((row.id, row.column_name) for row in imputations) == sorted(expected)
    in_tolerance = {}
    by_column = [
        sorted(row for row in imputations if row.column_name == name)
        for name in NUMERIC_FEATURES
    ]
    for row in (
        row
        for column_rows in by_column
        for row in column_rows[:: 1 + len(column_rows) // 1000]
    ):
        values = points[:, FEATURES.index(row.column_name)]
        query_distances = distances(points, points[ids == row.id][0])
        donor_indices = [
            np.flatnonzero(ids == donor_id)[0] for donor_id in row.donor_ids
        ]
        assert len(donor_indices) == 5 and row.value == pytest.approx(
            values[donor_indices].mean()
        )
        kth_distance = np.partition(query_distances[~np.isnan(values)], 4)[4]
        in_tolerance.setdefault(row.column_name, []).append(
            query_distances[donor_indices].max() <= 1.5 * kth_distance + 1e-5
        )
    return [np.mean(outcomes) for outcomes in in_tolerance.values()]


def test_approximate_search_can_guarantee_tolerance_for_all_imputations(
    spark, folder, visits
):
    assert (
        min(
            donor_tolerance_rates(
                folder, cleaning.impute_knn_approx(spark, folder, within=1).collect()
            )
        )
        == 1
    )


def test_block_visits_per_query_at_most_double_with_10x_donors(
    spark, medium, large, visits, monkeypatch
):
    monkeypatch.setattr(search, "MIN_CELL_ROWS", 3000)
    monkeypatch.setattr(search, "MAX_CELL_ROWS", 3000)
    # Only 1 in 50 missing values is queried, so scale the cost by 50 to compensate during block planning.
    monkeypatch.setattr(search, "CROSSING_COST", 50 * search.CROSSING_COST)
    for folder in (medium, large):
        _, encoded_df = cleaning._encode_assessments(spark, folder)
        NeighbourSearch(FEATURES, NUMERIC_FEATURES)._visited(
            encoded_df.filter("id % 50 = 0"), encoded_df, "id"
        )
    assert visits[1] <= 2 * visits[0]


def test_approximate_search_skips_most_block_visits_and_meets_tolerance(
    spark, medium, visits
):
    imputations = cleaning.impute_knn_approx(spark, medium).collect()
    _, encoded_df = cleaning._encode_assessments(spark, medium)
    NeighbourSearch(FEATURES, NUMERIC_FEATURES)._visited(encoded_df, encoded_df, "id")
    assert visits[0] < 0.42 * visits[1]
    assert min(donor_tolerance_rates(medium, imputations)) >= 0.9
