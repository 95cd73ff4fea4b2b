import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clinmart.llm.search import VectorIndex, build_index, mtree, quantize
from clinmart.operators.frames import create_local_df
from tests.llm.corpus import with_extra_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(ids, vectors, query, exclude_id, k):
    scores = vectors @ query
    return [
        (ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != exclude_id
    ][:k]


def search_all(ids, vectors, query_indices, k, page_size):
    tree = mtree.bulk_load(ids, vectors, page_size)
    min_scores = np.full(len(query_indices), mtree.NO_SCORE)
    return mtree.search(tree, vectors[query_indices], min_scores, k)


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    rows=st.sampled_from([1, 7, 300]),
    width=st.sampled_from([1, 3, 20]),
    span=st.sampled_from([1, 3, 1000, 4 * 10**8]),
    page_size=st.sampled_from([2, 16]),
)
def test_tree_search_matches_brute_force(seed, rows, width, span, page_size):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(rows) - 3
    vectors = rng.integers(-span, span, (rows, width))
    query_indices = np.arange(min(rows, 9))
    result = search_all(ids, vectors, query_indices, 5, page_size)
    for query_index, hit_ids, scores in zip(query_indices, result.ids, result.scores):
        hits = [hit for hit in zip(hit_ids, scores) if hit[1] > mtree.NO_SCORE]
        assert hits == brute_force_top_k(ids, vectors, vectors[query_index], None, 5)


def make_clustered_vectors(rng, num_rows):
    centroids = rng.normal(size=(30, 8))
    points = centroids[rng.integers(30, size=num_rows)] + rng.normal(
        0, 0.03, (num_rows, 8)
    )
    return (1024 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )


def test_pruning_skips_most_computations_on_clustered_vectors():
    vectors = make_clustered_vectors(np.random.default_rng(1), 6000)
    assert search_all(np.arange(6000), vectors, np.array([0]), 10, 32).computed < 600


def test_sharded_search_on_skewed_vectors_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng, 1200) * rng.integers(1, 3, (1200, 1))
    ids = rng.permutation(1200) - 100
    vectors[::3] = vectors[0]
    vectors_df = quantize(
        create_local_df(spark, zip(ids, (vectors / 1024).tolist()), SCHEMA)
    )
    index = build_index(vectors_df, shard_rows=60, page_size=8)
    actual = index.top_k(vectors_df.filter("vec_id % 20 = 0")).collect()
    expected = [
        (ids[i], rank, *hit)
        for i in np.flatnonzero(ids % 20 == 0)
        for rank, hit in enumerate(
            brute_force_top_k(ids, vectors, vectors[i], ids[i], 10), 1
        )
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    leaf_counts_df = (
        index.entries.filter(f"child = {mtree.NO_CHILD}").groupBy("shard").count()
    )
    assert max(row["count"] for row in leaf_counts_df.collect()) < 100


def test_duplicate_queries_share_one_search_per_shard(spark, monkeypatch):
    row_counts = []
    original_visit = VectorIndex._visit

    def spy_on_visit(index, shard_queries_df, k):
        row_counts.append(shard_queries_df.count())
        return original_visit(index, shard_queries_df, k)

    monkeypatch.setattr(VectorIndex, "_visit", spy_on_visit)
    duplicates_df = quantize(
        create_local_df(spark, [(n, [1.0, 0.5]) for n in range(600)], SCHEMA)
    )
    actual = (
        build_index(duplicates_df, shard_rows=100)
        .top_k(duplicates_df, 2)
        .select("query_id", "rank", "vec_id")
        .collect()
    )
    expected = [
        (n, *hit)
        for n in range(600)
        for hit in enumerate(sorted({0, 1, 2} - {n})[:2], 1)
    ]
    assert sorted(map(tuple, actual)) == expected and sum(row_counts) == 6


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [1.0]),
        (3, []),
        (4, [0.0] * 999 + [5.0]),
        (9, [0.0, 1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = quantize(
        with_extra_columns(
            create_local_df(spark, rows, SCHEMA), "vector", "score", "shard"
        )
    )
    index = build_index(vectors_df)
    actual = index.top_k(vectors_df.filter("vec_id = 1")).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in actual] == [
        (2, 1 << 20),
        (3, 0),
        (4, 0),
        (9, -1024),
    ]
    assert tuple(
        index.top_k(vectors_df.filter("vec_id = 1"), 1, skip_own=False).first()
    ) == (1, 1, 1, (1 << 20) + 1)
    assert (
        index.top_k(vectors_df.limit(0)).isEmpty()
        and build_index(vectors_df.limit(0)).top_k(vectors_df).isEmpty()
    )
