import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinmart.models import tree, unpruned_tree
from clinmart.models.logistic import LogisticModel
from clinmart.models.shallow_tree import ShallowTree
from clinmart.models.tree import TreeParams
from clinmart.models.unpruned_tree import UnprunedTree
from clinmart.operators import ranking
from clinmart.operators.frames import create_local_df
from clinmart.sources.files import StoragePath
from tests.helpers import collect_column, get_executed_plan


def make_noisy_sample(num_rows):
    """Generate five features and noisy labels that depend on two of them.

    A third of the rows share one feature vector, and one feature is constant.
    """
    rng = np.random.default_rng(1)
    x = rng.integers(0, [40, 25, 3, 60, 1], (num_rows, 5)).astype(float)
    x[: num_rows // 3] = x[0]
    return x, ((x[:, 0] - x[:, 1] + rng.normal(0, 6, num_rows)) > 7).astype(int)


def make_examples(spark, x, y):
    return create_local_df(
        spark,
        zip(range(len(y)), y, x.tolist()),
        "id bigint, label int, features array<double>",
    )


def entropy(labels):
    proportions = np.bincount(labels) / len(labels)
    return -sum(p * np.log2(p) for p in proportions if p)


def gini(labels):
    return 1 - ((np.bincount(labels) / len(labels)) ** 2).sum()


def split_cost(values, labels, threshold, impurity=entropy, min_leaf=4):
    children = labels[values <= threshold], labels[values > threshold]
    return (
        sum(len(child) * impurity(child) for child in children)
        if min(map(len, children)) >= min_leaf
        else np.inf
    )


def min_gini_cost(columns, labels):
    return min(
        split_cost(values, labels, threshold, gini, 1)
        for values in columns
        for threshold in np.unique(values)
    )


def reference_leaf_probability(fitted_tree, row):
    """Traverse the tree for one row and return the probability of label 1 at its leaf."""
    node = 0
    while fitted_tree.left[node] != node:
        node = fitted_tree.left[node] + (
            row[fitted_tree.feature[node]] > fitted_tree.threshold[node]
        )
    votes = slice(fitted_tree.first_vote[node], fitted_tree.first_vote[node + 1])
    return fitted_tree.share[votes][fitted_tree.label[votes] == 1].sum()


def trees_to_table(trees):
    return pa.Table.from_batches(
        fitted_tree.to_row(tree_id) for tree_id, fitted_tree in enumerate(trees)
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_shallow_tree_splits_are_optimal(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(tree, "INLINE_LEVELS", 2)
        monkeypatch.setattr(ranking, "MAX_RANGE_ROWS", 150)
    x, y = make_noisy_sample(500)
    train_df = make_examples(spark, x, y)
    model = ShallowTree.fit(train_df, TreeParams(5, "entropy", min_split=8, min_leaf=4))
    nodes = {node.node_id: node for node in model.nodes("abcde").collect()}
    predicted = model.predict(train_df).orderBy("id").toArrow().to_pandas()

    def check_subtree(node_id, indices):
        node, labels = nodes.pop(node_id), y[indices]
        assert (node.train_rows, node.diseased, node.majority) == (
            len(indices),
            labels.sum(),
            labels.mean() > 0.5,
        )
        assert node.entropy == pytest.approx(entropy(labels))
        min_cost = min(
            split_cost(values, labels, threshold)
            for values in x[indices].T
            for threshold in np.unique(values)
        )
        if node.feature is None:
            assert node.depth == 5 or node.entropy == 0 or min_cost == np.inf
            assert set(
                zip(predicted["leaf_id"][indices], predicted["prediction"][indices])
            ) == {(node_id, node.majority)}
        else:
            values = x[indices, "abcde".index(node.feature)]
            assert split_cost(values, labels, node.threshold) == pytest.approx(min_cost)
            check_subtree(2 * node_id, indices[values <= node.threshold])
            check_subtree(2 * node_id + 1, indices[values > node.threshold])

    check_subtree(1, np.arange(len(y)))
    assert not nodes


def test_thresholds_are_exact_for_high_cardinality_features(spark):
    x = np.random.default_rng(2).random((5000, 1))
    low, high = np.sort(x[:, 0])[1233:1235]
    model = ShallowTree.fit(
        make_examples(spark, x, (x[:, 0] > low).astype(int)), TreeParams(3)
    )
    assert collect_column(model.nodes("a"), "threshold") == [
        (low + high) / 2,
        None,
        None,
    ]


def test_unpruned_tree_separates_adjacent_floats_and_infinities(spark):
    x = np.array(
        [[-np.inf], [1 - 2**-53], [1.0], [1 + 2**-52], [1e308], [1.7e308], [np.inf]]
    )
    train_df = make_examples(spark, x, [0, 1, 0, 1, 0, 1, 0])
    predicted = UnprunedTree.fit(train_df).predict(train_df).collect()
    assert (
        [row.probability for row in predicted] == [row.label for row in predicted] != []
    )


def test_unpruned_tree_separates_all_distinct_points(spark, monkeypatch):
    monkeypatch.setattr(tree, "INLINE_LEVELS", 2)
    monkeypatch.setattr(unpruned_tree, "MIN_BRANCH_ROWS", 50)
    monkeypatch.setattr(unpruned_tree, "MAX_BRANCH_ROWS", 300)
    x, y = make_noisy_sample(1500)
    y[:100] = 1 - y[:100]
    train_df = make_examples(spark, x, y)
    model = UnprunedTree.fit(train_df)
    _, point_ids = np.unique(x, axis=0, return_inverse=True)
    positive_rates = np.bincount(point_ids, y) / np.bincount(point_ids)
    assert collect_column(
        model.predict(train_df).orderBy("id"), "probability"
    ) == pytest.approx(positive_rates[point_ids])
    subtree_rows_df = model.crown.route(train_df).join(
        model.branches.where("left > 0"), "node", "left_semi"
    )
    subtree_row_counts = collect_column(
        subtree_rows_df.groupBy("node").count(), "count"
    )
    assert len(subtree_row_counts) > 2 and max(subtree_row_counts) <= 300


def test_unpruned_tree_max_depth_includes_subtrees_grown_in_tasks(spark):
    x = np.arange(200.0)[:, None]
    train_df = make_examples(spark, x, np.arange(200) % 2)
    predicted = UnprunedTree.fit(train_df).predict(train_df)
    # With alternating labels, each level splits off one row.
    assert predicted.where("probability = label").count() == tree.MAX_DEPTH
    subtree = unpruned_tree._grow_subtree(
        train_df.withColumn("node", F.lit(2**60)).toArrow()
    )
    assert len(subtree) == 1 + 2 * (tree.MAX_DEPTH - 60)


def test_tree_levels_are_aggregated_in_parallel_and_temp_tables_are_deleted(
    spark, monkeypatch
):
    monkeypatch.setattr(tree, "INLINE_LEVELS", 1)
    temp_files = []
    label_counts = tree.label_counts
    best_splits = tree.best_splits

    def best_splits_spy(counts, *args):
        assert "Aggregate" not in get_executed_plan(counts)
        temp_files.extend(counts.inputFiles())
        return best_splits(counts, *args)

    monkeypatch.setattr(tree, "best_splits", best_splits_spy)
    monkeypatch.setattr(
        tree,
        "label_counts",
        lambda df: temp_files.extend(df.inputFiles()) or label_counts(df),
    )
    model = tree.DecisionTree.fit(
        make_examples(spark, *make_noisy_sample(300)), TreeParams(4)
    )
    assert len(model.lower) == 3 and model.nodes(spark).count() > 8
    assert len(temp_files) >= 6 and not any(
        StoragePath(spark, path).exists() for path in temp_files
    )


def test_logistic_regression_minimises_regularised_loss(spark):
    x, y = make_noisy_sample(60)
    x = np.hstack([x / 10, np.ones((len(x), 1))])
    train_df = make_examples(spark, x, y)
    model = LogisticModel.fit(train_df)
    errors = (
        np.array(collect_column(model.predict(train_df).orderBy("id"), "probability"))
        - y
    )
    assert errors.sum() == pytest.approx(0, abs=1e-4)
    assert x.T @ errors + model.weights == pytest.approx(np.zeros(6), abs=1e-4)
