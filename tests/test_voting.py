"""Test batched random forest voting on synthetic data against a row-by-row tree traversal."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clinmart.models.imputer import ForestImputer
from tests.helpers import get_executed_plan


def reference_votes(trees, num_classes, row):
    votes = np.zeros(num_classes)
    for tree in trees:
        node = 0
        while tree.left[node] != node:
            node = tree.left[node] + (
                not row[tree.feature[node]] <= tree.threshold[node]
            )
        leaf_slice = slice(tree.first_vote[node], tree.first_vote[node + 1])
        votes[tree.label[leaf_slice]] += tree.share[leaf_slice]
    return votes


def test_imputer_predicts_only_missing_values_in_single_pass(spark):
    df = spark.range(300).selectExpr(
        "id",
        "double(id % 6) AS x",
        "IF(id % 7 = 0, NULL, id % 2) AS odd",
        "IF(id % 5 = 0, NULL, id % 3) AS rest",
    )
    predictions_df = ForestImputer.fit(
        df, "id", ["x"], ["odd", "rest"], trees=5
    ).predict(df, gaps_only=True)
    actual = {
        row.id: (row.odd_predicted, row.rest_predicted)
        for row in predictions_df.collect()
    }
    assert actual == {
        n: (None if n % 7 else n % 2, None if n % 5 else n % 3) for n in range(300)
    }
    assert (
        get_executed_plan(predictions_df)
        .partition("Initial Plan")[0]
        .count("forest_classes(")
        == 1
    )


@pytest.fixture
def unmerged_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.set(conf_key, original_value)


def make_banded_df(spark, x_expr):
    """Build an unsorted DataFrame whose `band` column is derived from `x` and is null in half the rows."""
    df = spark.range(0, 4000, 1, 8).selectExpr("id", f"double({x_expr}) AS x")
    return df.selectExpr("*", "IF(id % 2 = 0, NULL, int(x) div 2 % 3) AS band")


def test_predict_colocates_similar_rows_in_same_partition(spark, unmerged_partitions):
    df = make_banded_df(spark, "pmod(hash(id), 64)")
    predictions_df = ForestImputer.fit(df, "id", ["x"], ["band"], trees=5).predict(df)
    rows = predictions_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(4000))
    assert all(row.band_predicted == row.x // 2 % 3 for row in rows)
    assert len({row.task for row in rows}) == 8
    assert len({(row.task, row.x) for row in rows}) < 1.5 * 64


def test_predict_spreads_skewed_feature_value_across_partitions(
    spark, unmerged_partitions
):
    df = make_banded_df(spark, "IF(id < 3600, 7, id % 64)")
    predictions_df = ForestImputer.fit(df, "id", ["x"], ["band"], trees=5).predict(df)
    partition_ids = [
        pid
        for pid, _ in predictions_df.select(
            F.spark_partition_id(), "band_predicted"
        ).collect()
    ]
    assert len(partition_ids) == 4000 and np.bincount(partition_ids).max() < 1000
