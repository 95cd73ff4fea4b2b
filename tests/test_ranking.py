import pytest
from pyspark.sql import functions as F

from clinmart.operators import ranking
from clinmart.operators.frames import create_local_df
from clinmart.plans import exploration, exploration_sql, features, features_sql
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def tiny_ranges(monkeypatch):
    monkeypatch.setattr(ranking, "MIN_RANGE_ROWS", 2)
    monkeypatch.setattr(ranking, "MAX_RANGE_ROWS", 30)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_across_partitions(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = (
        session.range(1000)
        .select((F.col("id") * 37 % 1000).alias("value"))
        .repartition(partitions)
    )
    numbered_df, count = ranking.number_rows(df, "key", ["value"], start=5_000_000_000)
    assert count == 1000 and len(numbered_df.inputFiles()) > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        (value, value + 5_000_000_000) for value in range(1000)
    ]


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    numbered_df, count = ranking.number_rows(
        spark.range(0, 100, 1, 10).filter("id BETWEEN 25 AND 44 OR id > 94"), "key"
    )
    assert (
        sorted(row.key for row in numbered_df.collect()) == list(range(1, 26))
        and count == 25
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, count = ranking.number_rows(spark.range(0), "key", ["id"])
    assert (numbered_df.collect(), count) == ([], 0)


def test_running_totals_carry_across_range_boundaries(spark, tiny_ranges):
    group_sizes = {"hot": 200, None: 40, "z": 1}
    rows = [
        (group, step, step % 5 or None)
        for group, size in group_sizes.items()
        for step in range(size)
    ]
    df = create_local_df(spark, rows, "name string, step int, weight int")
    actual = ranking.running_totals(
        df, len(rows), ["name"], "step", {"w": "weight"}
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        weights = [
            (step, weight or 0) for group, step, weight in rows if group == row.name
        ]
        assert row.w_before == sum(
            weight for step, weight in weights if step < row.step
        )
        assert row.w_total == sum(weight for _, weight in weights)


@pytest.mark.parametrize(
    "job, statement",
    [
        (exploration.profile_assessments, exploration_sql.PROFILE_ASSESSMENTS),
        (exploration.roc_auc, exploration_sql.ROC_AUC),
        (features.preprocess_features, features_sql.PREPROCESS_FEATURES),
    ],
    ids=["quantiles", "auc", "codes"],
)
def test_range_partitioned_jobs_match_reference_sql(
    spark, awkward, tiny_ranges, job, statement
):
    assert_same_rows(job(spark, awkward), run_sql(awkward, statement))
