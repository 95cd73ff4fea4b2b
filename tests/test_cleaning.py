from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinmart.models.imputer import ForestImputer
from clinmart.plans import cleaning, cleaning_sql
from clinmart.plans.inputs import read_assessments
from clinmart.sources.tables import read_table
from tests.awkward import make_edge_case_tables, write_tables
from tests.helpers import assert_same_rows, collect_column, run_sql, to_pandas

LEARNED = list(cleaning.FOREST_TARGETS)


def test_backfill_gives_duplicates_same_event_time_and_preserves_existing_times(
    spark, awkward, output
):
    backfilled_df = cleaning.backfill_event_time(spark, awkward)
    assert (
        backfilled_df.distinct().count()
        == backfilled_df.select("id").distinct().count()
        < backfilled_df.count()
    )
    timestamped_df = read_assessments(spark, awkward).withColumn(
        "event_time", F.lit(datetime(2001, 2, 3, tzinfo=timezone.utc))
    )
    timestamped_df.write.parquet(f"{output}/assessments.parquet")
    assert_same_rows(
        cleaning.backfill_event_time(spark, output),
        timestamped_df.select("id", "event_time"),
    )


def test_forest_imputer_fills_only_nulls(spark, awkward):
    before = (
        run_sql(awkward, cleaning_sql.IMPUTE_LIGHT_GAPS)
        .to_pandas()
        .sort_values("id", ignore_index=True)
    )
    after = to_pandas(cleaning.impute_by_forest(spark, awkward, trees=15)).sort_values(
        "id", ignore_index=True
    )
    assert (
        after["id"].equals(before["id"])
        and len(after.drop_duplicates()) == after["id"].nunique()
    )
    assert (after["role"] == "apply").equals(before.isna().any(axis=1))
    role_counts = after.drop_duplicates()["role"].value_counts()
    assert role_counts["test"] == -(
        -(role_counts["test"] + role_counts["train"]) * 15 // 100
    )
    for name in LEARNED:
        assert after[name].equals(before[name].fillna(after[f"{name}_predicted"]))
        assert set(after[f"{name}_predicted"]) <= set(
            before[name][after["role"] == "train"]
        )

    held_out = after[after["role"] == "test"].drop_duplicates()
    quality = cleaning.imputer_quality(spark, awkward, trees=15).collect()
    assert sum(row.complete_rows for row in quality) == 3 * (
        role_counts["test"] + role_counts["train"]
    )
    for row in quality:
        actual, predicted = (
            held_out[name].astype(str)
            for name in (row.target, f"{row.target}_predicted")
        )
        true_positives = (actual == row.class_name) & (predicted == row.class_name)
        assert (row.support, row.predicted) == (
            (actual == row.class_name).sum(),
            (predicted == row.class_name).sum(),
        )
        assert (row.correct, row.accuracy) == (
            true_positives.sum(),
            pytest.approx((actual == predicted).mean()),
        )


def test_forest_imputer_leaves_nulls_when_no_rows_are_complete(spark, tmp_path):
    rows = [row | {"thal": None} for row in make_edge_case_tables()["assessments"]]
    imputed = to_pandas(
        cleaning.impute_by_forest(
            spark, write_tables(tmp_path, {"assessments": rows}), trees=3
        )
    )
    assert len(imputed) == len(rows) and set(imputed["role"]) == {"apply"}
    assert imputed[["thal", "slope_predicted", "ca_predicted"]].isna().all(axis=None)


def test_forest_imputer_handles_many_misspelt_classes_and_duplicate_ids(spark):
    df = spark.range(1500).selectExpr(
        "id % 700 AS id",
        "double(id % 2) AS x",
        "IF(id < 200, concat('typo ', id), IF(id % 2 = 0, 'a', 'b')) AS kind",
    )
    imputer = ForestImputer.fit(df, "id", ["x"], ["kind"], trees=10)
    imputed_df = imputer.transform(df.withColumn("kind", F.lit(None).cast("string")))
    assert {(row.x, row.kind) for row in imputed_df.collect()} == {(0, "a"), (1, "b")}
    assert imputer.quality().count() == 202


def test_forest_imputer_predicts_all_classes_and_formats_numeric_labels_as_decimals(
    spark,
):
    df = spark.range(1200).selectExpr(
        *("id", "double(id % 40) AS x", "concat('kind ', id % 40) AS kind"),
        "array(2D, 2.26D, 1e7D, 1e-5D)[int(id % 4)] AS ca",
    )
    quality = ForestImputer.fit(df, "id", ["x"], ["kind", "ca"], trees=10).quality()
    assert (
        set(collect_column(quality, "accuracy")) == {1.0}
        and quality.where("target = 'kind'").count() == 40
    )
    assert set(collect_column(quality.where("target = 'ca'"), "class_name")) == {
        "2.0",
        "2.26",
        "10000000.0",
        "0.00001",
    }


def test_forest_imputer_beats_majority_class_baseline(spark, medium):
    for _, class_metrics in to_pandas(cleaning.imputer_quality(spark, medium)).groupby(
        "target"
    ):
        assert (
            class_metrics["accuracy"].min()
            > class_metrics["support"].max() / class_metrics["support"].sum() + 0.04
        )


def test_cleaning_pipeline_matches_individual_steps(spark, folder, output):
    cleaned_df = cleaning.clean_assessments(spark, folder, output, trees=10)
    repair_sql = cleaning_sql.REPAIR_CHOLESTEROL.replace("assessments", "kept")
    expected = run_sql(
        folder,
        f"""
        WITH kept AS (SELECT * FROM ({cleaning_sql.IMPUTE_LIGHT_GAPS}) WHERE trestbps IS DISTINCT FROM 0)
        SELECT kept.* EXCLUDE (slope, ca, thal) REPLACE (repairs.chol AS chol)
        FROM kept JOIN (SELECT DISTINCT * FROM ({repair_sql})) repairs USING (id)
        """,
    )
    assert_same_rows(cleaned_df.drop("event_time", *LEARNED), expected)

    actual = to_pandas(cleaned_df)
    raw = (
        to_pandas(read_assessments(spark, folder)).drop_duplicates("id").set_index("id")
    )
    observed = raw.loc[actual["id"], LEARNED]
    assert actual[[*LEARNED, "event_time"]].notna().all(axis=None)
    assert (
        pd.isna(observed.values) | (observed.values == actual[LEARNED].values)
    ).all()
    null_counts_df = read_table(spark, output, "gaps").where("stage = 'after'")
    assert {
        row.column_name: row.missing for row in null_counts_df.collect()
    } == actual.isna().sum().to_dict()
    assert read_table(spark, output, "outliers").count() == 5
    assert {
        row.target for row in read_table(spark, output, "imputer_quality").collect()
    } == set(LEARNED)
