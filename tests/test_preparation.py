import pytest
from pyspark.sql import functions as F

from clinmart.operators import encode, fill
from clinmart.operators.encode import Vocabulary
from clinmart.operators.frames import create_local_df
from clinmart.plans import features, features_sql
from clinmart.plans.inputs import read_assessments
from clinmart.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_column, run_sql


def test_impute_simple_fills_nulls_with_median_or_smallest_mode(spark):
    rows = [
        (1, "b", True),
        (2, "a", False),
        (3, "b", True),
        (10, "a", False),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "number int, text string, flag boolean")
    assert tuple(fill.impute_simple(df, df.columns).collect()[-1]) == (2.5, "a", False)


@pytest.mark.parametrize("rows, is_light", [(10, False), (11, True)])
def test_low_null_columns_requires_null_rate_below_10_percent(spark, rows, is_light):
    df = spark.range(rows).select(F.nullif("id", F.lit(0)).alias("x"))
    assert collect_column(fill.low_null_columns(df), "column_name") == ["x"] * is_light


@pytest.mark.parametrize("inline", [64, 1], ids=["by expression", "by join"])
def test_unseen_categories_get_next_unused_code(spark, monkeypatch, output, inline):
    monkeypatch.setattr(encode, "INLINE_CATEGORIES", inline)
    schema = "id int, text string, flag boolean, unknown string"
    train_df = create_local_df(
        spark,
        [(1, "z", True, None), (2, "a", False, None), (3, "z", None, None)],
        schema,
    )
    Vocabulary.fit(train_df, ["text", "flag", "unknown"]).save(spark, output)
    vocabulary = Vocabulary.load(spark, output)
    new_df = create_local_df(
        spark,
        [(1, "a", True, "x"), (2, "q", False, None), (3, None, None, None)],
        schema,
    )
    encoded_df = vocabulary.encode(new_df, fill_gaps=True).orderBy("id")
    assert list(map(tuple, encoded_df.collect())) == [
        (1, 0, 1, 0),
        (2, 2, 0, 0),
        (3, 1, 0, 0),
    ]
    indicators_df = (
        vocabulary.encode(new_df)
        .orderBy("id")
        .select(vocabulary.indicators().alias("ones"))
    )
    assert collect_column(indicators_df, "ones") == [
        [1, 0, 0, 1],
        [0, 0, 1, 0],
        [0, 0, 0, 0],
    ]


def test_label_encode_matches_sql_for_large_vocabularies(spark, awkward, monkeypatch):
    monkeypatch.setattr(encode, "INLINE_CATEGORIES", 3)
    assert_same_rows(
        features.label_encode(spark, awkward),
        run_sql(awkward, features_sql.LABEL_ENCODE),
    )


def test_saved_layout_maps_one_hot_positions_to_categories(spark, awkward, output):
    encoded = dict(features.one_hot_encode(spark, awkward, output).collect())
    layout = read_table(spark, output, "layout").orderBy("position").collect()
    assert [entry.position for entry in layout] == list(range(len(layout)))
    for row in read_assessments(spark, awkward).collect():
        assert encoded[row.id] == [
            int(str(row[entry.column_name]) == entry.category) for entry in layout
        ]
