import numpy as np
import pytest

from clinmart.operators import distribution, frames, moments
from clinmart.operators.frames import create_local_df
from clinmart.plans import exploration
from clinmart.schema import ASSESSMENT_SCHEMA, CONTINUOUS_FEATURES, SchemaMismatchError
from tests.awkward import NAN
from tests.helpers import collect_column, read_pandas


def make_numeric_df(spark, *values):
    return create_local_df(spark, zip(values), "x double")


def test_quartiles_are_interpolated(spark):
    row = distribution.describe(
        make_numeric_df(spark, 1, 2, 3, 10, None, NAN), ["x"]
    ).first()
    assert (row.total_rows, row.present, row.q1, row.median, row.q3, row.mode) == (
        6,
        4,
        1.75,
        2.5,
        4.75,
        1,
    )
    assert row.std == pytest.approx(np.std([1, 2, 3, 10], ddof=1))


@pytest.mark.parametrize("rows", [3, 2_001, 50_002])
@pytest.mark.parametrize(
    "key", ["id * id", "IF(id % 3 = 0, 777, id)", "IF(id % 9 = 0, NULL, xxhash64(id))"]
)
def test_describe_key_returns_exact_quartiles(spark, rows, key):
    df = spark.range(0, rows, 1, 7).selectExpr(f"{key} AS x")
    row = distribution.describe_key(df, "x").first()
    values = np.array(collect_column(df.dropna(), "x"), float)
    expected = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert (row.min_value, row.q1, row.median, row.q3, row.max_value) == pytest.approx(
        expected, rel=1e-12
    )
    assert (row.mean, row.std) == pytest.approx((values.mean(), values.std(ddof=1)))


@pytest.mark.parametrize("values", [(), (None, NAN)])
def test_empty_or_all_missing_column_has_null_statistics(spark, values):
    row = distribution.describe(make_numeric_df(spark, *values), ["x"]).first()
    assert (row.present, row.mode_rows) == (0, 0)
    assert {row.mean, row.std, row.median, row.mode, row.max_value} == {None}
    for approximate in (False, True):
        outliers = distribution.iqr_outliers(
            make_numeric_df(spark, *values), ["x"], approximate=approximate
        ).first()
        assert (outliers.lower_fence, outliers.outlier_count) == (None, 0)
    for chart_fn in (
        distribution.histogram,
        distribution.density_curve,
        distribution.box_stats,
    ):
        assert chart_fn(make_numeric_df(spark, *values), ["x"]).isEmpty()


def test_single_value_has_null_stddev_and_constant_column_has_no_density(spark):
    assert distribution.describe(make_numeric_df(spark, 5), ["x"]).first().std is None
    assert distribution.density_curve(make_numeric_df(spark, 5, 5), ["x"]).isEmpty()


def test_density_reaches_zero_between_distant_values(spark):
    values = np.array([0.0] * 5000 + [1.0] * 5000 + [1000.0])
    curve_df = distribution.density_curve(
        make_numeric_df(spark, *values), ["x"]
    ).orderBy("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(
        -0.5 * ((np.linspace(0, 1000, 200)[:, None] - values) / bandwidth) ** 2
    ) / np.sqrt(2 * np.pi)
    heights = kernels.sum(axis=1) / bandwidth * 1000 / 30
    assert collect_column(curve_df, "height") == pytest.approx(
        np.where(heights < 1e-9, 0, heights)
    )


def test_outliers_are_strictly_outside_iqr_fences(spark):
    row = distribution.iqr_outliers(
        make_numeric_df(spark, 1, 2, 3, 10, None), ["x"]
    ).first()
    assert (row.lower_fence, row.upper_fence, row.outlier_count) == (-2.75, 9.25, 1)
    assert (
        distribution.iqr_outliers(make_numeric_df(spark, 0, 0.1, 0.2, 0.3, 0.6), ["x"])
        .first()
        .outlier_count
        == 0
    )


def test_last_histogram_bin_includes_upper_bound(spark):
    bins_df = distribution.histogram(
        make_numeric_df(spark, 0, 1, 2, 3, 4), ["x"], 2
    ).orderBy("bin")
    assert collect_column(bins_df, "row_count") == [2, 3]


def test_histogram_widens_range_for_constant_column(spark):
    bins = (
        distribution.histogram(make_numeric_df(spark, 5, 5), ["x"], 2)
        .orderBy("bin")
        .drop("column_name")
        .collect()
    )
    assert list(map(tuple, bins)) == [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 2)]


def test_correlation_uses_pairwise_complete_rows(spark):
    offset = 2**62
    rows = [
        (offset + 1, 2, 0.1, 7),
        (offset + 2, None, 0.1, 1),
        (offset + 3, 5, 0.1, 7),
        (offset + 4, 9, 0.1, 7),
    ]
    df = create_local_df(
        spark, rows, "a bigint, b double, constant double, constant_with_b int"
    )
    matrix = {
        (row.x, row.y): row
        for row in moments.correlation_matrix(df, df.columns).collect()
    }
    assert matrix["a", "b"].r == matrix["b", "a"].r == pytest.approx(0.963123, abs=1e-6)
    assert (matrix["a", "b"].pairs, matrix["a", "a"].r) == (3, 1.0)
    assert (
        matrix["a", "constant"].r is None and matrix["b", "constant_with_b"].r is None
    )
    assert matrix["a", "constant_with_b"].r is not None


def assert_near_rank(values, estimate, p):
    error = 0.001 * len(values) + 1
    assert estimate in set(values)
    assert (values < estimate).sum() <= p * len(values) + error and (
        values <= estimate
    ).sum() >= p * len(values) - error


def test_approx_quartiles_are_within_rank_error(spark, folder):
    pdf = read_pandas(folder)
    groups = {
        (False, site if isinstance(site, str) else None): g
        for site, g in pdf.groupby("dataset", dropna=False)
    }
    groups[True, None] = pdf
    stats = exploration.describe_approx(spark, folder).collect()
    assert len(stats) == sum(
        group[name].notna().any()
        for group in groups.values()
        for name in CONTINUOUS_FEATURES
    )
    for row in stats:
        values = groups[row.is_total, row.dataset][row.column_name].dropna()
        assert (row.present, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean())
        for name, p in distribution.QUARTILES.items():
            assert_near_rank(values, row[name], p)


def test_outlier_counts_are_exact_for_approx_iqr_fences(spark, medium):
    pdf = read_pandas(medium)
    for row in exploration.iqr_outliers_approx(spark, medium).collect():
        values = pdf[row.column_name].dropna()
        assert_near_rank(values, row.q1, 0.25)
        assert_near_rank(values, row.q3, 0.75)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        is_inlier = values.between(row.lower_fence, row.upper_fence)
        assert (row.present, row.outlier_count) == (len(values), (~is_inlier).sum())


def test_profile_and_value_counts_are_sorted(spark, awkward):
    missing = collect_column(exploration.profile_assessments(spark, awkward), "missing")
    assert missing == sorted(missing, reverse=True)
    grades = [
        row.value
        for row in exploration.value_counts(spark, awkward).collect()
        if row.column_name == "num"
    ]
    assert grades == ["0", "1", "2", "4", "10", None]


def test_schema_mismatch_reports_mistyped_and_missing_columns(spark, awkward, output):
    bad_df = spark.read.parquet(f"{awkward}/assessments.parquet").selectExpr(
        "* EXCEPT (age, thal)", "string(age) age"
    )
    bad_df.write.parquet(f"{output}/assessments.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="age: expected int, found string; thal: expected string, found nothing",
    ):
        exploration.profile_assessments(spark, output)


def test_types_are_inferred_from_exported_csv(spark, folder):
    pdf = read_pandas(folder)
    type_map = {
        "bigint": "integer",
        "int": "integer",
        "double": "float",
        "boolean": "boolean",
        "string": "text",
    }
    inferred = exploration.csv_infer_types(spark, folder).orderBy("position").collect()
    declared = [
        (field.name, type_map[field.dataType.simpleString()])
        for field in ASSESSMENT_SCHEMA
    ]
    assert [(row.column_name, row.kind) for row in inferred] == declared
    for row in inferred:
        assert (row.total_rows, row.present) == (
            len(pdf),
            (pdf[row.column_name].dropna() != "").sum(),
        )
        assert row.role == (
            "numeric" if row.kind in ("integer", "float") else "categorical"
        )


def test_drop_sentinel_rows_preserves_nulls(spark):
    assert collect_column(
        frames.drop_sentinel_rows(make_numeric_df(spark, 0, None, 120), "x"), "x"
    ) == [None, 120]


def test_columns_are_aligned_by_name(spark):
    aligned_df = frames.align_columns(
        create_local_df(spark, [(1, 2)], "b int, extra int"), ["a", "b"]
    )
    assert aligned_df.first().asDict() == {"a": 0, "b": 1}
