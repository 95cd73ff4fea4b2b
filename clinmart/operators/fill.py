"""Simple imputation: the exact median for numeric columns and the mode for categorical columns."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.operators.distribution import Frequencies
from clinmart.operators.frames import categorical_columns, nan_to_null, numeric_columns
from clinmart.operators.profile import category_counts, null_report
from clinmart.session import run_concurrently

LOW_NULL_PERCENT = 10


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the interpolated median of each column, omitting columns with no values."""
    if not columns:
        return {}
    return dict(
        Frequencies.of(df, columns)
        .summary()
        .select("column_name", "median")
        .dropna()
        .collect()
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode as a string, omitting columns with no values. Ties resolve to the smallest value."""
    if not columns:
        return {}
    counts = category_counts(df, columns).dropna()
    return dict(
        counts.groupBy("column_name")
        .agg(F.expr("min_by(value, (-row_count, value))"))
        .collect()
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace missing values with `fill_values`. Filled numeric columns become double, as a median may be fractional."""
    numeric_names = numeric_columns(df)
    dtypes = {
        name: "double" if name in numeric_names else df.schema[name].dataType
        for name in fill_values
    }
    return nan_to_null(df).withColumns(
        {
            name: F.coalesce(name, F.lit(fill_values[name]).cast(dtypes[name]))
            for name in fill_values
        }
    )


def compute_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | str]:
    """Return the median of each numeric column and the mode of each categorical column in `columns`."""
    selected_df = df.select(*columns)
    median_values, mode_values = run_concurrently(
        df.sparkSession,
        partial(medians, df, numeric_columns(selected_df)),
        partial(modes, df, categorical_columns(selected_df)),
    )
    return median_values | mode_values


def impute_simple(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute `columns` with their medians and modes from `compute_fill_values`."""
    return fill_nulls(df, compute_fill_values(df, columns))


def low_null_columns(
    df: DataFrame, percent: float = LOW_NULL_PERCENT, report: DataFrame | None = None
) -> DataFrame:
    """Return the numeric and categorical columns whose missing percentage is strictly below `percent`.

    Pass a precomputed null `report` covering these columns to avoid a scan.
    """
    numeric_names = numeric_columns(df)
    names = [*numeric_names, *categorical_columns(df)]
    role = F.when(F.col("column_name").isin(numeric_names), "numeric").otherwise(
        "categorical"
    )
    null_stats_df = (
        null_report(df.select(*names))
        if report is None
        else report.filter(F.col("column_name").isin(names))
    )
    low_null_df = null_stats_df.filter(
        F.col("missing") * 100 < F.col("total_rows") * percent
    )
    return low_null_df.select(
        "column_name", role.alias("role"), "missing", "missing_pct"
    )
