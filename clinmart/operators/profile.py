"""Data profiling: null counts, category counts and hierarchies. Each takes one scan regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import category_text, percentage
from clinmart.operators.distribution import QUARTILES, Frequencies, describe_key
from clinmart.operators.frames import (
    count_values,
    join_null_safe,
    nan_to_null,
    numeric_columns,
    create_local_df,
    union_all,
)
from clinmart.session import run_concurrently
from clinmart.sources.scratch import materialize


def _null_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    counts = (
        nan_to_null(df)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in columns])
    )
    return counts.unpivot(
        [*group_cols, "_rows"], list(columns), "column_name", "present"
    ).selectExpr(
        *group_cols,
        "column_name",
        "_rows AS total_rows",
        "present",
        "_rows - present AS missing",
    )


def null_report(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of present and missing values."""
    types = create_local_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    missing_pct = percentage(F.col("missing"), F.col("total_rows"), half_even=True)
    return types.join(_null_counts(df, df.columns), "column_name").withColumn(
        "missing_pct", missing_pct
    )


def profile(df: DataFrame, key: str) -> DataFrame:
    """Return `null_report` with summary statistics for `key` and the other numeric columns, most missing first."""
    key_stats, column_stats = run_concurrently(
        df.sparkSession,
        lambda: describe_key(df, key),
        lambda: Frequencies.of(df, numeric_columns(df.drop(key))).summary(),
    )
    stat_cols = ("mean", "std", "min_value", *QUARTILES, "max_value")
    statistics = union_all([key_stats, column_stats]).select("column_name", *stat_cols)
    return (
        null_report(df)
        .join(statistics, "column_name", "left")
        .orderBy(F.desc("missing"), "column_name")
    )


def null_map(df: DataFrame, key: str, bucket_size: int) -> DataFrame:
    """Return each column's null rate per bucket of `bucket_size` consecutive keys."""
    bucketed = df.withColumn(
        "bucket_start", F.col(key) - F.pmod(key, F.lit(bucket_size))
    )
    counts = _null_counts(bucketed, df.columns, ["bucket_start"]).drop("present")
    return counts.withColumn("missing_share", F.col("missing") / F.col("total_rows"))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` per `column_name` and `value`, with each value as a string or null."""
    string_cols = {
        name: category_text(F.col(name), df.schema[name].dataType) for name in columns
    }
    return count_values(nan_to_null(df), string_cols)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `category_counts` sorted by column and value, with numbers in numeric order and nulls last."""
    numeric_value = F.when(
        F.col("column_name").isin(numeric_columns(df)),
        F.col("value").try_cast("double"),
    )
    return category_counts(df, columns).orderBy(
        "column_name", numeric_value.asc_nulls_last(), F.asc_nulls_last("value")
    )


def hierarchy_counts(df: DataFrame, path: Sequence[str]) -> DataFrame:
    """Roll up row counts by each prefix of `path`, with each node's share of its parent. Depth 0 is the grand total."""
    leaves = materialize(df.groupBy(*path).count())
    levels = [
        leaves.groupBy(*path[:depth]).agg(
            F.expr("coalesce(sum(count), 0) AS row_count"), F.lit(depth).alias("depth")
        )
        for depth in range(len(path) + 1)
    ]
    nodes = union_all(levels)
    parent_keys = {
        f"_parent_{name}": F.when(F.col("depth") > index + 1, F.col(name))
        for index, name in enumerate(path)
    }
    parents = nodes.select((F.col("depth") + 1), *path, "row_count").toDF(
        "depth", *parent_keys, "parent_rows"
    )
    return join_null_safe(
        nodes.withColumns(parent_keys), parents, ["depth", *parent_keys], "left"
    ).select(
        "depth",
        *path,
        "row_count",
        F.try_divide("row_count", "parent_rows").alias("parent_share"),
    )
