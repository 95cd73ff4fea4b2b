"""Helpers for selecting, filtering and reshaping DataFrames. Both null and NaN count as missing."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BROADCAST_ROWS = 1_000_000

# String keys of at least this length share a single key range.
_KEY_LENGTHS = 32


def _columns_of_type(df: DataFrame, *dtypes: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return _columns_of_type(df, NumericType)


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and boolean columns."""
    return _columns_of_type(df, StringType, BooleanType)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    float_columns = _columns_of_type(df, DoubleType, FloatType)
    return (
        df.withColumns(
            {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
        )
        if float_columns
        else df
    )


def is_complete(df: DataFrame) -> Column:
    """Flag rows of `df` that have no missing values."""
    missing_flags = [F.isnull(name) for name in df.columns]
    missing_flags += [
        F.isnan(name) for name in _columns_of_type(df, DoubleType, FloatType)
    ]
    return ~F.greatest(F.lit(False), *missing_flags)


def complete_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no missing values."""
    return df.dropna()


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows with at least one missing value."""
    return df.where(~is_complete(df))


def drop_sentinel_rows(df: DataFrame, column: str, sentinel: float = 0) -> DataFrame:
    """Drop rows where `column` equals `sentinel`, an invalid reading. Rows where it is missing are kept."""
    return df.where(~F.col(column).eqNullSafe(sentinel))


def filter_to_key_range(
    existing_df: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Filter `existing_df` to rows whose `key` is between the minimum and maximum in `batch`.

    The predicate is pushed down to the Parquet scan to skip row groups; a join alone would read them all.
    Numeric strings sort numerically only at equal length, so string keys get one range per length.
    """
    if key not in _columns_of_type(batch, StringType):
        return existing_df.where(
            F.col(key).between(*batch.agg(F.min(key), F.max(key)).first())
        )
    length = F.least(F.length(key), F.lit(_KEY_LENGTHS))
    key_bounds = (
        batch.dropna(subset=key).groupBy(length).agg(F.min(key), F.max(key)).collect()
    )
    range_predicates = [
        F.col(key).between(low, high) for _, low, high in sorted(key_bounds)
    ]
    return existing_df.where(reduce(operator.or_, range_predicates, F.lit(False)))


def align_columns(
    df: DataFrame, columns: Sequence[str], fill_value: Any = 0
) -> DataFrame:
    """Select exactly `columns` in order, adding any absent column as the constant `fill_value`."""
    return df.select(
        *[
            name if name in df.columns else F.lit(fill_value).alias(name)
            for name in columns
        ]
    )


def unpivot_values(
    df: DataFrame,
    values: Mapping[str, Column],
    id_columns: Sequence[str] = (),
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, with `id_columns`, `column_name` and the value."""
    return df.unpivot(
        list(id_columns),
        [value.alias(column) for column, value in values.items()],
        "column_name",
        value_name,
    )


def count_values(
    df: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` per group, `column_name` and `value`, including nulls, for many columns in one scan."""
    # Grouping by column position is cheaper than grouping by column name.
    exploded_df = df.select(
        *by, F.posexplode(F.array(*values.values())).alias("position", "value")
    )
    counts = exploded_df.groupBy(*by, "position", "value").agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        *by,
        F.get(F.lit(list(values)), "position").alias("column_name"),
        "value",
        "row_count",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling absent columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared key columns using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and scans need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `rows` is within `BROADCAST_ROWS`; larger ones use a shuffle join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
