"""Test helpers for comparing tables and reading input data without Spark."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinmart.schema import CATEGORICAL_FEATURES, FEATURES
from tests.awkward import SCHEMAS


def run_sql(data_dir: str, query: str, tables: Iterable[str] = (*SCHEMAS,)) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in tables:
            if name in query:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def read_pandas(data_dir: str, name: str = "assessments") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _sort_key(row: tuple) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{round(value, 7) + 0.0:.6g}" if isinstance(value, float) else ""
        for value in row
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize(value: object) -> object:
        return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value

    return sorted(
        (tuple(map(normalize, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_encoded_features(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the assessment ids and their 13 features, label-encoding categoricals with null as its own category."""
    assessments = read_pandas(data_dir)
    for name in CATEGORICAL_FEATURES:
        assessments[name] = pd.factorize(
            assessments[name].map(lambda value: "nan" if value is None else str(value)),
            sort=True,
        )[0]
    return assessments["id"].to_numpy(), assessments[list(FEATURES)].to_numpy(float)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
