"""Readers for the jobs' raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinmart.operators.frames import nan_to_null
from clinmart.schema import (
    ASSESSMENT_SCHEMA,
    CLEANED_ASSESSMENT_SCHEMA,
    FEATURES,
    require_schema,
)
from clinmart.sources.tables import read_table

DELIVERY_LINES = "delivery_lines"
REQUESTS = "scoring_requests"


def read_assessments(
    spark: SparkSession, folder: str, keep_event_time: bool = False
) -> DataFrame:
    """Read the 16 assessment columns, validating the schema and converting NaN to null.

    Accepts raw or cleaned tables. In a cleaned table, `age` is a double because of median imputation.
    """
    df = read_table(spark, folder, "assessments")
    require_schema(
        df,
        (
            CLEANED_ASSESSMENT_SCHEMA
            if ("age", "double") in df.dtypes
            else ASSESSMENT_SCHEMA
        ),
    )
    extra_columns = (
        ["event_time"] if keep_event_time and "event_time" in df.columns else []
    )
    return nan_to_null(df.select(*ASSESSMENT_SCHEMA.names, *extra_columns))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the scoring requests, keeping duplicates from retries and converting NaN to null."""
    return nan_to_null(read_table(spark, folder, REQUESTS))


def read_distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated requests, selecting `request_id` and whichever of the 13 features are present."""
    requests_df = read_requests(spark, folder)
    return requests_df.select(
        "request_id", *[name for name in FEATURES if name in requests_df.columns]
    ).distinct()


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of CSV deliveries, which has one row per line."""
    return read_table(spark, folder, DELIVERY_LINES)
