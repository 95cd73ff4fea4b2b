"""Streaming jobs that read from live input folders.

Each job processes the files that have arrived in `inbox` since its last run and then stops. If
`every` is set to a trigger interval such as '1 minute', it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinmart.schema import SCORING_REQUEST_SCHEMA, STAGING, WAREHOUSE_TABLES
from clinmart.sources.deliveries import watch_deliveries
from clinmart.sources.tables import watch_table
from clinmart.streaming.ingest import ingest_deliveries
from clinmart.streaming.loading import load_continuously
from clinmart.streaming.reports import maintain_disease_rates, maintain_monthly_cases
from clinmart.streaming.scoring import answer_requests


def _read_staging_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return watch_table(spark, inbox, WAREHOUSE_TABLES[STAGING].schema)


def watch_csv_files(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming CSV deliveries to the typed table and the quarantine table."""
    return ingest_deliveries(watch_deliveries(spark, inbox), output, every)


def watch_staging(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Load incoming Parquet files of staged rows into the warehouse at `location`."""
    return load_continuously(_read_staging_stream(spark, inbox), location, every)


def watch_disease_rates(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Update disease rates by sex and chest-pain type as staged rows arrive."""
    return maintain_disease_rates(_read_staging_stream(spark, inbox), output, every)


def watch_monthly_cases(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Update monthly case counts by site as staged rows arrive."""
    return maintain_monthly_cases(_read_staging_stream(spark, inbox), output, every)


def watch_requests(
    spark: SparkSession, inbox: str, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score each incoming request once, using the model that `score_patients` published at `model`."""
    return answer_requests(
        watch_table(spark, inbox, SCORING_REQUEST_SCHEMA), model, output, every
    )
