"""Streaming reports over the staged rows. The aggregation state is two counts per report row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinmart.functions import has_disease, percentage, utc_date
from clinmart.sources.tables import latest_version_path, publish, read_table
from clinmart.streaming.batches import start

DISEASE_RATES = "disease_rates"
MONTHLY_CASES = "monthly_cases"


def _count_diseased() -> Column:
    return F.count_if(has_disease(F.col("num"))).alias("diseased")


def maintain_disease_rates(
    staged_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Republish `disease_rates`, grouped by sex and chest-pain type, after each micro-batch."""
    rates_df = (
        staged_df.filter("cp IS NOT NULL")
        .groupBy("sex", F.col("cp").alias("cp_type"))
        .agg(F.count("*").alias("total_patients"), _count_diseased())
        .withColumn(
            "disease_rate", percentage(F.col("diseased"), F.col("total_patients"))
        )
    )

    def write_batch(report_df: DataFrame, _: str) -> None:
        publish(report_df.sparkSession, output_path, {DISEASE_RATES: report_df})

    return start(rates_df, write_batch, output_path, trigger_interval, mode="complete")


def _upsert(
    updates_df: DataFrame, output_path: str, table_name: str, key_cols: Sequence[str]
) -> None:
    """Upsert `updates_df` into the table on `key_cols` and publish the result as a new version."""
    spark = updates_df.sparkSession
    merged_df = updates_df
    if version_path := latest_version_path(spark, output_path):
        existing_df = read_table(spark, version_path, table_name, updates_df.schema)
        combined_df = updates_df.withColumn("_is_new", F.lit(True)).union(
            existing_df.withColumn("_is_new", F.lit(False))
        )
        merged_df = combined_df.groupBy(*key_cols).agg(
            *[
                F.max_by(c, "_is_new").alias(c)
                for c in updates_df.columns
                if c not in key_cols
            ]
        )
    publish(spark, output_path, {table_name: merged_df})


def maintain_monthly_cases(
    staged_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `monthly_cases` per site. Late-arriving rows update the month of their event time.

    Each micro-batch upserts the full totals for the affected months, so replays are idempotent.
    """
    event_date = utc_date(F.col("event_time"))
    monthly_df = (
        staged_df.filter("event_time IS NOT NULL")
        .groupBy(
            "origin",
            F.year(event_date).alias("year"),
            F.month(event_date).alias("month"),
        )
        .agg(F.count("*").alias("total_cases"), _count_diseased())
    )

    def write_batch(updates_df: DataFrame, _: str) -> None:
        _upsert(updates_df, output_path, MONTHLY_CASES, ["origin", "year", "month"])

    return start(monthly_df, write_batch, output_path, trigger_interval, mode="update")
