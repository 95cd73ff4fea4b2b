"""Streaming ingestion of CSV deliveries into the typed assessment table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinmart.operators.frames import union_all
from clinmart.session import run_concurrently
from clinmart.sources.deliveries import accepted_rows, parse_lines, rejected_lines
from clinmart.sources.tables import append_batch, read_table
from clinmart.streaming.batches import start


def ingest_deliveries(
    lines_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each data line exactly once to `assessments` or `quarantine`, and per-file counts to `line_counts`."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = batch_df.persist()
        tables = {
            "assessments": accepted_rows(parsed_df),
            "quarantine": rejected_lines(parsed_df),
            "line_counts": parsed_df.groupBy("file_name").agg(
                F.count("*").alias("total_lines"),
                F.expr("count_if(status = 'skipped') AS skipped"),
            ),
        }
        try:
            run_concurrently(
                batch_df.sparkSession,
                *[
                    partial(append_batch, tables[t], output_path, t, batch_name)
                    for t in tables
                ]
            )
        finally:
            parsed_df.unpersist()

    return start(parse_lines(lines_df), write_batch, output_path, trigger_interval)


def ingest_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the total, accepted, rejected and skipped line counts for each file."""
    counts_df = union_all(
        [
            read_table(spark, output_path, "line_counts"),
            read_table(spark, output_path, "assessments").selectExpr(
                "file_name", "1L AS accepted"
            ),
            read_table(spark, output_path, "quarantine").selectExpr(
                "file_name", "1L AS rejected"
            ),
        ]
    )
    count_cols = ("total_lines", "accepted", "rejected", "skipped")
    return (
        counts_df.fillna(0)
        .groupBy("file_name")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
