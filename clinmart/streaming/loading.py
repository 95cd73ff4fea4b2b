"""Streaming load of staged rows into the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinmart.sources.scratch import materialize
from clinmart.streaming.batches import start
from clinmart.warehouse import Warehouse
from clinmart.warehouse.load import load


def load_continuously(
    staged_df: DataFrame,
    location: str,
    trigger_interval: str | None = None,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Run the batch load on each micro-batch. It inserts only missing rows, so replays are idempotent."""

    def write_batch(batch_df: DataFrame, _: str) -> None:
        load(
            Warehouse(batch_df.sparkSession, location), loaded_at, materialize(batch_df)
        )

    return start(staged_df, write_batch, location, trigger_interval)
