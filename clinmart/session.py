"""Spark session setup and parallelism helpers."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clinmart.sources.files import StoragePath

# Typical size of a Parquet row group, the smallest unit a task can scan.
SCAN_BYTES = 128 << 20

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and micro-batches repeat the same plans; the next two settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("clinmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, rows: int, least: int, most: int) -> int:
    """Return the number of tasks to use for `rows` rows.

    Uses up to one task per core while each gets at least `least` rows, and more if any would exceed `most` rows.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(rows / most), min(cores, rows // least))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition `df` before expensive work if its input files are too few and too small to use all cores."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(files) > cores
        or sum(StoragePath(spark, unquote(file)).size() for file in files)
        > cores * SCAN_BYTES
    ):
        return df
    return df.repartition(cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
