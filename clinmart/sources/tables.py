"""Folder-based Parquet tables with atomic appends and overwrites.

Each table is stored as `NAME.parquet`. Writes are staged in a hidden folder and committed with
a single rename, so readers never see a partial write:

* an append adds a *batch* folder inside the table;
* an overwrite adds a *version* folder (`edition-N`) holding all of a job's tables, and readers use
  the latest version. Older versions are retained until their owner deletes them.

Each location requires a single writer at a time and storage with atomic folder renames.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clinmart.session import run_concurrently
from clinmart.sources.files import StoragePath
from clinmart.sources.scratch import scratch_path

# File stream options: cap the micro-batch size and never skip a file because of its age.
WATCH_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 64 << 30,
    "maxFileAge": "36500d",
}

Tables = Mapping[str, DataFrame]

_VERSION_PATTERN = re.compile(r"edition-(\d+)")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_paths(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or table folders, including all committed batches."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from `folder`, falling back to the latest version published there."""
    if not StoragePath(spark, table_path(folder, name)).exists():
        folder = latest_version_path(spark, folder) or folder
    return read_paths(spark, table_path(folder, name), schema=schema)


def watch_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files as they arrive under `path`."""
    return spark.readStream.options(**WATCH_OPTIONS).schema(schema).parquet(path)


def _new_pending_path(folder: str) -> str:
    return f"{folder}/_pending/{uuid.uuid4().hex}"


def has_batch(spark: SparkSession, folder: str, name: str, batch: str) -> bool:
    """Check whether the table already contains the named batch."""
    return StoragePath(spark, f"{table_path(folder, name)}/batch-{batch}").exists()


def list_batches(spark: SparkSession, location: str) -> list[str]:
    """List the paths of a table's committed batches and top-level files. A single-file table counts as one batch."""
    path = StoragePath(spark, location)
    return (
        [location]
        if path.is_file()
        else [f"{location}/{name}" for name in path.children() if name[0] not in "_."]
    )


def append_batch(
    df: DataFrame,
    folder: str,
    name: str,
    batch: str | None = None,
    check: Callable[[], None] | None = None,
) -> None:
    """Atomically append `df` to a table. Appending a named batch is idempotent.

    `check` runs after the rows are written and before they are committed; it can raise to abort the append.
    """
    spark = df.sparkSession
    location = table_path(folder, name)
    batch = batch or uuid.uuid4().hex
    if not has_batch(spark, folder, name, batch):
        pending_path = _new_pending_path(location)
        df.write.parquet(pending_path)
        if check:
            check()
        StoragePath(spark, pending_path).rename(
            StoragePath(spark, f"{location}/batch-{batch}")
        )


def _latest_version_number(spark: SparkSession, location: str) -> int:
    matches = map(_VERSION_PATTERN.fullmatch, StoragePath(spark, location).children())
    return max((int(match[1]) for match in matches if match), default=0)


def _version_path(location: str, version: int) -> str:
    return f"{location}/edition-{version:06d}"


def latest_version_path(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest version published at `location`, if any."""
    version = _latest_version_number(spark, location)
    return _version_path(location, version) if version else None


def publish(
    spark: SparkSession,
    location: str | None,
    tables: Tables | None = None,
    fitted: Mapping[str, Callable[[SparkSession, str], None]] | None = None,
    reports: Callable[[Tables], Tables] | None = None,
) -> Tables:
    """Atomically publish a new version that supersedes the last one at `location`, and return `tables` read from it.

    `fitted` maps names to the `save` methods of fitted artifacts to store with the tables.
    `reports` derives additional tables from the written ones, which avoids recomputing them.
    Without a location, the version is written to scratch storage and lasts until the application exits.
    """
    location, tables = location or scratch_path(spark, "output"), tables or {}
    version_path = _version_path(location, _latest_version_number(spark, location) + 1)
    pending_path = _new_pending_path(location)

    def build_write_actions(dfs: Tables) -> list[Callable[[], None]]:
        return [
            partial(df.write.parquet, table_path(pending_path, name))
            for name, df in dfs.items()
        ]

    def read_back(folder: str) -> Tables:
        return {
            name: read_paths(spark, table_path(folder, name), schema=df.schema)
            for name, df in tables.items()
        }

    save_actions = [
        partial(save, spark, f"{pending_path}/{name}")
        for name, save in (fitted or {}).items()
    ]
    run_concurrently(spark, *build_write_actions(tables), *save_actions)
    if reports:
        run_concurrently(spark, *build_write_actions(reports(read_back(pending_path))))
    StoragePath(spark, pending_path).rename(StoragePath(spark, version_path))
    return read_back(version_path)
