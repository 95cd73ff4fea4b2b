"""Materialize intermediate results on shared storage so that they survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinmart.sources.files import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_run_folders: dict[tuple[str, str], str] = {}
_shipped_to: set[str] = set()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            folder = StoragePath(spark, f"{checkpoint_dir}/clinmart-{uuid.uuid4().hex}")
            folder.make_folder_until_exit()
            _run_folders[run_key] = folder.absolute()
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's own folder under `spark.checkpoint.dir`.

    That folder is created on first use and removed when the application ends.
    """
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit, so that long-running sessions do not fill the disk.

    DataFrames built inside the context may not be readable after it exits.
    """
    path = scratch_path(spark, "scope")
    with StoragePath(spark, path).temporary_folder():
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer
    accurate size statistics, so that it broadcasts the result only if it is actually small.
    """
    path = path or scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it wrote."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return materialize(build_fn(), path)


class RollingCheckpoint(ExitStack):
    """Keeps only a loop's latest checkpoint: each is deleted once the next is written, and the last on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        folder = scratch_path(df.sparkSession, "slot")
        with self.pop_all():
            self.enter_context(StoragePath(df.sparkSession, folder).temporary_folder())
            return materialize(df, f"{folder}/rows")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        # A package imported from an archive was already shipped by spark-submit.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = f"{_get_run_folder(spark)}/clinmart-{uuid.uuid4().hex}.zip"
            StoragePath(spark, path).write_bytes(buffer.getvalue())
            sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)
