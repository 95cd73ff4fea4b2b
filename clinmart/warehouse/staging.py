"""Load assessments into the staging table via CSV bulk files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinmart.functions import SEED, load_stamp, random_event_time
from clinmart.operators.constraints import ConstraintViolation
from clinmart.operators.frames import incomplete_rows
from clinmart.operators.ranking import number_rows
from clinmart.schema import STAGING, STAGING_COLUMN_RENAMES, WAREHOUSE_TABLES
from clinmart.session import run_concurrently
from clinmart.sources.csv import blanks_to_null, read_csv, write_csv
from clinmart.sources.scratch import scratch_path
from clinmart.sources.tables import append_batch, has_batch
from clinmart.warehouse.star import Warehouse

STAGING_QUARANTINE = "staging_quarantine"

# Bulk files omit the two columns that are generated during staging.
BULK_FILE_SCHEMA = StructType(
    [
        c
        for c in WAREHOUSE_TABLES[STAGING].schema
        if c.name not in ("row_id", "created_at")
    ]
)


def with_event_time(assessments: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `event_time` as a deterministic pseudorandom day in 2023 per id, unless the column already exists."""
    if "event_time" in assessments.columns:
        return assessments
    return assessments.withColumn("event_time", random_event_time(F.col("id"), seed))


def conform_to_staging(assessments: DataFrame) -> DataFrame:
    """Rename columns to match the staging schema and add a rejection `reason`, which is null for valid rows."""
    reason_sql = """CASE
        WHEN age IS NULL THEN 'missing_age'
        WHEN sex IS NULL THEN 'missing_sex'
        WHEN NOT try_cast(age AS int) <=> age THEN 'bad_age'
        WHEN NOT try_cast(ca AS int) <=> ca THEN 'bad_ca' END"""
    renamed = blanks_to_null(with_event_time(assessments)).withColumnsRenamed(
        STAGING_COLUMN_RENAMES
    )
    return renamed.withColumn("reason", F.expr(reason_sql))


def load_bulk_files(
    warehouse: Warehouse,
    bulk_dir: str,
    loaded_at: datetime | None = None,
    batch: str | None = None,
) -> None:
    """Append a directory of bulk files to the staging table, assigning consecutive row ids.

    All files are parsed and validated before any row is appended, so a malformed file leaves the table unchanged.
    """
    first_id = warehouse.highest_keys([STAGING])[STAGING] + 1
    numbered, _ = number_rows(
        read_csv(warehouse.spark, bulk_dir, BULK_FILE_SCHEMA), "row_id", start=first_id
    )
    if not incomplete_rows(
        numbered.select(*WAREHOUSE_TABLES[STAGING].not_null)
    ).isEmpty():
        raise ConstraintViolation(
            f"the files in {bulk_dir} have rows that break a not_null rule of {STAGING}"
        )
    warehouse.append(
        STAGING, numbered.withColumn("created_at", load_stamp(loaded_at)), batch
    )


def stage_assessments(
    warehouse: Warehouse,
    assessments: DataFrame,
    loaded_at: datetime | None = None,
    batch: str | None = None,
) -> None:
    """Quarantine invalid rows, export valid rows as bulk files, and append those to the staging table.

    Staging has no natural key, so staging the same rows twice creates duplicate patients. Pass a
    `batch` name to make the call idempotent.
    """
    spark = warehouse.spark
    if batch and has_batch(spark, warehouse.location, STAGING, batch):
        return
    conformed = conform_to_staging(assessments)
    valid_rows = conformed.filter("reason IS NULL").select(
        *[F.col(c.name).cast(c.dataType) for c in BULK_FILE_SCHEMA]
    )
    bulk_dir = scratch_path(spark, "bulk")
    run_concurrently(
        spark,
        lambda: append_batch(
            conformed.filter("reason IS NOT NULL"),
            warehouse.location,
            STAGING_QUARANTINE,
            batch,
        ),
        lambda: write_csv(valid_rows, bulk_dir),
    )
    load_bulk_files(warehouse, bulk_dir, loaded_at, batch)
