"""Jobs that load and validate the warehouse.

Jobs that load an existing star schema work on a clone at `output` and leave `folder` unchanged.
For a live warehouse, schedule `stage_in_place`, `load_in_place` and `refresh_reports`.
"""

import re
from contextlib import suppress
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.constraints import audit_constraints
from clinmart.operators.dimensions import new_members, observed_dimension
from clinmart.operators.frames import create_local_df, union_all
from clinmart.plans import reports
from clinmart.plans.inputs import read_assessments
from clinmart.schema import (
    DATES,
    FACTS,
    LOOKUP_TABLES,
    PATIENTS,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from clinmart.sources.scratch import materialize, scratch_path
from clinmart.sources.tables import publish
from clinmart.warehouse import Warehouse, load, members, snapshot, staging

# Load timestamp for trial runs on a clone, fixed so that results are comparable across runs.
DEFAULT_LOAD_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

DASHBOARD_REPORTS = (
    reports.rate_by_sex_and_pain,
    reports.top_risk_patients,
    reports.rate_by_age_band,
)


def _append_to_staging(
    warehouse: Warehouse,
    rows: DataFrame,
    loaded_at: datetime | None,
    batch: str | None = None,
) -> DataFrame:
    previous_max_row_id = warehouse.highest_keys([STAGING])[STAGING]
    staging.stage_assessments(warehouse, rows, loaded_at, batch)
    return warehouse.read(STAGING).filter(F.col("row_id") > previous_max_row_id)


def staging_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Bulk load raw assessments into a clone of the staging table via CSV files and return the appended rows."""
    assessments_df = read_assessments(spark, folder, keep_event_time=True)
    return _append_to_staging(
        Warehouse.clone(spark, folder, output, [STAGING]), assessments_df, loaded_at
    )


def stage_in_place(
    spark: SparkSession,
    folder: str,
    location: str,
    batch: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append cleaned assessments to a warehouse's staging table, creating the warehouse if needed.

    Imputed ages and vessel counts are rounded half up. Staging a named `batch` is idempotent.
    Returns the appended rows.
    """
    assessments_df = read_assessments(spark, folder, keep_event_time=True)
    rounded_df = assessments_df.withColumns(
        {name: F.round(name) for name in ("age", "ca")}
    )
    return _append_to_staging(
        Warehouse.create(spark, location), rounded_df, loaded_at, batch
    )


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assessments that staging would reject, with their site and reason, without loading any data."""
    rejected_df = staging.conform_to_staging(read_assessments(spark, folder)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.select("id", "origin", "reason")


def upsert_lookups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new sites and categories from staging and return every member with its key before and after."""
    warehouse = Warehouse.clone(spark, folder, output, [STAGING, *LOOKUP_TABLES])
    before_df = members.lookup_members(warehouse).withColumn(
        "stored_key", F.col("member_key")
    )
    members.append_members(
        warehouse, members.find_new_lookup_members(warehouse, warehouse.read(STAGING))
    )
    after_df = members.lookup_members(warehouse)
    return after_df.join(before_df, after_df.columns, "left").select(
        "dimension", "member_name", "stored_key", "member_key"
    )


def upsert_dates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new dates from staging and return the full date dimension with the new rows flagged."""
    warehouse = Warehouse.clone(spark, folder, output, [STAGING, DATES])
    before_df = warehouse.read(DATES).select("date_key", F.lit(False).alias("is_new"))
    members.append_members(
        warehouse, members.unseen_dates(warehouse, warehouse.read(STAGING))
    )
    return (
        warehouse.read(DATES)
        .join(before_df, "date_key", "left")
        .fillna(True, ["is_new"])
    )


def upsert_patients(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Insert one patient per new staging row and return the full dimension with the new rows flagged."""
    warehouse = Warehouse.clone(spark, folder, output, [STAGING, PATIENTS])
    is_new = F.col("patient_key") > warehouse.highest_keys([PATIENTS])[PATIENTS]
    members.append_members(
        warehouse,
        members.find_new_patients(warehouse, warehouse.read(STAGING), loaded_at),
    )
    return warehouse.read(PATIENTS).select(
        "unique_id",
        F.when(~is_new, F.col("patient_key")).alias("stored_key"),
        *("patient_key", "age", "sex", "created_at"),
        is_new.alias("is_new"),
    )


def warehouse_first_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    namespace: str | None = None,
) -> DataFrame:
    """Create an empty warehouse, load the staging rows from `folder`, and return the inserted facts.

    Tables are registered in the catalog under `namespace`, which defaults to the output folder name.
    A rerun with the same `output` loads only staging rows with new ids.
    """
    output = output or scratch_path(spark, "warehouse")
    namespace = namespace or re.sub(
        r"\W", "_", output.rstrip("/").rpartition("/")[2], flags=re.ASCII
    )
    warehouse = Warehouse.create(spark, output, namespace)
    new_rows_df = new_members(
        Warehouse(spark, folder).read(STAGING), warehouse.read(STAGING), "row_id"
    )
    if not new_rows_df.isEmpty():
        warehouse.append(STAGING, new_rows_df)
    return load.facts_since(warehouse, load.load(warehouse, loaded_at).first_fact_id)


def warehouse_incremental_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Merge staging into a clone of the existing star schema and return the inserted facts."""
    return load_in_place(
        spark, Warehouse.clone(spark, folder, output).location, loaded_at
    )


def load_in_place(
    spark: SparkSession, location: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Merge a warehouse's staging table into its star schema and return the inserted facts."""
    warehouse = Warehouse(spark, location)
    return load.facts_since(warehouse, load.load(warehouse, loaded_at).first_fact_id)


class _FactWriteFailingWarehouse(Warehouse):
    """A warehouse that simulates a worst-case load failure: after the dimensions commit but before the facts do."""

    def append(self, name: str, rows: DataFrame, **options: Any) -> None:
        if name == FACTS:
            raise InterruptedError("stopped before the facts")
        super().append(name, rows, **options)


def _row_fingerprints(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"xxhash64(*, {', '.join(f'isnull({c})' for c in WAREHOUSE_TABLES[name].schema.names)}) AS fingerprint",
        )
        for name in STAR_TABLES
    )


def warehouse_load_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Simulate failure recovery on a clone: interrupt a load before the fact write, restart it, then rerun it.

    Returns each table's row count at every stage, and how many existing rows changed after the interruption.
    """
    clone = Warehouse.clone(spark, folder, output)
    counts = [clone.row_counts(STAR_TABLES)]
    with suppress(InterruptedError):
        load.load(_FactWriteFailingWarehouse(spark, clone.location), loaded_at)
    counts.append(clone.row_counts(STAR_TABLES))
    baseline_hashes_df = materialize(_row_fingerprints(clone))
    for _ in ("restart", "repeat"):
        load.load(Warehouse(spark, clone.location), loaded_at)
        counts.append(clone.row_counts(STAR_TABLES))

    changed_df = baseline_hashes_df.join(
        _row_fingerprints(clone), baseline_hashes_df.columns, "left_anti"
    )
    counts_ddl = "rows_before bigint, rows_after_stop bigint, rows_after_restart bigint, rows_after_repeat bigint"
    return (
        create_local_df(
            spark,
            [(name, *(c[name] for c in counts)) for name in STAR_TABLES],
            f"table_name string, {counts_ddl}",
        )
        .join(
            changed_df.groupBy("table_name").agg(F.count("*").alias("rows_changed")),
            "table_name",
            "left",
        )
        .fillna(0)
    )


def refresh_reports(
    spark: SparkSession, location: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Run the nightly job on a live warehouse: load, reconcile, then atomically replace the dashboard reports.

    Reports are published under `reports` in the warehouse; any failure leaves the previous version in place.
    Returns the published `rate_by_sex_and_pain` report.
    """
    load.load_and_reconcile(Warehouse(spark, location), loaded_at)
    tables = {report.__name__: report(spark, location) for report in DASHBOARD_REPORTS}
    return publish(spark, f"{location}/reports", tables)["rate_by_sex_and_pain"]


def load_and_refresh_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run `refresh_reports` on a clone of the existing star schema."""
    return refresh_reports(
        spark, Warehouse.clone(spark, folder, output).location, loaded_at
    )


def reconcile_load(spark: SparkSession, location: str) -> DataFrame:
    """Compare staging and fact row counts and count staged rows by load status, without loading any data."""
    return load.reconcile(Warehouse(spark, location))


def load_history(spark: SparkSession, location: str) -> DataFrame:
    """Return a warehouse's completed loads, oldest first, with their staging batches and row counts."""
    return load.load_log(Warehouse(spark, location)).orderBy(
        "loaded_at", "first_fact_id"
    )


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of every primary-key, unique, not-null and foreign-key constraint in the warehouse."""
    return audit_constraints(
        Warehouse(spark, location).read_together(list(WAREHOUSE_TABLES)),
        WAREHOUSE_TABLES,
    )


def patient_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot star schema's patient dimension, with consecutive surrogate keys in id order."""
    patients_df = observed_dimension(
        read_assessments(spark, folder), snapshot.PATIENT_COLUMNS, "patient_key"
    )
    return patients_df.select("id", "patient_key", "age", "sex", "dataset")


def clinical_test_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of clinical test results, each with its count of linked assessments."""
    return observed_dimension(
        read_assessments(spark, folder),
        snapshot.TEST_COLUMNS,
        "test_key",
        "linked_rows",
    )


def snapshot_star_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the snapshot star schema and return its facts joined to their dimension attributes."""
    star_tables = snapshot.refresh_snapshot(
        read_assessments(spark, folder), output, namespace
    )
    return (
        star_tables["fact_outcome"]
        .join(star_tables["dim_patient"], "patient_key")
        .join(star_tables["dim_clinical_test"], "test_key")
        .join(star_tables["dim_thalassemia"], "thal_key", "left")
        .select(*snapshot.RESOLVED_COLUMNS)
    )
