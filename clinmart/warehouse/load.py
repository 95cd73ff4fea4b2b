"""Incremental load from the staging table into the star schema.

Every step atomically inserts only the missing rows, and dimensions are committed before facts.
A load is therefore idempotent and can be rerun after a failure at any point. The last step records
the row counts and staging batches in the load log, and later loads skip those batches.
"""

import logging
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinmart.functions import load_stamp, utc_date
from clinmart.operators.constraints import ConstraintViolation, enforce
from clinmart.operators.dimensions import known_members, lookup_keys
from clinmart.operators.frames import (
    cross_join_all,
    create_local_df,
    filter_to_key_range,
)
from clinmart.operators.ranking import number_rows
from clinmart.schema import (
    DATES,
    FACTS,
    LOOKUP_TABLES,
    LOOKUPS,
    PATIENTS,
    STAGING,
    WAREHOUSE_TABLES,
)
from clinmart.session import run_concurrently
from clinmart.sources.files import StoragePath
from clinmart.sources.tables import (
    Tables,
    append_batch,
    read_paths,
    read_table,
    table_path,
)
from clinmart.warehouse.members import (
    append_members,
    unseen_dates,
    find_new_lookup_members,
    with_unique_id,
)
from clinmart.warehouse.star import Warehouse

LOAD_QUARANTINE = "load_quarantine"
LOAD_LOG = "load_log"

_LOG_SCHEMA = (
    "loaded_at timestamp, batches array<string>, "
    "staged_rows bigint, fact_rows bigint, new_facts bigint, first_fact_id bigint"
)

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """Raised when loadable staged rows have no fact row after a load."""


@dataclass(frozen=True)
class LoadReport:
    """Staged and fact row counts for a load. New facts have ids starting at `first_fact_id`."""

    staged_rows: int
    fact_rows: int
    new_facts: int
    first_fact_id: int


def load_progress(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the staged rows with `patient_key` (null if unmatched) and `is_loaded` (whether a fact exists).

    Patients and facts are filtered to the staged keys first, so a small batch reads only the files
    that can contain its keys and shuffles neither large table.
    """
    rows = with_unique_id(staged)
    patients = known_members(
        warehouse.read(PATIENTS).select("unique_id", "patient_key"), rows, "unique_id"
    )
    facts = filter_to_key_range(
        warehouse.read(FACTS).select("patient_key"), patients, "patient_key"
    )
    loaded_keys = facts.distinct().join(patients, "patient_key", "left_semi")
    load_status = (
        patients.join(
            loaded_keys.withColumn("is_loaded", F.lit(True)), "patient_key", "left"
        )
        .groupBy("unique_id")
        .agg(
            F.min("patient_key").alias("patient_key"),
            F.max("is_loaded").alias("is_loaded"),
        )
    )
    return rows.join(load_status, "unique_id", "left").fillna(False, ["is_loaded"])


def _pending_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return staged rows that have no fact, adding `date_key` and a 1-based `position` (null dates last).

    Sorting by date gives each fact file a narrow date range, so date filters can skip most files.
    """
    pending = load_progress(warehouse, staged).filter("NOT is_loaded")
    with_date_key = pending.withColumn("date_key", utc_date(F.col("event_time")))
    numbered, _ = number_rows(
        with_date_key, "position", [F.asc_nulls_last("date_key"), "row_id"]
    )
    return numbered


@dataclass(frozen=True)
class Load:
    """A single load run, holding the new lookup and date `members` and the `pending` staged rows.

    New surrogate keys are a pending row's position plus the table's high-water mark in `highest`.
    """

    warehouse: Warehouse
    members: Tables
    pending: DataFrame
    highest: dict[str, int]
    loaded_at: datetime

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        staged: DataFrame,
        loaded_at: datetime | None = None,
        all_staged: DataFrame | None = None,
    ) -> "Load":
        """Validate the staged rows and compute the rows to insert, without writing to the warehouse.

        Patients and facts derive their not-null columns and unique ids from the staged rows, so validation
        covers them too. It also includes rows of `all_staged` whose ids could collide with the staged rows.
        """

        def get_max_keys_and_new_lookups() -> tuple[dict[str, int], Tables]:
            keys = warehouse.highest_keys([FACTS, PATIENTS, *LOOKUP_TABLES])
            return keys, find_new_lookup_members(warehouse, staged, keys)

        rows_to_validate = staged
        if all_staged is not None:
            rows_to_validate = filter_to_key_range(all_staged, staged, "row_id").union(
                staged.filter("row_id IS NULL")
            )
        pending, (max_keys, new_lookups), new_dates, _ = run_concurrently(
            warehouse.spark,
            partial(_pending_rows, warehouse, staged),
            get_max_keys_and_new_lookups,
            partial(unseen_dates, warehouse, staged),
            partial(enforce, {STAGING: rows_to_validate}, WAREHOUSE_TABLES),
        )
        return cls(
            warehouse,
            {**new_lookups, **new_dates},
            pending,
            max_keys,
            loaded_at or datetime.now(timezone.utc),
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        position = F.col("position")
        return rows.withColumns(
            {
                "patient_key": F.coalesce(
                    "patient_key", position + self.highest[PATIENTS]
                ),
                "fact_id": position + self.highest[FACTS],
                "target_num": F.col("num"),
                "created_at": load_stamp(self.loaded_at),
            }
        )

    def _store_patients(self) -> None:
        new_patients = self.pending.filter("patient_key IS NULL")
        if not new_patients.isEmpty():
            self.warehouse.append(PATIENTS, self._keyed(new_patients))

    def _store_quarantine(self) -> None:
        spark = self.warehouse.spark
        location = self.warehouse.location
        schema = WAREHOUSE_TABLES[STAGING].schema
        StoragePath(spark, table_path(location, LOAD_QUARANTINE)).make_folder()
        quarantined = read_table(spark, location, LOAD_QUARANTINE, schema)
        new_rejects = (
            self.pending.filter("date_key IS NULL")
            .join(quarantined, "row_id", "left_anti")
            .select(*schema.names)
        )
        if not new_rejects.isEmpty():
            append_batch(
                new_rejects.withColumn("reason", F.lit("missing_event_time")),
                location,
                LOAD_QUARANTINE,
            )

    def store_dimensions(self) -> None:
        """Append new lookup members, dates and patients, and quarantine rows with no event date."""
        run_concurrently(
            self.warehouse.spark,
            partial(append_members, self.warehouse, self.members),
            self._store_patients,
            self._store_quarantine,
        )

    def store_facts(self) -> int:
        """Append a fact per dated pending row and return the count. Any foreign key violation rejects the batch."""
        warehouse = self.warehouse
        facts = self._keyed(self.pending.filter("date_key IS NOT NULL"))
        if facts.isEmpty():
            return 0
        for name in LOOKUPS:
            facts = lookup_keys(
                facts,
                warehouse.read(f"dim_{name}"),
                name,
                f"{name}_name",
                f"{name}_key",
            )
        facts = facts.join(
            warehouse.read(DATES).select("date_key", F.lit(True).alias("has_date")),
            "date_key",
            "left",
        )

        # New patients are appended in one atomic batch, so checking the max key covers all of them.
        new_patients = warehouse.read(PATIENTS).filter(
            F.col("patient_key") > self.highest[PATIENTS]
        )
        max_patient_key = (
            new_patients.agg(F.max("patient_key")).first()[0] or self.highest[PATIENTS]
        )
        orphan_conditions = {
            "patient_key": f"patient_key > {max_patient_key}",
            "date_key": "has_date IS NULL",
        }
        orphan_conditions |= {
            f"{name}_key": f"{name} IS NOT NULL AND {name}_key IS NULL"
            for name in LOOKUPS
        }
        orphan_counts = [
            F.expr(f"count_if({condition}) AS {key}")
            for key, condition in orphan_conditions.items()
        ]
        metrics = Observation()

        def check_foreign_keys() -> None:
            violations = [
                f"{FACTS}.{key}: {metrics.get[key]} rows break foreign_key"
                for key in orphan_conditions
                if metrics.get[key]
            ]
            if violations:
                raise ConstraintViolation("; ".join(violations))

        warehouse.append(
            FACTS,
            facts.observe(metrics, F.count("*").alias("rows"), *orphan_counts),
            check=check_foreign_keys,
        )
        return metrics.get["rows"]


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed load, with its timestamp, staging batches and `LoadReport` fields."""
    if not StoragePath(
        warehouse.spark, table_path(warehouse.location, LOAD_LOG)
    ).exists():
        return create_local_df(warehouse.spark, [], _LOG_SCHEMA)
    return read_table(
        warehouse.spark, warehouse.location, LOAD_LOG, StructType.fromDDL(_LOG_SCHEMA)
    )


def _unfinished_batches(warehouse: Warehouse) -> dict[str, str]:
    loaded_batches = {
        name for (name,) in load_log(warehouse).select(F.explode("batches")).collect()
    }
    return {
        name: path
        for name, path in warehouse.batches(STAGING).items()
        if name not in loaded_batches
    }


def _verify(warehouse: Warehouse, staged: DataFrame) -> None:
    missing = load_progress(warehouse, staged).filter(
        "patient_key IS NULL OR event_time IS NOT NULL AND NOT is_loaded"
    )
    if count := missing.count():
        raise IncompleteLoadError(f"{count} staged rows did not reach the star")


def load(
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    staged: DataFrame | None = None,
    verify: bool = False,
) -> LoadReport:
    """Validate and load the pending staging batches, or `staged` if given, writing dimensions before facts.

    With `verify`, the load is logged as complete only after a read-back finds a fact for every loadable row.
    """
    spark = warehouse.spark
    batches = {}
    all_staged = None
    if staged is None:
        if not (batches := _unfinished_batches(warehouse)):
            return LoadReport(
                0,
                warehouse.read(FACTS).count(),
                0,
                warehouse.highest_keys([FACTS])[FACTS] + 1,
            )
        all_staged = warehouse.read(STAGING)
        staged = read_paths(spark, *batches.values(), schema=all_staged.schema)
    run = Load.prepare(warehouse, staged, loaded_at, all_staged)
    _, staged_count, existing_fact_count = run_concurrently(
        spark, run.store_dimensions, staged.count, warehouse.read(FACTS).count
    )
    new_fact_count = run.store_facts()
    if verify:
        _verify(warehouse, staged)
    warehouse.note_highest_keys(run.highest)
    report = LoadReport(
        staged_count,
        existing_fact_count + new_fact_count,
        new_fact_count,
        run.highest[FACTS] + 1,
    )
    log_entry = (run.loaded_at, list(batches), *astuple(report))
    append_batch(
        create_local_df(spark, [log_entry], _LOG_SCHEMA), warehouse.location, LOAD_LOG
    )
    log.info("loaded %s: %s", warehouse.location, report)
    return report


def facts_since(warehouse: Warehouse, first_fact_id: int) -> DataFrame:
    """Return facts from `first_fact_id` onward, joined to their dimensions to recover the staged values."""
    is_new = F.col("fact_id") >= first_fact_id
    denormalized = warehouse.facts_with(PATIENTS, DATES, optional=LOOKUP_TABLES).filter(
        is_new
    )
    return filter_to_key_range(
        denormalized, warehouse.read(FACTS).filter(is_new), "patient_key"
    ).select(
        *("unique_id", "fact_id", "patient_key", "age", "sex", "date_key"),
        *(f"{name}_name" for name in LOOKUPS),
        *(
            "trestbps",
            "chol",
            "fbs",
            "thalach",
            "exang",
            "oldpeak",
            "ca",
            "target_num",
            "event_time",
        ),
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return a one-row summary of staging and fact counts, with staged rows broken down by load status."""
    staging_counts = load_progress(warehouse, warehouse.read(STAGING)).selectExpr(
        "count(*) AS staged",
        "count_if(patient_key IS NULL) AS staged_no_patient",
        "count_if(patient_key IS NOT NULL AND NOT is_loaded) AS staged_no_fact",
        "count_if(is_loaded) AS staged_loaded",
    )
    fact_counts = warehouse.read(FACTS).selectExpr(
        "count(*) AS facts", "count(*) - count(DISTINCT patient_key) AS surplus_facts"
    )
    return cross_join_all(staging_counts, fact_counts).select(
        "staged",
        "facts",
        "staged_no_patient",
        "staged_no_fact",
        "staged_loaded",
        "surplus_facts",
    )


def load_and_reconcile(
    warehouse: Warehouse, loaded_at: datetime | None = None
) -> LoadReport:
    """Run `load` and verify against storage that every loadable row in its batches has a fact."""
    return load(warehouse, loaded_at, verify=True)
