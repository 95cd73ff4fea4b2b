"""Find new dimension members in staged rows and append them to the star schema."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import business_key, date_parts, load_stamp, utc_date
from clinmart.operators.dimensions import new_members
from clinmart.operators.frames import unpivot_values, union_all
from clinmart.operators.ranking import number_rows, running_totals
from clinmart.schema import DATES, LOOKUP_TABLES, LOOKUPS, PATIENTS
from clinmart.session import run_concurrently
from clinmart.sources.scratch import materialize_with_count
from clinmart.sources.tables import Tables
from clinmart.warehouse.star import Warehouse


def lookup_members(warehouse: Warehouse) -> DataFrame:
    """Union the five lookup dimensions into one DataFrame of `dimension`, `member_name` and `member_key`."""
    return union_all(
        warehouse.read(f"dim_{name}")
        .toDF("member_key", "member_name")
        .withColumn("dimension", F.lit(name))
        for name in LOOKUPS
    )


def find_new_lookup_members(
    warehouse: Warehouse, staged: DataFrame, max_keys: Mapping[str, int] | None = None
) -> Tables:
    """Return the new members of each lookup dimension that has any, with surrogate keys above `max_keys`.

    All five lookups are computed in a single scan.
    """
    staged_values = (
        unpivot_values(staged, {name: F.col(name) for name in LOOKUPS})
        .toDF("dimension", "member_name")
        .dropna()
        .distinct()
    )
    new_values, count = materialize_with_count(
        staged_values.join(
            lookup_members(warehouse), staged_values.columns, "left_anti"
        )
    )
    if not count:
        return {}
    max_keys = max_keys or warehouse.highest_keys(LOOKUP_TABLES)
    ranked = running_totals(
        new_values, count, ["dimension"], "member_name", {"members": "1"}
    )

    def build_dimension_rows(name: str) -> DataFrame:
        key = F.col("members_before") + max_keys[f"dim_{name}"] + 1
        return (
            ranked.filter(F.col("dimension") == name)
            .select(key, "member_name")
            .toDF(f"{name}_key", f"{name}_name")
        )

    return {
        f"dim_{name}": build_dimension_rows(name)
        for (name,) in new_values.select("dimension").distinct().collect()
    }


def unseen_dates(warehouse: Warehouse, staged: DataFrame) -> Tables:
    """Return date dimension rows for any new UTC dates in `event_time`. The dimension is not a full calendar."""
    staged_dates = (
        staged.select(utc_date(F.col("event_time")).alias("date_key"))
        .dropna()
        .distinct()
    )
    new_dates, count = materialize_with_count(
        staged_dates.join(warehouse.read(DATES), "date_key", "left_anti")
    )
    return (
        {DATES: new_dates.withColumns(date_parts(F.col("date_key")))} if count else {}
    )


def with_unique_id(staged: DataFrame) -> DataFrame:
    """Add the patient business key, `unique_id`, to each staged row."""
    return staged.withColumn("unique_id", business_key(F.col("row_id")))


def find_new_patients(
    warehouse: Warehouse, staged: DataFrame, loaded_at: datetime | None = None
) -> Tables:
    """Return patient dimension rows for any staged rows that have no matching patient."""
    candidates = with_unique_id(staged.select("row_id", "age", "sex"))
    new_patients, max_keys = run_concurrently(
        warehouse.spark,
        partial(new_members, candidates, warehouse.read(PATIENTS), "unique_id"),
        partial(warehouse.highest_keys, [PATIENTS]),
    )
    numbered, count = number_rows(
        new_patients, "patient_key", ["row_id"], max_keys[PATIENTS] + 1
    )
    return (
        {PATIENTS: numbered.withColumn("created_at", load_stamp(loaded_at))}
        if count
        else {}
    )


def append_members(warehouse: Warehouse, members: Tables) -> None:
    """Append to several dimensions concurrently. Existing members are never updated."""
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.append, name, df) for name, df in members.items()],
    )
