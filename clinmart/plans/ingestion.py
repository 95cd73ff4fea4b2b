"""Ingestion jobs that load CSV deliveries into typed tables and feed downstream reports and models.

Each job's `folder` contains either the raw CSV files or a `delivery_lines` archive table with one
row per CSV line.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.models.imputer import IMPUTER_TREES
from clinmart.operators.frames import cross_join_all
from clinmart.plans.cleaning import clean_assessments
from clinmart.plans.inputs import DELIVERY_LINES, read_delivery_lines
from clinmart.plans.loading import stage_in_place
from clinmart.plans.mining import mine_warehouse_tree
from clinmart.plans.reports import with_disease_rate
from clinmart.schema import ASSESSMENT_SCHEMA, FACTS, STAGING
from clinmart.sources.deliveries import (
    accepted_rows,
    parse_lines,
    read_deliveries,
    rejected_lines,
    unpack_numbered_deliveries,
    with_line_numbers,
)
from clinmart.sources.files import StoragePath
from clinmart.sources.scratch import materialize, scratch_path
from clinmart.sources.tables import latest_version_path, publish, read_table, table_path
from clinmart.sources.untyped import load_untyped, unpivot_stored_rows
from clinmart.warehouse import Warehouse
from clinmart.warehouse.load import load_and_reconcile
from clinmart.warehouse.snapshot import refresh_snapshot


class InputChanged(ValueError):
    """Raised when a pipeline is resumed with different inputs from its original run."""


def _is_archive(spark: SparkSession, folder: str) -> bool:
    return StoragePath(spark, table_path(folder, DELIVERY_LINES)).exists()


def _read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    if not _is_archive(spark, folder):
        return read_deliveries(spark, folder)
    unpacked_path = scratch_path(spark, "deliveries")
    unpack_numbered_deliveries(read_delivery_lines(spark, folder), unpacked_path)
    return read_deliveries(spark, unpacked_path)


def _parse_and_materialize(lines_df: DataFrame, *drop_columns: str) -> DataFrame:
    """Parse the lines and materialize their status and values, keeping raw text only for rejected lines."""
    rejected_text = F.when(F.col("status") == "rejected", F.col("line_text"))
    return materialize(
        parse_lines(lines_df).withColumn("line_text", rejected_text).drop(*drop_columns)
    )


def csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite `assessments` with typed rows and `quarantine` with invalid lines, and return `assessments`."""
    parsed_df = _parse_and_materialize(_read_file_lines(spark, folder))
    tables = {
        "assessments": accepted_rows(parsed_df),
        "quarantine": rejected_lines(with_line_numbers(parsed_df)),
    }
    return publish(spark, output, tables)["assessments"]


def csv_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return the rejected lines, with line number and reason, so that sites can resend them."""
    if _is_archive(spark, folder):
        parsed_df = parse_lines(read_delivery_lines(spark, folder))
    else:
        parsed_df = with_line_numbers(
            _parse_and_materialize(
                read_deliveries(spark, folder), *ASSESSMENT_SCHEMA.names
            )
        )
    return publish(spark, output, {"quarantine": rejected_lines(parsed_df)})[
        "quarantine"
    ]


def csv_load_inferred(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load arbitrary CSV files with a header row, inferring each column's type from all its values.

    Overwrites the `rows` (typed data), `columns` (column metadata) and `quarantine` tables, and
    returns the stored data unpivoted to one row per cell.
    """
    lines_df = with_line_numbers(materialize(_read_file_lines(spark, folder)))
    return unpivot_stored_rows(publish(spark, output, load_untyped(lines_df)))


def deliveries_to_disease_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the deliveries, rebuild the snapshot star schema, and report disease rates by sex and chest-pain type."""
    output = output or scratch_path(spark, "output")
    star_tables = refresh_snapshot(
        csv_ingest(spark, folder, f"{output}/ingested"), f"{output}/star"
    )
    counts_df = (
        star_tables["fact_outcome"]
        .join(star_tables["dim_chest_pain"], "cp_key")
        .join(star_tables["dim_patient"], "patient_key")
        .groupBy("sex", "cp_type")
        .agg(
            F.count("*").alias("total_patients"),
            F.count_if("has_disease").alias("diseased"),
        )
    )
    return with_disease_rate(counts_df).orderBy(
        F.desc("disease_rate"), "sex", "cp_type"
    )


def _files_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the CSV or archive files."""
    path = table_path(folder, DELIVERY_LINES) if _is_archive(spark, folder) else folder
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.agg(
        F.expr(
            "concat_ws('/', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
        )
    ).first()[0]


def _record_or_verify_inputs(
    spark: SparkSession, output: str, inputs: dict[str, object]
) -> None:
    """Write an input manifest under `output`, or validate `inputs` against the manifest from an earlier run."""
    manifest = StoragePath(spark, f"{output}/_inputs.json")
    if not manifest.exists():
        manifest.write_json(inputs)
    elif changed := [
        name for name, value in manifest.read_json().items() if inputs[name] != value
    ]:
        raise InputChanged(
            f"{output} was made from other {' and '.join(changed)}; name a new output folder"
        )


def deliveries_to_tree(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    trees: int = IMPUTER_TREES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest, clean, stage and load the deliveries into a new warehouse, then train a decision tree.

    Each job reads the previous job's results under `output`. A rerun with the same `output` skips
    completed jobs and never stages or loads a row twice. It raises `InputChanged` if the
    deliveries or the number of trees have changed, because the stored results would be stale.

    Returns a single row with the row counts and the tree's accuracy.
    """
    output = output or scratch_path(spark, "output")
    _record_or_verify_inputs(
        spark, output, {"deliveries": _files_fingerprint(spark, folder), "trees": trees}
    )
    ingested_path, cleaned_path, mined_path = (
        f"{output}/{step}" for step in ("ingested", "cleaned", "mined")
    )

    def run_once(
        job: Callable[..., DataFrame], source: str, target: str, *args: object
    ) -> None:
        if not latest_version_path(spark, target):
            job(spark, source, target, *args)

    run_once(csv_ingest, folder, ingested_path)
    run_once(clean_assessments, ingested_path, cleaned_path, trees)
    warehouse = Warehouse.create(spark, f"{output}/warehouse")
    stage_in_place(spark, cleaned_path, warehouse.location, "cleaned", loaded_at)
    load_and_reconcile(warehouse, loaded_at)
    run_once(mine_warehouse_tree, warehouse.location, mined_path)

    return cross_join_all(
        read_table(spark, ingested_path, "assessments").selectExpr(
            "count(*) AS accepted_rows"
        ),
        read_table(spark, cleaned_path, "assessments").selectExpr(
            "count(*) AS cleaned_rows"
        ),
        warehouse.read(STAGING).selectExpr("count(*) AS staged_rows"),
        warehouse.read(FACTS).selectExpr(
            "count(*) AS fact_rows", "count_if(target_num > 0) AS diseased"
        ),
        read_table(spark, mined_path, "predictions").selectExpr(
            "count(*) AS extract_rows",
            "count_if(is_test) AS test_rows",
            "avg(int(label = prediction)) FILTER (WHERE is_test) AS accuracy",
        ),
    )
