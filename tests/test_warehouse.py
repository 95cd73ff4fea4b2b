from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clinmart.operators.constraints import ConstraintViolation
from clinmart.operators.frames import filter_to_key_range
from clinmart.plans import (
    ingestion,
    ingestion_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
)
from clinmart.plans.common_sql import RAW
from clinmart.schema import (
    FACTS,
    LOOKUPS,
    PATIENTS,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from clinmart.sources.tables import latest_version_path, read_table
from clinmart.warehouse import Warehouse, load, staging
from tests.awkward import make_edge_case_tables, write_tables
from tests.helpers import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    read_pandas,
    run_sql,
    setting,
)


def list_part_files(location):
    return sorted(Path(location).rglob("part-*.parquet"))


def violations(spark, location):
    return {
        row[:3]: row.violations
        for row in loading.constraint_audit(spark, location).collect()
        if row.violations
    }


def test_bulk_file_round_trip_preserves_staged_values(spark, folder, output):
    appended_df = loading.staging_load(spark, folder, output)
    expected_sql = f"""
        WITH {RAW}
        SELECT age, sex, nullif(dataset, '') AS origin, cp, trestbps, chol, fbs, restecg, thalch AS thalach, exang,
               oldpeak, slope, ca::INT AS ca, thal, num, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
        FROM raw WHERE age IS NOT NULL AND sex <> '' AND coalesce(ca % 1, 0) = 0"""
    assert_same_rows(
        appended_df.drop("row_id", "event_time"), run_sql(folder, expected_sql)
    )

    first_id = read_pandas(folder, STAGING)["row_id"].max() + 1
    row_ids = collect_column(appended_df, "row_id")
    assert sorted(row_ids) == list(range(first_id, first_id + len(row_ids)))
    reasons = collect_column(
        read_table(spark, output, staging.STAGING_QUARANTINE), "reason"
    )
    assert len(reasons) + len(row_ids) == len(read_pandas(folder))
    assert set(reasons) <= {"missing_age", "missing_sex", "bad_ca"}


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "bad_line", ["fifty,Male" + "," * 14, "50,Male", ",Male" + "," * 14]
)
def test_malformed_bulk_file_leaves_staging_unchanged(
    spark, tmp_path, output, bad_line
):
    bulk_dir = tmp_path / "bulk"
    header = ",".join(staging.BULK_FILE_SCHEMA.names)
    bulk_dir.mkdir()
    (bulk_dir / "good.csv").write_text(f"{header}\n50,Male{',' * 14}\n")
    (bulk_dir / "bad.csv").write_text(f"{header}\n{bad_line}\n")
    warehouse = Warehouse.create(spark, output)
    with pytest.raises(Exception, match="MALFORMED_RECORD|not_null"):
        staging.load_bulk_files(warehouse, str(bulk_dir))
    assert warehouse.read(STAGING).isEmpty()


def test_first_load_satisfies_constraints_and_is_idempotent(spark, awkward, output):
    fact_count = loading.warehouse_first_load(
        spark, awkward, output, namespace="first_load"
    ).count()
    files = list_part_files(output)
    staging_pdf = read_pandas(awkward, STAGING)
    assert loading.warehouse_first_load(
        spark, awkward, output, namespace="first_load"
    ).isEmpty()
    assert list_part_files(output) == files and violations(spark, output) == {}
    assert spark.table(f"first_load.{FACTS}").count() == fact_count
    quarantined_ids = collect_column(
        read_table(spark, output, load.LOAD_QUARANTINE), "row_id"
    )
    assert sorted(quarantined_ids) == sorted(
        staging_pdf["row_id"][staging_pdf["event_time"].isna()]
    )
    for name in LOOKUPS:
        members = collect_column(spark.table(f"first_load.dim_{name}"), f"{name}_name")
        assert sorted(members) == sorted(staging_pdf[name].dropna().unique())


def test_new_dimension_members_do_not_reuse_orphaned_foreign_keys(
    spark, awkward, output
):
    loading.warehouse_incremental_load(spark, awkward, output)
    before = violations(spark, awkward)
    after = violations(spark, output)
    date_fk = (FACTS, "date_key", "foreign_key")
    assert len(before) == 7 and after | {date_fk: 0} == before | {date_fk: 0}


def test_highest_keys_detects_keys_above_recorded_high_water_mark(
    spark, awkward, output
):
    loading.warehouse_incremental_load(spark, awkward, output)
    warehouse = Warehouse(spark, output)
    last_fact_df = warehouse.read(FACTS).orderBy(F.desc("fact_id")).limit(1)
    warehouse.append(
        FACTS,
        last_fact_df.withColumns({"fact_id": F.lit(-1), "patient_key": F.lit(10**15)}),
    )
    assert warehouse.highest_keys([FACTS, PATIENTS]) == {
        FACTS: last_fact_df.first().fact_id,
        PATIENTS: 10**15,
    }


def test_key_range_filter_is_pushed_down_for_each_key_length(spark, output):
    spark.range(1, 1_000_500).selectExpr(
        "concat('UCI-', id) AS unique_id"
    ).write.parquet(output)
    batch_df = spark.range(999_000, 1_001_001).selectExpr(
        "concat('UCI-', nullif(id, 1001000)) AS unique_id"
    )
    filtered_df = filter_to_key_range(spark.read.parquet(output), batch_df, "unique_id")
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        pushed_filters = get_executed_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(unique_id,UCI-999000),LessThanOrEqual(unique_id,UCI-999999)"
        in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(unique_id,UCI-1000000),LessThanOrEqual(unique_id,UCI-1000999)"
        in pushed_filters
    )
    assert (
        filtered_df.join(batch_df, "unique_id").count() == 1500
        and filtered_df.count() < 1800
    )


def test_load_processes_only_pending_batches_and_logs_row_counts(
    spark, awkward, output, monkeypatch
):
    inserted = loading.warehouse_incremental_load(spark, awkward, output).count()
    warehouse = Warehouse(spark, output)
    row_counts = []
    original_fn = load.load_progress
    monkeypatch.setattr(
        load,
        "load_progress",
        lambda star, df: row_counts.append(df.count()) or original_fn(star, df),
    )
    assert loading.load_in_place(spark, output).isEmpty() and row_counts == []

    late_df = (
        warehouse.read(STAGING)
        .dropna()
        .orderBy("row_id")
        .limit(2)
        .withColumn("row_id", F.col("row_id") + 1000)
    )
    warehouse.append(STAGING, late_df, batch="late")
    assert loading.load_in_place(spark, output).count() == 2 and row_counts == [2]
    history = loading.load_history(spark, output).collect()
    fact_count = len(read_pandas(awkward, FACTS)) + inserted
    logged_counts = [
        (entry.staged_rows, entry.new_facts, entry.fact_rows) for entry in history
    ]
    assert logged_counts == [
        (len(read_pandas(awkward, STAGING)), inserted, fact_count),
        (2, 2, fact_count + 2),
    ]
    assert history[1].batches == ["batch-late"]


def test_first_load_rerun_loads_new_staging_rows(spark, awkward, tmp_path, output):
    seed_dir = write_tables(tmp_path, {STAGING: make_edge_case_tables()[STAGING][:30]})
    runs = (
        loading.warehouse_first_load(spark, source, output, namespace="rerun")
        for source in (seed_dir, awkward)
    )
    loaded_ids = [collect_column(facts_df, "unique_id") for facts_df in runs]
    expected_ids = run_sql(awkward, loading_sql.WAREHOUSE_FIRST_LOAD)[
        "unique_id"
    ].to_pylist()
    assert all(loaded_ids) and sorted(loaded_ids[0] + loaded_ids[1]) == sorted(
        expected_ids
    )


def test_restarted_load_matches_uninterrupted_load(spark, awkward, tmp_path):
    restarted_dir = str(tmp_path / "restarted")
    baseline_dir = str(tmp_path / "unbroken")
    restart_report = loading.warehouse_load_restart(
        spark, awkward, restarted_dir
    ).collect()
    loading.warehouse_incremental_load(spark, awkward, baseline_dir)
    assert sorted(row.table_name for row in restart_report) == sorted(STAR_TABLES)
    for row in restart_report:
        expected_df = Warehouse(spark, baseline_dir).read(row.table_name)
        assert_same_rows(
            Warehouse(spark, restarted_dir).read(row.table_name), expected_df
        )
        assert (
            row.rows_before == len(read_pandas(awkward, row.table_name))
            and row.rows_changed == 0
        )
        assert (
            row.rows_before
            < row.rows_after_restart
            == row.rows_after_repeat
            == expected_df.count()
        )
        assert row.rows_after_stop == (
            row.rows_before if row.table_name == FACTS else row.rows_after_restart
        )


def test_loading_facts_before_dimensions_violates_foreign_keys(spark, awkward, output):
    warehouse = Warehouse.clone(spark, awkward, output)
    with pytest.raises(ConstraintViolation, match="patient_key.*date_key.*origin_key"):
        load.Load.prepare(warehouse, warehouse.read(STAGING)).store_facts()
    assert_same_rows(warehouse.read(FACTS), Warehouse(spark, awkward).read(FACTS))


def test_failed_nightly_load_writes_nothing_and_preserves_reports(
    spark, awkward, output
):
    first_run_df = loading.load_and_refresh_reports(spark, awkward, output)
    assert_same_rows(loading.refresh_reports(spark, output), first_run_df)
    for report in loading.DASHBOARD_REPORTS:
        assert_same_rows(
            read_table(spark, f"{output}/reports", report.__name__),
            report(spark, output),
        )

    warehouse = Warehouse(spark, output)
    warehouse.append(
        STAGING,
        warehouse.read(STAGING)
        .where("row_id = 3")
        .withColumn("sex", F.lit(None).cast("string")),
    )
    files = list_part_files(output)
    version_path = latest_version_path(spark, f"{output}/reports")
    with pytest.raises(
        ConstraintViolation, match="row_id: 1 rows break primary_key"
    ) as exc_info:
        loading.refresh_reports(spark, output)
    assert "sex: 1 rows break not_null" in str(exc_info.value)
    assert (
        list_part_files(output),
        latest_version_path(spark, f"{output}/reports"),
    ) == (files, version_path)


def test_audit_detects_injected_violations_of_every_constraint(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name in WAREHOUSE_TABLES
    }
    invalid_tables = {
        name: [*rows, rows[1], rows[1], {}] for name, rows in tables.items()
    }
    location = write_tables(tmp_path, invalid_tables)
    assert_same_rows(
        loading.constraint_audit(spark, location),
        run_sql(location, loading_sql.CONSTRAINT_AUDIT),
    )
    assert len(violations(spark, location)) == 37


def test_duplicate_dimension_members_do_not_fan_out_facts(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    tables["dim_cp"].append(tables["dim_cp"][0] | {"cp_key": 99})
    tables[PATIENTS] += [
        patient | {"patient_key": patient["patient_key"] + 1000}
        for patient in tables[PATIENTS]
    ]
    new_facts_df = loading.warehouse_incremental_load(
        spark, write_tables(tmp_path, tables)
    ).drop("patient_key")
    assert_same_rows(
        new_facts_df,
        run_sql(awkward, loading_sql.WAREHOUSE_INCREMENTAL_LOAD).drop_columns(
            "patient_key"
        ),
    )


def test_snapshot_refresh_replaces_tables_and_views(spark, small, awkward, output):
    for source in (small, awkward):
        loading.snapshot_star_refresh(spark, source, output, namespace="snapshot")
        count = len(read_pandas(source))
        assert (
            read_table(spark, output, "fact_outcome").count()
            == spark.table("snapshot.fact_outcome").count()
            == count
        )


def test_pipeline_restart_after_staging_loads_no_duplicates(
    spark, small, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingestion, "load_and_reconcile", raise_interrupted)
        ingestion.deliveries_to_tree(spark, small, output, trees=5)
    metrics = ingestion.deliveries_to_tree(spark, small, output, trees=5).first()

    accepted_pdf = run_sql(small, ingestion_sql.CSV_INGEST).to_pandas()
    cleaned_pdf = accepted_pdf[accepted_pdf["trestbps"] != 0]
    assert (metrics.accepted_rows, metrics.diseased) == (
        len(accepted_pdf),
        (cleaned_pdf["num"] > 0).sum(),
    )
    assert (
        metrics.cleaned_rows
        == metrics.staged_rows
        == metrics.fact_rows
        == metrics.extract_rows
        == len(cleaned_pdf)
    )
    assert metrics.test_rows == -(-len(cleaned_pdf) // 5) and metrics.accuracy > 0.6


def test_pipeline_meets_accuracy_threshold_and_rejects_rerun_with_changed_input(
    spark, medium, small, output
):
    assert ingestion.deliveries_to_tree(spark, medium, output).first().accuracy >= 0.72
    with pytest.raises(ingestion.InputChanged, match="other deliveries"):
        ingestion.deliveries_to_tree(spark, small, output)


def test_reports_handle_empty_warehouse(spark, output):
    Warehouse.create(spark, output)
    assert list(map(tuple, reports.rollup_sex_age(spark, output).collect())) == [
        (2, None, None, 0, 0)
    ]
    assert tuple(reports.severe_rate(spark, output).first()) == (0, 0, None)
    assert tuple(reports.cohort_count(spark, output).first()) == (0,)
    assert tuple(loading.reconcile_load(spark, output).first()) == (0,) * 6
    assert (
        reports.rate_by_age_band(spark, output).isEmpty()
        and loading.load_in_place(spark, output).isEmpty()
    )


def test_ranked_reports_are_sorted_descending(spark, small):
    for report, sort_col in (
        (reports.rate_by_sex_and_pain, "disease_rate"),
        (reports.rate_by_age_band, "diseased"),
    ):
        values = collect_column(report(spark, small), sort_col)
        assert values == sorted(values, reverse=True)


def test_top_n_reports_skip_any_number_of_orphaned_facts(spark, tmp_path):
    tables = make_edge_case_tables()
    orphan = tables[FACTS][0] | {"patient_key": 1, "target_num": 3, "trestbps": None}
    tables[FACTS] += [
        orphan | {"fact_id": -n, "oldpeak": 99.0 if n % 2 else None}
        for n in range(1, 1000)
    ]
    location = write_tables(tmp_path, tables)
    assert_same_rows(
        reports.top_risk_patients(spark, location),
        run_sql(location, reports_sql.TOP_RISK_PATIENTS),
    )
    assert_same_rows(
        reports.fact_preview(spark, location),
        run_sql(location, reports_sql.FACT_PREVIEW),
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small):
    fact_read_schema = "struct<patient_key:bigint,cp_key:bigint,target_num:int>"
    assert fact_read_schema in get_executed_plan(
        reports.rate_by_sex_and_pain(spark, small)
    )
    assert "EqualTo(sex,Male), GreaterThan(age,50)" in get_executed_plan(
        reports.cohort_count(spark, small)
    )


def test_warehouse_sql_accepts_named_parameters(spark, small):
    over_60_count = (
        Warehouse(spark, small)
        .sql("SELECT count(*) FROM dim_patient WHERE age > :age", age=60)
        .first()[0]
    )
    assert over_60_count == (read_pandas(small, PATIENTS)["age"] > 60).sum()
