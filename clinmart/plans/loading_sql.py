"""DuckDB SQL for the expected results of the warehouse load jobs."""

from clinmart.plans.common_sql import RAW, disease_rate, expand_template
from clinmart.schema import LOOKUPS, WAREHOUSE_TABLES

_UNION = " UNION ALL "
_NAMES = expand_template("{0} AS {0}_name", LOOKUPS)
_MEASURES = (
    "trestbps, chol, fbs, thalach, exang, oldpeak, ca, num AS target_num, event_time"
)

STAGED = """
staged AS (
    SELECT *, 'UCI-' || row_id AS unique_id, make_timestamp(epoch_us(event_time))::DATE AS date_key FROM staging_rows
)"""

_NEW_STAGED_ROWS = "staged ANTI JOIN dim_patient USING (unique_id)"

_LOOKUP_MEMBERS = """
SELECT '{0}' AS dimension, {0}_name AS member_name, {0}_key AS stored_key, {0}_key AS member_key FROM dim_{0}
UNION ALL
SELECT '{0}', {0}, NULL, (SELECT greatest(max({0}_key), 0) FROM dim_{0}) + row_number() OVER (ORDER BY {0})
FROM (SELECT {0} FROM staging_rows WHERE {0} IS NOT NULL EXCEPT SELECT {0}_name FROM dim_{0})
"""

STAGING_REJECTS = f"""
WITH {RAW}
SELECT id, nullif(dataset, '') AS origin,
       CASE WHEN age IS NULL THEN 'missing_age' WHEN coalesce(sex, '') = '' THEN 'missing_sex'
            WHEN ca <> floor(ca) OR ca NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_ca' END AS reason
FROM raw WHERE reason IS NOT NULL
"""

UPSERT_LOOKUPS = expand_template(_LOOKUP_MEMBERS, LOOKUPS, _UNION)

UPSERT_DATES = f"""
WITH {STAGED}
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT date_key, year(date_key)::INT, month(date_key)::INT, day(date_key)::INT, dayofweek(date_key)::INT, true
FROM (SELECT date_key FROM staged WHERE date_key IS NOT NULL EXCEPT SELECT date_key FROM dim_date)
"""

UPSERT_PATIENTS = f"""
WITH {STAGED}
SELECT unique_id, patient_key AS stored_key, patient_key, age, sex, created_at, false AS is_new FROM dim_patient
UNION ALL
SELECT unique_id, NULL, (SELECT greatest(max(patient_key), 0) FROM dim_patient) + row_number() OVER (ORDER BY row_id),
       age, sex, TIMESTAMPTZ '2025-01-01 00:00:00+00', true
FROM {_NEW_STAGED_ROWS}
"""

_POSITION = "row_number() OVER (ORDER BY date_key NULLS LAST, row_id) AS position"

WAREHOUSE_FIRST_LOAD = f"""
WITH {STAGED}
SELECT unique_id, position AS fact_id, position AS patient_key, age, sex, date_key, {_NAMES}, {_MEASURES}
FROM (SELECT *, {_POSITION} FROM staged) WHERE event_time IS NOT NULL
"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH {STAGED},
pending AS (
    SELECT *, {_POSITION}
    FROM staged ANTI JOIN (FROM dim_patient SEMI JOIN fact_assessment USING (patient_key)) USING (unique_id)
)
SELECT unique_id, position + (SELECT greatest(max(fact_id), 0) FROM fact_assessment) AS fact_id,
       coalesce(stored.patient_key, position + greatest(
           0, (SELECT max(patient_key) FROM dim_patient), (SELECT max(patient_key) FROM fact_assessment)
       )) AS patient_key,
       coalesce(stored.age, pending.age) AS age, coalesce(stored.sex, pending.sex) AS sex,
       date_key, {_NAMES}, {_MEASURES}
FROM pending LEFT JOIN dim_patient stored USING (unique_id)
WHERE event_time IS NOT NULL
"""

LOAD_AND_REFRESH_REPORTS = f"""
SELECT sex, cp_name AS cp_type, {disease_rate("target_num")}
FROM (
    SELECT sex, cp_name, target_num FROM fact_assessment JOIN dim_patient USING (patient_key) JOIN dim_cp USING (cp_key)
    UNION ALL SELECT sex, cp_name, target_num FROM ({WAREHOUSE_INCREMENTAL_LOAD}) WHERE cp_name IS NOT NULL
) GROUP BY 1, 2
"""

RECONCILE_LOAD = f"""
WITH {STAGED},
progress AS (
    SELECT patient_key, patient_key IN (SELECT patient_key FROM fact_assessment) AS has_fact
    FROM staged LEFT JOIN dim_patient USING (unique_id)
)
SELECT count(*) AS staged, (SELECT count(*) FROM fact_assessment) AS facts,
       count(*) - count(patient_key) AS staged_no_patient, count(patient_key) FILTER (NOT has_fact) AS staged_no_fact,
       count(patient_key) FILTER (has_fact) AS staged_loaded,
       (SELECT count(*) - count(DISTINCT patient_key) FROM fact_assessment) AS surplus_facts
FROM progress
"""


def _build_audit_sql(table: str) -> str:
    spec = WAREHOUSE_TABLES[table]
    rules = [(spec.key, "primary_key", "count(*) - count(DISTINCT {0})")]
    rules += [
        (column, "unique", "count({0}) - count(DISTINCT {0})") for column in spec.unique
    ]
    rules += [(column, "not_null", "count(*) - count({0})") for column in spec.not_null]
    rules += [
        (
            column,
            "foreign_key",
            f"count({{0}}) - count(*) FILTER ({{0}} IN (SELECT {{0}} FROM {parent}))",
        )
        for column, parent in spec.foreign_keys.items()
    ]
    return _UNION.join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked, "
        f"{violations_template.format(column)} AS violations FROM {table}"
        for column, rule, violations_template in rules
    )


CONSTRAINT_AUDIT = _UNION.join(map(_build_audit_sql, WAREHOUSE_TABLES))

PATIENT_KEYS = """
SELECT id, row_number() OVER (ORDER BY id) AS patient_key, age, sex, dataset
FROM (SELECT DISTINCT id, age, sex, dataset FROM assessments)
"""

_TEST_ORDER = expand_template(
    "{0} NULLS FIRST", ("restecg", "slope", "ca", "fbs", "exang")
)

CLINICAL_TEST_DIMENSION = f"""
WITH {RAW}
SELECT row_number() OVER (ORDER BY {_TEST_ORDER}) AS test_key, restecg, slope, ca, fbs, exang, count(*) AS linked_rows
FROM raw GROUP BY restecg, slope, ca, fbs, exang
"""

SNAPSHOT_STAR_REFRESH = f"""
WITH {RAW}
SELECT dense_rank() OVER (ORDER BY id) AS patient_key,
       list_position(['typical angina', 'atypical angina', 'non-anginal', 'asymptomatic'], cp)::BIGINT AS cp_key,
       IF(thal IS NULL, NULL, dense_rank() OVER (ORDER BY thal NULLS LAST)) AS thal_key,
       dense_rank() OVER (ORDER BY {_TEST_ORDER}) AS test_key,
       id, age, sex, dataset, thal AS thal_type, restecg, slope, ca, fbs, exang,
       trestbps, chol, thalch, oldpeak, num, coalesce(num > 0, false) AS has_disease
FROM raw
"""
