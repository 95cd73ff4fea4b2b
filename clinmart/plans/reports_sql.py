"""DuckDB SQL equivalents of the reports, run against the star schema."""

from clinmart.plans.common_sql import (
    FACTS,
    disease_rate,
    percent_half_even,
    percent_half_up,
)

_AGE_GROUP = "CASE WHEN age < 40 THEN 'Dưới 40' WHEN age <= 55 THEN '40-55' ELSE 'Trên 55' END AS age_group"
_WITH_PATIENT = f"{FACTS} JOIN dim_patient USING (patient_key)"
_RATE = disease_rate("target_num")
_DISEASED = "count(*) FILTER (target_num > 0) AS diseased"


def _mean(column: str) -> str:
    return (
        f"count(*) AS total, count({column}) AS measured, avg({column}) AS avg_{column}"
    )


RATE_BY_SEX_AND_PAIN = f"""
SELECT sex, cp_name AS cp_type, {_RATE} FROM {_WITH_PATIENT} JOIN dim_cp USING (cp_key) GROUP BY 1, 2
"""

RATE_BY_SEX = f"SELECT sex, {_RATE} FROM {_WITH_PATIENT} GROUP BY 1"

RATE_BY_AGE = f"SELECT age, {_AGE_GROUP}, {_RATE} FROM {_WITH_PATIENT} GROUP BY 1"

RATE_BY_PAIN = f"SELECT cp_name AS cp_type, {_RATE} FROM fact_assessment JOIN dim_cp USING (cp_key) GROUP BY 1"

RATE_BY_ORIGIN = f"SELECT origin_name, {_RATE} FROM fact_assessment JOIN dim_origin USING (origin_key) GROUP BY 1"

RATE_BY_AGE_BAND = f"""
SELECT *, {percent_half_even("diseased", "total")} AS rate,
       diseased / nullif(sum(diseased) OVER (), 0) AS diseased_share
FROM (SELECT {_AGE_GROUP}, count(*) AS total, {_DISEASED} FROM {_WITH_PATIENT} GROUP BY 1)
"""

ROLLUP_SEX_AGE = f"""
SELECT (grouping(sex) + grouping(age_group))::INT AS level, sex, age_group, count(*) AS total_cases, {_DISEASED}
FROM (SELECT sex, target_num, {_AGE_GROUP} FROM {_WITH_PATIENT})
GROUP BY ROLLUP (sex, age_group)
"""

MONTHLY_CASES = f"""
SELECT year, month, count(*) AS total_cases, {_DISEASED}
FROM fact_assessment JOIN dim_date USING (date_key) GROUP BY 1, 2
"""

AVG_CHOL_BY_PAIN = f"""
SELECT cp_name AS cp_type, {_mean("chol")} FROM {FACTS} JOIN dim_cp USING (cp_key) GROUP BY 1
"""

AVG_CHOL_BY_OUTCOME = f"SELECT target_num, {_mean('chol')} FROM {FACTS} GROUP BY 1"

AVG_BP_BY_AGE_BAND = (
    f"SELECT {_AGE_GROUP}, {_mean('trestbps')} FROM {_WITH_PATIENT} GROUP BY 1"
)

COHORT_COUNT = f"""
SELECT count(*) AS cohort_size FROM {_WITH_PATIENT} JOIN dim_cp USING (cp_key)
WHERE sex = 'Male' AND age > 50 AND cp_name = 'asymptomatic'
"""

SEVERE_RATE = f"""
SELECT count(*) AS total, count(*) FILTER (target_num > 1) AS severe,
       {percent_half_up("severe", "total")} AS relapse_rate
FROM fact_assessment JOIN dim_thal USING (thal_key) WHERE thal_name = 'reversable defect'
"""

TOP_RISK_PATIENTS = f"""
WITH diseased AS (
    SELECT fact_id, age, sex, trestbps, chol, oldpeak, target_num AS num FROM {_WITH_PATIENT} WHERE target_num > 0
)
SELECT true AS nulls_first,
       row_number() OVER (ORDER BY oldpeak DESC NULLS FIRST, trestbps DESC NULLS FIRST, fact_id)::INT AS risk_rank, *
FROM diseased QUALIFY risk_rank <= 10
UNION ALL
SELECT false,
       row_number() OVER (ORDER BY oldpeak DESC NULLS LAST, trestbps DESC NULLS LAST, fact_id)::INT AS risk_rank, *
FROM diseased QUALIFY risk_rank <= 10
"""

FACT_PREVIEW = f"""
SELECT fact_id, unique_id, trestbps, chol, origin_name, cp_name
FROM fact_assessment JOIN dim_patient USING (patient_key)
LEFT JOIN dim_origin USING (origin_key) LEFT JOIN dim_cp USING (cp_key)
ORDER BY fact_id LIMIT 5
"""
