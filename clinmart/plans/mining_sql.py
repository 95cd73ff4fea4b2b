"""DuckDB SQL equivalent of the data mining extract."""

from clinmart.plans.common_sql import FACTS

MINING_EXTRACT = f"""
SELECT fact_id, trestbps, fbs, thalach, exang, oldpeak, ca, target_num, sex, age,
       cp_name, restecg_name, thal_name, slope_name, origin_name
FROM {FACTS} JOIN dim_patient USING (patient_key)
JOIN dim_origin USING (origin_key) JOIN dim_cp USING (cp_key) JOIN dim_restecg USING (restecg_key)
JOIN dim_slope USING (slope_key) JOIN dim_thal USING (thal_key)
"""
