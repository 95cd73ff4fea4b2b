"""DuckDB SQL for the expected final state of the streaming jobs, computed over the full input history."""

from clinmart.plans.common_sql import disease_rate
from clinmart.plans.ingestion_sql import VALIDATED_LINES
from clinmart.plans.loading_sql import STAGED

LINES_PER_DELIVERY = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) AS total_lines, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected,
       count(*) FILTER (verdict = 'skipped') AS skipped
FROM judged GROUP BY 1
"""

STAGED_DISEASE_RATES = f"""
SELECT sex, cp AS cp_type, {disease_rate("num")} FROM staging_rows WHERE cp IS NOT NULL GROUP BY 1, 2
"""

STAGED_MONTHLY_CASES = f"""
WITH {STAGED}
SELECT origin, year(date_key)::INT AS year, month(date_key)::INT AS month, count(*) AS total_cases,
       count(*) FILTER (num > 0) AS diseased
FROM staged WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""
