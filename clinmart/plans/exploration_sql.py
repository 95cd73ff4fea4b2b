"""DuckDB SQL equivalents of the exploration jobs, run against the `assessments` table."""

from clinmart.plans.common_sql import (
    IS_COMPLETE,
    RAW,
    expand_template,
    percent_half_even,
)
from clinmart.schema import ASSESSMENT_SCHEMA, CONTINUOUS_FEATURES

_NUMERIC = ("id", *CONTINUOUS_FEATURES, "ca", "num")
_UNION = " UNION ALL "

_COLUMN_VALUES_CTE = f"""{RAW},
cells AS ({expand_template("SELECT '{0}' AS column_name, {0}::DOUBLE AS value, sex, num FROM raw", CONTINUOUS_FEATURES, _UNION)})"""

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
_IQR_BOUNDS = "round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence"

_CORRELATIONS = f"""
numbers AS (
    UNPIVOT (SELECT row_number() OVER () AS row_no, {expand_template("{0}::DOUBLE AS {0}", _NUMERIC)} FROM raw)
    ON COLUMNS(* EXCLUDE row_no) INTO NAME name VALUE value
),
names AS (SELECT unnest([{expand_template("'{0}'", _NUMERIC)}]) AS name),
correlations AS (
    SELECT x.name AS x, y.name AS y, coalesce(pairs, 0) AS pairs, r
    FROM names x, names y LEFT JOIN (
        SELECT a.name AS first, b.name AS second, count(*) AS pairs, nullif(corr(a.value, b.value), 'NaN') AS r
        FROM numbers a JOIN numbers b USING (row_no) GROUP BY 1, 2
    ) ON first = x.name AND second = y.name
)"""

PREVIEW_ROWS = f"WITH {RAW} SELECT * FROM raw ORDER BY id LIMIT 5"

_TYPED_COLUMN_VALUES = _UNION.join(
    f"SELECT '{c.name}' AS column_name, '{c.dataType.simpleString()}' AS data_type, id, {c.name} IS NULL AS is_gap, "
    f"{c.name if c.name in _NUMERIC else 'NULL'}::DOUBLE AS value FROM raw"
    for c in ASSESSMENT_SCHEMA
)

PROFILE_ASSESSMENTS = f"""
WITH {RAW}
SELECT column_name, data_type, count(*) AS total_rows, count(*) FILTER (NOT is_gap) AS present,
       count(*) FILTER (is_gap) AS missing, {percent_half_even("missing", "total_rows")} AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM ({_TYPED_COLUMN_VALUES}) GROUP BY 1, 2
"""

NULL_REPORT = f"SELECT column_name, data_type, total_rows, present, missing, missing_pct FROM ({PROFILE_ASSESSMENTS})"

NULL_MAP = f"""
WITH {RAW}
SELECT id - (id % 1000 + 1000) % 1000 AS bucket_start, column_name, count(*) AS total_rows,
       count(*) FILTER (is_gap) AS missing, missing / total_rows AS missing_share
FROM ({_TYPED_COLUMN_VALUES}) GROUP BY 1, 2
"""

VALUE_COUNTS = """
SELECT column_name, value, count(*) AS row_count
FROM (
    SELECT num::VARCHAR AS num, sex, dataset, cp, restecg, slope, thal,
           ['False', 'True'][fbs::INT + 1] AS fbs, ['False', 'True'][exang::INT + 1] AS exang
    FROM assessments
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (num, sex, dataset, cp, fbs, restecg, exang, slope, thal))
GROUP BY 1, 2
"""

SEX_OUTCOME_HIERARCHY = """
SELECT 0 AS depth, NULL::VARCHAR AS sex, NULL::INT AS num, count(*) AS row_count, NULL::DOUBLE AS parent_share
FROM assessments
UNION ALL SELECT 1, sex, NULL, count(*), count(*) / sum(count(*)) OVER () FROM assessments GROUP BY sex
UNION ALL SELECT 2, sex, num, count(*), count(*) / sum(count(*)) OVER (PARTITION BY sex)
FROM assessments GROUP BY sex, num
"""

CORRELATION_MATRIX = f"WITH {RAW}, {_CORRELATIONS} SELECT * FROM correlations"

BOX_STATS = f"""
WITH {_COLUMN_VALUES_CTE},
grouped AS (
    SELECT column_name, NULL AS sex, value FROM cells
    UNION ALL SELECT column_name, sex, value FROM cells WHERE column_name = 'age' AND sex IS NOT NULL
),
boxes AS (
    SELECT column_name, sex, count(*) AS present, list(value) AS observed, {_QUARTILES}, {_IQR_BOUNDS}
    FROM grouped WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, sex, present, list_min([v FOR v IN observed IF v >= lower_fence]) AS whisker_low,
       q1, median, q3, list_max([v FOR v IN observed IF v <= upper_fence]) AS whisker_high
FROM boxes
"""

HISTOGRAMS = f"""
WITH {_COLUMN_VALUES_CTE},
spans AS (
    SELECT column_name, 0.5 * (min(value) = max(value))::INT AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM cells WHERE column_name IN ('trestbps', 'chol') AND value IS NOT NULL GROUP BY 1
),
bins AS (
    SELECT column_name, n::INT AS bin, lo + n * (hi - lo) / 30 AS bin_low, lo + (n + 1) * (hi - lo) / 30 AS bin_high
    FROM spans, range(30) AS numbers(n)
)
SELECT column_name, bin, bin_low, bin_high,
       count(*) FILTER (value >= bin_low AND (value < bin_high OR bin = 29)) AS row_count
FROM bins JOIN cells USING (column_name) GROUP BY 1, 2, 3, 4
"""

DENSITY_CURVES = f"""
WITH {_COLUMN_VALUES_CTE},
kernels AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, stddev_samp(value) * count(value) ** -0.2 AS h
    FROM cells WHERE column_name IN ('trestbps', 'chol') GROUP BY 1 HAVING lo < hi
),
grid AS (SELECT *, lo + n * (hi - lo) / 199 AS x FROM kernels, range(200) AS numbers(n)),
curves AS (
    SELECT column_name, n, x, sum(exp(-0.5 * ((x - value) / h) ** 2) / sqrt(2 * pi()) / h * (hi - lo) / 30) AS y
    FROM grid JOIN cells USING (column_name) GROUP BY 1, 2, 3
)
SELECT column_name, n::INT AS point, x, IF(y < 1e-9, 0, y) AS height FROM curves
"""

CENTRAL_TENDENCY = f"""
WITH {_COLUMN_VALUES_CTE}
SELECT column_name, avg(value) AS mean, median(value) AS median,
       first(value ORDER BY copies DESC, value) AS mode, max(copies) AS mode_rows
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM cells) GROUP BY 1
"""

IQR_OUTLIERS = f"""
WITH {_COLUMN_VALUES_CTE}, fences AS (SELECT column_name, {_QUARTILES}, {_IQR_BOUNDS} FROM cells GROUP BY 1)
SELECT column_name, lower_fence, upper_fence, count(*) FILTER (value < lower_fence) AS below,
       count(*) FILTER (value > upper_fence) AS above, below + above AS outlier_count
FROM cells JOIN fences USING (column_name) GROUP BY 1, 2, 3
"""

SENTINEL_REPORT = f"""
WITH {RAW},
stages AS (
    SELECT 'before' AS stage, trestbps, chol FROM raw
    UNION ALL SELECT 'after', trestbps, nullif(chol, 0) FROM raw WHERE trestbps IS DISTINCT FROM 0
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY stage, column_name, value) AS copies
    FROM stages UNPIVOT INCLUDE NULLS (value FOR column_name IN (trestbps, chol))
)
SELECT column_name, stage, count(*) AS total_rows, count(value) AS present, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, median(value) AS median,
       first(value ORDER BY copies DESC, value) AS mode, max(value) AS max_value
FROM cells GROUP BY 1, 2
"""

_IS_OUTLIER = "(SELECT {0} NOT BETWEEN lower_fence AND upper_fence FROM fences WHERE column_name = '{0}')"

SITE_QUALITY_REPORT = f"""
WITH {_COLUMN_VALUES_CTE}, fences AS (SELECT column_name, {_QUARTILES}, {_IQR_BOUNDS} FROM cells GROUP BY 1)
SELECT dataset, count(*) AS total_rows, count(*) - count(DISTINCT id) AS repeated_rows,
       count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
       {expand_template("count(*) - count({0}) AS missing_{0}", ("slope", "ca", "thal"))},
       {expand_template("count(*) FILTER ({0} = 0) AS zero_{0}", ("trestbps", "chol"))},
       count(*) FILTER (is_outlier) AS outlier_rows
FROM (SELECT *, {expand_template(_IS_OUTLIER, CONTINUOUS_FEATURES, " OR ")} AS is_outlier FROM raw) GROUP BY 1
"""

ROC_AUC = f"""
WITH {_COLUMN_VALUES_CTE},
ranked AS (
    SELECT column_name, value, coalesce(num > 0, false) AS is_positive,
           rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT column_name AS score_name, count(value) FILTER (is_positive) AS positives,
       count(value) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1
"""

EXPLORE_REPORT = f"""
WITH {RAW}, {_CORRELATIONS},
ages AS (
    SELECT sex, min(value) AS "min", {_QUARTILES}, max(value) AS "max"
    FROM (SELECT sex, age::DOUBLE AS value FROM raw WHERE sex IS NOT NULL) GROUP BY 1
)
SELECT 'correlation' AS section, x AS item, y AS detail, r AS value FROM correlations
UNION ALL SELECT 'shape', 'rows', 'count', count(*) FROM raw
UNION ALL SELECT 'shape', 'columns', 'count', {len(ASSESSMENT_SCHEMA)}
UNION ALL SELECT 'outcome', num::VARCHAR, 'count', count(*) FROM raw WHERE num IS NOT NULL GROUP BY num
UNION ALL SELECT 'age_by_sex', * FROM ages UNPIVOT (value FOR detail IN ("min", q1, median, q3, "max"))
UNION ALL SELECT 'outcome_by_sex', sex, num::VARCHAR, count(*) FROM raw
WHERE sex IS NOT NULL AND num IS NOT NULL GROUP BY sex, num
"""
