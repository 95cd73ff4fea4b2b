"""DuckDB SQL equivalents of the cleaning jobs that train no model. Nearest-neighbour search is brute force."""

from clinmart.plans.common_sql import (
    IS_COMPLETE,
    RAW,
    expand_template,
    percent_half_even,
)
from clinmart.plans.exploration_sql import (
    BOX_STATS,
    DENSITY_CURVES,
    HISTOGRAMS,
    IQR_OUTLIERS,
)
from clinmart.plans.features_sql import LABEL_CODES
from clinmart.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

_CATEGORICAL_COLUMNS = ("dataset", *CATEGORICAL_FEATURES)
_HAS_LOW_NULL_RATE = "(SELECT 10 * (count(*) - count({0})) < count(*) FROM raw)"
_MEDIAN = "(SELECT median({0}) FROM raw)"
_MODE = "(SELECT {0} FROM raw WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _knn_mean(target: str, features: tuple[str, ...]) -> str:
    """Build a query that averages the five nearest donors for each id in `points` with a null target."""
    squared_distance = expand_template(
        "coalesce((r.{0} - d.{0})::DOUBLE * (r.{0} - d.{0}), 0)", features, " + "
    )
    shared_feature_count = expand_template(
        "(r.{0} - d.{0} IS NOT NULL)::INT", features, " + "
    )
    return f"""
    SELECT id, list_avg(min_by(value, (distance, donor), 5)) AS value
    FROM (
        SELECT r.id, d.id AS donor, d.{target} AS value,
               round(({squared_distance}) * {len(features)} / nullif({shared_feature_count}, 0), 6) AS distance
        FROM (SELECT DISTINCT * FROM points WHERE {target} IS NULL) r, points d WHERE d.{target} IS NOT NULL
    ) WHERE distance IS NOT NULL GROUP BY id"""


COMPLETENESS_SPLIT = f"WITH {RAW} SELECT *, {IS_COMPLETE} AS is_complete FROM raw"

AGE_BINS = """
SELECT id, age, CASE WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 55 THEN '40-55'
                     WHEN age BETWEEN 56 AND 79 THEN '56-79' END AS age_group
FROM assessments
"""

_NULL_COUNTS = "SELECT '{0}' AS column_name, count(*) AS total, total - count({0}) AS missing FROM raw"

LIGHT_GAP_COLUMNS = f"""
WITH {RAW}
SELECT column_name, IF(column_name IN {_CATEGORICAL_COLUMNS}, 'categorical', 'numeric') AS role, missing,
       {percent_half_even("missing", "total")} AS missing_pct
FROM ({expand_template(_NULL_COUNTS, ("id", "dataset", *FEATURES), " UNION ALL ")}) WHERE 10 * missing < total
"""

IMPUTE_LIGHT_GAPS = f"""
WITH {RAW}
SELECT * REPLACE (
    {expand_template(f"coalesce({{0}}, IF({_HAS_LOW_NULL_RATE}, {_MEDIAN}, NULL)) AS {{0}}", NUMERIC_FEATURES)},
    {expand_template(f"coalesce({{0}}, IF({_HAS_LOW_NULL_RATE}, {_MODE}, NULL)) AS {{0}}", _CATEGORICAL_COLUMNS)})
FROM raw
"""

REPAIR_CHOLESTEROL = f"""
WITH {RAW},
points AS (
    SELECT id, age, CASE sex WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS sex, trestbps, thalch,
           nullif(chol, 0) AS chol
    FROM raw
)
SELECT id, coalesce(points.chol, value, avg(points.chol) OVER ()) AS chol, points.chol IS NULL AS repaired
FROM points LEFT JOIN ({_knn_mean("chol", ("age", "sex", "trestbps", "thalch"))}) USING (id)
"""

_CLEANED_CTES = f"""
filled AS MATERIALIZED ({IMPUTE_LIGHT_GAPS}),
kept AS (SELECT * FROM filled WHERE trestbps IS DISTINCT FROM 0),
repairs AS (SELECT DISTINCT * FROM ({REPAIR_CHOLESTEROL.replace("assessments", "kept")})),
treated AS MATERIALIZED (SELECT kept.* REPLACE (repairs.chol AS chol) FROM kept JOIN repairs USING (id))"""

REPAIRED_HISTOGRAMS = f"""WITH {_CLEANED_CTES} SELECT * FROM ({HISTOGRAMS.replace("assessments", "treated")})"""

_STATISTICS = """
SELECT '{0}' AS column_name, count({0}) AS present, avg({0}) AS mean, stddev_samp({0}) AS std, min({0}) AS min_value,
       quantile_cont({0}, 0.25) AS q1, median({0}) AS median, quantile_cont({0}, 0.75) AS q3, max({0}) AS max_value,
       mode({0} ORDER BY {0}) AS mode
FROM treated HAVING present > 0"""

CLEANING_FIGURES = f"""
WITH {_CLEANED_CTES},
box_plots AS (
    SELECT column_name, whisker_low, q1, median, q3, whisker_high, outlier_count
    FROM ({BOX_STATS.replace("assessments", "filled")})
    JOIN ({IQR_OUTLIERS.replace("assessments", "filled")}) USING (column_name) WHERE sex IS NULL),
described AS ({expand_template(_STATISTICS, ("trestbps", "chol"), " UNION ALL ")})
SELECT 'repaired' AS stage, column_name, 'density' AS figure, point, x, height AS value
FROM ({DENSITY_CURVES.replace("assessments", "treated")})
UNION ALL SELECT 'filled', column_name, figure, 0, NULL, value
FROM box_plots UNPIVOT (value FOR figure IN (COLUMNS(* EXCLUDE column_name)))
UNION ALL SELECT 'repaired', column_name, figure, 0, NULL, value
FROM described UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE column_name)))
"""

_KNN_MEAN_JOINS = " ".join(
    f"LEFT JOIN ({_knn_mean(c, FEATURES)}) near_{c} USING (id)"
    for c in NUMERIC_FEATURES
)

IMPUTE_KNN = f"""
WITH {RAW}, points AS MATERIALIZED (SELECT id, {", ".join(NUMERIC_FEATURES)}, {LABEL_CODES} FROM raw)
SELECT id, {expand_template("coalesce({0}, near_{0}.value) AS {0}", NUMERIC_FEATURES)} FROM points {_KNN_MEAN_JOINS}
"""
