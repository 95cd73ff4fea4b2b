"""DuckDB SQL equivalents of the feature encoding and scaling jobs."""

from clinmart.plans.common_sql import IS_COMPLETE, RAW, REQUESTS, expand_template
from clinmart.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# Uppercase the booleans so both sort before 'nan', which would otherwise fall between 'false' and 'true'.
_CATEGORY_STRINGS = {
    name: (
        f"coalesce(upper({name}::VARCHAR), 'nan')"
        if name in ("fbs", "exang")
        else f"coalesce({name}, 'nan')"
    )
    for name in CATEGORICAL_FEATURES
}
LABEL_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY {expr}) - 1)::INT AS {name}"
    for name, expr in _CATEGORY_STRINGS.items()
)

_LABEL = "coalesce(num > 0, false)::INT AS label"
_CATEGORIES = expand_template(
    "list_sort(list_distinct(list({0}))) AS {0}_values", CATEGORICAL_FEATURES
)
_ONE_HOT_INDICATORS = expand_template(
    "[(v IS NOT DISTINCT FROM {0})::INT FOR v IN {0}_values]",
    CATEGORICAL_FEATURES,
    " || ",
)
_RANGES = expand_template(
    "min({0}) AS {0}_lo, coalesce(nullif(max({0}) - min({0}), 0), 1) AS {0}_span",
    NUMERIC_FEATURES,
)
_MINMAX_SCALED = expand_template(
    "({0}::DOUBLE - {0}_lo) / {0}_span AS {0}", NUMERIC_FEATURES
)

_MODE = "(SELECT {0} FROM raw WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {0}_fill"
_MEAN_AND_STD = "avg(coalesce({0}, {0}_fill)) AS {0}_mean, stddev_pop(coalesce({0}, {0}_fill)) AS {0}_std"
_FITTED_STATS_CTE = f"""{RAW},
fills AS (
    SELECT {expand_template("median({0}) AS {0}_fill", NUMERIC_FEATURES)}, {expand_template(_MODE, CATEGORICAL_FEATURES)},
           {_CATEGORIES}
    FROM raw
),
scales AS (SELECT {expand_template(_MEAN_AND_STD, NUMERIC_FEATURES)} FROM raw, fills)"""

_CATEGORY_CODE = "coalesce(list_position({0}_values, coalesce({0}, {0}_fill)) - 1, len({0}_values))::INT AS {0}"
_Z_SCORE = "coalesce((coalesce({0}::DOUBLE, {0}_fill) - {0}_mean) / coalesce(nullif({0}_std, 0), 1), 0) AS {0}"
_PREPROCESSED_FEATURES = ", ".join(
    (_Z_SCORE if name in NUMERIC_FEATURES else _CATEGORY_CODE).format(name)
    for name in FEATURES
)

LABEL_ENCODE = f"SELECT id, {LABEL_CODES} FROM assessments"

_KNOWN_CATEGORIES = ", ".join(
    f"list_sort(list(DISTINCT {expr})) AS {name}_texts"
    for name, expr in _CATEGORY_STRINGS.items()
)
_REQUEST_CODES = ", ".join(
    f"coalesce(list_position({name}_texts, {expr}) - 1, len({name}_texts), 0)::INT AS {name}"
    for name, expr in _CATEGORY_STRINGS.items()
)

ENCODE_REQUESTS = f"""
SELECT DISTINCT request_id, {_REQUEST_CODES} FROM scoring_requests, (SELECT {_KNOWN_CATEGORIES} FROM assessments)
"""

ONE_HOT_ENCODE = f"SELECT id, {_ONE_HOT_INDICATORS} AS indicators FROM assessments, (SELECT {_CATEGORIES} FROM assessments)"

_STANDARDISED = (
    "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}"
)

SCALE_STANDARD = (
    f"WITH {RAW} SELECT id, {expand_template(_STANDARDISED, NUMERIC_FEATURES)} FROM raw"
)

SCALE_MINMAX_REQUESTS = f"""
WITH {RAW}, ranges AS (SELECT {_RANGES} FROM raw)
SELECT 'assessment' AS source, id AS row_key, {_MINMAX_SCALED} FROM raw, ranges
UNION ALL SELECT 'request', request_id, {_MINMAX_SCALED} FROM {REQUESTS}, ranges
"""

PREPROCESS_FEATURES = f"WITH {_FITTED_STATS_CTE} SELECT id, {_LABEL}, {_PREPROCESSED_FEATURES} FROM raw, fills, scales"

PREPARE_REQUESTS = f"WITH {_FITTED_STATS_CTE} SELECT DISTINCT request_id, {_PREPROCESSED_FEATURES} FROM {REQUESTS}, fills, scales"

PREPROCESS_COMPLETE_ROWS = f"""
WITH {RAW}, kept AS (SELECT * FROM raw WHERE {IS_COMPLETE})
SELECT id, {_LABEL}, {_MINMAX_SCALED}, {_ONE_HOT_INDICATORS} AS indicators FROM kept, (SELECT {_RANGES}, {_CATEGORIES} FROM kept)
"""
