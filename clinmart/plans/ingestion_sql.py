"""DuckDB SQL equivalents of the ingestion jobs, run against `delivery_lines`."""

from clinmart.plans.common_sql import disease_rate
from clinmart.schema import ASSESSMENT_SCHEMA

_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "double": r"-?\d+(\.\d+)?",
    "boolean": "(?i)true|false",
}
_COLUMNS = [
    (position, c.name, c.dataType.simpleString())
    for position, c in enumerate(ASSESSMENT_SCHEMA, 1)
]
_FIELD = '("([^"]|"")*"|[^",][^,]*|),'
_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN f[{pos}] <> '' AND NOT (regexp_full_match(f[{pos}], '{_PATTERNS[dtype]}') "
    f"AND try_cast(f[{pos}] AS {dtype}) IS NOT NULL) THEN '{name}'"
    for pos, name, dtype in _COLUMNS
    if dtype in _PATTERNS
)

_SPLIT_LINES = f"""
split AS (
    SELECT *, [IF(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
               FOR x IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)] AS f
    FROM delivery_lines
)"""

VALIDATED_LINES = f"""{_SPLIT_LINES},
judged AS (
    SELECT *, CASE {_FIRST_INVALID_COLUMN} END AS unfit,
           CASE WHEN line_text IS NULL OR line_text IN ('', '{",".join(ASSESSMENT_SCHEMA.names)}') THEN 'skipped'
                WHEN NOT regexp_full_match(line_text || ',', '({_FIELD})*') OR len(f) <> 16 THEN 'field_count'
                WHEN f[1] = '' THEN 'missing_id'
                WHEN unfit IS NOT NULL THEN 'bad_value' ELSE 'accepted' END AS verdict
    FROM split
)"""

CSV_INGEST = f"""
WITH {VALIDATED_LINES}
SELECT file_name, {", ".join(f"try_cast(nullif(f[{pos}], '') AS {dtype}) AS {name}" for pos, name, dtype in _COLUMNS)}
FROM judged WHERE verdict = 'accepted'
"""

CSV_REJECTS = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, verdict AS reason, IF(verdict = 'bad_value', unfit, NULL) AS bad_column, line_text
FROM judged WHERE verdict NOT IN ('accepted', 'skipped')
"""

CSV_LOAD_INFERRED = rf"""
WITH {_SPLIT_LINES},
headed AS (
    SELECT *, regexp_full_match(line_text || ',', '({_FIELD})*') AS closed, first(line_text) OVER file AS header,
           first(f) OVER file AS names
    FROM split WHERE line_text <> '' WINDOW file AS (PARTITION BY file_name ORDER BY line_no)),
cells AS (
    SELECT file_name, line_no, unnest(names) AS column_name, unnest([nullif(x, '') FOR x IN f]) AS field FROM headed
    WHERE closed AND line_text <> header AND len(f) = len(names) AND regexp_full_match(header || ',', '({_FIELD})*')
      AND len(list_distinct(names)) = len(names) AND NOT list_contains(names, '')),
kinds AS (
    SELECT column_name, CASE
        WHEN bool_and(regexp_full_match(field, '-?\d+'))
            AND count(try_cast(field AS BIGINT)) = count(field) THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'float'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS kind
    FROM cells GROUP BY column_name)
SELECT file_name, line_no, column_name, kind,
       IF(kind = 'integer', field, NULL)::BIGINT AS integer_value,
       IF(kind = 'float', field, NULL)::DOUBLE AS float_value,
       IF(kind = 'boolean', field, NULL)::BOOLEAN AS boolean_value, IF(kind = 'text', field, NULL) AS text_value
FROM cells JOIN kinds USING (column_name)
"""

DELIVERIES_TO_DISEASE_RATES = f"""
SELECT sex, cp AS cp_type, {disease_rate("num")} FROM ({CSV_INGEST})
WHERE cp IN ('typical angina', 'atypical angina', 'non-anginal', 'asymptomatic') GROUP BY 1, 2
"""
