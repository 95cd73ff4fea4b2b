"""Small synthetic versions of all input tables, covering the edge cases that the jobs must handle."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clinmart.schema import (
    ASSESSMENT_SCHEMA,
    BIGINT,
    LOOKUPS,
    SCORING_REQUEST_SCHEMA,
    STRING,
    TIMESTAMP,
    WAREHOUSE_TABLES,
    build_schema,
)
from clinmart.sources.deliveries import HEADER

NAN = float("nan")
START = datetime(2023, 12, 30, tzinfo=timezone.utc)

SCHEMAS = {
    "assessments": ASSESSMENT_SCHEMA,
    "delivery_lines": build_schema(
        file_name=STRING, line_no=BIGINT, line_text=STRING, delivered_at=TIMESTAMP
    ),
    "scoring_requests": SCORING_REQUEST_SCHEMA,
    **{name: spec.schema for name, spec in WAREHOUSE_TABLES.items()},
}

CHOICES = {
    "sex": ["Male"] * 6 + ["Female"] * 4 + ["male", "Female ", ""],
    "origin": [
        *(
            "North",
            "north",
            " North ",
            'St "Ann", East',
            "two\nlines",
            "carriage\r\nreturn",
            "lone\rreturn",
        ),
        *("back\\slash\\", "#hash", "Café", "Café", "🏥", "Ａ", "", '"', "null"),
    ],
    "cp": ["asymptomatic"] * 4
    + ["typical angina", "atypical angina", "non-anginal", "Asymptomatic", "nan"],
    "restecg": ["normal", "lv hypertrophy", "st-t abnormality", "paced, not readable"],
    "slope": ["flat", "upsloping", "downsloping", " flat"],
    "thal": [
        "normal",
        "fixed defect",
        "reversable defect",
        "reversible defect",
        "🫀",
        "Ａ",
    ],
}

GOOD_LINE = (
    "7,63,Male,North,asymptomatic,145,233.0,TRUE,normal,150,false,-2.3,flat,0,normal,2"
)

# Test cases as (line text, expected status or rejection reason, invalid column).
LINES = [
    (HEADER, "skipped", None),
    ("\N{BYTE ORDER MARK}" + GOOD_LINE, "bad_value", "id"),
    ("\\" + GOOD_LINE, "bad_value", "id"),
    (GOOD_LINE, "accepted", None),
    (GOOD_LINE, "accepted", None),
    (GOOD_LINE.replace("63", "0" * 30 + "63"), "accepted", None),
    (None, "skipped", None),
    ("", "skipped", None),
    (" ", "field_count", None),
    (HEADER.upper(), "bad_value", "id"),
    ("8" + "," * 15, "accepted", None),
    (
        '"9","",""," St ""Ann"", East ","non-anginal","1.5",,"True",,,,,,,"""",',
        "accepted",
        None,
    ),
    (GOOD_LINE.replace("63,Male", "-0,Female"), "accepted", None),
    (GOOD_LINE.replace("North", '5" ward\\'), "accepted", None),
    (GOOD_LINE.replace("North", '"lone\rreturn 🏥"'), "accepted", None),
    (
        GOOD_LINE.replace("North", '"' + 'long ""note"", ' * 3000 + '"'),
        "accepted",
        None,
    ),
    (GOOD_LINE.replace("7,", "9223372036854775807,", 1), "accepted", None),
    (GOOD_LINE.replace("7,", "9223372036854775808,", 1), "bad_value", "id"),
    (GOOD_LINE.replace("7,", ",", 1).replace("145", "?"), "missing_id", None),
    (GOOD_LINE.replace("7,", '"",', 1), "missing_id", None),
    (GOOD_LINE + ",", "field_count", None),
    (GOOD_LINE + ',"open', "field_count", None),
    (GOOD_LINE[:-2], "field_count", None),
    (GOOD_LINE.replace("North", '"North'), "field_count", None),
    (GOOD_LINE.replace("North", '"North"ern'), "field_count", None),
    (GOOD_LINE.replace("63", "2147483648"), "bad_value", "age"),
    (GOOD_LINE.replace("63", "63.0"), "bad_value", "age"),
    (GOOD_LINE.replace("63", "+63"), "bad_value", "age"),
    (GOOD_LINE.replace("63", "٦٣"), "bad_value", "age"),
    (GOOD_LINE.replace("145", " 145").replace("TRUE", "yes"), "bad_value", "trestbps"),
    (GOOD_LINE.replace("145", "130/85"), "bad_value", "trestbps"),
    (GOOD_LINE.replace("233.0", "2e2"), "bad_value", "chol"),
    (GOOD_LINE.replace("233.0", "NaN"), "bad_value", "chol"),
    (GOOD_LINE.replace("TRUE", "1"), "bad_value", "fbs"),
    (GOOD_LINE.replace("North", '"two\nlines + 5%"'), "accepted", None),
    (GOOD_LINE + "\n", "bad_value", "num"),
    (GOOD_LINE + "\r", "bad_value", "num"),
    (GOOD_LINE + " ", "bad_value", "num"),
]

FILE_NAMES = [
    "plain.csv",
    "001",
    "_site 2+3/50%.csv",
    "bệnh=viện.csv",
    "",
    "病院" * 25 + ".csv",
    "病,院" * 99 + ".csv",
]


def _random_clinical_row(rng: random.Random) -> dict:
    """Generate the 13 features, a site and an outcome, including nulls, NaNs, zeros and outliers."""
    row = {name: rng.choice(values) for name, values in CHOICES.items()}
    row |= {
        "age": rng.choice([29, 30, 39, 40, 50, 51, 55, 56, 79, 80, *range(45, 65)]),
        "trestbps": rng.choice([0.0, 300.0, *map(float, range(100, 170, 10))]),
        "chol": rng.choice([0.0, 0.0, 900.0, *map(float, range(180, 300, 15))]),
        "fbs": rng.random() < 0.2,
        "thalch": float(rng.randrange(120, 160, 4)),
        "exang": rng.random() < 0.5,
        "oldpeak": rng.choice([0.0, -0.0, -1.1, 0.1, 0.2, 0.3, 1.5, 6.2]),
        "ca": rng.choice([0.0, 0.0, 1.0, 2.0, 2.5, 7.0]),
        "num": rng.choice([0, 0, 0, 1, 2, 4, 10]),
    }
    for name, value in row.items():
        if rng.random() < (0.3 if name in ("slope", "ca", "thal") else 0.06):
            row[name] = rng.choice([None, NAN]) if isinstance(value, float) else None
    return row | {"dataset": row["origin"]}


def _random_staging_row(rng: random.Random) -> dict:
    row = _random_clinical_row(rng)
    event_time = START + timedelta(
        hours=rng.randrange(24 * 40), microseconds=rng.choice([0, -1])
    )
    return row | {
        "age": row["age"] or 44,
        "sex": row["sex"] or "unknown",
        "thalach": row["thalch"],
        "ca": rng.choice([None, 0, 1, 3]),
        "target_num": row["num"],
        "event_time": rng.choice(
            [event_time] * 12
            + [None, datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)]
        ),
        "created_at": rng.choice([START, None]),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build skewed tables with orphaned keys: a third of assessments are identical, a third of facts share a patient."""
    rng = random.Random(7)
    assessments = [
        _random_clinical_row(rng) | {"id": id_} for id_ in range(-1500, 2100, 12)
    ]
    hot_key_row = next(row for row in assessments if row["ca"] is None and row["chol"])
    requests = [
        _random_clinical_row(rng)
        | {"request_id": request_id, "requested_at": rng.choice([START, None])}
        for request_id in range(40)
    ]
    requests += [
        requests[0] | {"request_id": 99, "cp": "never seen", "age": 140},
        *requests[:15],
    ]
    dates = [date(2023, 12, 25) + timedelta(offset) for offset in range(0, 20, 2)]
    tables = {
        "assessments": assessments + assessments[:10] + [hot_key_row] * 150,
        "scoring_requests": requests,
        "delivery_lines": [
            {
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
                "delivered_at": START,
            }
            for offset, name in enumerate(FILE_NAMES)
            for line_no, (text, *_) in enumerate(LINES[offset:], 1)
        ],
        "staging_rows": [
            _random_staging_row(rng) | {"row_id": row_id}
            for row_id in range(-3, 300, 3)
        ],
        "dim_patient": [
            _random_staging_row(rng)
            | {"patient_key": 500 + n, "unique_id": None if n % 11 == 0 else f"UCI-{n}"}
            for n in range(90)
        ],
        "dim_date": [
            {
                "date_key": day,
                "year": day.year,
                "month": day.month,
                "day": day.day,
                "weekday": day.isoweekday() % 7,
            }
            for day in dates[1:]
        ],
        "fact_assessment": [
            _random_staging_row(rng)
            | {
                "fact_id": 9000 - 7 * n,
                "patient_key": 503 if n % 3 == 0 else rng.randrange(520, 596),
            }
            | {"date_key": rng.choice(dates)}
            | {f"{name}_key": rng.choice([2, 4, 6] * 6 + [7, None]) for name in LOOKUPS}
            for n in range(240)
        ],
    }
    for name in LOOKUPS:
        members = zip((6, 2, 4), dict.fromkeys(CHOICES[name]))
        tables[f"dim_{name}"] = [
            {f"{name}_key": key, f"{name}_name": text} for key, text in members
        ]
    rng.shuffle(tables["assessments"])
    return tables


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], row_group_size: int | None = None
) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size)
    return str(output_dir)
