"""Schemas and integrity constraints for the raw inputs and warehouse tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE, TIMESTAMP = DateType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ASSESSMENT_SCHEMA = build_schema(
    id=BIGINT,
    age=INT,
    sex=STRING,
    dataset=STRING,  # study site
    cp=STRING,  # chest-pain type
    trestbps=DOUBLE,  # resting blood pressure; 0 is an invalid reading
    chol=DOUBLE,  # cholesterol; 0 means not measured
    fbs=BOOLEAN,  # fasting blood sugar above 120 mg/dl
    restecg=STRING,  # resting ECG finding
    thalch=DOUBLE,  # peak heart rate
    exang=BOOLEAN,  # exercise-induced angina
    oldpeak=DOUBLE,  # ST depression
    slope=STRING,  # ST slope
    ca=DOUBLE,  # number of major vessels
    thal=STRING,  # thalassemia finding
    num=INT,  # outcome grade; above 0 means disease
)

CLEANED_ASSESSMENT_SCHEMA = build_schema(
    **{column.name: column.dataType for column in ASSESSMENT_SCHEMA} | {"age": DOUBLE}
)

OUTCOME = "num"
FEATURES = tuple(
    name for name in ASSESSMENT_SCHEMA.names if name not in ("id", "dataset", OUTCOME)
)
CONTINUOUS_FEATURES = ("age", "trestbps", "chol", "thalch", "oldpeak")
NUMERIC_FEATURES = (*CONTINUOUS_FEATURES, "ca")
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

# Columns where 0 is a sentinel for an invalid or missing reading.
SENTINEL_COLUMNS = ("trestbps", "chol")

SCORING_REQUEST_SCHEMA = build_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    **{name: ASSESSMENT_SCHEMA[name].dataType for name in FEATURES},
)

STAGING = "staging_rows"
FACTS = "fact_assessment"
PATIENTS = "dim_patient"
DATES = "dim_date"
LOOKUPS = ("origin", "cp", "restecg", "slope", "thal")
LOOKUP_TABLES = tuple(f"dim_{name}" for name in LOOKUPS)

# Maps raw column names to their warehouse names, where they differ.
STAGING_COLUMN_RENAMES = {"dataset": "origin", "thalch": "thalach"}


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a warehouse table. The first column is the primary key."""

    schema: StructType
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]


def _build_lookup_spec(name: str) -> TableSpec:
    name_col = f"{name}_name"
    return TableSpec(
        build_schema(**{f"{name}_key": BIGINT, name_col: STRING}),
        not_null=(name_col,),
        unique=(name_col,),
    )


WAREHOUSE_TABLES = {
    STAGING: TableSpec(
        build_schema(
            row_id=BIGINT,
            age=INT,
            sex=STRING,
            origin=STRING,
            cp=STRING,
            trestbps=DOUBLE,
            chol=DOUBLE,
            fbs=BOOLEAN,
            restecg=STRING,
            thalach=DOUBLE,
            exang=BOOLEAN,
            oldpeak=DOUBLE,
            slope=STRING,
            ca=INT,
            thal=STRING,
            num=INT,
            event_time=TIMESTAMP,
            created_at=TIMESTAMP,
        ),
        not_null=("age", "sex"),
    ),
    PATIENTS: TableSpec(
        build_schema(
            patient_key=BIGINT,
            unique_id=STRING,
            age=INT,
            sex=STRING,
            created_at=TIMESTAMP,
        ),
        not_null=("age", "sex"),
        unique=("unique_id",),
    ),
    **{f"dim_{name}": _build_lookup_spec(name) for name in LOOKUPS},
    DATES: TableSpec(
        build_schema(date_key=DATE, year=INT, month=INT, day=INT, weekday=INT),
        not_null=("year", "month", "day", "weekday"),
    ),
    FACTS: TableSpec(
        build_schema(
            fact_id=BIGINT,
            patient_key=BIGINT,
            date_key=DATE,
            **{f"{name}_key": BIGINT for name in LOOKUPS},
            trestbps=DOUBLE,
            chol=DOUBLE,
            fbs=BOOLEAN,
            thalach=DOUBLE,
            exang=BOOLEAN,
            oldpeak=DOUBLE,
            ca=INT,
            target_num=INT,
            event_time=TIMESTAMP,
            created_at=TIMESTAMP,
        ),
        not_null=("patient_key", "date_key"),
        foreign_keys={
            "patient_key": PATIENTS,
            "date_key": DATES,
            **{f"{name}_key": f"dim_{name}" for name in LOOKUPS},
        },
    ),
}

STAR_TABLES = tuple(name for name in WAREHOUSE_TABLES if name != STAGING)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatchError` listing any expected columns that are missing from `df` or have the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name}: expected {column.dataType.simpleString()}, found {actual_types.get(column.name, 'nothing')}"
        for column in expected_schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
