"""Read and write CSV files with headers, preserving commas, quotes, line breaks and whitespace in values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clinmart.operators.frames import nan_to_null, create_local_df, unpivot_values

# Multiline CSV files are not splittable, so cap each file at a size one task can handle.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Type inference patterns, in order of precedence.
_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "float": r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)",
    "boolean": r"(?i:true|false)",
}
SPARK_TYPE_NAMES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since CSV cannot distinguish the three."""
    string_cols = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    return nan_to_null(df.replace("", None, string_cols) if string_cols else df)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder, with missing values as empty fields and UTC timestamps at second precision."""
    blanks_to_null(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers. Without a schema, all columns are read as strings.

    The job fails on a malformed record or a header that does not match the schema.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type (integer, float, boolean or text) from all its non-empty values."""
    unpivoted_df = unpivot_values(df, {name: F.col(f"`{name}`") for name in df.columns})
    value = F.col("value")
    type_matches = [
        F.when(value.rlike(rf"\A{pattern}\z"), type_name)
        for type_name, pattern in _TYPE_PATTERNS.items()
    ]
    type_stats_df = (
        unpivoted_df.groupBy(
            "column_name",
            F.coalesce(*type_matches, F.when(value.isNotNull(), "text")).alias("kind"),
        )
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(nvl2(kind, count, 0)) AS present"),
            F.expr("bool_and(kind = 'integer') AS integer"),
            F.expr("bool_and(kind IN ('integer', 'float')) AS float"),
            F.expr("bool_and(kind = 'boolean') AS boolean"),
        )
    )
    inferred_type = F.coalesce(
        *[F.when(F.col(name), name) for name in _TYPE_PATTERNS], F.lit("text")
    )
    return (
        create_local_df(
            df.sparkSession,
            enumerate(df.columns, 1),
            "position int, column_name string",
        )
        .join(type_stats_df, "column_name", "left")
        .select(
            "column_name",
            "position",
            inferred_type.alias("kind"),
            F.when(inferred_type.isin("integer", "float"), "numeric")
            .otherwise("categorical")
            .alias("role"),
            "total_rows",
            "present",
        )
        .fillna(0)
    )
