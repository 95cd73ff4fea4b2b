"""Load schemaless CSV files, taking column names from the headers and inferring types from all values.

Files may have different columns or column orders; columns are matched by exact name.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.operators.frames import create_local_df
from clinmart.sources.csv import SPARK_TYPE_NAMES
from clinmart.sources.deliveries import split_fields
from clinmart.sources.scratch import materialize
from clinmart.sources.tables import Tables

# Wider Parquet files are impractical, and this many column names usually means the files have no headers.
MAX_COLUMNS = 10_000

# Each row's source file and line number, and the positions of the columns present in that file.
LINEAGE_COLUMNS = ("file_name", "line_no", "file_columns")


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line's `names`, `fields` and any rejection `reason`, skipping empty lines and valid headers."""
    non_empty_df = lines_df.filter("line_text <> ''")
    headers_df = non_empty_df.groupBy("file_id").agg(
        F.min_by("line_text", "line_no").alias("header")
    )
    is_valid_header = F.size(F.array_distinct(F.array_compact("names"))) == F.size(
        "names"
    )
    headers_df = headers_df.withColumn("names", split_fields(F.col("header")))
    joined_df = non_empty_df.join(
        materialize(
            headers_df.withColumn("sound", F.isnotnull("names") & is_valid_header)
        ),
        "file_id",
    )
    reason = (
        F.when(~F.col("sound"), "bad_header")
        .when(F.isnull("fields"), "unclosed_quote")
        .when(F.size("fields") != F.size("names"), "field_count")
    )
    parsed_df = joined_df.filter("line_text <> header OR NOT sound").withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    validated_df = parsed_df.withColumn("reason", reason)
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    return materialize(
        validated_df.select(
            "file_name", "line_no", "names", "fields", "reason", rejected_text
        )
    )


def _infer_column_types(accepted_df: DataFrame) -> list[tuple[str, str]]:
    """Return (name, type) pairs in header order, using the first type that matches all of a column's non-empty values."""
    field = F.col("fields")
    type_checks = {
        "integer": field.rlike(r"\A-?[0-9]+\z") & field.try_cast("bigint").isNotNull(),
        "float": field.rlike(
            r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
        ),
        "boolean": field.rlike(r"\A(?i:true|false)\z"),
    }
    type_matches = [
        F.when(F.bool_and(F.when(field.isNotNull(), check)), type_name)
        for type_name, check in type_checks.items()
    ]
    exploded_df = accepted_df.select(
        F.posexplode(F.arrays_zip("names", "fields"))
    ).select("pos", "col.*")
    columns_df = exploded_df.groupBy("names").agg(
        F.coalesce(*type_matches, F.lit("text")), F.min("pos").alias("place")
    )
    columns = columns_df.orderBy("place", "names").limit(MAX_COLUMNS + 1).collect()
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the files name more than {MAX_COLUMNS} columns; do they have headers?"
        )
    return [column[:2] for column in columns]


def _deduplicate_column_names(names: Iterable[str]) -> Iterator[str]:
    """Yield each name, appending underscores to avoid case-insensitive collisions with earlier or lineage columns."""
    seen = set(LINEAGE_COLUMNS)
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name


def load_untyped(lines_df: DataFrame) -> Tables:
    """Parse numbered lines into three tables: typed `rows`, `columns` with inferred types, and `quarantine`.

    A file's first non-empty line is its header. A line is rejected if it has an unclosed quote or its
    field count differs from the header's. A whole file is rejected if its header is malformed or has an
    empty or duplicate name. Values are not trimmed, and empty fields become null.
    """
    validated_df = _validate_lines(lines_df)
    accepted_df = validated_df.filter("reason IS NULL")
    column_types = dict(_infer_column_types(accepted_df))
    columns = list(
        zip(
            range(len(column_types)),
            column_types,
            _deduplicate_column_names(column_types),
            column_types.values(),
        )
    )
    column_names = F.lit(list(column_types)).cast("array<string>")
    mapped_df = accepted_df.select(
        *LINEAGE_COLUMNS[:2],
        F.transform(
            "names", lambda name: F.array_position(column_names, name).cast("int") - 1
        ).alias(LINEAGE_COLUMNS[2]),
        F.map_from_arrays("names", "fields").alias("by_name"),
    )
    typed_cols = [
        F.col("by_name")[name].cast(SPARK_TYPE_NAMES[type_name]).alias(alias)
        for _, name, alias, type_name in columns
    ]
    columns_schema = "position int, column_name string, stored_name string, kind string"
    return {
        "rows": mapped_df.select(*LINEAGE_COLUMNS, *typed_cols),
        "columns": create_local_df(lines_df.sparkSession, columns, columns_schema),
        "quarantine": validated_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        ),
    }


def unpivot_stored_rows(tables: Tables) -> DataFrame:
    """Unpivot each typed row to one row per column in its file, with the value in the matching `<type>_value` column."""
    columns = sorted(tables["columns"].collect())

    def build_cell(name: str | None, type_name: str | None, value: Column) -> Column:
        struct_fields = {
            "column_name": F.lit(name).cast("string"),
            "kind": F.lit(type_name).cast("string"),
        }
        for value_type, spark_type in SPARK_TYPE_NAMES.items():
            struct_fields[f"{value_type}_value"] = (
                value if value_type == type_name else F.lit(None).cast(spark_type)
            )
        return F.struct(
            *[field.alias(field_name) for field_name, field in struct_fields.items()]
        )

    rows_df = tables["rows"].toDF(
        *LINEAGE_COLUMNS, *[f"column_{column.position}" for column in columns]
    )
    cells = [
        build_cell(column.column_name, column.kind, F.col(f"column_{column.position}"))
        for column in columns
    ]
    file_cells = F.filter(
        F.array(*cells, build_cell(None, None, F.lit(None))),
        lambda _, i: F.array_contains(LINEAGE_COLUMNS[2], i),
    )
    return rows_df.select(*LINEAGE_COLUMNS[:2], F.inline(file_cells))
