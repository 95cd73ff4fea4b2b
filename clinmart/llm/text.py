"""Column expressions for text processing. Null text is treated as an empty string."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: str | Column) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, overwriting columns with the same name.

    The struct is evaluated once per row, even if a downstream filter references several of its fields.
    """
    packed = df.select(
        F.struct("*").alias("row"), F.explode(F.array(struct_col)).alias("record")
    )
    return unpack_rows(packed.select("row", "record.*"))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct and append the other columns, which replace fields with the same name.

    Operators pack their input columns into this struct to avoid name collisions with intermediate columns.
    """
    added_columns = [name for name in df.columns if name != "row"]
    replaced_names = {name.lower() for name in added_columns}
    passthrough_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_fields], *added_columns
    )
