"""Read and validate CSV deliveries from study sites: one assessment per line, with about 1% of lines malformed.

Files are read as plain text so that large ones split across tasks, then validated against the
assessment schema with column expressions. Spark's CSV reader would trim and coerce values, and
could not report why a line was rejected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.schema import ASSESSMENT_SCHEMA
from clinmart.sources.scratch import materialize
from clinmart.sources.tables import WATCH_OPTIONS

HEADER = ",".join(ASSESSMENT_SCHEMA.names)

# A field is either quoted, with embedded quotes doubled, or runs to the next comma.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",][^,]*+|'
_MISSING_ID_PATTERN = '(?:"")?,'

# The value pattern for each type, and the maximum number of digits guaranteed not to overflow.
_VALUE_PATTERNS = {
    "bigint": "-?[0-9]{digits}",
    "int": "-?[0-9]{digits}",
    "double": r"-?[0-9]{digits}(?:\.[0-9]+)?",
    "boolean": "(?i:true|false)",
}
_SAFE_DIGITS = {"bigint": 18, "int": 9, "double": 308}

_MAX_FOLDER_NAME_LENGTH = 200
PART_LINES = 500_000

_COLUMN_TYPES = [column.dataType.simpleString() for column in ASSESSMENT_SCHEMA]


def _encode_delivery_lines(lines_df: DataFrame) -> DataFrame:
    """Add the `delivery` partition column and escape `line_text` where needed."""
    encoded_name = F.translate(
        F.base64(F.col("file_name").cast("binary")), "+/=\r\n", "-_"
    )
    # The text reader splits on line breaks and drops a leading byte-order mark, and folder names have a
    # length limit. Affected lines are stored as a backslash followed by the URL-encoded file name and text.
    line = F.coalesce("line_text", F.lit(""))
    is_name_too_long = F.length(encoded_name) > _MAX_FOLDER_NAME_LENGTH
    needs_escape = line.rlike(r"\A[\uFEFF\\]") | line.contains("\n") | is_name_too_long
    escaped = F.when(
        needs_escape,
        F.concat_ws(",", F.lit("\\"), F.url_encode("file_name"), F.url_encode(line)),
    )
    delivery = F.concat(
        F.when(is_name_too_long, F.sha2("file_name", 256)).otherwise(encoded_name),
        F.lit(".d"),
    )
    return lines_df.withColumns(
        {"delivery": delivery, "line_text": F.coalesce(escaped, line)}
    )


def unpack_deliveries(
    lines_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines (`file_name`, `line_no`, `line_text`) as CSV text under `folder`.

    Each delivery is written to a partition `delivery=NAME.d`, where NAME is its file name in URL-safe Base64.
    Large deliveries span several part files. Columns in `partition_by` add parent partition levels.
    """
    partition_cols = [*partition_by, "delivery"]
    sorted_df = (
        _encode_delivery_lines(lines_df)
        .hint("rebalance", "delivery")
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder)


def unpack_numbered_deliveries(lines_df: DataFrame, folder: str) -> None:
    """Restore lines like `unpack_deliveries`, so that `with_line_numbers` recovers their archived line numbers.

    Each part is written under `lines_before=N`, and gaps in the numbering are padded with empty lines.
    """
    partition_cols = ["lines_before", "delivery"]
    line_no = F.col("line_no")
    chunked_df = _encode_delivery_lines(lines_df).withColumn(
        "lines_before", line_no - 1 - F.pmod(line_no - 1, F.lit(PART_LINES))
    )
    prev_line_no = F.coalesce(
        F.lag(line_no).over(Window.partitionBy(*partition_cols).orderBy(line_no)),
        "lines_before",
    )
    padded_line = F.concat(
        F.repeat(F.lit("\n"), (line_no - prev_line_no - 1).cast("int")), "line_text"
    )
    sorted_df = chunked_df.withColumn("line_text", padded_line).sortWithinPartitions(
        *partition_cols, line_no
    )
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder)


def _parent_folder(path_col: str) -> Column:
    return F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)


def _is_delivery_part(path_col: str) -> Column:
    return _parent_folder(path_col).like("delivery=%.d")


def _decode_delivery_lines(text: DataFrame, *extra_cols: Column) -> DataFrame:
    parent = _parent_folder("_metadata.file_path")
    is_part = _is_delivery_part("_metadata.file_path")
    encoded_name = F.substring_index(F.substring_index(parent, "=", -1), ".", 1)
    decoded_name = F.unbase64(F.translate(encoded_name, "-_", "+/")).cast("string")
    plain_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    line = F.col("value")
    is_escaped = line.startswith("\\") & is_part
    unescaped_name, unescaped_line = (
        F.url_decode(F.split_part(line, F.lit(","), F.lit(part))) for part in (2, 3)
    )
    return text.select(
        F.when(is_escaped, unescaped_name)
        .when(is_part, decoded_name)
        .otherwise(plain_name)
        .alias("file_name"),
        F.when(is_escaped, unescaped_line)
        .when(line.endswith("\r") & ~is_part, F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        *extra_cols,
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain or unpacked deliveries in a folder as one row per line, with `file_name` and `line_text`.

    `split` and `position` record where each line was read, for use by `with_line_numbers`.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return _decode_delivery_lines(
        text_df, split, F.monotonically_increasing_id().alias("position")
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file and a `file_id` that distinguishes files with the same name.

    `lines_df` must be materialized and contain a row for every line from `read_deliveries`. Offsets come
    from a running total of line counts per input split, so no file has to pass through a single task.
    """
    path_col = "split.file_path"
    preceding_splits = (
        Window.partitionBy(path_col)
        .orderBy("split.file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offset = F.regexp_extract(
        path_col, r"/lines_before=(-?\d+)/delivery=[^/]*/[^/]*$", 1
    ).try_cast("long")
    lines_before = F.coalesce(part_offset, F.lit(0)) + F.coalesce(
        F.sum("lines").over(preceding_splits), F.lit(0)
    )
    splits_df = lines_df.groupBy("split").agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    offsets_df = materialize(
        splits_df.select("split", (lines_before + 1 - F.col("first")).alias("offset"))
    )
    file_id = F.when(_is_delivery_part(path_col), F.col("file_name")).otherwise(
        F.col(path_col)
    )
    numbered_df = lines_df.join(offsets_df, "split").withColumns(
        {"line_no": F.expr("position + offset"), "file_id": file_id}
    )
    return numbered_df.drop("split", "position", "offset")


def watch_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `file_name` and `line_text` of files as they arrive in a folder."""
    return _decode_delivery_lines(
        spark.readStream.options(**WATCH_OPTIONS).text(folder, lineSep="\n")
    )


def _valid_field_pattern(kind: str) -> str:
    """Build a regex that matches only fields guaranteed to be valid for the given type."""
    if kind == "string":
        return f"(?:{_FIELD_PATTERN})"
    value_pattern = _VALUE_PATTERNS[kind].format(
        digits=f"{{1,{_SAFE_DIGITS.get(kind)}}}"
    )
    return f'(?:{value_pattern}|"(?:{value_pattern})?"|)'


def _fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes and stopping at the first malformed field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted values, with empty fields as null. Return null if the quoting is malformed."""
    return F.transform(
        F.array(_fields(line)),
        lambda fields: F.when(
            F.array_join(fields, ",") == line, F.transform(fields, _unquote_field)
        ),
    )[0]


def _is_valid_field(field: Column, kind: Column) -> Column:
    """Check whether a field is empty or holds an in-range value of the given type."""
    value = _unquote_field(field)
    is_valid = F.lit(True)
    for type_name, pattern in _VALUE_PATTERNS.items():
        in_range = F.abs(value.try_cast(type_name).cast("double")) < math.inf
        matches_type = value.rlike(
            rf"\A{pattern.format(digits='+')}\z"
        ) & in_range.eqNullSafe(True)
        is_valid = F.when(kind == type_name, value.isNull() | matches_type).otherwise(
            is_valid
        )
    return is_valid


def _validate_line(line: Column) -> Column:
    """Return a struct of the line's `status`, `reason` and `bad_column`.

    A single regex accepts most lines as a fast path; the rest are validated field by field.
    """

    def build_result(
        status: str, reason: str | None = None, bad_column: Column | None = None
    ) -> Column:
        struct_fields = {"status": status, "reason": reason, "bad_column": bad_column}
        return F.struct(
            *[
                F.lit(value).cast("string").alias(name)
                for name, value in struct_fields.items()
            ]
        )

    fields = _fields(line)
    is_well_formed = (F.size(fields) == len(_COLUMN_TYPES)) & (
        F.array_join(fields, ",") == line
    )
    first_invalid_position = F.array_position(
        F.zip_with(fields, F.lit(_COLUMN_TYPES), _is_valid_field), False
    )
    invalid_column = F.get(
        F.lit(ASSESSMENT_SCHEMA.names), first_invalid_position.cast("int") - 1
    )
    return (
        F.when(
            line.rlike(
                rf"\A(?!{_MISSING_ID_PATTERN}){','.join(map(_valid_field_pattern, _COLUMN_TYPES))}\z"
            ),
            build_result("accepted"),
        )
        .when(line.isNull() | line.isin("", HEADER), build_result("skipped"))
        .when(~is_well_formed, build_result("rejected", "field_count"))
        .when(
            line.rlike(rf"\A{_MISSING_ID_PATTERN}"),
            build_result("rejected", "missing_id"),
        )
        .when(
            invalid_column.isNotNull(),
            build_result("rejected", "bad_value", invalid_column),
        )
        .otherwise(build_result("accepted"))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text`, adding `status`, plus `reason` and `bad_column` if rejected or 16 typed values if accepted.

    Null, empty and header lines are 'skipped'. A line is 'rejected' on the first check it fails: 'field_count'
    (malformed quoting or not exactly 16 fields), 'missing_id' or 'bad_value'. All other lines are 'accepted'.
    """

    def parse_field(position: int, type_name: str) -> Column:
        field = F.get("_fields", position)
        if type_name == "string":
            return _unquote_field(field)
        return F.when(
            ~field.isin("", '""'), F.replace(field, F.lit('"')).try_cast(type_name)
        )

    line = F.col("line_text")
    # Wrap the validation in a generator so it is evaluated once instead of being inlined into every filter on it.
    validated_df = lines_df.select("*", F.inline(F.array(_validate_line(line))))
    typed_cols = {
        name: parse_field(position, _COLUMN_TYPES[position])
        for position, name in enumerate(ASSESSMENT_SCHEMA.names)
    }
    return (
        validated_df.withColumn("_fields", _fields(line))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return `file_name` and the 16 typed columns for each accepted line."""
    return parsed_df.filter("status = 'accepted'").select(
        "file_name", *ASSESSMENT_SCHEMA.names
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, rejection reason and raw text."""
    lineage_cols = [
        name for name in ("file_name", "line_no") if name in parsed_df.columns
    ]
    return parsed_df.filter("status = 'rejected'").select(
        *lineage_cols, "reason", "bad_column", "line_text"
    )
