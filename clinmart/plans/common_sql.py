"""Fragments shared by the DuckDB statements of the jobs' results."""


def nan_to_null_sql(table: str, heart_rate: str = "thalch") -> str:
    """The table with null for NaN.

    Parquet statistics leave NaN out, so DuckDB folds a numeric test for it away; a test on the text stays.
    """
    readings = ("trestbps", "chol", heart_rate, "oldpeak", "ca")
    replaced = ", ".join(
        f"IF({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}" for name in readings
    )
    return f"(SELECT * REPLACE ({replaced}) FROM {table})"


RAW = f"raw AS {nan_to_null_sql('assessments')}"
REQUESTS = nan_to_null_sql("scoring_requests")
FACTS = nan_to_null_sql("fact_assessment", "thalach")

IS_COMPLETE = """(age + trestbps + chol + thalch + oldpeak + ca + num IS NOT NULL
    AND sex || dataset || cp || fbs || restecg || exang || slope || thal IS NOT NULL)"""


def percent_half_up(part: str, whole: str) -> str:
    """100 * part / whole to two places, in whole numbers, with halves rounded up."""
    return f"((20000 * {part} + {whole}) // nullif(2 * {whole}, 0)) / 100"


def percent_half_even(part: str, whole: str) -> str:
    """`percent_half_up`, but with halves rounded to the even digit."""
    is_half_above_even = f"(20000 * {part} % nullif(4 * {whole}, 0) = {whole})::INT"
    return f"((20000 * {part} + {whole}) // nullif(2 * {whole}, 0) - {is_half_above_even}) / 100"


def disease_rate(grade: str) -> str:
    """The three measures of a disease-rate report."""
    counts = f"count(*) AS total_patients, count(*) FILTER ({grade} > 0) AS diseased"
    return f"{counts}, {percent_half_up('diseased', 'total_patients')} AS disease_rate"


def expand_template(
    template: str, names: tuple[str, ...] | list[str], separator: str = ", "
) -> str:
    """The template once per name, which stands in it as `{0}`."""
    return separator.join(template.format(name) for name in names)
